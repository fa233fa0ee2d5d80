"""Report the top five scam ids by value received, and monthly totals for each main category."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.report import KeyValueFile, ReportJob
from tallyline.plans import reports


def _build_output_file(report: str, key: str) -> KeyValueFile:
    name = "scam_" + report.lower().replace(" ", "_")
    return KeyValueFile(
        name, key, "total", "place", where=f"report = '{report}'", result=report
    )


JOB = ReportJob(
    name="scam_report_job",
    compute=reports.scam_report,
    files=(
        _build_output_file(reports.TOP_IDS, key="CAST(label AS bigint)"),
        *(
            _build_output_file(category, key="label")
            for category in reports.SCAM_CATEGORIES
        ),
    ),
)


def scam_report_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top scam ids and the monthly value received by the main scam categories.

    Rows need a valid value, gas and timestamp, and are counted once per scam record that matches
    their recipient. Returns all four lists as rows of ``report`` (``top_ids`` or a category),
    ``label`` (an id or a month), ``place`` (position in the file) and ``total``.
    """
    return JOB.run(spark, input_dir, output_dir)


if __name__ == "__main__":
    JOB.main()
