"""Report the top ten contracts by total value received."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.report import KeyValueFile, ReportJob
from tallyline.plans import reports

JOB = ReportJob(
    name="top_contracts_job",
    compute=reports.top_contracts,
    files=(
        KeyValueFile("top_contracts", key="address", measure="total", order="place"),
    ),
)


def top_contracts_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ten contracts that received the most value.

    Rows need a valid value and timestamp, and are counted once per contract record that matches
    their recipient. Returns ``place``, ``address`` and the exact ``total``; ties are broken by
    ascending address.
    """
    return JOB.run(spark, input_dir, output_dir)


if __name__ == "__main__":
    JOB.main()
