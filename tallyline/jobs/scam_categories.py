"""Report the top five scam categories by total value received."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.report import KeyValueFile, ReportJob
from tallyline.plans import reports
from tallyline.plans.traffic import Traffic


def _compute_top_categories(ledger: Traffic) -> DataFrame:
    return reports.get_top_scams(ledger.scam_takings(), "category")


JOB = ReportJob(
    name="scam_categories_job",
    compute=_compute_top_categories,
    files=(
        KeyValueFile("scam_categories", key="category", measure="total", order="place"),
    ),
)


def scam_categories_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the scam categories that received the most value.

    Payments are counted as in the scam report. Categories are case-sensitive, so ``phishing`` and
    ``Phishing`` are distinct. Returns ``place``, ``category`` and ``total`` for the top five.
    """
    return JOB.run(spark, input_dir, output_dir)


if __name__ == "__main__":
    JOB.main()
