"""Report the transaction count and mean value per month in a single scan."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.report import MONTH_SORT_EXPR, KeyValueFile, ReportJob
from tallyline.plans import reports

JOB = ReportJob(
    name="monthly_transactions_job",
    compute=reports.monthly_transactions,
    files=(
        KeyValueFile("monthly_count", "month", "n", MONTH_SORT_EXPR, result="n"),
        KeyValueFile(
            "monthly_mean_value",
            "month",
            "mean_value",
            MONTH_SORT_EXPR,
            result="mean_value",
        ),
    ),
)


def monthly_transactions_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly transaction counts and mean values.

    Includes every row with an integer value and timestamp, without deduplication. Returns ``month``
    (e.g. ``08 2017``), ``n`` and ``mean_value``, and writes counts and means to separate files.
    """
    return JOB.run(spark, input_dir, output_dir)


if __name__ == "__main__":
    JOB.main()
