"""Report the mean gas price per month."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.report import MONTH_SORT_EXPR, KeyValueFile, ReportJob
from tallyline.plans import reports

JOB = ReportJob(
    name="monthly_gas_price_job",
    compute=reports.monthly_gas_price,
    files=(
        KeyValueFile("monthly_gas_price", "month", "mean_gas_price", MONTH_SORT_EXPR),
    ),
)


def monthly_gas_price_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the mean gas price of each month.

    Includes every row with a valid gas price and timestamp; outliers are not filtered. Returns
    ``month`` (e.g. ``08 2017``) and ``mean_gas_price``.
    """
    return JOB.run(spark, input_dir, output_dir)


if __name__ == "__main__":
    JOB.main()
