"""Report the monthly mean gas limit of transactions sent to contracts."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.report import MONTH_SORT_EXPR, KeyValueFile, ReportJob
from tallyline.plans import reports

JOB = ReportJob(
    name="contract_gas_job",
    compute=reports.monthly_contract_gas,
    files=(KeyValueFile("contract_gas", "month", "mean_gas", MONTH_SORT_EXPR),),
)


def contract_gas_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the monthly mean gas of transactions sent to contracts.

    Rows need a valid gas and timestamp, and are counted once per contract record that matches
    their recipient. Returns ``month`` (e.g. ``08 17``) and ``mean_gas``.
    """
    return JOB.run(spark, input_dir, output_dir)


if __name__ == "__main__":
    JOB.main()
