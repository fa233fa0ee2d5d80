"""Report the monthly mean gas of transactions sent to contracts on the watch list."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.report import MONTH_SORT_EXPR, KeyValueFile, ReportJob
from tallyline.plans import reports
from tallyline.plans.traffic import Traffic


def _compute_watched_gas(ledger: Traffic) -> DataFrame:
    return reports.monthly_contract_gas(ledger, among=ledger.watched_addresses())


JOB = ReportJob(
    name="watched_contract_gas_job",
    compute=_compute_watched_gas,
    files=(KeyValueFile("watched_contract_gas", "month", "mean_gas", MONTH_SORT_EXPR),),
)


def watched_contract_gas_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the monthly mean gas of transactions sent to the watched contracts.

    This is the contract gas report filtered to the addresses on the watch list. Duplicate watch
    list entries and addresses that aren't listed as contracts are ignored.
    """
    return JOB.run(spark, input_dir, output_dir)


if __name__ == "__main__":
    JOB.main()
