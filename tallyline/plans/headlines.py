"""The fourteen published results, each returned as a DataFrame without writing files.

Counting follows the report jobs: rows are not deduplicated, and they count once per listing of
their recipient. Only the two overhead results differ, in that they exclude header rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyline.plans import reports
from tallyline.plans.traffic import GAS, VALUE, SharedTraffic, Traffic
from tallyline.storage.scratch import materialize


def monthly_tx_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of transactions per month."""
    return reports.monthly_transactions(Traffic(spark, input_dir)).select("month", "n")


def monthly_mean_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mean transaction value per month."""
    return reports.monthly_transactions(Traffic(spark, input_dir)).select(
        "month", "mean_value"
    )


def top_contracts_by_value(
    spark: SparkSession, input_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` contracts by total value received."""
    return reports.top_contracts(Traffic(spark, input_dir), k)


def top_miners_by_size(
    spark: SparkSession, input_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` miners by total block size."""
    return reports.top_miners(Traffic(spark, input_dir), k)


def monthly_mean_gas_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the mean gas price per month."""
    return reports.monthly_gas_price(Traffic(spark, input_dir))


def monthly_mean_contract_gas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the monthly mean gas of transactions sent to contracts."""
    return reports.monthly_contract_gas(Traffic(spark, input_dir))


def monthly_mean_gas_for_contracts(
    spark: SparkSession, input_dir: str, *, addresses: Sequence[str] | None = None
) -> DataFrame:
    """Return the monthly mean gas for the given contracts (default: top ten by value received)."""
    if addresses is None:
        traffic = SharedTraffic(spark, input_dir, [VALUE, GAS])
        selected_contracts = materialize(
            reports.top_contracts(traffic).select("address")
        )
    else:
        traffic = Traffic(spark, input_dir)
        selected_contracts = spark.createDataFrame(
            [(address,) for address in addresses], "address string"
        )
    return reports.monthly_contract_gas(traffic, selected_contracts)


def top_scam_ids(spark: SparkSession, input_dir: str, *, k: int = 5) -> DataFrame:
    """Return the top ``k`` scam reports by the total value their addresses received."""
    return reports.get_top_scams(Traffic(spark, input_dir).scam_takings(), "id", k)


def top_scam_categories(
    spark: SparkSession, input_dir: str, *, k: int = 5
) -> DataFrame:
    """Return the top ``k`` scam categories by total value received."""
    return reports.get_top_scams(
        Traffic(spark, input_dir).scam_takings(), "category", k
    )


def monthly_scamming_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the monthly value received by the Scamming category."""
    return _monthly_scam_value(Traffic(spark, input_dir), "Scamming")


def monthly_phishing_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the monthly value received by the Phishing category."""
    return _monthly_scam_value(Traffic(spark, input_dir), "Phishing")


def monthly_fake_ico_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the monthly value received by the Fake ICO category."""
    return _monthly_scam_value(Traffic(spark, input_dir), "Fake ICO")


def sha3_uncles_overhead(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the storage overhead of the sha3_uncles block field, excluding header rows."""
    return reports.compute_column_overhead(
        Traffic(spark, input_dir), ["sha3_uncles"], skip_headers=True
    )


def logs_bloom_overhead(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the storage overhead of the logs_bloom block field, excluding header rows."""
    return reports.compute_column_overhead(
        Traffic(spark, input_dir), ["logs_bloom"], skip_headers=True
    )


def _monthly_scam_value(traffic: Traffic, category: str) -> DataFrame:
    series = reports.build_scam_series(traffic.scam_takings(), [category])
    return series.select("month", "total").orderBy("month")
