"""Base datasets shared by several analyses.

Datasets keyed by ``address`` have one row per address. Joining these instead of the raw rows
avoids partition skew from high-volume addresses.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.amounts import count_and_total
from tallyline.operators.joins import prefilter_for_join
from tallyline.sources.ledger import Ledger


def get_incoming_transactions(
    ledger: Ledger, *required_fields: str, among: DataFrame | None = None
) -> DataFrame:
    """Return transactions that have a valid timestamp, with the recipient as ``address``.

    ``among`` is a table that the caller will join on ``address``. If it is small, transactions to
    other addresses are filtered out at the scan.
    """
    transactions = ledger.transactions(*required_fields, "block_timestamp")
    transactions = transactions.withColumnRenamed("to_address", "address")
    return (
        transactions
        if among is None
        else prefilter_for_join(transactions, among, "address")
    )


def aggregate_inflows(ledger: Ledger, among: DataFrame | None = None) -> DataFrame:
    """Return the transaction row count ``n`` and ``total`` value per recipient ``address``."""
    return (
        get_incoming_transactions(ledger, "value", among=among)
        .groupBy("address")
        .agg(*count_and_total())
    )


def get_payments(ledger: Ledger) -> DataFrame:
    """Return transactions with a valid timestamp and a positive value."""
    return ledger.transactions("value", "block_timestamp").filter(F.col("value") > 0)


def get_transfers(ledger: Ledger) -> DataFrame:
    """Return payments whose ``sender`` and ``recipient`` are different, non-empty addresses."""
    return (
        get_payments(ledger)
        .withColumnsRenamed({"from_address": "sender", "to_address": "recipient"})
        .filter("sender != '' AND recipient != '' AND sender != recipient")
    )


def count_listings(listings: DataFrame) -> DataFrame:
    """Count the ``listings`` per ``address``, which is the fan-out of a join on that address."""
    return listings.groupBy("address").agg(F.count("*").alias("listings"))


def get_contract_addresses(ledger: Ledger) -> DataFrame:
    """Return the distinct non-empty contract addresses."""
    return ledger.contracts().filter("address != ''").select("address").distinct()


def get_scam_listings(ledger: Ledger) -> DataFrame:
    """Return the scam listings with a non-empty address."""
    return ledger.scams().filter("address != ''")


def get_scam_addresses(ledger: Ledger) -> DataFrame:
    """Return the distinct non-empty addresses on the scam list."""
    return get_scam_listings(ledger).select("address").distinct()
