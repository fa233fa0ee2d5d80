"""Transaction outcomes derived from receipts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.amounts import to_amount, safe_divide, sum_if
from tallyline.functions.dates import format_month, utc_month
from tallyline.operators.versions import latest
from tallyline.plans.populations import get_contract_addresses
from tallyline.sources.layouts import ARRIVAL_ORDER
from tallyline.sources.ledger import Ledger

# Receipts are block-specific: the same transaction may have a different outcome in another block.
RECEIPT_JOIN_KEYS = ("hash", "block_hash")


def paid_fee() -> Column:
    """Return the fee actually paid to the miner, which applies even if the transaction failed."""
    return to_amount("gas_used") * F.col("gas_price")


def join_receipts(
    ledger: Ledger, transactions: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join ``columns`` of the latest transaction row per hash and block to its latest receipt.

    Both sides are deduplicated on the join key first, so duplicates cause neither fan-out nor skew.
    """
    receipts = latest(
        ledger.receipts(), RECEIPT_JOIN_KEYS, ["gas_used", "status", "contract_address"]
    )
    return latest(transactions, RECEIPT_JOIN_KEYS, [*ARRIVAL_ORDER, *columns]).join(
        receipts, list(RECEIPT_JOIN_KEYS), how
    )


def get_confirmed_transactions(ledger: Ledger, *required_fields: str) -> DataFrame:
    """Return the latest transaction row per hash that has a valid timestamp and a receipt.

    Includes the sender, the recipient, the validated numeric ``required_fields`` and the outcome.
    """
    columns = ["from_address", "to_address", "block_timestamp", *required_fields]
    confirmed = join_receipts(
        ledger, ledger.transactions(*required_fields, "block_timestamp"), *columns
    )
    return latest(confirmed, ["hash"], [*columns, "gas_used", "status"])


def failed_call_costs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the call failure rate, affected senders and lost fees per month and contract.

    Transactions are deduplicated to their latest row with a receipt. A fee is gas used times gas
    price: ``fees_paid`` sums the fees of all ``n`` calls, and ``fees_lost`` those of the
    ``n_failed`` failed calls, which came from ``n_failed_senders`` distinct addresses.
    """
    ledger = Ledger(spark, input_dir)
    is_failed = F.col("status") == 0
    failed_sender = F.when(
        is_failed & (F.col("from_address") != ""), F.col("from_address")
    )
    return (
        get_confirmed_transactions(ledger, "gas_price")
        .groupBy(utc_month(), F.col("to_address").alias("address"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_failed).alias("n_failed"),
            F.count_distinct(failed_sender).alias("n_failed_senders"),
            F.sum(paid_fee()).alias("fees_paid"),
            sum_if(is_failed, paid_fee()).alias("fees_lost"),
        )
        .join(get_contract_addresses(ledger), "address")
        .select(
            format_month(),
            "address",
            "n",
            "n_failed",
            "n_failed_senders",
            safe_divide("n_failed", "n").alias("failed_share"),
            "fees_paid",
            "fees_lost",
        )
    )
