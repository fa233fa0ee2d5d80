"""Token transfer reports. Amounts are in the call data, so reports based on ``value`` miss them.

A transfer is a call to a transfer method on a token contract, with two arguments of 64 hex digits:
the recipient and the amount. Receipts are not checked, so all metrics count attempted transfers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.amounts import to_amount, sum_if
from tallyline.functions.dates import format_month, utc_month
from tallyline.functions.text import extract_method_selector
from tallyline.operators.joins import lookup_join
from tallyline.operators.versions import latest
from tallyline.sources.layouts import ARRIVAL_ORDER
from tallyline.sources.ledger import Ledger
from tallyline.storage.scratch import materialize

TRANSFER_SIGNATURE = "transfer(address,uint256)"
# Standard ERC-20 selector for TRANSFER_SIGNATURE.
TRANSFER_SELECTOR = "0xa9059cbb"
# Matches a method selector, a zero-padded address and a uint256 amount.
TRANSFER_INPUT_PATTERN = r"\A0x\p{XDigit}{8}0{24}\p{XDigit}{40}\p{XDigit}{64}\z"


def monthly_token_transfers(
    spark: SparkSession, input_dir: str, *, methods: Sequence[str] | None = None
) -> DataFrame:
    """Return transfer count, volume and distinct sender and recipient counts per token and month.

    ``methods`` lists the selectors treated as transfers. It defaults to all selectors for
    ``transfer(address,uint256)`` in the signature table, or the standard one if there is no table.
    ``n_oversized`` counts those of the ``n`` transfers whose amount exceeds 38 digits, indicating
    a full-balance sentinel or an attack. ``total`` is the exact sum of the remaining amounts.
    """
    return (
        _aggregate_by_holder(
            get_token_transfers(Ledger(spark, input_dir), methods), "month"
        )
        .groupBy("token", "month")
        .agg(
            F.sum("n_out").alias("n"),
            F.sum("n_oversized_out").alias("n_oversized"),
            F.sum("sent").alias("total"),
            F.count_if(F.col("n_out") > 0).alias("n_senders"),
            F.count_if(F.col("n_in") > 0).alias("n_recipients"),
        )
        .withColumn("month", format_month())
    )


def token_net_flows(
    spark: SparkSession, input_dir: str, *, methods: Sequence[str] | None = None
) -> DataFrame:
    """Return the received, sent and net amounts per token and holder.

    Uses the same transfers as ``monthly_token_transfers``. Tokens are minted outside transfers, so
    a negative ``net`` suggests an issuer. ``n_oversized`` counts the holder's incoming and outgoing
    transfers whose amount exceeds 38 digits; these are excluded from the sums.
    """
    return (
        _aggregate_by_holder(get_token_transfers(Ledger(spark, input_dir), methods))
        .drop("n_oversized_out")
        .withColumn("net", F.col("received") - F.col("sent"))
    )


def get_token_transfers(
    ledger: Ledger, methods: Sequence[str] | None = None
) -> DataFrame:
    """Return each transfer's ``token``, ``sender``, ``recipient``, ``amount`` and month number.

    Calls are deduplicated by transaction hash. An oversized ``amount`` is null.
    """
    token_contracts = ledger.contracts().filter("is_token = 'True' AND address != ''")
    decoded = (
        ledger.transactions("block_timestamp")
        .filter(F.col("input").rlike(TRANSFER_INPUT_PATTERN))
        .filter("hash != '' AND from_address != ''")
        .select(
            "hash",
            *ARRIVAL_ORDER,
            F.lower(extract_method_selector()).alias("method"),
            F.col("to_address").alias("token"),
            F.col("from_address").alias("sender"),
            F.concat(F.lit("0x"), F.substring("input", 35, 40)).alias("recipient"),
            _decode_last_argument().alias("amount"),
            utc_month(),
        )
    )
    tokens = materialize(
        token_contracts.select(F.col("address").alias("token")).distinct()
    )
    calls = lookup_join(
        decoded, _get_transfer_methods(ledger, methods), "method", "left_semi"
    )
    value_cols = ["token", "sender", "recipient", "amount", "month"]
    return latest(
        lookup_join(calls, tokens, "token", "left_semi"), ["hash"], value_cols
    )


def _get_transfer_methods(ledger: Ledger, methods: Sequence[str] | None) -> DataFrame:
    signatures = None if methods else ledger.method_signatures()
    if signatures is None:
        selector_col = F.explode(F.lit(list(methods or [TRANSFER_SELECTOR])))
        selectors = ledger.spark.range(1).select(selector_col.alias("method"))
    else:
        selectors = signatures.filter(F.col("signature") == TRANSFER_SIGNATURE)
    return selectors.select(F.lower("method").alias("method"))


def _decode_last_argument() -> Column:
    """Decode the last argument of ``input`` from two 64-bit halves; null if over 38 digits."""
    high, low = (
        to_amount(F.conv(F.substring("input", start, 16), 16, 10))
        for start in (-32, -16)
    )
    in_range = F.lower(F.substring("input", -64, 64)) < f"{10**38:064x}"
    return F.when(in_range, high * 2**32 * 2**32 + low)


def _aggregate_by_holder(transfers: DataFrame, *keys: str) -> DataFrame:
    sides = F.posexplode(F.array("sender", "recipient")).alias("side", "holder")
    is_sender = F.col("side") == 0
    has_amount = F.col("amount").isNotNull()
    return (
        transfers.select("*", sides)
        .groupBy("token", "holder", *keys)
        .agg(
            F.count_if(~is_sender).alias("n_in"),
            sum_if(~is_sender & has_amount, "amount").alias("received"),
            F.count_if(is_sender).alias("n_out"),
            sum_if(is_sender & has_amount, "amount").alias("sent"),
            F.count_if(~has_amount).alias("n_oversized"),
            F.count_if(is_sender & ~has_amount).alias("n_oversized_out"),
        )
    )
