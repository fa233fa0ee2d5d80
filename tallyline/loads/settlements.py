"""Transaction outcome tables, built by joining transactions to their receipts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.amounts import count_and_total, sum_if
from tallyline.functions.dates import format_month, utc_month
from tallyline.operators.joins import lookup_join
from tallyline.operators.versions import latest
from tallyline.plans.outcomes import (
    RECEIPT_JOIN_KEYS,
    get_confirmed_transactions,
    paid_fee,
    join_receipts,
)
from tallyline.sinks.runs import RunFolder
from tallyline.sources.layouts import ARRIVAL_ORDER, RECEIPTS, TRANSACTIONS
from tallyline.sources.ledger import Ledger
from tallyline.sources.parsing import parse, get_rejected_lines
from tallyline.storage.scratch import materialize, resolve_output_folder, scratch_scope
from tallyline.storage.tables import StoredTable

_NEEDED = ("value", "gas_price", "block_timestamp")


def settle_transactions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join transactions to receipts and store the value transferred, fee and created contract.

    Each hash uses its latest line that has a receipt. If none has one, the latest line is marked
    ``unconfirmed``, with null amounts. A failed transaction pays its ``fee`` but has ``moved`` 0.
    Invalid lines from both exports are quarantined, and receipts that match no valid line are
    written to ``unmatched``. Each table is fully overwritten, so reruns are idempotent.
    """
    ledger = Ledger(spark, input_dir)
    output = resolve_output_folder(spark, output_dir, "settle_transactions")
    table = StoredTable(output / "settled_transactions", partition_by="month")
    with scratch_scope(spark):
        transactions = ledger.transactions(*_NEEDED).filter("hash != ''")
        joined = materialize(join_receipts(ledger, transactions, *_NEEDED, how="full"))
        table.replace(_build_settlements(joined.filter("line_no IS NOT NULL")))
        unmatched_keys = joined.filter("line_no IS NULL").select(*RECEIPT_JOIN_KEYS)
        unmatched = lookup_join(
            ledger.receipts().drop("fields"), unmatched_keys, RECEIPT_JOIN_KEYS
        )
        StoredTable(table.companion("unmatched")).replace(unmatched)
    table.quarantine().replace(_get_rejected_lines(ledger))
    return table.read().drop("month")


def owner_flow_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the monthly flows between known owners, such as exchanges, and all other addresses.

    A payment is a successful transaction that transferred value between two different addresses;
    each is counted once. An address maps to its latest non-empty owner, defaulting to the empty
    string. ``net`` is ``total`` minus the reverse flow in the same month.
    """
    ledger = Ledger(spark, input_dir)
    run = RunFolder.start(
        resolve_output_folder(spark, output_dir, "owner_flows"),
        "owner_flows",
        input_dir,
    )
    path = (run.location / "flows").path
    with scratch_scope(spark):
        entries = ledger.owner_entries().filter("owner != ''")
        owners = materialize(
            latest(entries, ["address"], ["owner"], order=["entry_no"])
        )
        payments = materialize(
            get_confirmed_transactions(ledger, "value")
            .filter("status = 1 AND value > 0")
            .filter(
                "from_address != '' AND to_address != '' AND from_address != to_address"
            )
            .select(utc_month(), "from_address", "to_address", "value")
        )
        for side in ("from", "to"):
            owner_lookup = owners.toDF(f"{side}_address", f"{side}_owner")
            payments = lookup_join(payments, owner_lookup, f"{side}_address", "left")
        flows = _with_net_flow(
            payments.fillna("")
            .groupBy("month", "from_owner", "to_owner")
            .agg(*count_and_total())
        ).withColumn("month", format_month())
        flows.write.parquet(path)
    run.mark_complete()
    return spark.read.schema(flows.schema).parquet(path)


def _build_settlements(joined: DataFrame) -> DataFrame:
    succeeded = F.col("status") == 1
    outcome = (
        F.when(succeeded, "succeeded")
        .when(~succeeded, "failed")
        .otherwise("unconfirmed")
    )
    versions = joined.withColumn("has_receipt", F.col("status").isNotNull())
    deduped = latest(
        versions, ["hash"], joined.drop("hash").columns, ["has_receipt", *ARRIVAL_ORDER]
    )
    return deduped.select(
        "hash",
        "line_no",
        "block_hash",
        "block_timestamp",
        outcome.alias("outcome"),
        "gas_used",
        paid_fee().alias("fee"),
        F.when(succeeded, F.col("value")).when(~succeeded, 0).alias("moved"),
        F.when(succeeded, F.nullif("contract_address", F.lit(""))).alias(
            "created_contract"
        ),
        format_month(utc_month()),
    )


def _get_rejected_lines(ledger: Ledger) -> DataFrame:
    transactions = get_rejected_lines(
        ledger.lines(TRANSACTIONS), TRANSACTIONS, _NEEDED, filled=["hash"]
    )
    lines = ledger.lines(RECEIPTS)
    unknown_status = (
        parse(lines, RECEIPTS, RECEIPTS.checked)
        .filter("hash != '' AND status NOT IN (0, 1)")
        .select(*lines.columns, F.size("fields"), F.lit("bad_status"), F.lit("status"))
    )
    receipts = get_rejected_lines(
        lines, RECEIPTS, RECEIPTS.checked, filled=["hash"]
    ).union(unknown_status)
    return transactions.withColumn("source", F.lit(TRANSACTIONS.name)).union(
        receipts.withColumn("source", F.lit(RECEIPTS.name))
    )


def _with_net_flow(flows: DataFrame) -> DataFrame:
    """Add ``net``, the total minus the reverse flow. Each window partition has at most two rows."""
    owner_cols = ("from_owner", "to_owner")
    pair_window = Window.partitionBy(
        "month", F.least(*owner_cols), F.greatest(*owner_cols)
    )
    is_forward = F.col("from_owner") <= F.col("to_owner")
    is_reverse = F.col("from_owner") >= F.col("to_owner")
    forward, reverse = (
        sum_if(cond, "total").over(pair_window) for cond in (is_forward, is_reverse)
    )
    return flows.withColumn(
        "net", F.col("total") - F.when(is_forward, reverse).otherwise(forward)
    )
