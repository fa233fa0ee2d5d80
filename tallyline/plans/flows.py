"""Value inflows and outflows per address."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.amounts import (
    negate_exact,
    max_transaction_fee,
    safe_divide,
    sum_if,
    sum_columns,
)
from tallyline.functions.dates import SECONDS_PER_DAY, format_month, utc_month
from tallyline.operators.as_of import as_of_join
from tallyline.operators.balances import build_balance_entries
from tallyline.operators.joins import lookup_join
from tallyline.operators.ranking import rank_by_measure
from tallyline.operators.running import (
    preceding_min,
    group_sum,
    running_sum,
    with_running_aggregates,
)
from tallyline.operators.versions import latest
from tallyline.plans.populations import (
    get_contract_addresses,
    aggregate_inflows,
    get_scam_addresses,
    get_transfers,
)
from tallyline.sources.ledger import Ledger
from tallyline.storage.scratch import materialize


def recipient_value_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all recipients by value received, with the running total and share.

    ``running_share`` shows how concentrated value is among the top addresses. Uses all records with
    a recipient and a valid value and timestamp; ties go to the smaller address.
    """
    totals = (
        aggregate_inflows(Ledger(spark, input_dir)).filter("address != ''").drop("n")
    )
    ranked = rank_by_measure(
        totals,
        "total",
        "address",
        running_total=running_sum("total"),
        overall=group_sum("total"),
    )
    running_share = safe_divide("running_total", "overall").alias("running_share")
    return ranked.select("place", "address", "total", "running_total", running_share)


def address_net_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute value received, value sent and fees offered per address.

    Transactions are deduplicated by hash, keeping the latest valid record. ``net`` is ``received``
    minus ``sent``. Fees are reported separately because the export has only the fee offered, not
    the fee paid.
    """
    transactions = (
        Ledger(spark, input_dir)
        .transactions("value", "gas", "gas_price", "block_timestamp")
        .filter("hash != ''")
    )
    deduplicated = latest(
        transactions,
        ["hash"],
        ["from_address", "to_address", "value", "gas", "gas_price"],
    )
    sides = F.posexplode(F.array("from_address", "to_address")).alias("side", "address")
    is_outgoing = F.col("side") == 0
    return (
        deduplicated.select(sides, "value", max_transaction_fee().alias("fee"))
        .filter("address != ''")
        .groupBy("address")
        .agg(
            F.count_if(~is_outgoing).alias("n_in"),
            sum_if(~is_outgoing, "value").alias("received"),
            F.count_if(is_outgoing).alias("n_out"),
            sum_if(is_outgoing, "value").alias("sent"),
            sum_if(is_outgoing, "fee").alias("offered_fees"),
        )
        .withColumn("net", F.col("received") - F.col("sent"))
    )


def running_net_flow(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each address's running net flow after every transaction, excluding fees.

    Transactions are deduplicated by hash, keeping the latest valid record. Each produces one row per
    address involved; a self-transfer has a ``delta`` of 0. The running sum is ordered by timestamp,
    then ``line_no``.
    """
    transactions = (
        Ledger(spark, input_dir)
        .transactions("value", "block_timestamp")
        .filter("hash != ''")
    )
    deduplicated = latest(
        transactions,
        ["hash"],
        ["line_no", "block_timestamp", "from_address", "to_address", "value"],
    )
    sender = F.col("from_address")
    recipient = F.col("to_address")
    delta = (
        F.when(sender == recipient, 0)
        .when(F.col("address") == recipient, F.col("value"))
        .otherwise(negate_exact("value"))
    )
    entries = (
        deduplicated.withColumn(
            "address", F.explode(F.array(sender, F.nullif(recipient, sender)))
        )
        .filter("address != ''")
        .select("address", "line_no", "block_timestamp", delta.alias("delta"))
    )
    return with_running_aggregates(
        entries,
        ["address"],
        ["block_timestamp", "line_no"],
        running_net=running_sum("delta"),
    )


def round_trip_transfers(
    spark: SparkSession, input_dir: str, *, within_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Find transfers whose exact amount is sent back within ``within_seconds``, inflating volume.

    Each transfer is matched to the first return transfer at the same timestamp or later. Multiple
    transfers can match the same return.
    """
    address_cols = ("sender", "recipient")
    route_hash = F.xxhash64(
        F.least(*address_cols), F.greatest(*address_cols), "value"
    ).alias("route")
    transfers = materialize(
        get_transfers(Ledger(spark, input_dir)).select(
            "line_no", *address_cols, "value", "block_timestamp", route_hash
        )
    )
    # Few amounts are sent in both directions, so prefilter by hash to avoid sorting every transfer.
    # Hash collisions are harmless: they only add a few candidates to the exact match.
    direction = F.col("sender") < F.col("recipient")
    bidirectional_routes = (
        transfers.groupBy("route")
        .agg((F.min(direction) != F.max(direction)).alias("both_ways"))
        .filter("both_ways")
    )
    candidates = lookup_join(
        transfers, materialize(bidirectional_routes.select("route")), "route"
    ).drop("route")
    reversed_candidates = candidates.selectExpr(
        "recipient AS sender",
        "sender AS recipient",
        "value",
        "block_timestamp",
        "line_no",
    )
    return (
        as_of_join(
            candidates,
            reversed_candidates,
            [*address_cols, "value"],
            "block_timestamp",
            forward=True,
        )
        .select(
            "line_no",
            *address_cols,
            "value",
            F.col("event.line_no").alias("return_line_no"),
            (F.col("event.block_timestamp") - F.col("block_timestamp")).alias(
                "seconds_later"
            ),
        )
        .filter(F.col("seconds_later") <= within_seconds)
    )


def monthly_holding_times(
    spark: SparkSession, input_dir: str, *, dormant_days: int = 365
) -> DataFrame:
    """Compute monthly holding times of transferred value, separating churn from long-held funds.

    Transfers are deduplicated by hash and matched to the sender's unspent incoming lots in FIFO
    order. ``covered`` is the portion of ``total`` matched to a lot; the rest was funded from outside
    these transfers. ``dormant`` is the portion of ``covered`` held for at least ``dormant_days``, and
    ``mean_days`` is the value-weighted mean holding time of ``covered``. Fees are ignored.
    """
    order_cols = ["block_timestamp", "transaction_index", "hash"]
    transfers = (
        get_transfers(Ledger(spark, input_dir))
        .filter("hash != ''")
        .dropna(subset=order_cols)
    )
    edges = latest(
        transfers, ["hash"], ["sender", "recipient", "value", *order_cols[:2]]
    )
    entries = build_balance_entries(
        edges.toDF("hash", "source", "target", "value", *order_cols[:2]), order_cols
    )

    # Model each lot and each spend as an interval over the address's cumulative inflow. In descending
    # order of interval end, a spend can overlap only the nearest preceding lot, and vice versa.
    is_spend = F.col("target").isNotNull()
    timestamp = F.col("block_timestamp")
    value = F.greatest("change", negate_exact("change"))
    start = F.col("received") - F.when(is_spend, F.col("held")).otherwise(value)
    end = start + F.when(is_spend, F.least(value, "held")).otherwise(value)
    intervals = entries.select(
        "vertex",
        "hash",
        is_spend.alias("spends"),
        value.alias("value"),
        F.struct(start.alias("start"), timestamp.alias("time")).alias("own"),
        end.alias("end"),
    )
    is_spend = F.col("spends")
    current_interval = F.when(F.col("own.start") < F.col("end"), F.col("own"))
    intervals_by_type = {
        "spend": F.when(is_spend, current_interval),
        "lot": F.when(~is_spend, current_interval),
    }
    aggregates = {
        name: preceding_min(interval) for name, interval in intervals_by_type.items()
    }
    paired = with_running_aggregates(
        intervals, ["vertex"], ["end", "hash"], descending=True, **aggregates
    )

    spend = F.expr("if(spends, own, spend)")
    lot = F.expr("if(spends, lot, own)")
    overlap = F.col("end") - F.greatest(spend["start"], lot["start"])
    holding_seconds = spend["time"] - lot["time"]
    matched_value = F.when(lot.isNotNull() & (overlap > 0), overlap).otherwise(0)
    mean_holding_seconds = safe_divide(
        F.sum(matched_value.cast("double") * holding_seconds), F.sum(matched_value)
    )
    return (
        paired.filter(spend.isNotNull())
        .groupBy(utc_month(spend["time"]))
        .agg(
            sum_if(is_spend, "value").alias("total"),
            F.sum(matched_value).alias("covered"),
            sum_if(
                holding_seconds >= dormant_days * SECONDS_PER_DAY, matched_value
            ).alias("dormant"),
            (mean_holding_seconds / SECONDS_PER_DAY).alias("mean_days"),
        )
        .withColumn("month", format_month())
    )


def exchange_deposit_addresses(
    spark: SparkSession, input_dir: str, *, least_share: float = 0.9
) -> DataFrame:
    """Find likely exchange deposit addresses, which forward their inflows to a single collector.

    These indicate which exchange could identify the owner of a payment. An address qualifies if:

    - it receives funds, but never from its ``collector``, and sends only to that collector;
    - its last outgoing transfer is no earlier than its first incoming transfer;
    - the smaller of ``forwarded`` and ``received`` is at least ``least_share`` of the larger.

    Contracts and scam addresses are excluded as collectors, since their senders are users and
    victims. Transactions are deduplicated by hash. A collector with many deposit addresses
    (``n_siblings``) is probably an exchange.
    """
    ledger = Ledger(spark, input_dir)
    transfer_cols = ["sender", "recipient", "value", "block_timestamp"]
    transfers = latest(
        get_transfers(ledger).filter("hash != ''"), ["hash"], transfer_cols
    )
    amount_cols = ("received", "forwarded")
    sides = F.expr(
        "array(struct(sender AS address, recipient AS party, true AS sends),"
        " struct(recipient AS address, sender AS party, false AS sends))"
    )
    is_outgoing = F.col("sends")
    timestamp = F.col("block_timestamp")
    has_inflow = F.col("received") > 0
    has_outflow = F.col("forwarded") > 0
    forwarders = materialize(
        transfers.select(F.inline(sides), "value", timestamp)
        .groupBy("address", "party")
        .agg(
            sum_if(~is_outgoing, "value").alias("received"),
            sum_if(is_outgoing, "value").alias("forwarded"),
            F.min(F.when(~is_outgoing, timestamp)).alias("first_paid"),
            F.max(F.when(is_outgoing, timestamp)).alias("last_sent"),
        )
        .groupBy("address")
        .agg(
            F.max(F.when(has_outflow & ~has_inflow, F.col("party"))).alias("collector"),
            F.count_if(has_inflow).alias("n_payers"),
            *sum_columns(*amount_cols),
            F.count_if(has_outflow).alias("n_targets"),
            (F.max("last_sent") >= F.min("first_paid")).alias("passes_on"),
        )
        .filter("passes_on AND n_targets = 1 AND collector IS NOT NULL")
        .filter(
            safe_divide(F.least(*amount_cols), F.greatest(*amount_cols)) >= least_share
        )
        .drop("passes_on", "n_targets")
    )
    excluded_collectors = (
        get_contract_addresses(ledger)
        .union(get_scam_addresses(ledger))
        .toDF("collector")
    )
    collectors = materialize(
        forwarders.groupBy("collector")
        .agg(F.count("*").alias("n_siblings"))
        .join(excluded_collectors, "collector", "left_anti")
    )
    return lookup_join(forwarders, collectors, "collector").select(
        *forwarders.columns, "n_siblings"
    )
