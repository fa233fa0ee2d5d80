"""Contract metrics: value received, gas usage, method calls and lifecycle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.amounts import (
    to_amount,
    count_and_total,
    exact_mean,
    max_transaction_fee,
    per_listing,
    safe_divide,
    sum_columns,
)
from tallyline.functions.columns import coalesce_to_zero
from tallyline.functions.dates import format_month, utc_month
from tallyline.functions.text import NO_METHOD, extract_method_selector
from tallyline.operators.joins import lookup_join
from tallyline.operators.ranking import rank_by_measure, top_k
from tallyline.operators.versions import earliest
from tallyline.plans.populations import (
    get_contract_addresses,
    get_incoming_transactions,
    aggregate_inflows,
    count_listings,
)
from tallyline.sources.ledger import Ledger
from tallyline.storage.scratch import materialize


def top_contracts_gas_comparison(
    spark: SparkSession, input_dir: str, *, k: int = 10
) -> DataFrame:
    """Compare monthly mean gas for the top ``k`` contracts by value received with all contracts.

    The top contracts match the top contracts report and are computed rather than hardcoded. As in
    that report, each record is weighted by its contract's listing count. ``ratio`` is
    ``mean_gas_top`` divided by ``mean_gas_all``.
    """
    ledger = Ledger(spark, input_dir)
    # Invalid numbers are null, so each aggregate skips only the records invalid for its column.
    usage = materialize(
        get_incoming_transactions(ledger)
        .groupBy("address", utc_month())
        .agg(
            *sum_columns("value"),
            F.sum(to_amount("gas")).alias("gas"),
            F.count("gas").alias("calls"),
        )
        .join(count_listings(ledger.contracts()), "address")
        .select("address", "month", *map(per_listing, ["value", "gas", "calls"]))
    )
    inflows = usage.groupBy("address").agg(*sum_columns("value")).dropna()
    top_contracts = top_k(inflows, k, "value", "address").select("address", "place")

    def mean_gas_if(condition: Column) -> Column:
        gas, calls = (
            F.sum(F.when(condition, F.col(name))) for name in ("gas", "calls")
        )
        return exact_mean(gas, calls)

    return (
        usage.filter(F.col("calls") > 0)
        .join(F.broadcast(top_contracts), "address", "left")
        .groupBy(format_month(spelling="MM yy"))
        .agg(
            mean_gas_if(F.lit(True)).alias("mean_gas_all"),
            mean_gas_if(F.col("place").isNotNull()).alias("mean_gas_top"),
        )
        .withColumn("ratio", safe_divide("mean_gas_top", "mean_gas_all"))
    )


def monthly_top_contracts(
    spark: SparkSession, input_dir: str, *, k: int = 10
) -> DataFrame:
    """Return each month's top ``k`` contracts by value received, with their previous month's rank.

    Duplicate contract listings don't inflate the totals. ``previous_place`` can exceed ``k``, and
    is null if the contract had no transactions in the previous month.
    """
    ledger = Ledger(spark, input_dir)
    totals = (
        get_incoming_transactions(ledger, "value")
        .groupBy("address", utc_month())
        .agg(F.sum("value").alias("total"))
        .join(get_contract_addresses(ledger), "address")
    )
    ranked = materialize(rank_by_measure(totals, "total", "address", ["month"]))
    previous_ranks = ranked.selectExpr(
        "month + 1 AS month", "address", "place AS previous_place"
    )
    return (
        ranked.filter(F.col("place") <= k)
        .join(previous_ranks, ["month", "address"], "left")
        .select(format_month(), "place", "address", "total", "previous_place")
    )


def gas_guzzlers(spark: SparkSession, input_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` contracts by gas offered, with their fees and share of total gas.

    Uses records with a valid gas, gas price and timestamp. Duplicate contract listings don't inflate
    the totals. The denominator of ``gas_share`` covers all such records, including plain transfers.
    """
    ledger = Ledger(spark, input_dir)
    recipient_totals = materialize(
        get_incoming_transactions(ledger, "gas", "gas_price")
        .groupBy("address")
        .agg(
            F.count("*").alias("n"),
            F.sum(to_amount("gas")).alias("total_gas"),
            F.sum(max_transaction_fee()).alias("offered_fees"),
        )
    )
    overall_gas = recipient_totals.agg(F.sum("total_gas")).scalar()
    contract_totals = recipient_totals.join(get_contract_addresses(ledger), "address")
    return top_k(contract_totals, k, "total_gas", "address").withColumns(
        {
            "total_gas": F.col("total_gas").cast("bigint"),
            "gas_share": safe_divide("total_gas", overall_gas),
        }
    )


def contract_method_gas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute call count and mean gas per contract and method, flagging declared methods.

    ``method`` is the selector at the start of the call's input, or ``none``. It is ``declared`` if
    any listing of the contract includes it; undeclared methods suggest proxies or erroneous calls.
    """
    ledger = Ledger(spark, input_dir)
    declared_methods = (
        ledger.contracts()
        .select(
            "address", F.explode(F.split("function_sighashes", ";")).alias("method")
        )
        .filter(F.col("method") != NO_METHOD)
        .distinct()
        .withColumn("declared", F.lit(True))
    )
    method_totals = materialize(
        get_incoming_transactions(ledger, "gas")
        .groupBy("address", extract_method_selector().alias("method"))
        .agg(*count_and_total("gas"))
    )
    return (
        lookup_join(
            method_totals, materialize(get_contract_addresses(ledger)), "address"
        )
        .join(declared_methods, ["address", "method"], "left")
        .select(
            "address",
            "method",
            "n",
            exact_mean("total", "n").alias("mean_gas"),
            F.col("declared").isNotNull().alias("declared"),
        )
    )


def contract_lifecycle(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each contract's creation time, usage counts and first and last call times.

    ``created_time`` is the timestamp of ``first_block``, the lowest block the contract is listed in,
    or null if that block is missing. Contracts with no calls have zero counts and null call times.
    """
    ledger = Ledger(spark, input_dir)
    contracts = materialize(
        ledger.contracts(skip_headers=True)
        .filter("address != ''")
        .groupBy("address")
        .agg(F.min("block_number").alias("first_block"))
    )
    block_times = materialize(
        ledger.blocks("number", "timestamp")
        .groupBy(F.col("number").alias("first_block"))
        .agg(F.min("timestamp").alias("created_time"))
    )
    usage = (
        get_incoming_transactions(ledger)
        .groupBy("address")
        .agg(
            F.count("*").alias("n_calls"),
            F.count_distinct(F.nullif("from_address", F.lit(""))).alias("n_senders"),
            F.min("block_timestamp").alias("first_call"),
            F.max("block_timestamp").alias("last_call"),
        )
    )
    return (
        lookup_join(contracts, block_times, "first_block", "left")
        .join(usage, "address", "left")
        .fillna(0, ["n_calls", "n_senders"])
    )


def bytecode_families(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group contracts with identical bytecode and report their duplicate storage and inflows.

    A ``family`` has at least two contracts and is identified by its smallest address.
    ``copied_chars`` is the total bytecode length excluding one copy. ``n`` and ``total`` are the
    count and sum of transaction records sent to any member.
    """
    return (
        _get_contracts_with_code(Ledger(spark, input_dir), "chars")
        .groupBy("code", "chars")
        .agg(
            F.min("address").alias("family"),
            F.count("*").alias("n_contracts"),
            *sum_columns("n", "total"),
        )
        .filter(F.col("n_contracts") > 1)
        .select(
            "family",
            "n_contracts",
            (F.col("chars") * (F.col("n_contracts") - 1)).alias("copied_chars"),
            *coalesce_to_zero("n", "total"),
        )
    )


def contract_creators(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate contract counts and inflows by inferred creator.

    The contract export has no creator field, so a contract is attributed to the sender that deployed
    the same code in the block of its first listing. Contracts matching several senders are dropped.
    """
    ledger = Ledger(spark, input_dir)
    creations = (
        ledger.transactions("block_number")
        .filter("to_address = '' AND from_address != ''")
        .groupBy("block_number", F.sha2("input", 256).alias("code"))
        .agg(
            F.min("from_address").alias("creator"), F.max("from_address").alias("other")
        )
        .filter("creator = other")
    )
    return (
        _get_contracts_with_code(ledger, "block_number")
        .groupBy("block_number", "code")
        .agg(F.count("*").alias("n_contracts"), *sum_columns("n", "total"))
        .join(creations, ["block_number", "code"])
        .groupBy("creator")
        .agg(
            *sum_columns("n_contracts", "n", "total"),
            F.count_distinct("code").alias("n_codes"),
        )
        .select("creator", "n_contracts", "n_codes", *coalesce_to_zero("n", "total"))
    )


def _get_contracts_with_code(ledger: Ledger, *extra_cols: str) -> DataFrame:
    """Return each contract's inflows, plus ``code`` and ``extra_cols`` from its first listing.

    Listings without bytecode are ignored. ``code`` is the SHA-256 of the full bytecode, which avoids
    shuffling the bytecode itself.
    """
    listings = (
        ledger.contracts(skip_headers=True)
        .filter("address != '' AND bytecode NOT IN ('', '0x')")
        .withColumns({"code": F.sha2("bytecode", 256), "chars": F.length("bytecode")})
    )
    contracts = earliest(listings, ["address"], ["code", *extra_cols])
    return contracts.join(aggregate_inflows(ledger), "address", "left")
