"""Data quality checks for malformed, late, missing and duplicate records in the exports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.amounts import (
    to_amount,
    count_and_total,
    exact_mean,
    safe_divide,
    sum_if,
)
from tallyline.functions.columns import coalesce_to_zero
from tallyline.functions.dates import to_epoch_seconds, format_month, utc_month
from tallyline.functions.integers import INTEGER_PATTERN
from tallyline.operators.joins import lookup_join
from tallyline.operators.ranking import top_k_per_group
from tallyline.operators.running import preceding_max, with_running_aggregates
from tallyline.operators.versions import latest
from tallyline.plans.populations import aggregate_inflows, count_listings
from tallyline.sources.layouts import BLOCKS, CONTRACTS, TRANSACTIONS, Layout
from tallyline.sources.ledger import Ledger
from tallyline.sources.parsing import is_well_formed, parse, with_fields
from tallyline.storage.scratch import materialize

MAX_SHUFFLED_TEXT_LENGTH = 256


def guard_populations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the transaction rows that pass each report's validation, per input file.

    Reports validate only the numeric fields they use, so their totals cover slightly different rows.
    """
    required_fields_by_metric = {
        "n_shaped": [],
        "n_value": ["block_timestamp", "value"],
        "n_gas": ["block_timestamp", "gas"],
        "n_price": ["block_timestamp", "gas_price"],
        "n_scam": ["block_timestamp", "value", "gas"],
    }
    valid_counts = [
        F.count_if(is_well_formed(TRANSACTIONS, fields)).alias(name)
        for name, fields in required_fields_by_metric.items()
    ]
    return (
        with_fields(Ledger(spark, input_dir).lines(TRANSACTIONS))
        .groupBy("file_name")
        .agg(F.count("*").alias("n_lines"), *valid_counts)
    )


def transaction_field_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each transaction field: empty, integer and exact distinct counts, and lengths.

    Fields are indexed from 0 and compared as raw text, so ``7`` and ``007`` are distinct values.
    The profile shows which fields are dirty and which would be cheap to store as numbers.
    """
    profile = profile_fields(Ledger(spark, input_dir).lines(TRANSACTIONS), TRANSACTIONS)
    return profile.drop("repeated_chars")


def block_field_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each block field's storage size and how much of it comes from duplicate values.

    The overhead report covers two fields. This shows which of all 19 are worth dropping or
    encoding: ``share`` is a field's fraction of the total character count.
    """
    field_names = F.lit([field.name for field in BLOCKS.fields])
    # The unpartitioned window is safe because there is only one row per field.
    grand_total_chars = F.sum("total_chars").over(Window.partitionBy())
    return profile_fields(Ledger(spark, input_dir).lines(BLOCKS), BLOCKS).select(
        "field_no",
        field_names[F.col("field_no")].alias("field"),
        "n_distinct",
        "total_chars",
        "repeated_chars",
        safe_divide("total_chars", grand_total_chars).alias("share"),
    )


def profile_fields(lines: DataFrame, layout: Layout) -> DataFrame:
    """Compute raw text statistics per ``field_no`` of an export, excluding header rows."""
    text = F.col("text")
    occurrences = F.col("copies")
    char_count = F.col("chars")
    # Inputs and bytecode can be many thousands of characters long, so shuffle their SHA-256 instead.
    group_key = F.when(
        F.octet_length(text) > MAX_SHUFFLED_TEXT_LENGTH, F.sha2(text, 256)
    ).otherwise(text)
    return (
        parse(lines, layout, skip_headers=True)
        .select(F.posexplode("fields").alias("field_no", "text"))
        .withColumns({"chars": F.length(text), "integer": text.rlike(INTEGER_PATTERN)})
        .groupBy("field_no", group_key, "chars", "integer")
        .agg(F.count("*").alias("copies"))
        .groupBy("field_no")
        .agg(
            sum_if(char_count == 0, occurrences).alias("n_empty"),
            sum_if(F.col("integer"), occurrences).alias("n_integer"),
            F.count("*").alias("n_distinct"),
            F.min(char_count).cast("bigint").alias("min_chars"),
            F.max(char_count).cast("bigint").alias("max_chars"),
            F.sum(char_count * occurrences).alias("total_chars"),
            F.sum(char_count * (occurrences - 1)).alias("repeated_chars"),
        )
    )


def quoted_contract_recovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find contracts dropped because of a quoted method list, and the value the reports miss.

    Commas inside the quotes split a row into too many fields, so the reports reject it. Returns the
    addresses with no well-formed listing, with their method count and the count and value (``n``,
    ``total``) of the transaction rows sent to them.
    """
    ledger = Ledger(spark, input_dir)
    n_fields = F.size("fields")
    is_recoverable = (
        (n_fields > CONTRACTS.width)
        & F.get("fields", CONTRACTS.position("function_sighashes")).startswith('"')
        & F.try_element_at("fields", F.lit(-4)).endswith('"')
        & (F.regexp_count("line", F.lit('"')) == 2)
    )
    dropped_contracts = (
        with_fields(ledger.lines(CONTRACTS))
        .filter(is_well_formed(CONTRACTS) | is_recoverable)
        .groupBy(F.get("fields", 0).alias("address"))
        .agg(F.min(n_fields).alias("fewest"), F.max(n_fields).alias("most"))
        .filter(F.col("fewest") > CONTRACTS.width)
        .select("address", (F.col("most") - (CONTRACTS.width - 1)).alias("n_methods"))
    )
    return dropped_contracts.join(aggregate_inflows(ledger), "address", "left").select(
        "address", "n_methods", *coalesce_to_zero("n", "total")
    )


def join_fanout_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how much each address with duplicate listings inflates the published totals.

    ``source`` indicates whether the ``listings`` are contracts or scams. ``n`` and ``total`` count
    each transaction row of that report once; ``excess`` is the value added by join fan-out.
    """
    ledger = Ledger(spark, input_dir)
    contracts = count_listings(ledger.contracts()).withColumn(
        "source", F.lit("contracts")
    )
    scams = count_listings(ledger.scams()).withColumn("source", F.lit("scams"))
    duplicate_listings = contracts.unionByName(scams).filter(F.col("listings") > 1)
    # The scam reports also require a valid gas field; compute both sets of totals in one scan.
    value_with_gas = F.when(is_well_formed(TRANSACTIONS, ["gas"]), F.col("value"))
    inflows = (
        parse(ledger.lines(TRANSACTIONS), TRANSACTIONS, ["value", "block_timestamp"])
        .groupBy(F.col("to_address").alias("address"))
        .agg(
            *count_and_total(),
            F.count(value_with_gas).alias("n_with_gas"),
            F.sum(value_with_gas).alias("total_with_gas"),
        )
    )
    is_scam = F.col("source") == "scams"
    return (
        duplicate_listings.join(inflows, "address")
        .select(
            "source",
            "address",
            "listings",
            F.when(is_scam, F.col("n_with_gas")).otherwise(F.col("n")).alias("n"),
            F.when(is_scam, F.col("total_with_gas"))
            .otherwise(F.col("total"))
            .alias("total"),
        )
        .filter(F.col("n") > 0)
        .withColumn("excess", F.col("total") * (F.col("listings") - 1))
    )


def late_line_restatement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how rows arriving after month end changed each month's count and mean value.

    ``mean_at_close`` is the mean as of month end, and ``mean_final`` includes late-arriving rows.
    ``max_delay_seconds`` indicates how long to wait before treating a month as final.
    """
    arrival_seconds = F.floor(to_epoch_seconds()).cast("bigint")
    transactions = (
        Ledger(spark, input_dir)
        .transactions("value", "block_timestamp")
        .select(
            utc_month(),
            "value",
            (utc_month(arrival_seconds) > utc_month()).alias("late"),
            (arrival_seconds - F.col("block_timestamp")).alias("delay"),
        )
    )
    on_time_value = F.when(~F.col("late"), F.col("value"))
    return (
        transactions.groupBy("month")
        .agg(
            F.count("*").alias("n"),
            F.count_if("late").alias("n_late"),
            exact_mean(F.sum(on_time_value), F.count(on_time_value)).alias(
                "mean_at_close"
            ),
            exact_mean(F.sum("value"), F.count("*")).alias("mean_final"),
            F.max("delay").alias("max_delay_seconds"),
        )
        .withColumn("month", format_month())
    )


def block_transaction_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find blocks whose declared transaction count does not match the transaction export.

    ``declared`` comes from the block's latest row and ``found`` counts distinct transaction
    hashes. ``status`` is ``too_few``, ``too_many`` or, if the block itself is missing,
    ``no_block``.
    """
    ledger = Ledger(spark, input_dir)
    blocks = latest(ledger.blocks("transaction_count"), ["hash"], ["transaction_count"])
    transaction_counts = (
        ledger.transactions(skip_headers=True)
        .filter("hash != ''")
        .groupBy("block_hash")
        .agg(F.count_distinct("hash").alias("found"))
    )
    declared = F.col("declared")
    found = F.col("found")
    status = (
        F.when(declared.isNull(), "no_block")
        .when(found < declared, "too_few")
        .otherwise("too_many")
    )
    return (
        blocks.toDF("block_hash", "declared")
        .join(transaction_counts, "block_hash", "full")
        .select("block_hash", "declared", *coalesce_to_zero("found"))
        .filter(~declared.eqNullSafe(found))
        .withColumn("status", status)
    )


def missing_block_ranges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the block number ranges missing from the export, so they can be backfilled.

    Returns one row per gap between two exported block numbers, with inclusive bounds.
    """
    block_numbers = (
        Ledger(spark, input_dir).blocks("number").select("number").distinct()
    )
    return (
        _with_gap(block_numbers, [], "number")
        .filter(F.col("gap") > 0)
        .select(
            (F.col("previous") + 1).alias("first_missing"),
            (F.col("number") - 1).alias("last_missing"),
            F.col("gap").alias("n_missing"),
        )
    )


def sender_nonce_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Senders whose running counter skips numbers or uses one number for several transactions.

    Between a sender's lowest and highest nonce, ``n_missing`` numbers are absent in ``n_gaps``
    runs: those transactions were lost. ``n_conflicts`` nonces occur under more than one hash.
    """
    nonces = (
        Ledger(spark, input_dir)
        .transactions("nonce")
        .filter("from_address != '' AND hash != ''")
        .groupBy(F.col("from_address").alias("sender"), "nonce")
        .agg((F.min("hash") != F.max("hash")).alias("conflict"))
    )
    return (
        _with_gap(nonces, ["sender"], "nonce")
        .groupBy("sender")
        .agg(
            F.min("nonce").alias("min_nonce"),
            F.max("nonce").alias("max_nonce"),
            F.sum("gap").alias("n_missing"),
            F.count_if(F.col("gap") > 0).alias("n_gaps"),
            F.count_if("conflict").alias("n_conflicts"),
        )
        .filter("n_missing > 0 OR n_conflicts > 0")
    )


def monthly_audit_sample(
    spark: SparkSession, input_dir: str, *, per_month: int = 10
) -> DataFrame:
    """Return a deterministic audit sample: each month's lines with the smallest SHA-256 digests.

    Identical lines are deduplicated, keeping the smallest ``line_no``. Each partition contributes
    only its own smallest digests; the raw text is joined back for the sampled lines afterwards.
    """
    lines = Ledger(spark, input_dir).lines(TRANSACTIONS)
    digests = parse(lines, TRANSACTIONS, ["block_timestamp"]).select(
        "line_no", utc_month(), F.sha2("line", 256).alias("digest")
    )
    partition_window = Window.partitionBy("task", "month").orderBy("digest")
    candidates = (
        digests.withColumn("task", F.spark_partition_id())
        .withColumn("place", F.dense_rank().over(partition_window))
        .filter(F.col("place") <= per_month)
        .groupBy("month", "digest")
        .agg(F.min("line_no").alias("line_no"))
    )
    sample = materialize(top_k_per_group(candidates, per_month, ["month"], ["digest"]))
    return lookup_join(lines.select("line_no", "line"), sample, "line_no").select(
        format_month(), "line_no", "digest", "line"
    )


def _with_gap(
    df: DataFrame, partition_keys: list[str], sequence_column: str
) -> DataFrame:
    """Add the ``previous`` sequence number per key and the count missing in between (``gap``).

    Sequence numbers must be distinct within each key.
    """
    gap = F.coalesce(to_amount(sequence_column) - F.col("previous") - 1, F.lit(0))
    with_previous = with_running_aggregates(
        df, partition_keys, [sequence_column], previous=preceding_max(sequence_column)
    )
    return with_previous.withColumn("gap", gap.cast("bigint"))
