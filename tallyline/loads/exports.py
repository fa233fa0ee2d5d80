"""File exports for use outside Spark. An export fails if its target directory already exists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.amounts import to_amount, negate_exact, safe_divide
from tallyline.functions.dates import format_month, utc_month
from tallyline.functions.text import to_safe_dir_name
from tallyline.operators.joins import lookup_join
from tallyline.operators.ranking import rank_by_measure
from tallyline.operators.running import group_sum
from tallyline.plans.populations import get_incoming_transactions
from tallyline.plans.reports import aggregate_block_sizes_by_miner
from tallyline.sinks.pair_lists import collect_pair_list, parse_pair_lists
from tallyline.sources.layouts import BLOCKS, BULKY_FIELDS
from tallyline.sources.ledger import Ledger
from tallyline.sources.parsing import get_rejected_lines
from tallyline.storage.scratch import materialize, resolve_output_folder

PAIRS_PER_FILE = 100_000
ROWS_PER_STATEMENT_FILE = 100_000

# Use RFC 4180 quoting and preserve whitespace.
STATEMENT_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_recipient_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pairs_per_file: int = PAIRS_PER_FILE,
) -> DataFrame:
    """Export monthly totals per recipient as JSON pair lists, then read back and return them.

    Output is partitioned by month. Each partition's file count scales with its recipient count.
    """
    path = (
        resolve_output_folder(spark, output_dir, "recipient_totals")
        / "recipient_totals"
    ).path
    totals = materialize(
        get_incoming_transactions(Ledger(spark, input_dir), "value")
        .groupBy(utc_month(), "address")
        .agg(F.sum("value").alias("total"))
    )
    # Safe to broadcast: there is only one row per month.
    file_counts = totals.groupBy("month").agg(
        F.ceil(F.count("*") / pairs_per_file).alias("files")
    )
    (
        totals.join(F.broadcast(file_counts), "month")
        .groupBy("month", F.pmod(F.xxhash64("address"), F.col("files")))
        .agg(collect_pair_list("address", "total", order="address").alias("value"))
        .select("value", format_month())
        .write.partitionBy("month")
        .option("maxRecordsPerFile", 1)
        .text(path)
    )
    # Extract the month from the path, because an empty export has no partitions to discover.
    month = F.regexp_extract("_metadata.file_path", r"month=([\d-]+)/[^/]+$", 1)
    pair_lists = spark.read.text(path, recursiveFileLookup=True).withColumn(
        "month", month
    )
    return parse_pair_lists(pair_lists).select(
        "month", F.col("key").alias("address"), to_amount("measure").alias("total")
    )


def watched_address_statements(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a CSV transaction statement per watched address, then read back and return the rows.

    ``amount`` is positive for direction ``in`` and negative for ``out``. A transaction between two
    watched addresses appears on both statements. Output is partitioned by address, and large
    partitions are split into multiple files in chronological order.
    """
    ledger = Ledger(spark, input_dir)
    path = (resolve_output_folder(spark, output_dir, "statements") / "statements").path
    is_incoming = F.col("direction") == "in"
    counterparty = F.when(is_incoming, F.col("from_address")).otherwise(
        F.col("to_address")
    )
    address_by_direction = F.create_map(
        F.lit("in"), "to_address", F.lit("out"), "from_address"
    )
    entries = (
        ledger.transactions("value", "block_timestamp")
        .select("*", F.explode(address_by_direction).alias("direction", "address"))
        .select(
            "address",
            "line_no",
            "direction",
            "hash",
            counterparty.alias("counterparty"),
            F.when(is_incoming, F.col("value"))
            .otherwise(negate_exact("value"))
            .alias("amount"),
            "block_timestamp",
        )
    )
    watchlist = ledger.watched_addresses().filter("address != ''")
    statements = materialize(lookup_join(entries, watchlist, "address", "left_semi"))
    sort_cols = ["account", "block_timestamp", "line_no", "direction"]
    (
        statements.withColumn("account", to_safe_dir_name("address"))
        .orderBy(*sort_cols)
        .write.partitionBy("account")
        .options(**STATEMENT_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_STATEMENT_FILE)
        .csv(path)
    )
    reader = spark.read.schema(statements.schema).options(**STATEMENT_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, recursiveFileLookup=True).fillna("")


def slim_block_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the block export without its large hex fields and return the size savings per file.

    Lines with an unexpected field count can't be pruned safely and are quarantined unchanged.
    """
    ledger = Ledger(spark, input_dir)
    output = resolve_output_folder(spark, output_dir, "slim_blocks")
    keep_indices = [
        i for i, field in enumerate(BLOCKS.fields) if field.name not in BULKY_FIELDS
    ]
    slim_line = F.concat_ws(",", *(F.get("fields", i) for i in keep_indices))
    blocks = ledger.blocks().withColumn("slim", slim_line)
    (
        blocks.select(to_safe_dir_name("file_name").alias("file"), "line_no", "slim")
        .sortWithinPartitions("file", "line_no")
        .drop("line_no")
        .write.partitionBy("file")
        .text((output / "slim_blocks").path)
    )
    get_rejected_lines(ledger.lines(BLOCKS), BLOCKS).write.parquet(
        (output / "slim_blocks_set_aside").path
    )
    bytes_before = F.sum(F.octet_length("line"))
    bytes_after = F.sum(F.octet_length("slim"))
    return blocks.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        bytes_before.alias("bytes_before"),
        bytes_after.alias("bytes_after"),
        safe_divide(bytes_before - bytes_after, bytes_before).alias("saved_share"),
    )


def miner_size_ranking(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all miners ranked by total block size, sorted by rank across the output files.

    Blocks are counted as in the top miners report. ``share`` is the miner's fraction of all bytes.
    """
    path = (
        resolve_output_folder(spark, output_dir, "miner_ranking") / "miner_size_ranking"
    ).path
    sizes = aggregate_block_sizes_by_miner(Ledger(spark, input_dir))
    ranking = rank_by_measure(
        sizes, "total", "miner", overall=group_sum("total")
    ).select(
        "place",
        "miner",
        "n_blocks",
        "total",
        safe_divide("total", "overall").alias("share"),
    )
    ranking.orderBy("place").write.parquet(path)
    return spark.read.schema(ranking.schema).parquet(path)
