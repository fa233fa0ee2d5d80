"""Full loads of exports into typed tables. Every line is either loaded or quarantined.

Each load overwrites its table atomically, so reruns are idempotent and a run that fails on
numeric overflow leaves the table unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import format_month, utc_month
from tallyline.sources.ingested import get_transaction_table
from tallyline.sources.layouts import (
    ARRIVAL_ORDER,
    BLOCKS,
    CONTRACTS,
    TRANSACTIONS,
    Layout,
)
from tallyline.sources.ledger import Ledger
from tallyline.sources.parsing import parse, get_rejected_lines
from tallyline.storage.scratch import resolve_output_folder
from tallyline.storage.tables import StoredTable


def ingest_transactions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load transactions into a typed table partitioned by month; invalid numbers become null.

    The table retains every field plus each line's source and arrival time, so downstream jobs can
    read it instead of the raw lines. Only the main columns are returned.
    """
    ledger = Ledger(spark, input_dir)
    df = parse(ledger.lines(TRANSACTIONS), TRANSACTIONS, skip_headers=True).drop(
        "line", "fields"
    )
    table = get_transaction_table(
        resolve_output_folder(spark, output_dir, "ingest_transactions")
    )
    return _load(
        table, df.select("*", format_month(utc_month())), ledger, TRANSACTIONS
    ).select(
        "line_no",
        "hash",
        "nonce",
        "block_hash",
        "block_number",
        "transaction_index",
        "from_address",
        "to_address",
        "value",
        "gas",
        "gas_price",
        "block_timestamp",
        "month",
    )


def ingest_blocks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load blocks into a typed table; invalid numbers become null.

    Duplicate lines and competing blocks are retained, each identified by its ``line_no``.
    """
    ledger = Ledger(spark, input_dir)
    df = ledger.blocks(skip_headers=True).select(
        "line_no",
        F.col("number").alias("block_number"),
        "hash",
        "parent_hash",
        "sha3_uncles",
        "logs_bloom",
        "miner",
        "total_difficulty",
        "size",
        "gas_limit",
        "gas_used",
        F.col("timestamp").alias("block_timestamp"),
        "transaction_count",
    )
    table = StoredTable(
        resolve_output_folder(spark, output_dir, "ingest_blocks") / BLOCKS.name
    )
    return _load(table, df, ledger, BLOCKS)


def ingest_contracts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load contracts into a registry with one row per address, omitting the bytecode.

    ``listings`` is the line count per address and ``first_block`` is its minimum block number.
    ``code_chars`` and ``is_token`` come from its latest line.
    """
    ledger = Ledger(spark, input_dir)
    details = F.struct(
        F.length("bytecode").cast("bigint").alias("code_chars"),
        F.expr("CASE is_token WHEN 'True' THEN true WHEN 'False' THEN false END").alias(
            "is_token"
        ),
    )
    df = (
        ledger.contracts(skip_headers=True)
        .withColumn("details", details)
        .groupBy("address")
        .agg(
            F.count("*").alias("listings"),
            F.min("block_number").alias("first_block"),
            F.max_by("details", F.struct(*ARRIVAL_ORDER)).alias("latest"),
        )
        .select("address", "listings", "first_block", "latest.*")
    )
    table = StoredTable(
        resolve_output_folder(spark, output_dir, "ingest_contracts") / CONTRACTS.name
    )
    return _load(table, df, ledger, CONTRACTS)


def _load(
    table: StoredTable, df: DataFrame, ledger: Ledger, layout: Layout
) -> DataFrame:
    table.replace(df, progress=ledger.folder.uri)
    table.quarantine().replace(
        get_rejected_lines(ledger.lines(layout), layout, skip_headers=True)
    )
    return table.read()
