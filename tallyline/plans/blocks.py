"""Block and miner metrics: block production, gas utilization and main chain membership."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.amounts import (
    to_amount,
    count_and_total,
    exact_mean,
    max_transaction_fee,
    safe_divide,
    sum_if,
    sum_columns,
)
from tallyline.functions.columns import coalesce_to_zero
from tallyline.functions.dates import format_month, utc_day, utc_month
from tallyline.graph.forest import longest_chains
from tallyline.operators.joins import lookup_join
from tallyline.operators.running import running_sum, with_running_aggregates
from tallyline.operators.versions import latest
from tallyline.plans.reports import compute_column_overhead
from tallyline.sources.ledger import Ledger
from tallyline.storage.scratch import materialize


def corrected_column_overhead(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the storage overhead of the large hex columns, excluding header rows.

    ``chars`` excludes two characters per record for the ``0x`` prefix, and ``bits`` is four per hex
    digit. ``off_width`` counts records where the field doesn't have the expected width.
    """
    return compute_column_overhead(Ledger(spark, input_dir), skip_headers=True)


def miner_concentration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the monthly concentration of block production among miners.

    Blocks are deduplicated by hash, keeping the latest record with a valid timestamp and a miner.
    ``concentration`` is the sum of squared miner shares (the Herfindahl index).
    ``majority_miners`` is the minimum number of miners that together produced over half the blocks.
    """
    block_records = Ledger(spark, input_dir).blocks("timestamp").filter("miner != ''")
    # Group miners with the same block count into a tier. A month with n blocks has fewer than
    # sqrt(2n) tiers regardless of the number of miners, which keeps the window partitions small.
    tiers = (
        latest(block_records, ["hash"], ["miner", "timestamp"])
        .groupBy(utc_month("timestamp"), "miner")
        .agg(F.count("*").alias("each"))
        .groupBy("month", "each")
        .agg(F.count("*").alias("miners"), F.min("miner").alias("first_miner"))
    )
    blocks_per_miner = F.col("each")
    n_miners = F.col("miners")
    n_blocks = F.col("n_blocks")
    month_window = Window.partitionBy("month")
    tier_blocks = blocks_per_miner * n_miners
    higher_tier_blocks = (
        F.sum(tier_blocks).over(month_window.orderBy(F.desc("each"))) - tier_blocks
    )
    majority_shortfall = F.greatest(
        F.floor(n_blocks / 2) + 1 - F.col("ahead"), F.lit(0)
    )
    return (
        tiers.withColumns(
            {
                "n_blocks": F.sum(tier_blocks).over(month_window),
                "ahead": higher_tier_blocks,
            }
        )
        .groupBy("month", "n_blocks")
        .agg(
            F.sum(n_miners).alias("n_miners"),
            F.max_by("first_miner", blocks_per_miner).alias("top_miner"),
            F.max(blocks_per_miner / n_blocks).alias("top_share"),
            F.sum(n_miners * (blocks_per_miner / n_blocks) ** 2).alias("concentration"),
            F.sum(
                F.least(n_miners, F.ceil(majority_shortfall / blocks_per_miner))
            ).alias("majority_miners"),
        )
        .withColumn("month", format_month())
    )


def miner_fee_income(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum offered transaction fees by month and miner.

    The offered fee is gas times gas price. The miner comes from the block's latest record, and
    transactions with no matching block are dropped. ``n`` counts transaction records and
    ``n_blocks`` counts blocks.
    """
    ledger = Ledger(spark, input_dir)
    block_miners = latest(ledger.blocks(skip_headers=True), ["hash"], ["miner"])
    return (
        ledger.transactions("gas", "gas_price", "block_timestamp")
        .groupBy("block_hash", utc_month())
        .agg(
            F.count("*").alias("n"), F.sum(max_transaction_fee()).alias("offered_fees")
        )
        .join(block_miners.withColumnRenamed("hash", "block_hash"), "block_hash")
        .groupBy("month", "miner")
        .agg(
            *sum_columns("n"),
            F.count("*").alias("n_blocks"),
            *sum_columns("offered_fees")
        )
        .withColumn("month", format_month())
    )


def miner_streaks(
    spark: SparkSession, input_dir: str, *, shortest: int = 3
) -> DataFrame:
    """Find streaks of consecutive blocks by the same miner, a sign of excessive mining power.

    Blocks are deduplicated by number, keeping the latest record with a miner. A missing block number
    ends a streak. Returns streaks of at least ``shortest`` blocks with their first and last number.
    """
    block_records = Ledger(spark, input_dir).blocks("number").filter("miner != ''")
    blocks = latest(block_records, ["number"], ["miner"])
    # Gaps and islands: block number minus the miner's running count is constant within a streak.
    return (
        with_running_aggregates(
            blocks, ["miner"], ["number"], mined=running_sum(F.lit(1))
        )
        .groupBy("miner", to_amount("number") - F.col("mined"))
        .agg(
            F.min("number").alias("first_block"),
            F.max("number").alias("last_block"),
            F.count("*").alias("n_blocks"),
        )
        .filter(F.col("n_blocks") >= shortest)
        .select("first_block", "last_block", "miner", "n_blocks")
    )


def block_fill_and_gas_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily block gas utilization and mean gas price as indicators of congestion.

    ``fill_share`` is gas used divided by gas limit, and ``n_empty`` counts block records that used
    no gas. Days with only blocks or only transactions are kept, with null averages for the missing
    side.
    """
    ledger = Ledger(spark, input_dir)
    daily_utilization = (
        ledger.blocks("timestamp", "gas_used", "gas_limit")
        .groupBy(utc_day("timestamp"))
        .agg(
            F.count("*").alias("n_blocks"),
            F.count_if(F.col("gas_used") == 0).alias("n_empty"),
            safe_divide(
                F.sum(to_amount("gas_used")), F.sum(to_amount("gas_limit"))
            ).alias("fill_share"),
        )
    )
    daily_prices = (
        ledger.transactions("gas_price", "block_timestamp")
        .groupBy(utc_day())
        .agg(
            F.count("*").alias("n"),
            exact_mean(F.sum("gas_price"), F.count("*")).alias("mean_gas_price"),
        )
    )
    return daily_utilization.join(daily_prices, "day", "full").select(
        "day",
        *coalesce_to_zero("n_blocks", "n_empty"),
        "fill_share",
        *coalesce_to_zero("n"),
        "mean_gas_price"
    )


def monthly_block_pace(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean block time and implied hash rate per month.

    Blocks are deduplicated by hash and dropped if their parent is not in the export.
    ``mean_seconds`` is the mean time since the parent block, and ``work_per_second`` is total
    difficulty divided by total block time.
    """
    block_records = (
        Ledger(spark, input_dir).blocks("timestamp", "difficulty").filter("hash != ''")
    )
    blocks = materialize(
        latest(block_records, ["hash"], ["parent_hash", "timestamp", "difficulty"])
    )
    parents = blocks.selectExpr("hash AS parent_hash", "timestamp AS parent_timestamp")
    return (
        lookup_join(blocks, parents, "parent_hash")
        .groupBy(utc_month("timestamp"))
        .agg(
            *count_and_total(F.col("timestamp") - F.col("parent_timestamp")),
            *sum_columns("difficulty")
        )
        .select(
            format_month(),
            F.col("n").alias("n_blocks"),
            exact_mean("total", "n").alias("mean_seconds"),
            exact_mean("difficulty", "n").alias("mean_difficulty"),
            safe_divide("difficulty", "total").alias("work_per_second"),
        )
    )


def main_chain_blocks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each block with its tree's root and whether it is on that tree's longest chain.

    Blocks are deduplicated by hash, keeping the latest record. A block is a root if its parent is
    missing or isn't numbered one lower. Ties between tips of equal height go to the smaller hash.
    """
    return _resolve_chains(_deduplicate_blocks(Ledger(spark, input_dir)))


def miner_abandoned_blocks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each miner's stale blocks, which inflate its reported total block size.

    Blocks are deduplicated by hash. ``main_size`` and ``abandoned_size`` sum the valid sizes of
    blocks on and off the main chain. A high ``abandoned_share`` suggests a slow or poorly connected
    miner.
    """
    blocks = materialize(_deduplicate_blocks(Ledger(spark, input_dir), "miner", "size"))
    on_main_chain = F.col("on_main")
    size = F.coalesce("size", F.lit(0))
    return (
        blocks.join(_resolve_chains(blocks), "hash")
        .groupBy("miner")
        .agg(
            F.count("*").alias("n_blocks"),
            F.count_if(~on_main_chain).alias("n_abandoned"),
            sum_if(on_main_chain, size).alias("main_size"),
            sum_if(~on_main_chain, size).alias("abandoned_size"),
        )
        .withColumn("abandoned_share", safe_divide("n_abandoned", "n_blocks"))
    )


def _deduplicate_blocks(ledger: Ledger, *extra_cols: str) -> DataFrame:
    block_records = ledger.blocks("number").filter("hash != ''")
    return latest(block_records, ["hash"], ["number", "parent_hash", *extra_cols])


def _resolve_chains(blocks: DataFrame) -> DataFrame:
    nodes = blocks.selectExpr(
        "hash AS node", "number AS height", "parent_hash AS parent"
    )
    return longest_chains(nodes).toDF("hash", "block_number", "root_hash", "on_main")
