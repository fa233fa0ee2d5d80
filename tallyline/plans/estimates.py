"""Approximate aggregations using mergeable sketches.

Each scans the transactions once and shuffles only summaries of bounded size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import format_month, utc_day, utc_month
from tallyline.operators.running import running_sum, with_running_aggregates
from tallyline.plans.populations import get_incoming_transactions, get_payments
from tallyline.sources.ledger import Ledger
from tallyline.storage.scratch import materialize, resolve_output_folder
from tallyline.storage.tables import StoredTable

# HyperLogLog sketch with 2^15 registers: 0.6% standard error, at most 32 KiB.
SENDER_SKETCH_BITS = 15
# Theta sketch with 2^16 retained hashes: standard error of 0.4% of the larger set, about 512 KiB.
USER_SKETCH_BITS = 16
# The relative rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 2_000
PERCENTS = (50, 90, 99)
# Enough counters to keep the count error below 0.05% of all records.
RECIPIENT_COUNTERS = 8_192
HOT_RECIPIENT_SHARE = 0.0075


def approx_active_senders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct senders per month, per year and overall from monthly HyperLogLog sketches.

    ``period`` is a month, a year or ``all``, and ``n`` is its exact record count. The sketches are
    saved to the output folder so other date ranges can be queried without rescanning the input.
    """
    table = StoredTable(
        resolve_output_folder(spark, output_dir, "active_senders") / "sender_sketches"
    )
    table.replace(
        Ledger(spark, input_dir)
        .transactions("block_timestamp")
        .filter("from_address != ''")
        .groupBy(utc_month())
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("from_address", SENDER_SKETCH_BITS).alias("senders"),
        )
        .withColumn("month", format_month())
    )
    return estimate_senders_by_period(table.read())


def estimate_senders_by_period(sketches: DataFrame) -> DataFrame:
    """Merge stored monthly sketches into an estimate for each month, each year and ``all``."""
    periods = F.array("month", F.substring("month", 1, 4), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n").alias("n"),
            F.hll_sketch_estimate(F.hll_union_agg("senders")).alias("senders_estimate"),
        )
    )


def approx_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate monthly percentiles of transaction value, showing the spread that a mean hides.

    Only positive values are included. Returns one row per month and ``pct`` (50, 90 and 99).
    ``estimate`` has a rank error of at most 0.05%.
    """
    probabilities = [percent / 100 for percent in PERCENTS]
    estimates = F.percentile_approx(
        F.col("value").cast("double"), probabilities, QUANTILE_ACCURACY
    )
    estimates_by_percent = F.map_from_arrays(F.lit(list(PERCENTS)), "estimates")
    return (
        get_payments(Ledger(spark, input_dir))
        .groupBy(utc_month())
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select(
            format_month(),
            "n",
            F.explode(estimates_by_percent).alias("pct", "estimate"),
        )
        .select("month", "pct", "n", "estimate")
    )


def frequent_recipients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate counts for each year's heavy-hitter recipients without shuffling by address.

    Returns every address with at least 1% of the year's records, and none with less than 0.5%.
    """
    max_heavy_hitters = int(1 / HOT_RECIPIENT_SHARE) + 1
    top_recipients = F.expr(
        f"approx_top_k(address, {max_heavy_hitters}, {RECIPIENT_COUNTERS})"
    )
    return (
        get_incoming_transactions(Ledger(spark, input_dir))
        .groupBy(F.year(utc_day()).alias("year"))
        .agg(F.count("*").alias("year_lines"), top_recipients.alias("leaders"))
        .select(
            "year", "year_lines", F.inline("leaders").alias("address", "n_estimate")
        )
        .filter(F.col("n_estimate") >= F.col("year_lines") * HOT_RECIPIENT_SHARE)
        .select("year", "address", "year_lines", "n_estimate")
    )


def approx_shared_senders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of senders shared by each pair of watched addresses.

    Builds one theta sketch per address and intersects the sketches, avoiding a self-join on senders.
    The output size depends only on the watchlist.
    """
    ledger = Ledger(spark, input_dir)
    watchlist = ledger.watched_addresses().filter("address != ''")
    sketches = (
        get_incoming_transactions(ledger, among=watchlist)
        .filter("from_address != ''")
        .groupBy("address")
        .agg(F.theta_sketch_agg("from_address", USER_SKETCH_BITS).alias("users"))
        .join(watchlist, "address")
    )
    numbered = materialize(
        with_running_aggregates(sketches, [], ["address"], place=running_sum(F.lit(1)))
    )
    left_sketches = numbered.toDF("address_a", "users_a", "place")
    right_sketches = numbered.filter("place > 1").selectExpr(
        "address AS address_b",
        "users AS users_b",
        "explode(sequence(1, place - 1)) AS place",
    )
    shared_estimate = F.theta_sketch_estimate(
        F.theta_intersection("users_a", "users_b")
    )
    return left_sketches.join(right_sketches, "place").select(
        "address_a", "address_b", shared_estimate.alias("shared_estimate")
    )
