"""Gas price metrics: percentiles, weekly seasonality and outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.amounts import count_and_total, exact_mean, safe_divide
from tallyline.functions.dates import SECONDS_PER_DAY, format_month, utc_day, utc_month
from tallyline.operators.joins import lookup_join
from tallyline.operators.quantiles import exact_percentiles
from tallyline.sources.ledger import Ledger
from tallyline.storage.scratch import materialize


def gas_price_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact monthly gas price percentiles, which are more robust to outliers than the mean.

    Uses all records with a valid gas price and timestamp. ``p10``, ``p50``, ``p90`` and ``p99`` use
    the nearest-rank method, so each is an observed price.
    """
    prices = (
        Ledger(spark, input_dir)
        .transactions("gas_price", "block_timestamp")
        .select(utc_month(), "gas_price")
    )
    percentiles = exact_percentiles(
        prices, ["month"], "gas_price", p10=10, p50=50, p90=90, p99=99
    )
    return percentiles.withColumn("month", format_month())


def gas_price_by_hour_of_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean gas price by UTC weekday (Monday is 1) and hour, relative to the yearly mean.

    A ``relative_price`` below 1 indicates a cheaper hour for sending non-urgent transactions.
    """
    second_of_day = F.pmod("block_timestamp", F.lit(SECONDS_PER_DAY))
    hourly_totals = (
        Ledger(spark, input_dir)
        .transactions("gas_price", "block_timestamp")
        .groupBy(
            F.year(utc_day()).alias("year"),
            (F.weekday(utc_day()) + 1).alias("weekday"),
            F.floor(second_of_day / 3600).cast("int").alias("hour"),
        )
        .agg(*count_and_total("gas_price"))
    )
    year_window = Window.partitionBy("year")
    mean_price = exact_mean("total", "n")
    return hourly_totals.withColumns(
        {
            "year_total": F.sum("total").over(year_window),
            "year_n": F.sum("n").over(year_window),
        }
    ).select(
        "year",
        "weekday",
        "hour",
        "n",
        mean_price.alias("mean_gas_price"),
        safe_divide(mean_price, exact_mean("year_total", "year_n")).alias(
            "relative_price"
        ),
    )


def gas_overpayments(
    spark: SparkSession, input_dir: str, *, factor: int = 10
) -> DataFrame:
    """Find transactions whose gas price exceeds ``factor`` times the median for their block.

    Uses the lower median of each block's transaction records and skips blocks where it isn't
    positive. ``overpaid`` is the offered fee minus the fee at the median price.
    """
    transactions = materialize(
        Ledger(spark, input_dir)
        .transactions("gas", "gas_price")
        .filter("block_hash != ''")
        .select("line_no", "hash", "block_hash", "gas", "gas_price")
    )
    medians = exact_percentiles(
        transactions, ["block_hash"], "gas_price", median_price=50
    )
    price = F.col("gas_price")
    median = F.col("median_price")
    # A threshold that overflows 38 digits becomes null, so no price exceeds it.
    threshold = F.try_multiply(median, F.lit(factor))
    return (
        lookup_join(
            transactions,
            materialize(medians.filter(median > 0).drop("n")),
            "block_hash",
        )
        .filter(price > threshold)
        .select(
            "line_no",
            "hash",
            "block_hash",
            "gas_price",
            "median_price",
            ((price - median) * F.col("gas")).alias("overpaid"),
        )
    )
