"""Transaction activity over time: growth, recipient mix, active addresses and retention.

The window functions here run on rows already aggregated by month or day, optionally per address.
Window partition size is therefore bounded by the date range, even for high-volume addresses.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.amounts import (
    to_amount,
    count_and_total,
    exact_mean,
    safe_divide,
    sum_columns,
)
from tallyline.functions.dates import format_month, utc_day, utc_month
from tallyline.operators.series import fill_missing_periods
from tallyline.plans.populations import (
    get_contract_addresses,
    get_incoming_transactions,
    get_scam_addresses,
)
from tallyline.sources.ledger import Ledger

WEEK_DAYS = 7


def monthly_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly transaction volume with month-over-month and year-over-year growth.

    ``n`` and ``total`` are the count and sum of records with a valid value and timestamp; missing
    months are filled with 0. ``month_ratio`` and ``year_ratio`` divide ``n`` by its value one and
    twelve months earlier, and are null if that month had no transactions.
    """
    monthly_totals = (
        Ledger(spark, input_dir)
        .transactions("value", "block_timestamp")
        .groupBy(utc_month())
        .agg(*count_and_total())
    )
    month_window = Window.orderBy("month")
    return (
        fill_missing_periods(monthly_totals, "month")
        .select(
            "month",
            "n",
            "total",
            F.sum("n").over(month_window).alias("n_to_date"),
            safe_divide("n", F.lag("n", 1).over(month_window)).alias("month_ratio"),
            safe_divide("n", F.lag("n", 12).over(month_window)).alias("year_ratio"),
        )
        .withColumn("month", format_month())
    )


def daily_activity_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily transaction counts with rolling 7-day count, mean value and distinct senders.

    Uses records with a valid value and timestamp, and returns a row for every day in their date
    range. The rolling window includes the current day; ``senders_week`` is exact.

    Each active day of a sender emits a +1 delta, followed by a -1 delta seven days later or on its
    next active day, whichever is sooner. The cumulative sum of these deltas gives an exact distinct
    count without replicating each row seven times.
    """
    sender_days = (
        Ledger(spark, input_dir)
        .transactions("value", "block_timestamp")
        .groupBy("from_address", utc_day())
        .agg(*count_and_total())
    )
    next_active_day = F.lead("day").over(
        Window.partitionBy("from_address").orderBy("day")
    )
    sender_delta = (F.col("from_address") != "").cast("int")
    entry_delta = _daily_change(F.col("day"), F.col("n"), F.col("total"), sender_delta)
    exit_delta = _daily_change(F.col("until"), F.lit(0), F.lit(0), -sender_delta)
    daily_totals = (
        sender_days.withColumn(
            "until", F.least(F.date_add("day", WEEK_DAYS), next_active_day)
        )
        .select(F.inline(F.array(entry_delta, exit_delta)))
        .groupBy("day")
        .agg(*sum_columns("n", "total", "senders"))
    )
    day_window = Window.orderBy("day")
    week_window = day_window.rowsBetween(1 - WEEK_DAYS, Window.currentRow)
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        fill_missing_periods(daily_totals, "day")
        .select(
            "day",
            "n",
            F.sum("n").over(week_window).alias("n_week"),
            F.sum("total").over(week_window).alias("total_week"),
            F.sum("senders").over(day_window).alias("senders_week"),
            F.max(F.when(F.col("n") > 0, F.col("day")))
            .over(full_window)
            .alias("last_day"),
        )
        .filter("day <= last_day")
        .withColumn("mean_value_week", exact_mean("total_week", "n_week"))
        .select("day", "n", "n_week", "mean_value_week", "senders_week")
    )


def recipient_kind_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down monthly activity into creations, scam payments, contract calls and plain transfers.

    Each record with a valid value and timestamp gets one ``kind``; an address that is both a scam
    and a contract is classified as a scam. ``share`` is based on record count, not value.
    """
    ledger = Ledger(spark, input_dir)
    kind = (
        F.when(F.col("address") == "", "creation")
        .when(F.col("is_scam"), "scam")
        .when(F.col("is_contract"), "contract")
        .otherwise("plain")
    )
    return (
        get_incoming_transactions(ledger, "value")
        .groupBy("address", utc_month())
        .agg(*count_and_total())
        .join(
            get_scam_addresses(ledger).withColumn("is_scam", F.lit(True)),
            "address",
            "left",
        )
        .join(
            get_contract_addresses(ledger).withColumn("is_contract", F.lit(True)),
            "address",
            "left",
        )
        .groupBy("month", kind.alias("kind"))
        .agg(*sum_columns("n", "total"))
        .withColumn(
            "share", safe_divide("n", F.sum("n").over(Window.partitionBy("month")))
        )
        .withColumn("month", format_month())
    )


def monthly_active_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count monthly active addresses, split into new, retained and reactivated.

    A non-empty address is active if it sends or receives. ``n_new``, ``n_retained`` (also active the
    previous month) and ``n_returned`` (reactivated after a gap) are exact and sum to ``n_active``.
    """
    address_months = (
        Ledger(spark, input_dir)
        .transactions("block_timestamp")
        .select(
            utc_month(),
            F.explode(F.array("from_address", "to_address")).alias("address"),
        )
        .filter("address != ''")
        .distinct()
    )
    previous_active_month = F.lag("month").over(
        Window.partitionBy("address").orderBy("month")
    )
    months_since_active = F.col("pause")
    return (
        address_months.withColumn("pause", F.col("month") - previous_active_month)
        .groupBy("month")
        .agg(
            F.count("*").alias("n_active"),
            F.count_if(months_since_active.isNull()).alias("n_new"),
            F.count_if(months_since_active == 1).alias("n_retained"),
            F.count_if(months_since_active > 1).alias("n_returned"),
        )
        .withColumn("month", format_month())
    )


def sender_cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute sender retention by monthly cohort.

    A sender's ``cohort`` is the month of its first transaction. ``retention`` is the fraction of the
    cohort that is active ``months_after`` months later. Months with no active senders are omitted.
    """
    sender_months = (
        Ledger(spark, input_dir)
        .transactions("block_timestamp")
        .filter("from_address != ''")
        .select("from_address", utc_month())
        .distinct()
    )
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("n_senders").over(Window.partitionBy("cohort"))
    return (
        sender_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("from_address"))
        )
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_after"))
        .agg(F.count("*").alias("n_senders"))
        .withColumn("retention", safe_divide("n_senders", cohort_size))
        .withColumn("cohort", format_month("cohort"))
    )


def _daily_change(
    day: Column, n: Column, total: Column, sender_delta: Column
) -> Column:
    return F.struct(
        day.alias("day"),
        n.cast("bigint").alias("n"),
        to_amount(total).alias("total"),
        sender_delta.alias("senders"),
    )
