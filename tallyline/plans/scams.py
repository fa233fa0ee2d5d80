"""Detailed scam analyses: inflows over time, victim losses and cash-out destinations.

Unlike the published reports, these count each payment once even if its address has duplicate
listings.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.amounts import count_and_total, safe_divide, sum_columns
from tallyline.functions.columns import coalesce_to_zero, set_digest
from tallyline.functions.dates import to_epoch_seconds, format_month, utc_month
from tallyline.functions.text import normalize_address
from tallyline.graph.components import connected_components
from tallyline.operators.as_of import as_of_join
from tallyline.operators.joins import lookup_join, skew_join, prefilter_for_join
from tallyline.operators.running import running_sum, with_running_aggregates
from tallyline.plans.populations import (
    get_incoming_transactions,
    aggregate_inflows,
    get_payments,
    get_scam_addresses,
    get_scam_listings,
)
from tallyline.sources.ledger import Ledger
from tallyline.storage.scratch import materialize


def scam_category_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly and cumulative inflows per scam category over a continuous month range.

    A payment counts once for each category that lists its recipient. Every category with a payment
    gets all months from the first to the last scam payment, with missing months filled with 0.
    """
    ledger = Ledger(spark, input_dir)
    address_categories = (
        get_scam_listings(ledger).select("address", "category").distinct()
    )
    monthly_inflows = materialize(
        get_incoming_transactions(ledger, "value", among=address_categories)
        .groupBy("address", utc_month())
        .agg(*count_and_total())
        .join(address_categories, "address")
        .groupBy("category", "month")
        .agg(*sum_columns("n", "total"))
    )
    all_months = monthly_inflows.agg(
        F.sequence(F.min("month"), F.max("month"))
    ).scalar()
    cumulative_total = F.sum("total").over(
        Window.partitionBy("category").orderBy("month")
    )
    return (
        monthly_inflows.select("category")
        .distinct()
        .withColumn("months", all_months)
        .select("category", F.explode("months").alias("month"))
        .join(monthly_inflows, ["category", "month"], "left")
        .select("category", format_month(), *coalesce_to_zero("n", "total"))
        .withColumn("total_to_date", cumulative_total)
    )


def scam_lifetimes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each scam report's payers, inflows, active period and pre-report inflows.

    Payments are positive-value transactions to one of the report's addresses. The report time is
    the arrival time of its first listing, so ``total_before_report`` shows the losses that an
    earlier warning could have prevented.

    Payments are aggregated by address before the join to reports, since many reports can list the
    same high-volume address.
    """
    ledger = Ledger(spark, input_dir)
    listings = get_scam_listings(ledger)
    report_times = listings.groupBy("id").agg(
        F.min(_received_at_ceil_seconds()).alias("block_timestamp")
    )
    report_addresses = materialize(
        lookup_join(listings.select("id", "address").distinct(), report_times, "id")
    )
    payments = _select_payments(ledger).withColumnsRenamed(
        {"from_address": "payer", "to_address": "address"}
    )
    scam_payments = materialize(
        lookup_join(payments, get_scam_addresses(ledger), "address", "left_semi")
    )
    address_stats = scam_payments.groupBy("address").agg(
        F.count("*").alias("n_payments"),
        F.sum("value").alias("total"),
        F.min("block_timestamp").alias("first_paid"),
        F.max("block_timestamp").alias("last_paid"),
    )
    return (
        _with_prior_inflows(report_addresses, scam_payments)
        .join(address_stats, "address", "left")
        .groupBy("id")
        .agg(
            F.count("*").alias("n_addresses"),
            *sum_columns("n_payments", "total", "total_before_report"),
            F.min("first_paid").alias("first_paid"),
            F.max("last_paid").alias("last_paid"),
        )
        .join(_count_distinct_payers(report_addresses, scam_payments), "id", "left")
        .select(
            "id",
            "n_addresses",
            *coalesce_to_zero("n_payments", "n_payers", "total", "total_before_report"),
            "first_paid",
            "last_paid",
        )
    )


def scam_victim_losses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each victim's losses to scams and the refunds received from its first payment on.

    A ``victim`` is an address not on the scam list that paid a scam address. ``paid_back`` can come
    from any scam address; small refunds are a common lure.
    """
    ledger = Ledger(spark, input_dir)
    payments = _with_listed_flag(
        ledger, _with_listed_flag(ledger, _select_payments(ledger), "from"), "to"
    )
    counterparty_payments = materialize(payments.filter("from_listed != to_listed"))
    losses = materialize(
        counterparty_payments.filter("to_listed AND from_address != ''")
        .groupBy(F.col("from_address").alias("victim"))
        .agg(
            F.count("*").alias("n_payments"),
            F.count_distinct("to_address").alias("n_scam_addresses"),
            F.sum("value").alias("lost"),
            F.min("block_timestamp").alias("first_paid"),
        )
    )
    payouts = counterparty_payments.filter("from_listed").withColumnRenamed(
        "to_address", "victim"
    )
    refunds = (
        lookup_join(payouts, losses.select("victim", "first_paid"), "victim")
        .filter("block_timestamp >= first_paid")
        .groupBy("victim")
        .agg(F.sum("value").alias("paid_back"))
    )
    return losses.join(refunds, "victim", "left").select(
        "victim",
        "n_payments",
        "n_scam_addresses",
        "lost",
        *coalesce_to_zero("paid_back"),
    )


def scam_value_by_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate monthly scam inflows by the address's listing status as of the payment time.

    ``status`` comes from the latest scam listing for the address received by that time. Before the
    first listing, ``known`` is false and the status is empty.
    """
    ledger = Ledger(spark, input_dir)
    status_history = get_scam_listings(ledger).select(
        "address",
        _received_at_ceil_seconds().alias("block_timestamp"),
        "received_at",
        "line_no",
        "status",
    )
    transactions = get_incoming_transactions(ledger, "value").select(
        "line_no", "address", "block_timestamp", "value"
    )
    scam_inflows = (
        lookup_join(transactions, get_scam_addresses(ledger), "address", "left_semi")
        .groupBy("address", "block_timestamp")
        .agg(*count_and_total())
    )
    return (
        as_of_join(scam_inflows, status_history, ["address"], "block_timestamp")
        .groupBy(
            utc_month(),
            F.col("event").isNotNull().alias("known"),
            F.coalesce("event.status", F.lit("")).alias("status"),
        )
        .agg(*sum_columns("n", "total"))
        .withColumn("month", format_month())
    )


def scam_cash_out_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the recipients of scam funds and the share of their inflows that comes from scams.

    Targets are addresses not on the scam list; ``n_sources`` counts the scam addresses that paid
    them. An ``income_share`` near 1 suggests the scammer's own wallet, and a low one an exchange.
    """
    ledger = Ledger(spark, input_dir)
    scam_sender = F.when(F.col("from_listed"), F.col("from_address"))
    is_from_scam = F.col("source").isNotNull()
    return (
        _with_listed_flag(
            ledger, _select_payments(ledger).filter("to_address != ''"), "from"
        )
        .groupBy(F.col("to_address").alias("address"), scam_sender.alias("source"))
        .agg(*count_and_total())
        .groupBy("address")
        .agg(
            F.sum(F.when(is_from_scam, F.col("n"))).alias("n"),
            F.count("source").alias("n_sources"),
            F.sum(F.when(is_from_scam, F.col("total"))).alias("total"),
            F.sum("total").alias("income"),
        )
        .filter("n_sources > 0")
        .withColumn("income_share", safe_divide("total", "income"))
        .drop("income")
        .join(get_scam_addresses(ledger), "address", "left_anti")
    )


def scam_matches_missed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find scam payments that exact matching misses because of letter case or padding.

    A row is missed if its recipient matches the scam list only after normalization. Returns one row
    per normalized, lower-case ``address``; ``n_ids`` counts the reports listing any variant of it.
    """
    ledger = Ledger(spark, input_dir)
    listings = (
        ledger.scams()
        .withColumn("plain", normalize_address("address"))
        .filter("plain != ''")
    )
    report_counts = listings.groupBy("plain").agg(F.count_distinct("id").alias("n_ids"))
    transactions = get_incoming_transactions(ledger, "value", "gas").withColumn(
        "plain", normalize_address("address")
    )
    return (
        prefilter_for_join(transactions, listings, "plain")
        .groupBy("plain", "address")
        .agg(*count_and_total())
        .join(listings.select("address").distinct(), "address", "left_anti")
        .groupBy("plain")
        .agg(*sum_columns("n", "total"))
        .join(report_counts, "plain")
        .select(F.col("plain").alias("address"), "n_ids", "n", "total")
    )


def scam_campaigns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group scam reports into campaigns by shared addresses and sum each campaign's inflows.

    A campaign is a connected component of reports linked by shared addresses. ``campaign_id`` is
    its smallest report id. Each payment is counted once, for a single campaign.
    """
    ledger = Ledger(spark, input_dir)
    report_addresses = materialize(
        get_scam_listings(ledger).select("id", "address").distinct()
    )
    # Linking each report to the smallest report id of each of its addresses gives the same
    # components as linking all reports that share an address, without generating every pair.
    min_report_ids = report_addresses.groupBy("address").agg(
        F.min("id").alias("first_id")
    )
    edges = lookup_join(report_addresses, min_report_ids, "address").selectExpr(
        "id AS source", "first_id AS target"
    )
    campaign_members = connected_components(edges).toDF(
        "first_id", "campaign_id", "n_ids"
    )
    return (
        min_report_ids.join(
            aggregate_inflows(ledger, among=report_addresses), "address", "left"
        )
        .groupBy("first_id")
        .agg(F.count("*").alias("n_addresses"), *sum_columns("n", "total"))
        .join(campaign_members, "first_id")
        .groupBy("campaign_id", "n_ids")
        .agg(*sum_columns("n_addresses", "n", "total"))
        .select("campaign_id", "n_ids", "n_addresses", *coalesce_to_zero("n", "total"))
    )


def _received_at_ceil_seconds() -> Column:
    """Return a scam listing's arrival time, rounded up to whole epoch seconds."""
    return F.ceil(to_epoch_seconds()).cast("bigint")


def _select_payments(ledger: Ledger) -> DataFrame:
    columns = ["line_no", "from_address", "to_address", "value", "block_timestamp"]
    return get_payments(ledger).select(*columns)


def _with_listed_flag(ledger: Ledger, payments: DataFrame, side: str) -> DataFrame:
    """Add ``from_listed`` or ``to_listed``: whether that side's address is on the scam list."""
    address_column = f"{side}_address"
    flag_column = f"{side}_listed"
    scam_addresses = (
        get_scam_addresses(ledger)
        .toDF(address_column)
        .withColumn(flag_column, F.lit(True))
    )
    return lookup_join(payments, scam_addresses, address_column, "left").fillna(
        False, flag_column
    )


def _with_prior_inflows(
    report_addresses: DataFrame, scam_payments: DataFrame
) -> DataFrame:
    """Return the value received strictly before the report time, per report and address."""
    inflows_per_second = scam_payments.groupBy("address", "block_timestamp").agg(
        *sum_columns("value")
    )
    timeline = report_addresses.unionByName(
        inflows_per_second, allowMissingColumns=True
    )
    return (
        with_running_aggregates(
            timeline.withColumn("is_payment", F.col("id").isNull()).fillna(0, "id"),
            ["address"],
            ["block_timestamp", "is_payment", "id"],
            total_before_report=running_sum("value"),
        )
        .filter("NOT is_payment")
        .select("id", "address", "total_before_report")
    )


def _count_distinct_payers(
    report_addresses: DataFrame, scam_payments: DataFrame
) -> DataFrame:
    """Count the distinct payers per report.

    Payers that paid the same set of addresses match the same reports, so each such group is reduced
    to one representative and a count. This avoids a payer-by-report join fan-out when many reports
    list the same high-volume address.
    """
    payer_address_pairs = materialize(
        scam_payments.filter("payer != ''").select("payer", "address").distinct()
    )
    payer_groups = materialize(
        payer_address_pairs.groupBy("payer")
        .agg(set_digest("address").alias("addresses"))
        .groupBy("addresses")
        .agg(F.min("payer").alias("payer"), F.count("*").alias("n_payers"))
        .drop("addresses")
    )
    return (
        skew_join(
            lookup_join(payer_address_pairs, payer_groups, "payer"),
            report_addresses.select("address", "id"),
            "address",
        )
        .select("id", "payer", "n_payers")
        .distinct()
        .groupBy("id")
        .agg(*sum_columns("n_payers"))
    )
