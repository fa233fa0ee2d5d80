"""The published reports: monthly traffic, top contracts and miners, gas, scams and overhead.

Rows are not deduplicated: every duplicate counts, and an address listed k times has its
transactions counted k times. To avoid the join fan-out, both sides are pre-aggregated by address
and the totals multiplied, so raw transactions and bytecode are never shuffled.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.amounts import exact_mean, per_listing, sum_columns
from tallyline.functions.dates import format_month
from tallyline.functions.text import BITS_PER_HEX_DIGIT, count_hex_digits
from tallyline.operators.ranking import top_k
from tallyline.plans.populations import count_listings
from tallyline.plans.traffic import GAS, GAS_PRICE, VALUE, Measure, Traffic
from tallyline.sources.layouts import BULKY_FIELDS
from tallyline.sources.ledger import Ledger
from tallyline.storage.scratch import materialize

# The scam categories that get a monthly series, spelled as in the scam list.
SCAM_CATEGORIES = ("Scamming", "Phishing", "Fake ICO")
TOP_IDS = "top_ids"


def monthly_transactions(ledger: Traffic) -> DataFrame:
    """Return the transaction count ``n`` and ``mean_value`` per ``month``."""
    return _monthly_mean(ledger, VALUE)


def monthly_gas_price(ledger: Traffic) -> DataFrame:
    """Return the ``mean_gas_price`` per ``month``."""
    return _monthly_mean(ledger, GAS_PRICE).drop("n")


def top_contracts(ledger: Traffic, k: int = 10) -> DataFrame:
    """Return the top ``k`` contracts by value received: ``place``, ``address``, ``total``."""
    totals = (
        ledger.totals(VALUE, "address")
        .join(count_listings(ledger.contracts()), "address")
        .select("address", per_listing("total"))
    )
    return top_k(totals, k, "total", "address")


def aggregate_block_sizes_by_miner(ledger: Ledger) -> DataFrame:
    """Return the block row count ``n_blocks`` and ``total`` size in bytes per ``miner``."""
    return (
        ledger.blocks("size")
        .groupBy("miner")
        .agg(F.count("*").alias("n_blocks"), F.sum("size").alias("total"))
    )


def top_miners(ledger: Ledger, k: int = 10) -> DataFrame:
    """Return the top ``k`` miners by total block size: ``place``, ``miner``, ``total``."""
    return top_k(
        aggregate_block_sizes_by_miner(ledger).drop("n_blocks"), k, "total", "miner"
    )


def monthly_contract_gas(ledger: Traffic, among: DataFrame | None = None) -> DataFrame:
    """Return the ``mean_gas`` per ``month`` sent to all contracts, or only those in ``among``."""
    listing_counts = count_listings(ledger.contracts())
    if among is not None:
        listing_counts = listing_counts.join(among, "address", "left_semi")
    return (
        ledger.totals(GAS, "address", "month", among=among)
        .join(listing_counts, "address")
        .groupBy(format_month(spelling="MM yy"))
        .agg(
            exact_mean(F.sum(per_listing("total")), F.sum(per_listing("n"))).alias(
                "mean_gas"
            )
        )
    )


def get_top_scams(scam_inflows: DataFrame, group_column: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` ids or categories from ``scam_takings`` by total value received."""
    return top_k(
        scam_inflows.groupBy(group_column).agg(*sum_columns("total")),
        k,
        "total",
        group_column,
    )


def build_scam_series(scam_inflows: DataFrame, categories: Iterable[str]) -> DataFrame:
    """Sum the ``total`` from ``scam_takings`` per ``category`` and ``month`` (as ``MM yy``)."""
    return (
        scam_inflows.filter(F.col("category").isin(*categories))
        .groupBy("category", format_month(spelling="MM yy"))
        .agg(*sum_columns("total"))
    )


def scam_report(ledger: Traffic) -> DataFrame:
    """Return the top scam ids and each main category's monthly series, from one scan and one join.

    ``place`` is the rank for ids, and the lexicographic position of ``label`` within a series.
    """
    scam_inflows = materialize(ledger.scam_takings())
    top_ids = get_top_scams(scam_inflows, "id").select(
        F.lit(TOP_IDS).alias("report"),
        F.col("id").cast("string").alias("label"),
        "place",
        "total",
    )
    monthly_series = build_scam_series(scam_inflows, SCAM_CATEGORIES).select(
        F.col("category").alias("report"),
        F.col("month").alias("label"),
        F.row_number()
        .over(Window.partitionBy("category").orderBy("month"))
        .alias("place"),
        "total",
    )
    return top_ids.unionByName(monthly_series)


def compute_hex_widths(ledger: Ledger) -> DataFrame:
    """Return the width of each large hex field for every block row, including header rows."""
    return ledger.blocks().select(
        *(count_hex_digits(name).alias(name) for name in BULKY_FIELDS)
    )


def compute_column_overhead(
    ledger: Ledger, fields: Iterable[str] = BULKY_FIELDS, *, skip_headers: bool = False
) -> DataFrame:
    """Compute each large field's total size in hex digits and bits, and whether it is fixed-width."""
    widths = [
        F.struct(
            F.lit(name).alias("column_name"),
            count_hex_digits(name).alias("width"),
            F.lit(BULKY_FIELDS[name]).alias("expected"),
        )
        for name in fields
    ]
    return (
        ledger.blocks(skip_headers=skip_headers)
        .select(F.inline(F.array(*widths)))
        .groupBy("column_name")
        .agg(
            F.sum("width").alias("chars"),
            F.count("*").alias("row_count"),
            (F.sum("width") * BITS_PER_HEX_DIGIT).alias("bits"),
            F.count_if(F.col("width") != F.col("expected")).alias("off_width"),
        )
        .withColumn("fixed_width", F.col("off_width") == 0)
    )


def _monthly_mean(ledger: Traffic, measure: Measure) -> DataFrame:
    mean = exact_mean("total", "n").alias(f"mean_{measure[0]}")
    return ledger.totals(measure, "month").select(
        format_month(spelling="MM yyyy"), "n", mean
    )
