"""Compute each address's running balance before each of its transfers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline import tuning
from tallyline.functions.amounts import to_amount, negate_exact
from tallyline.operators.slices import SLICE, RangeSlicer
from tallyline.storage.scratch import materialize


def build_balance_entries(transfers: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return a debit and a credit per transfer, with the prior balance of ``vertex`` in ``held``.

    ``transfers`` are edges with a positive ``value``; their other columns are preserved. ``target``
    is null on credits. Up to and including the row, ``received`` is the vertex's total inflow and
    ``from_outside`` is the total it sent in excess of its balance, i.e. the largest deficit in its
    running net flow.

    All of these are computed in one shuffle. A hot vertex's entries are split into consecutive
    slices, whose running totals are then offset by those of the preceding slices.
    """
    is_sender = F.col("is_source") == 1
    value = to_amount("value")
    endpoints = F.posexplode(F.array("target", "source")).alias("is_source", "vertex")
    materialized = materialize(transfers)
    entries = materialized.select("*", endpoints).select(
        "vertex",
        *transfers.drop("source", "target", "value").columns,
        F.when(is_sender, F.col("target")).alias("target"),
        F.when(is_sender, negate_exact(value)).otherwise(value).alias("change"),
    )
    slicer = RangeSlicer(
        entries, ["vertex"], order, tuning.get_skew_split_count(transfers.sparkSession)
    )
    totals = _add_slice_running_totals(slicer.assign(entries), order)
    if slicer.is_needed:
        skewed = slicer.assign(entries.filter(slicer.in_cut_group))
        totals = _apply_slice_offsets(
            totals, _compute_slice_offsets(_add_slice_running_totals(skewed, order))
        )
    return totals.withColumns(
        {
            "held": F.col("net") - F.col("change") - F.least("lowest", F.lit(0)),
            "from_outside": negate_exact(F.least("lowest", "net", F.lit(0))),
        }
    ).drop("net", "lowest", SLICE)


def _add_slice_running_totals(entries: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add per-slice running ``net`` and ``received``, and the minimum prior net as ``lowest``."""
    window = Window.partitionBy("vertex", SLICE).orderBy(*order)
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return entries.withColumns(
        {
            "net": F.sum("change").over(cumulative),
            "received": F.sum(F.greatest("change", F.lit(0))).over(cumulative),
        }
    ).withColumn(
        "lowest", F.min("net").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _compute_slice_offsets(totals: DataFrame) -> DataFrame:
    """Compute each slice's offsets from the preceding slices of its vertex. The result is small."""
    preceding = (
        Window.partitionBy("_of")
        .orderBy("_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return materialize(
        totals.groupBy(F.col("vertex").alias("_of"), F.col(SLICE).alias("_at"))
        .agg(
            F.sum("change").alias("net"),
            F.max("received").alias("received"),
            F.min("net").alias("lowest"),
        )
        .withColumn("_net", F.sum("net").over(preceding))
        .withColumn("_received", F.sum("received").over(preceding))
        .withColumn("_lowest", F.min(_add_offset("lowest", "_net")).over(preceding))
        .drop("net", "received", "lowest")
    )


def _apply_slice_offsets(totals: DataFrame, offsets: DataFrame) -> DataFrame:
    """Convert per-slice running totals to per-vertex running totals."""
    join_condition = F.col("vertex").eqNullSafe(F.col("_of")) & (
        F.col(SLICE) == F.col("_at")
    )
    adjusted_cols = {
        "net": _add_offset("net", "_net"),
        "received": _add_offset("received", "_received"),
        "lowest": F.least(_add_offset("lowest", "_net"), "_lowest"),
    }
    joined = totals.join(F.broadcast(offsets), join_condition, "left")
    return joined.withColumns(adjusted_cols).drop(*offsets.columns)


def _add_offset(value_col: str, offset_col: str) -> Column:
    return F.col(value_col) + F.coalesce(offset_col, F.lit(0))
