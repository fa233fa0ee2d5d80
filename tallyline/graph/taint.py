"""Proportional ("haircut") tracing: each transfer carries its sender's share of tainted value.

The fraction of the sender's balance that a transfer moves doesn't depend on taint and is computed
exactly from running sums. Taint propagation, however, is sequential. Transfers are partitioned by
time into slices of bounded size, and each slice is replayed once, in order. A vertex's closing
balance is carried forward directly to the next slice it appears in, so no step touches the other
vertices and the work scales with the number of transfers.
"""

import logging
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline import tuning
from tallyline.functions.amounts import negate_exact, safe_divide, sum_if
from tallyline.functions.columns import coalesce_to_zero
from tallyline.graph.chunks import factorize_vertices
from tallyline.operators.balances import build_balance_entries
from tallyline.storage.scratch import (
    AppendOnlyTable,
    materialize,
    materialize_partitioned,
)

log = logging.getLogger(__name__)

_CLOSING_BALANCE_SCHEMA = (
    "vertex string, next_slice int, tainted double, tainted_received double"
)
_NO_SLICE = -1
# Small Parquet pages let each slice skip the closing balances meant for other slices.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


def compute_taint_balances(transfers: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the final ``holdings``, their ``tainted`` part and ``tainted_received`` per vertex.

    ``transfers`` are edges with a positive ``value`` and a ``dirty`` flag, which is true when the
    source is a taint origin and sends only tainted value. Any amount that a vertex sends beyond
    its holdings is treated as clean external value.
    """
    entries = materialize(build_balance_entries(transfers, order_by).drop("received"))
    holdings = entries.groupBy("vertex").agg(
        (F.sum("change") + F.max("from_outside")).alias("holdings")
    )
    taint_totals = (
        _propagate_taint(_slice_transfers(entries, order_by))
        .groupBy("vertex")
        .agg(
            sum_if(F.col("next_slice") == _NO_SLICE, "tainted").alias("tainted"),
            F.sum("tainted_received").alias("tainted_received"),
        )
    )
    return (
        holdings.join(taint_totals, "vertex", "left")
        .select("vertex", "holdings", *coalesce_to_zero("tainted", "tainted_received"))
        .withColumn("tainted", F.least("tainted", F.col("holdings").cast("double")))
    )


def _slice_transfers(entries: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition transfers that can carry taint, with their ``share`` of the source balance."""
    eligible_transfers = entries.where("target IS NOT NULL AND (dirty OR held > 0)")
    n_slices = tuning.compute_task_count(
        entries.sparkSession, eligible_transfers.count()
    )
    value = negate_exact("change")
    return materialize_partitioned(
        "slice",
        eligible_transfers.repartitionByRange(n_slices, *order_by)
        .sortWithinPartitions(*order_by)
        .select(
            F.spark_partition_id().alias("slice"),
            F.monotonically_increasing_id().alias("turn"),
            F.col("vertex").alias("source"),
            "target",
            safe_divide(value, F.greatest("held", value)).alias("share"),
            F.when(F.col("dirty"), value.cast("double")).otherwise(0.0).alias("fresh"),
        ),
    )


def _propagate_taint(sliced_transfers: DataFrame) -> DataFrame:
    """Return the closing and received taint per vertex and slice, omitting rows with neither."""
    spark = sliced_transfers.sparkSession
    next_slices = _find_next_slices(sliced_transfers)
    balance_table = AppendOnlyTable(spark, _SMALL_PAGE_OPTIONS)
    closing_balances = spark.createDataFrame([], _CLOSING_BALANCE_SCHEMA).limit(0)
    slice_ids = sorted(
        row.slice for row in sliced_transfers.select("slice").distinct().collect()
    )
    for n_replayed, slice_id in enumerate(slice_ids, 1):
        in_slice = F.col("slice") == slice_id
        opening_balances = closing_balances.selectExpr(
            "next_slice AS slice", "vertex", "tainted AS opened"
        )
        vertex_state = next_slices.unionByName(
            opening_balances.where("opened > 0"), allowMissingColumns=True
        )
        grouped_transfers, grouped_state = (
            df.where(in_slice).groupBy("slice")
            for df in (sliced_transfers, vertex_state)
        )
        slice_balances = grouped_transfers.cogroup(grouped_state).applyInPandas(
            _replay_slice, _CLOSING_BALANCE_SCHEMA
        )
        closing_balances = balance_table.append(
            slice_balances.sortWithinPartitions("next_slice")
        )
        log.info("slices replayed: %d of %d", n_replayed, len(slice_ids))
    return closing_balances


def _find_next_slices(sliced_transfers: DataFrame) -> DataFrame:
    """Return the ``next_slice`` for each ``vertex`` in a ``slice`` that appears in a later one."""
    vertex_slices = sliced_transfers.select(
        "slice", F.explode(F.array("source", "target")).alias("vertex")
    )
    # The window sees at most one row per vertex and slice, regardless of the number of transfers.
    next_slice = F.lead("slice").over(Window.partitionBy("vertex").orderBy("slice"))
    next_slices = (
        vertex_slices.distinct()
        .withColumn("next_slice", next_slice)
        .dropna(subset="next_slice")
    )
    return materialize_partitioned("slice", next_slices.repartition("slice"))


def _replay_slice(transfers: pd.DataFrame, handovers: pd.DataFrame) -> pd.DataFrame:
    """Apply one slice's transfers in order and return the closing taint balances.

    Each row of ``handovers`` holds a vertex's opening taint (``opened``) or its ``next_slice``.
    """
    transfers = transfers.sort_values("turn")
    vertex_codes, vertices = factorize_vertices(
        np.concatenate([transfers["source"], transfers["target"]])
    )
    sources, targets = vertex_codes.reshape(2, -1)
    handovers = handovers.set_index("vertex")
    next_slice = (
        handovers["next_slice"].dropna().reindex(vertices, fill_value=_NO_SLICE)
    )

    tainted = handovers["opened"].dropna().reindex(vertices, fill_value=0.0).tolist()
    transferred_taint = []
    transfer_rows = zip(
        sources.tolist(), targets.tolist(), transfers["share"], transfers["fresh"]
    )
    for source, target, share, new_taint in transfer_rows:
        transferred_taint.append(new_taint or tainted[source] * share)
        tainted[source] *= 1 - share
        tainted[target] += transferred_taint[-1]
    closing_balances = pd.DataFrame(
        {
            "vertex": vertices,
            "next_slice": next_slice.to_numpy("int32"),
            "tainted": tainted,
            "tainted_received": np.bincount(
                targets, transferred_taint, minlength=len(vertices)
            ),
        }
    )
    return closing_balances[
        (closing_balances["tainted"] > 0) | (closing_balances["tainted_received"] > 0)
    ]
