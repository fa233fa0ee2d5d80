"""Temporal reachability along time-respecting paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import repeated_lookup
from tallyline.storage.scratch import RollingTable, materialize

_MIN_TIMESTAMP = -(2**63)


def earliest_arrivals(edges: DataFrame, origins: DataFrame, max_hops: int) -> DataFrame:
    """Return each ``vertex`` reachable from ``origins`` within ``max_hops``, excluding the origins.

    Edge ``time`` must be non-decreasing along a path. In the result, ``hops`` is the shortest path
    length and ``time`` is the earliest arrival over all paths. An earlier arrival can use every
    edge that a later one can, so the state is one time per vertex and paths are never enumerated.
    """
    edges = materialize(edges.select("source", "target", "time").distinct())
    state_table = RollingTable()
    reached = origins.toDF("vertex").withColumns(
        {"hops": F.lit(0), "time": F.lit(_MIN_TIMESTAMP), "improved": F.lit(True)}
    )
    earliest_arrival = F.min(F.struct("time", "improved")).alias("first")
    with repeated_lookup(edges, "source") as join_edges:
        for hop in range(1, max_hops + 1):
            frontier = reached.filter("improved").selectExpr(
                "vertex AS source", "time AS since"
            )
            arrivals = join_edges(frontier).filter("time >= since")
            reached = state_table.advance(
                reached.withColumn("improved", F.lit(False))
                .union(arrivals.select("target", F.lit(hop), "time", F.lit(True)))
                .groupBy("vertex")
                .agg(F.min("hops").alias("hops"), earliest_arrival)
                .select("vertex", "hops", "first.*")
            )
    return reached.filter("hops > 0").drop("improved")
