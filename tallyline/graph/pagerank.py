"""PageRank by power iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.graph.edges import with_labels
from tallyline.operators.joins import fits_broadcast, repeated_lookup
from tallyline.storage.scratch import RollingTable, materialize


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``score`` of each ``vertex`` from distinct directed edges. Scores sum to 1.

    A score is a base shared by all vertices plus the damped inflow along edges. Only the inflow
    is stored, so each iteration is one join and one aggregation on integer ids. The rank of
    dangling vertices (those with no outgoing edge) is redistributed through the next base score.
    """
    edges = materialize(edges.select("source", "target"))
    vertices = materialize(
        edges.select(
            F.posexplode(F.array("target", "source")).alias("is_source", "vertex")
        )
        .groupBy("vertex")
        .agg(F.sum("is_source").alias("out_degree"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    labels = vertices.select("vertex", F.struct("id", "out_degree"))
    links = materialize(
        with_labels(edges, labels).selectExpr(
            "source_label.id AS id",
            "source_label.out_degree",
            "target_label.id AS target",
        )
    )
    n_vertices = max(vertices.count(), 1)

    base_score = 1 / n_vertices
    inflows = vertices.select("id", F.lit(0.0).alias("inflow"))
    inflow = F.coalesce("inflow", F.lit(0.0))
    state_table = RollingTable()
    can_broadcast = fits_broadcast(inflows)
    with repeated_lookup(links, "id", "left") as join_links:
        for _ in range(iterations):
            contribution = damping * (base_score + inflow) / F.col("out_degree")
            next_inflows = (
                join_links(inflows, small=can_broadcast)
                .groupBy("target")
                .agg(F.sum(contribution))
            )
            inflows = state_table.advance(next_inflows.toDF("id", "inflow"))
            base_score = inflows.agg((1 - F.sum("inflow")) / n_vertices).scalar()
    return vertices.join(inflows, "id", "left").select(
        "vertex", (base_score + inflow).alias("score")
    )
