"""Shared helpers for graph algorithms. Edge DataFrames have ``source`` and ``target`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import HotKeySalter, fits_broadcast, lookup_join
from tallyline.storage.scratch import materialize


def get_vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as a ``vertex`` column."""
    return edges.select(
        F.explode(F.array("source", "target")).alias("vertex")
    ).distinct()


def with_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``source_label`` and ``target_label`` by joining a materialized (vertex, label) table."""
    use_broadcast = fits_broadcast(labels)
    labeled_edges = edges
    for endpoint in ("source", "target"):
        salter = HotKeySalter(edges, endpoint)
        labeled_edges = lookup_join(
            labeled_edges,
            labels.toDF(endpoint, f"{endpoint}_label"),
            endpoint,
            small=use_broadcast,
            hot=salter,
        )
    return labeled_edges


def compose_label_mappings(mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose materialized (vertex, label) mappings, each remapping the previous one's labels.

    Labels missing from the next mapping are unchanged. Mappings are joined in reverse order
    because the later ones are smaller.
    """
    composed = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        next_mapping = composed.toDF("label", "last")
        joined = lookup_join(
            mapping.toDF("vertex", "label"), next_mapping, "label", "left"
        )
        composed = materialize(
            joined.select("vertex", F.coalesce("last", "label").alias("label"))
        )
    return composed.toDF("vertex", "label")
