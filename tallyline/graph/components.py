"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every vertex into the lowest-hash vertex it is connected to within a chunk of
edges, which reaches well beyond its direct neighbors. This removes a constant fraction of the
vertices per iteration, so even long chains converge quickly.
"""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline import tuning
from tallyline.graph.chunks import map_chunks, factorize_vertices
from tallyline.graph.edges import compose_label_mappings, with_labels
from tallyline.operators.joins import lookup_join
from tallyline.storage.scratch import RollingTable, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` with its ``component`` ID (smallest member) and component ``size``.

    Edges are treated as undirected. A vertex with only a self-loop forms a singleton component.
    """
    vertex_type = dict(edges.dtypes)["source"]
    schema = f"source {vertex_type}, target {vertex_type}, priority bigint"
    checkpoint, mappings = RollingTable(), []
    for seed in count():
        prioritized_edges = edges.select(
            "source",
            "target",
            F.xxhash64(F.lit(seed), "source").alias("source_priority"),
            F.xxhash64(F.lit(seed), "target").alias("target_priority"),
        )
        star_edges = checkpoint.advance(
            map_chunks(prioritized_edges, _build_star_edges, schema)
        )
        n_star_edges = star_edges.count()
        if mappings and not n_star_edges:
            break
        mappings.append(
            materialize(
                star_edges.groupBy("source").agg(
                    F.min_by("target", "priority").alias("label")
                )
            )
        )
        edges = (
            with_labels(star_edges, mappings[-1])
            .where("source_label != target_label")
            .selectExpr("source_label AS source", "target_label AS target")
            .distinct()
            .coalesce(tuning.compute_task_count(edges.sparkSession, n_star_edges))
        )

    members = compose_label_mappings(mappings)
    components = members.groupBy("label").agg(
        F.min("vertex").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(members, materialize(components), "label").select(
        "vertex", "component", "size"
    )


def find_component_roots(n_vertices: int, edge_index: np.ndarray) -> np.ndarray:
    """Return the lowest index in each vertex's component. ``edge_index`` has shape (2, n_edges)."""
    parents = np.arange(n_vertices)
    while (edge_index := edge_index[:, edge_index[0] != edge_index[1]]).size:
        np.minimum.at(parents, edge_index.max(axis=0), edge_index.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edge_index = parents[edge_index]
    return parents


def _build_star_edges(edges: pd.DataFrame) -> pd.DataFrame:
    """Link each vertex to the lowest-priority vertex in its chunk-local component."""
    endpoints = np.concatenate([edges["source"], edges["target"]])
    endpoint_priorities = np.concatenate(
        [edges["source_priority"], edges["target_priority"]]
    )
    sort_order = np.argsort(endpoint_priorities)
    sorted_codes, vertices = factorize_vertices(endpoints[sort_order])
    vertex_priorities = np.empty(len(vertices), dtype=np.int64)
    vertex_priorities[sorted_codes] = endpoint_priorities[sort_order]
    endpoint_codes = np.empty_like(sorted_codes)
    endpoint_codes[sort_order] = sorted_codes

    roots = find_component_roots(len(vertices), endpoint_codes.reshape(2, -1))
    return pd.DataFrame(
        {
            "source": vertices,
            "target": vertices[roots],
            "priority": vertex_priorities[roots],
        }
    )
