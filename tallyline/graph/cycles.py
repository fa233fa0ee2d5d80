"""Strongly connected components (SCCs) of a graph made of disjoint subgraphs, such as one per day.

A subgraph whose edges fit in one task is solved in memory. Larger ones are trimmed of sources and
sinks, then split by distributed label propagation: each vertex is labeled with its minimum ancestor
and minimum descendant under a random ordering. Members of an SCC share both labels, so vertices
with different label pairs go to different subgraphs. Vertices whose two labels are the same vertex
form a complete SCC.
"""

import math
from collections import defaultdict
from functools import reduce
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline import tuning
from tallyline.functions.amounts import sum_if
from tallyline.graph.chunks import map_chunks
from tallyline.graph.edges import get_vertices, with_labels
from tallyline.operators.joins import lookup_join, repeated_lookup
from tallyline.storage.scratch import RollingTable, materialize

_HASH_PREFIX_LENGTH = 16
# Trimming is far cheaper than splitting, so repeat it while less than this share of edges remains.
_SHRINK_RATIO_THRESHOLD = 0.75


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` on a cycle with its SCC's ``component`` ID (min vertex) and ``size``.

    ``edges`` must have string vertices and a bigint subgraph ID in ``part``. Each vertex must
    belong to only one subgraph.
    """
    max_rows = tuning.rows_per_task(edges.sparkSession)
    checkpoint = RollingTable()
    component_dfs = []
    prev_edge_count = math.inf
    for seed in count():
        edges = checkpoint.advance(edges.select("part", "source", "target"))
        large_subgraphs = materialize(
            edges.groupBy("part").count().where(F.col("count") > max_rows)
        )
        [(edge_count,)] = large_subgraphs.agg(F.sum("count")).collect()
        if edge_count is None:
            return reduce(
                DataFrame.unionByName, component_dfs, _find_local_components(edges)
            )
        component_dfs.append(
            materialize(
                _find_local_components(
                    lookup_join(edges, large_subgraphs, "part", "left_anti")
                )
            )
        )
        edges = lookup_join(edges, large_subgraphs, "part", "left_semi")
        if edge_count < _SHRINK_RATIO_THRESHOLD * prev_edge_count:
            edges = _trim_sources_and_sinks(edges)
        else:
            resolved_components, edges = _split_subgraphs(edges, seed, checkpoint)
            component_dfs.append(resolved_components)
        prev_edge_count = edge_count


def compute_cycle_volume_bounds(edges: DataFrame) -> DataFrame:
    """Compute an upper bound on the circular flow ``volume`` through each ``vertex`` of the SCCs.

    A vertex's volume is capped by the smaller of its inflow and outflow (sums of edge ``total``),
    and an edge's flow by the volume of each endpoint. Both caps are applied until convergence.
    """
    edge_checkpoint = RollingTable()
    volume_checkpoint = RollingTable()
    endpoints = F.posexplode(F.array("target", "source")).alias("is_source", "vertex")
    flows = (sum_if(F.col("is_source") == direction, "total") for direction in (0, 1))
    volume = F.least(*flows).alias("volume")
    capped_total = F.least("total", "source_label", "target_label")
    while True:
        volumes = volume_checkpoint.advance(
            edges.select(endpoints, "total").groupBy("vertex").agg(volume)
        )
        edges = edge_checkpoint.advance(
            with_labels(edges, volumes).select(
                "source",
                "target",
                capped_total.alias("total"),
                (capped_total < F.col("total")).alias("fell"),
            )
        )
        if edges.where("fell").isEmpty():
            return volumes


def _find_local_components(edges: DataFrame) -> DataFrame:
    schema = "vertex string, component string, size bigint"
    return map_chunks(edges, _components_in_memory, schema, whole="part")


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop edges incident to vertices with zero in-degree or out-degree, which are on no cycle."""
    internal_vertices = materialize(
        edges.select(
            F.posexplode(F.array("target", "source")).alias("is_source", "vertex")
        )
        .groupBy("vertex")
        .agg((F.min("is_source") < F.max("is_source")).alias("passes"))
        .where("passes")
    )
    return with_labels(edges, internal_vertices)


def _split_subgraphs(
    edges: DataFrame, seed: int, checkpoint: RollingTable
) -> tuple[DataFrame, DataFrame]:
    """Return the SCCs resolved in one pass and the remaining edges with their new subgraph IDs."""
    prefixed_endpoints = (
        _add_hash_prefix(endpoint, seed) for endpoint in ("source", "target")
    )
    prefixed_edges = checkpoint.advance(edges.select(*prefixed_endpoints))
    upstream = _propagate_min_labels(prefixed_edges).toDF("vertex", "upstream")
    downstream = _propagate_min_labels(prefixed_edges.toDF("target", "source")).toDF(
        "vertex", "downstream"
    )
    labels = materialize(upstream.join(downstream, "vertex"))

    members = labels.where("upstream = downstream").select(
        _strip_hash_prefix("vertex"), "upstream"
    )
    components = members.groupBy("upstream").agg(
        F.min("vertex").alias("component"), F.count("*").alias("size")
    )
    subgraph_labels = labels.where("upstream != downstream").select(
        "vertex", F.xxhash64("upstream", "downstream")
    )
    remaining_edges = (
        with_labels(prefixed_edges, subgraph_labels)
        .where("source_label = target_label")
        .select(
            F.col("source_label").alias("part"),
            _strip_hash_prefix("source"),
            _strip_hash_prefix("target"),
        )
    )
    return (
        lookup_join(members, components.where("size > 1"), "upstream").drop("upstream"),
        remaining_edges,
    )


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex that can reach it, including itself.

    Labels propagate along edges and by pointer jumping (following a label to its own label), so
    long paths converge in few iterations.
    """
    checkpoint = RollingTable()
    labels = checkpoint.advance(
        get_vertices(edges).selectExpr("vertex", "vertex AS label", "true AS changed")
    )
    with repeated_lookup(edges, "source") as join_on_source:
        while not labels.where("changed").isEmpty():
            frontier = labels.where("changed").selectExpr("vertex AS source", "label")
            messages = join_on_source(frontier).select("target", "label")
            parent_labels = labels.selectExpr("vertex AS label", "label AS further")
            shortcut_labels = lookup_join(labels, parent_labels, "label").select(
                "vertex", "further"
            )
            labels = checkpoint.advance(
                labels.withColumn("changed", F.lit(False))
                .union(
                    messages.union(shortcut_labels).withColumn("changed", F.lit(True))
                )
                .groupBy("vertex")
                .agg(F.min(F.struct("label", "changed")).alias("best"))
                .select("vertex", "best.*")
            )
    return labels.select("vertex", "label")


def _add_hash_prefix(vertex_col: str, seed: int) -> Column:
    """Prefix each vertex ID with its fixed-width seeded hash to randomize the sort order."""
    prefix = F.lpad(
        F.hex(F.xxhash64(F.lit(seed), vertex_col)), _HASH_PREFIX_LENGTH, "0"
    )
    return F.concat(prefix, vertex_col).alias(vertex_col)


def _strip_hash_prefix(vertex_col: str) -> Column:
    return F.substr(vertex_col, F.lit(_HASH_PREFIX_LENGTH + 1)).alias(vertex_col)


def _components_in_memory(edges: pd.DataFrame) -> pd.DataFrame:
    """Find the SCCs in a chunk of entire subgraphs using Kosaraju's algorithm."""
    edges = edges[
        edges["source"].isin(edges["target"]) & edges["target"].isin(edges["source"])
    ]
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for source, target in zip(edges["source"], edges["target"]):
        successors[source].append(target)
        predecessors[target].append(source)

    visited: set[str] = set()
    postorder = [
        vertex
        for start in list(successors)
        for vertex in _dfs_postorder(start, successors, visited)
    ]
    visited.clear()
    rows = []
    for start in reversed(postorder):
        members = _dfs_postorder(start, predecessors, visited)
        if len(members) > 1:
            component = min(members)
            rows += [(vertex, component, len(members)) for vertex in members]
    return pd.DataFrame(rows, columns=["vertex", "component", "size"])


def _dfs_postorder(
    start: str, adjacency: dict[str, list[str]], visited: set[str]
) -> list[str]:
    """Return the unvisited vertices reachable from ``start`` in depth-first postorder."""
    if start in visited:
        return []
    visited.add(start)
    stack, postorder = [start], []
    while stack:
        if not adjacency[stack[-1]]:
            postorder.append(stack.pop())
        elif (vertex := adjacency[stack[-1]].pop()) not in visited:
            visited.add(vertex)
            stack.append(vertex)
    return postorder
