"""Community detection based on the Louvain method (Blondel et al., 2008).

Vertices move to the neighboring community with the highest modularity gain. Communities are then
collapsed into the vertices of a coarser graph, and the process repeats until convergence. A final
refinement on the original graph corrects poor early assignments (Rotta and Noack, 2011). Unlike
plain label propagation, optimizing modularity prevents a few hubs from absorbing the whole graph.
"""

import logging
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from itertools import count, cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline import tuning
from tallyline.functions.amounts import sum_if, sum_columns
from tallyline.graph.edges import compose_label_mappings
from tallyline.operators.joins import (
    HotKeySalter,
    fits_broadcast,
    lookup_join,
    repeated_lookup,
)
from tallyline.storage.scratch import RollingTable, materialize

log = logging.getLogger(__name__)

_ROUNDING_TOLERANCE = 1e-12


def louvain_communities(edges: DataFrame, min_gain: float = 0.001) -> DataFrame:
    """Return each ``vertex`` with its community's ``hub`` (highest weighted degree) and ``size``.

    ``edges`` must have an integer ``weight``. Edges are treated as undirected, and the weights of
    parallel edges are summed. The result is deterministic. Iterations and coarsening levels
    continue while modularity improves by more than ``min_gain``.
    """
    edges = materialize(edges.select("source", "target", "weight"))
    edge_pairs = F.expr(
        "array(struct(source, target), struct(target AS source, source AS target))"
    )
    symmetric_edges = edges.select(F.inline(edge_pairs), "weight")
    hashed_edges = symmetric_edges.select(
        F.xxhash64("source"), F.xxhash64("target"), "weight"
    )
    merged_edges = materialize(_merge_parallel_edges(hashed_edges))
    members = materialize(
        symmetric_edges.groupBy(F.col("source").alias("vertex"))
        .agg(*sum_columns("weight"))
        .withColumn("id", F.xxhash64("vertex"))
        .join(_assign_communities(merged_edges, min_gain).toDF("id", "label"), "id")
    )
    communities = members.groupBy("label").agg(
        F.min_by("vertex", F.struct(-F.col("weight"), "vertex")).alias("hub"),
        F.count("*").alias("size"),
    )
    return lookup_join(members, materialize(communities), "label").select(
        "vertex", "hub", "size"
    )


@dataclass(frozen=True)
class _Graph:
    """The graph at one level, prepared for repeated joins on ``target`` without reshuffling edges.

    Every vertex has exactly one self-loop, possibly of weight 0. ``sources`` tracks high-degree
    vertices (hot keys), and ``small`` enables broadcast joins.
    """

    join: Callable[..., DataFrame]
    sources: HotKeySalter
    small: bool


@contextmanager
def _prepare_graph(links: DataFrame, vertices: DataFrame) -> Iterator[_Graph]:
    self_loops = vertices.selectExpr(
        "vertex AS source", "vertex AS target", "inside AS weight"
    )
    edges_with_loops = links.filter("source != target").union(self_loops)
    # Broadcasts go through the driver on every iteration, so only use them for single-task graphs.
    use_broadcast = tuning.compute_task_count(
        links.sparkSession, links.count()
    ) == 1 and fits_broadcast(vertices)
    with repeated_lookup(edges_with_loops, "target") as join_on_target:
        yield _Graph(join_on_target, HotKeySalter(links, "source"), use_broadcast)


def _assign_communities(links: DataFrame, min_gain: float) -> DataFrame:
    """Assign each vertex to a community. ``links`` must contain every edge in both directions."""
    [(total_weight,)] = links.agg(F.sum("weight")).collect()
    vertices = materialize(_init_singleton_communities(links))
    coarse_edges = links
    coarse_vertices = vertices
    mappings = []
    modularity = _singleton_modularity(vertices, total_weight)
    checkpoint = RollingTable()
    with _prepare_graph(links, vertices) as base_graph:
        for level in count():
            with (
                _prepare_graph(coarse_edges, coarse_vertices)
                if level
                else nullcontext(base_graph)
            ) as graph:
                labels = _move_vertices(
                    graph, coarse_vertices, total_weight, min_gain, level
                )
                coarse_edges = checkpoint.advance(_coarsen_graph(graph, labels))
            coarse_vertices = materialize(_init_singleton_communities(coarse_edges))
            gain = _singleton_modularity(coarse_vertices, total_weight) - modularity
            if gain > 0 or not mappings:
                mappings.append(labels)
                modularity += gain
                log.info("modularity after level %d: %.4f", level, modularity)
            if gain <= min_gain + _ROUNDING_TOLERANCE:
                break

        composed_labels = compose_label_mappings(mappings)
        initial_state = vertices["vertex", "degree"].join(
            composed_labels.toDF("vertex", "community"), "vertex"
        )
        refined_labels = _move_vertices(
            base_graph, materialize(initial_state), total_weight, min_gain, level + 1
        )
        refined_modularity = _singleton_modularity(
            _init_singleton_communities(_coarsen_graph(base_graph, refined_labels)),
            total_weight,
        )
    log.info("modularity after refinement: %.4f", refined_modularity)
    return refined_labels if refined_modularity > modularity else composed_labels


def _merge_parallel_edges(links: DataFrame) -> DataFrame:
    edges = links.toDF("source", "target", "weight")
    return edges.groupBy("source", "target").agg(*sum_columns("weight"))


def _coarsen_graph(graph: _Graph, communities: DataFrame) -> DataFrame:
    """Collapse each community into one vertex, merging its internal edges into a self-loop."""
    target_labeled_edges = graph.join(
        communities.toDF("target", "target_label"), small=graph.small
    )
    source_labels = communities.toDF("source", "source_label")
    labeled_edges = lookup_join(
        target_labeled_edges,
        source_labels,
        "source",
        small=graph.small,
        hot=graph.sources,
    )
    return _merge_parallel_edges(
        labeled_edges.select("source_label", "target_label", "weight")
    )


def _singleton_modularity(vertices: DataFrame, total_weight: int | None) -> float:
    """Compute the modularity with each vertex in its own community."""
    contribution = (
        F.col("inside") / total_weight - (F.col("degree") / total_weight) ** 2
    )
    [(modularity,)] = vertices.agg(F.sum(contribution)).collect()
    return modularity or 0.0


def _init_singleton_communities(links: DataFrame) -> DataFrame:
    """Put each vertex in its own community, with its degree and self-loop weight (``inside``)."""
    degrees = links.groupBy(F.col("source").alias("vertex")).agg(
        F.sum("weight").alias("degree"),
        sum_if(F.expr("source = target"), "weight").alias("inside"),
    )
    return degrees.withColumn("community", F.col("vertex"))


def _move_vertices(
    graph: _Graph,
    initial_state: DataFrame,
    total_weight: int | None,
    min_gain: float,
    level: int,
) -> DataFrame:
    """Run synchronous local moves until convergence and return each vertex's community.

    Each iteration computes the modularity of its input assignment, not its output. The two
    assignments before the latest are therefore retained, and the better of the two is returned.
    """
    state_checkpoints = [RollingTable() for _ in range(3)]
    volume_checkpoint = RollingTable()
    prev_state = initial_state
    state = initial_state
    prev_modularity = -math.inf
    for iteration, checkpoint in enumerate(cycle(state_checkpoints)):
        volumes = state.groupBy("community").agg(F.sum("degree").alias("volume"))
        if graph.small:
            state_with_volumes = lookup_join(state, volumes, "community", small=True)
        else:
            state_with_volumes = lookup_join(
                state, volume_checkpoint.advance(volumes), "community"
            )
        candidates, may_move = _options(
            graph, state_with_volumes, initial_state
        ), _may_move(level, iteration)
        non_hub_state, hub_state = (
            _select_best_community(df, total_weight, may_move) for df in candidates
        )
        next_state = checkpoint.advance(non_hub_state.union(hub_state))
        [(modularity,)] = next_state.agg(
            F.coalesce(F.sum("worth"), F.lit(0.0))
        ).collect()
        if modularity - prev_modularity <= min_gain + _ROUNDING_TOLERANCE:
            return (
                state
                if modularity > prev_modularity + _ROUNDING_TOLERANCE
                else prev_state
            )["vertex", "community"]
        prev_state = state
        state = next_state
        prev_modularity = modularity


def _options(
    graph: _Graph, state_with_volumes: DataFrame, vertices: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Sum edge ``weight`` by source and candidate community, separately for non-hubs and hubs.

    For non-hubs, one shuffle by source serves both the aggregation and the community selection.
    Hubs would skew that shuffle, so their edges are aggregated map-side and stay distributed.
    """
    neighbors = state_with_volumes.selectExpr(
        "vertex AS target", "community", "volume", "degree"
    )
    messages = graph.join(neighbors, small=graph.small).selectExpr(
        "source",
        "community",
        "volume",
        "if(source = target, 0, weight) AS weight",
        "if(source = target, degree, NULL) AS own_degree",
    )

    def aggregate_weights(df: DataFrame) -> DataFrame:
        own_degree = F.max("own_degree").alias("own_degree")
        return df.groupBy("source", "community", "volume").agg(
            *sum_columns("weight"), own_degree
        )

    is_hub = graph.sources.is_hot
    degree = F.max("own_degree").over(Window.partitionBy("source"))
    hubs = vertices.selectExpr("vertex AS source", "degree").filter(is_hub)
    return (
        aggregate_weights(messages.filter(~is_hub).repartition("source")).withColumn(
            "degree", degree
        ),
        lookup_join(
            aggregate_weights(messages.filter(is_hub)), hubs, "source", small=True
        ),
    )


def _select_best_community(
    candidates: DataFrame, total_weight: int | None, may_move: Column
) -> DataFrame:
    is_current = F.col("own_degree").isNotNull()
    volume_without_vertex = F.col("volume") - F.when(
        is_current, F.col("degree")
    ).otherwise(0)
    gain = F.col("weight") - F.col("degree") * (volume_without_vertex / total_weight)
    modularity_contribution = (
        F.col("weight") - F.col("degree") * (F.col("volume") / total_weight)
    ) / total_weight
    candidate = F.struct("volume", "community")
    return (
        candidates.groupBy(F.col("source").alias("vertex"))
        .agg(
            F.max("degree").alias("degree"),
            F.max_by(candidate, F.struct(gain, is_current, "community")).alias("best"),
            F.max(F.when(is_current, candidate)).alias("home"),
            F.max(F.when(is_current, modularity_contribution)).alias("worth"),
        )
        .withColumn("next", F.when(may_move, F.col("best")).otherwise(F.col("home")))
        .select("vertex", "degree", "next.community", "worth")
    )


def _may_move(level: int, iteration: int) -> Column:
    """Prevent oscillation by letting only a sample of vertices move to a smaller community."""
    is_sampled = (
        F.pmod(F.xxhash64("vertex", F.lit(level), F.lit(iteration)), F.lit(2)) == 0
    )
    return (F.col("best") > F.col("home")) | (is_sampled & F.lit(iteration > 0))
