"""Exact Hamming self-join of 64-bit fingerprints using vantage-point trees (Yianilos, 1993).

Each node partitions fingerprints by their distance to a vantage point. By the triangle inequality,
two fingerprints within ``reach`` of each other differ by at most ``reach`` in that distance, so
only those near the node's radius need to probe the other subtree.

The top of the tree is built from a bounded sample, and its leaves define the shards. Each
fingerprint is indexed in one shard and replicated as a probe to shards whose boundary it overlaps.
Each shard builds a local tree over its indexed points and streams the probes through it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline import tuning
from tallyline.graph.components import find_component_roots
from tallyline.llm.batches import lengths_to_offsets, iter_groups, pack, unpack

_LEAF_SIZE = 192
_VANTAGE_TRIALS = 8
_MIN_SHARD_SIZE = 2048
_SAMPLES_PER_SHARD = 32
_MAX_SAMPLES = 4_000_000
_ROUTING_BATCH_SIZE = 2**20
_PROBE_BATCH_SIZE = 4096
_EMPTY_POINTS = np.empty(0, dtype=np.uint64)


def find_close_pairs(
    fingerprints: DataFrame, reach: int, *, spanning: bool = False
) -> DataFrame:
    """Return each pair (``source``, ``target``) within Hamming distance ``reach`` exactly once.

    ``fingerprints`` must be a materialized, single-column DataFrame of distinct BIGINTs. With
    ``spanning``, each task reduces its pairs to a spanning forest with the same connected
    components, which is much smaller for dense clusters.
    """
    spark = fingerprints.sparkSession
    points = fingerprints.toDF("fingerprint")
    n_points = points.count()
    min_parallelism = min(
        tuning.get_shuffle_partitions(spark), n_points // _MIN_SHARD_SIZE
    )
    n_shards = max(tuning.compute_task_count(spark, n_points), min_parallelism)
    n_samples = min((n_shards - 1) * _SAMPLES_PER_SHARD, _MAX_SAMPLES)
    is_sampled = F.pmod(F.xxhash64("fingerprint"), F.lit(max(n_points, 1))) < n_samples
    sample = points.filter(is_sampled).toArrow()[0].to_numpy().view(np.uint64)
    top = VantagePointTree(sample, max(3 * len(sample) // (2 * n_shards), 1))
    return (
        points.mapInArrow(
            partial(_route_to_shards, top, reach),
            "shard int, visits int, fingerprints binary",
        )
        .repartitionById(top.n_leaves, "shard")
        .sortWithinPartitions("shard", "visits")
        .mapInArrow(
            partial(_search_shard, reach, spanning), "source bigint, target bigint"
        )
    )


@dataclass(frozen=True)
class _Node:
    vantage: np.uint64
    radius: int
    inner: "_Node | int"
    outer: "_Node | int"


class VantagePointTree:
    """Partitions the fingerprint space into numbered leaves of at most ``leaf_size`` ``points``."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.n_leaves = 0
        self._root = self._grow(np.sort(points), leaf_size)

    def route(
        self, indexed: np.ndarray, probes: np.ndarray, reach: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (leaf, indexed points, probes) for each leaf that receives any points.

        When a node splits two close indexed points, the outer one also probes the inner subtree.
        Every close pair therefore occurs in exactly one leaf, where at least one of them is indexed.
        """
        stack = [(self._root, indexed, probes)]
        while stack:
            node, indexed, probes = stack.pop()
            if not len(indexed) and not len(probes):
                continue
            if isinstance(node, int):
                yield node, indexed, probes
                continue
            indexed_dist, probe_dist = (
                _hamming_distances(points, node.vantage) for points in (indexed, probes)
            )
            is_outer = indexed_dist > node.radius
            boundary_points = indexed[is_outer & (indexed_dist <= node.radius + reach)]
            inner_probes = np.concatenate(
                [probes[probe_dist <= node.radius + reach], boundary_points]
            )
            stack.append((node.inner, indexed[~is_outer], inner_probes))
            stack.append(
                (
                    node.outer,
                    indexed[is_outer],
                    probes[probe_dist > node.radius - reach],
                )
            )

    def _grow(self, points: np.ndarray, leaf_size: int) -> _Node | int:
        if len(points) <= leaf_size:
            self.n_leaves += 1
            return self.n_leaves - 1
        # Pick the vantage point with the highest distance variance, so fewer points lie near the radius.
        candidates = points[:: -(-len(points) // _VANTAGE_TRIALS)]
        sample = points[:: -(-len(points) // _LEAF_SIZE)]
        vantage = candidates[
            _hamming_distances(sample, candidates[:, None]).var(axis=1).argmax()
        ]
        distances = _hamming_distances(points, vantage)
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.abs(cumulative_counts - len(points) / 2).argmin())
        subsets = (points[distances <= radius], points[distances > radius])
        return _Node(
            vantage, radius, *(self._grow(subset, leaf_size) for subset in subsets)
        )


def _hamming_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(points ^ others).view(np.int8)


def _route_to_shards(
    top: VantagePointTree, reach: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for points in _coalesce_arrays(
        batch[0].to_numpy().view(np.uint64) for batch in batches
    ):
        assignments = [
            (shard, is_probe, members)
            for shard, *point_sets in top.route(points, _EMPTY_POINTS, reach)
            for is_probe, members in enumerate(point_sets)
            if len(members)
        ]
        shards, is_probe, members = zip(*assignments)
        yield pa.record_batch(
            {
                "shard": pa.array(shards, pa.int32()),
                "visits": pa.array(is_probe, pa.int32()),
                "fingerprints": pack(
                    np.concatenate(members), lengths_to_offsets([*map(len, members)])
                ),
            }
        )


def _search_shard(
    reach: int, spanning: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find close pairs within one shard.

    Indexed points must arrive before probes. Every shard indexes at least its sampled points.
    """
    for (_, is_probe), chunks in iter_groups(batches, ["shard", "visits"]):
        arrays = (unpack(chunk["fingerprints"], np.uint64)[0] for chunk in chunks)
        if is_probe:
            routes = (
                tree.route(_EMPTY_POINTS, probes, reach)
                for probes in _coalesce_arrays(arrays)
            )
        else:
            indexed = np.concatenate(list(arrays))
            tree = VantagePointTree(indexed, _LEAF_SIZE)
            leaf_points = {
                leaf: members
                for leaf, members, _ in tree.route(indexed, _EMPTY_POINTS, 0)
            }
            routes = [tree.route(indexed, _EMPTY_POINTS, reach)]
        for route in routes:
            pairs = np.concatenate(
                list(_find_pairs_in_leaves(leaf_points, route, reach)), axis=1
            )
            edges = _build_spanning_forest(pairs) if spanning else pairs
            yield pa.record_batch(
                [column.view(np.int64) for column in edges], ["source", "target"]
            )


def _find_pairs_in_leaves(
    leaf_points: dict[int, np.ndarray], route: Iterable[tuple], reach: int
) -> Iterator[np.ndarray]:
    for leaf, indexed, probes in route:
        queries = np.concatenate([indexed, probes])
        for start in range(0, len(queries), _PROBE_BATCH_SIZE):
            block = queries[start : start + _PROBE_BATCH_SIZE]
            matches = np.flatnonzero(
                _hamming_distances(block[:, None], leaf_points[leaf]) <= reach
            )
            rows, columns = np.divmod(matches, len(leaf_points[leaf]))
            pairs = np.stack([block[rows], leaf_points[leaf][columns]])
            is_probe = rows + start >= len(indexed)
            yield pairs[:, is_probe | (pairs[0] < pairs[1])]


def _build_spanning_forest(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    points, vertex_ids = np.unique(pairs, return_inverse=True)
    roots = points[find_component_roots(len(points), vertex_ids.reshape(pairs.shape))]
    return points[points != roots], roots[points != roots]


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Combine small arrays into bounded batches to amortize the fixed cost of a tree traversal."""
    buffer, n_buffered = [], 0
    for array in arrays:
        buffer.append(array)
        n_buffered += len(array)
        if n_buffered >= _ROUTING_BATCH_SIZE:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)
