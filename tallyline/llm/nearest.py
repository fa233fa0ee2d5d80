"""Exact top-k search with multi-resolution segment statistics (Hwang, Han and Ahn, CVPR 2012).

Split two vectors into the same segments. Within a segment of length l, their squared distance is
at least l * ((difference of means)^2 + (difference of standard deviations)^2). Shorter segments
give a tighter bound at a higher cost, so each pair is checked from coarse to fine, and is scored
exactly only if it could still enter the query's top k. As |q - x|^2 = |q|^2 + |x|^2 - 2 q.x, a
lower bound on the distance gives an upper bound on the inner product.

Queries and candidates are both partitioned, and neither is broadcast. Each task holds one block
of queries in memory, streams through one shard of candidates, and emits k rows per query.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyline import tuning
from tallyline.llm.batches import from_list_array, iter_groups
from tallyline.llm.corpus import store
from tallyline.llm.vectors import as_matrix, is_finite, squared_norm

_REFINEMENT_FACTOR = 4
_QUERY_COST_IN_ROWS = 8
_QUERY_BATCH_SIZE = 512
_CANDIDATE_BATCH_SIZE = 2048
_COMPONENTS_PER_BATCH = 2**16
_SPARSE_THRESHOLD = 1 / 32
_ROUNDING_MARGIN = 1e-9


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, *, metric: str = "inner_product"
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an ``embedding``. The score is the ``inner_product``, or the
    negated squared distance for the metric ``euclidean``; higher is better, and ties go to the
    smaller id. It is an exact BIGINT if both inputs hold integers, and otherwise a double.

    A query is compared with candidates of the same dimension and a different id. A row is skipped
    if its id, its vector or a component is null, a component isn't finite, or the norm is so large
    that scores could overflow their type. Rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored, and empty input on either side gives an empty result.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(
            "k must be positive, and the metric inner_product or euclidean"
        )
    spark = queries.sparkSession
    by_distance = metric == "euclidean"
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    is_integral = all(
        isinstance(element_type, IntegralType) for element_type in element_types
    )
    numeric_type, max_value = (
        ("bigint", 2.0**63) if is_integral else ("double", 2.0**1022)
    )
    max_squared_norm = max_value * (1 - _ROUNDING_MARGIN) / (4 if by_distance else 1)
    queries, candidates = (
        _select_valid_vectors(df, numeric_type, max_squared_norm)
        for df in (queries, candidates)
    )

    n_blocks = tuning.compute_task_count(spark, queries.count() * _QUERY_COST_IN_ROWS)
    n_shards = max(
        tuning.compute_task_count(spark, candidates.count()),
        tuning.get_shuffle_partitions(spark) // n_blocks,
    )
    grid_df = _replicate_across_grid(
        queries, 0, block=n_blocks, shard=n_shards
    ).unionByName(_replicate_across_grid(candidates, 1, shard=n_shards, block=n_blocks))
    partition_top_k_df = (
        grid_df.repartitionById(
            n_blocks * n_shards, F.col("block") * n_shards + F.col("shard")
        )
        .select(F.size("embedding").alias("length"), "role", "vec_id", "embedding")
        .sortWithinPartitions("length", "role")
        .mapInArrow(
            partial(_search_top_k, k, by_distance),
            f"query_id bigint, vec_id bigint, score {numeric_type}",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = partition_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k)


def compute_segment_statistics(matrix: np.ndarray) -> list[np.ndarray]:
    """Return each row's segment means and standard deviations per resolution, from coarse to fine.

    They are scaled so that row norms are preserved and distances between rows never increase.
    """
    n_rows, dimension = matrix.shape
    levels = []
    for depth in range(
        max(int(math.log(dimension, _REFINEMENT_FACTOR) + 0.5), 1), 0, -1
    ):
        length = _REFINEMENT_FACTOR**depth
        segments = np.pad(matrix, [(0, 0), (0, -dimension % length)]).reshape(
            n_rows, -1, length
        )
        levels.append(
            np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * length**0.5
        )
    return levels


def _select_valid_vectors(
    df: DataFrame, numeric_type: str, max_squared_norm: float
) -> DataFrame:
    vector = F.col("embedding")
    typed_df = df.select(
        F.col("vec_id").cast("bigint"), vector.cast(f"array<{numeric_type}>")
    )
    valid_vector = F.when(
        is_finite(vector) & (squared_norm(vector) < max_squared_norm), vector
    )
    return store(
        typed_df.groupBy("vec_id").agg(F.max(valid_vector).alias("embedding")).dropna(),
        wide=True,
    )


def _replicate_across_grid(df: DataFrame, role: int, **axis_sizes: int) -> DataFrame:
    """Hash each row to one bucket on the first grid axis, and replicate it along the second."""
    (hash_axis, n_buckets), (replica_axis, n_replicas) = axis_sizes.items()
    return df.select(
        "*",
        F.lit(role).alias("role"),
        F.pmod(F.hash("vec_id"), F.lit(n_buckets)).alias(hash_axis),
        F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(replica_axis),
    )


class _VectorBlock:
    """A block of vectors of the same dimension, with their squared norms and segment statistics."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch["vec_id"].to_numpy()
        self.matrix = as_matrix(*from_list_array(batch["embedding"]))
        self.squares = np.einsum("ij,ij->i", self.matrix, self.matrix)
        # At the finest level each segment is a single component, so the means are the components.
        components = self.matrix.astype(np.float64, copy=False)
        self.levels = [*compute_segment_statistics(components), components]


class _TopKCandidates:
    """The running top-k candidates for each query in a block."""

    def __init__(self, queries: _VectorBlock, k: int, by_distance: bool):
        self._queries = queries
        self._k = k
        self._by_distance = by_distance
        self._rows = self._ids = np.empty(0, dtype=np.int64)
        self._scores = np.empty(0, dtype=queries.squares.dtype)
        # Thresholds that a new candidate must beat: the score and id of each query's k-th best.
        int64_info = np.iinfo(np.int64)
        min_score = int64_info.min if self._scores.dtype == np.int64 else -np.inf
        self._bars = np.full(len(queries.ids), min_score)
        self._bar_ids = np.full(len(queries.ids), int64_info.max)

    def offer(self, candidates: _VectorBlock) -> None:
        rows, columns = self._survivors(candidates)
        products = _compute_inner_products(
            self._queries.matrix, candidates.matrix, rows, columns
        )
        scores = self._score(products, candidates, rows, columns)
        ids = candidates.ids[columns]
        thresholds = self._bars[rows]
        is_better = (scores > thresholds) | (
            (scores == thresholds) & (ids < self._bar_ids[rows])
        )
        self._merge(rows[is_better], ids[is_better], scores[is_better])

    def result(self) -> pa.RecordBatch:
        query_ids = self._queries.ids[self._rows]
        return pa.record_batch(
            {"query_id": query_ids, "vec_id": self._ids, "score": self._scores}
        )

    def _survivors(self, candidates: _VectorBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of the pairs that are not pruned at any level.

        Pairs are tracked in a dense mask until few remain, and then as sparse index arrays.
        """
        queries = self._queries
        thresholds = self._bars - _ROUNDING_MARGIN * (
            queries.squares + float(candidates.squares.max())
        )
        levels = zip(queries.levels, candidates.levels)
        keep_mask = queries.ids[:, None] != candidates.ids
        rows, columns = np.indices(keep_mask.shape, sparse=True)
        for query_stats, candidate_stats in levels:
            keep_mask &= (
                self._score(query_stats @ candidate_stats.T, candidates, rows, columns)
                >= thresholds[rows]
            )
            if np.count_nonzero(keep_mask) < _SPARSE_THRESHOLD * keep_mask.size:
                break
        rows, columns = np.divmod(np.flatnonzero(keep_mask), len(candidates.ids))
        for query_stats, candidate_stats in levels:
            products = _compute_inner_products(
                query_stats, candidate_stats, rows, columns
            )
            keep_mask = (
                self._score(products, candidates, rows, columns) >= thresholds[rows]
            )
            rows = rows[keep_mask]
            columns = columns[keep_mask]
        return rows, columns

    def _score(
        self,
        products: np.ndarray,
        candidates: _VectorBlock,
        rows: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        if self._by_distance:
            return (
                2 * products - self._queries.squares[rows] - candidates.squares[columns]
            )
        return products

    def _merge(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        rows = np.append(self._rows, rows)
        ids = np.append(self._ids, ids)
        scores = np.append(self._scores, scores)
        order = np.lexsort((ids, -scores, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) + 1
        kth_indices = order[ranks == self._k]
        top_indices = order[ranks <= self._k]
        self._bars[rows[kth_indices]], self._bar_ids[rows[kth_indices]] = (
            scores[kth_indices],
            ids[kth_indices],
        )
        self._rows, self._ids, self._scores = (
            rows[top_indices],
            ids[top_indices],
            scores[top_indices],
        )


def _compute_inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the selected pairs.

    Unlike matrix multiplication, this always rounds identical pairs the same way.
    """
    products = np.empty(len(rows), dtype=left.dtype)
    chunk_size = max(_COMPONENTS_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", left[rows[chunk]], right[columns[chunk]]
        )
    return products


def _search_top_k(
    k: int, by_distance: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, dimension_batches in iter_groups(batches, ["length"]):
        collectors = []
        for (is_candidate,), role_batches in iter_groups(dimension_batches, ["role"]):
            if not is_candidate:
                query_blocks = _iter_blocks(
                    role_batches, _QUERY_BATCH_SIZE, _QUERY_BATCH_SIZE
                )
                collectors = [
                    _TopKCandidates(queries, k, by_distance) for queries in query_blocks
                ]
            elif collectors:
                # Start with small blocks, since nothing can be pruned until a query has k results.
                for candidates in _iter_blocks(
                    role_batches, 2 * k, _CANDIDATE_BATCH_SIZE
                ):
                    for collector in collectors:
                        collector.offer(candidates)
        yield from (collector.result() for collector in collectors)


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int, max_block_size: int
) -> Iterator[_VectorBlock]:
    for batch in batches:
        while len(batch):
            block_size = min(block_size, max_block_size)
            yield _VectorBlock(batch[:block_size])
            batch = batch[block_size:]
            block_size = 2 * block_size
