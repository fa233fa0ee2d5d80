"""Embedding near-duplicate detection using spherical-cap filters and exact cosine verification.

Identical vectors are first deduplicated into one item. The join on filters carries only ids, and a
vector is shuffled only to the filters that it shares with another vector.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.batches import from_list_array
from tallyline.llm.buckets import find_bucket_collisions, verify_candidates
from tallyline.llm.cap_filters import FilterDesign, SphericalCapFilters
from tallyline.llm.corpus import store, hash128
from tallyline.llm.groups import select_representatives
from tallyline.llm.joins import salted_join
from tallyline.llm.vectors import (
    as_matrix,
    is_finite,
    rescale_rows,
    squared_norm,
    normalize_rows,
)

_DECODE_BATCH_SIZE = 1024
_ROUNDING_MARGIN = 1e-9


def cluster_embeddings(
    vectors: DataFrame,
    *,
    threshold: float = 0.95,
    recall: float = 0.9999,
    seed: int = 0
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Pairs with cosine similarity below ``threshold`` never match. A pair at the threshold is found
    with probability ``recall``, and closer pairs with higher probability. ``n_links`` counts the
    other rows matched directly, ``component_id`` is the smallest id in the connected component,
    and ``kept`` marks the row with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, match nothing.
    Vectors of different lengths never match each other. Duplicate rows are all returned and match
    each other. Rows with a null id are included, but are kept only if every id in their component
    is null. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    vector = F.col("embedding")
    is_valid = is_finite(vector) & F.exists(vector, lambda x: x != 0)
    item = F.when(is_valid, hash128(vector)).alias("item")
    keyed_vectors = vectors.select(
        F.col("vec_id").cast("bigint"), item, vector.alias("features")
    )
    deduplicated = keyed_vectors.groupBy("item").agg(
        F.count("*").alias("n_rows"),
        F.min("vec_id").alias("first"),
        F.first("features").alias("features"),
    )
    items = store(deduplicated, wide=True).filter(F.col("item").isNotNull())

    design = FilterDesign.tuned(items.count(), threshold, recall, seed)
    decode = partial(_decode_buckets, design)
    postings = store(
        items["item", "features"].mapInArrow(decode, "item binary, bucket bigint")
    )
    candidates = _with_cores(
        store(items.join(find_bucket_collisions(postings), "item"), wide=True),
        threshold,
    )
    edges = verify_candidates(
        store(candidates, wide=True), partial(_are_similar, threshold)
    )

    degrees = (
        edges.select(F.col("source").alias("item"), "n_links")
        .union(items.filter("n_rows > 1").select("item", F.col("n_rows") - 1))
        .groupBy("item")
        .agg(F.sum("n_links").alias("n_links"))
    )
    matched_items = store(degrees.join(select_representatives(items, edges), "item"))
    component_id = F.coalesce("leader", "vec_id")
    return salted_join(
        keyed_vectors.select("vec_id", "item"), matched_items, "item", how="left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _decode_buckets(
    design: FilterDesign, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filters = None
    for batch in batches:
        lengths = batch["features"].value_lengths().to_numpy()
        for dimension in np.unique(lengths).tolist():
            if filters is None or filters.dimension != dimension:
                filters = SphericalCapFilters(design, dimension)
            same_dim_batch = batch.filter(lengths == dimension)
            for start in range(0, len(same_dim_batch), _DECODE_BATCH_SIZE):
                sub_batch = same_dim_batch[start : start + _DECODE_BATCH_SIZE]
                rows, buckets = filters.passed(
                    normalize_rows(as_matrix(*from_list_array(sub_batch["features"])))
                )
                yield pa.record_batch(
                    {"item": sub_batch["item"].take(rows), "bucket": buckets}
                )


def _with_cores(candidates: DataFrame, threshold: float) -> DataFrame:
    """Assign a ``core`` to vectors within half the threshold angle of their hot bucket's centroid.

    By the triangle inequality, all vectors in a core match each other.
    """
    min_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN

    @F.arrow_udf("boolean")
    def is_near_centroid(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
        matrix, norms = rescale_rows(as_matrix(*from_list_array(vectors)))
        centroid_matrix, centroid_norms = rescale_rows(
            as_matrix(*from_list_array(centroids), width=matrix.shape[1])
        )
        return pa.array(
            (matrix * centroid_matrix).sum(axis=1) > min_cosine * norms * centroid_norms
        )

    keyed_candidates = candidates.withColumn(
        "core", F.xxhash64("crowd", F.size("features"))
    )
    hot_candidates = keyed_candidates.filter(F.col("crowd").isNotNull())
    centroids = store(
        hot_candidates.withColumn("norm", F.sqrt(squared_norm(F.col("features"))))
        .select("core", "norm", F.posexplode("features").alias("axis", "x"))
        .groupBy("core", "axis")
        .agg(F.sum(F.try_divide("x", "norm")).alias("x"))
        .groupBy("core")
        .agg(F.sort_array(F.collect_list(F.struct("axis", "x")))["x"].alias("centre"))
    )
    assigned = salted_join(hot_candidates, centroids, "core")
    assigned = assigned.withColumn(
        "core", F.when(is_near_centroid("features", "centre"), F.col("core"))
    )
    other_candidates = candidates.filter(F.col("crowd").isNull())
    return assigned.drop("centre").unionByName(
        other_candidates, allowMissingColumns=True
    )


def _are_similar(
    threshold: float, values: np.ndarray, bounds: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    matrix, norms = rescale_rows(as_matrix(values, bounds))
    lengths = np.diff(bounds)
    cosines = matrix[rows] @ matrix.T / (norms[rows, None] * norms)
    return (cosines >= threshold) & (lengths[rows, None] == lengths)
