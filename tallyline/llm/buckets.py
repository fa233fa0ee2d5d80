"""Verification of locality-sensitive hashing (LSH) collisions without materializing pairs.

Items that share a bucket are compared within a task, which returns only their degrees and a
spanning forest. Three rules bound the work and ensure that each edge is counted once:

- Large buckets are split into blocks, and a task processes one *tile*: a block compared with
  itself or with another block.
- A pair is compared only in the first bucket that both items share.
- For hot buckets, the caller can supply a *core* of items already known to match. These aren't
  compared with each other, so a dense cluster of any size takes linear time.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline import tuning
from tallyline.functions.columns import set_digest
from tallyline.graph.components import find_component_roots
from tallyline.llm.batches import (
    from_list_array,
    iter_groups,
    offsets_to_parent_indices,
)
from tallyline.llm.corpus import store
from tallyline.llm.joins import salted_join, bloom_filter_join

# Takes a tile's features (values and offsets) and query row indices. Returns a boolean matrix
# marking the tile rows that are similar to each query row.
SimilarityFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_HOT_BUCKET_THRESHOLD = 32
_MIN_CORE_ROWS = 64
_MIN_PART_ROWS = 384
_MAX_PART_ROWS = 768
_FEATURES_PER_ROW = 512
_CELLS_PER_BATCH = 2**22
_TILES_PER_BATCH = 512
_TILE_KEYS = ("bucket", "low", "high")


def find_bucket_collisions(postings: DataFrame) -> DataFrame:
    """Return each colliding ``item``, its shared ``buckets`` and largest hot bucket (``crowd``).

    ``postings`` has an ``item`` and a BIGINT ``bucket`` column and is scanned twice. Buckets with
    identical members are deduplicated. ``crowd`` is null if none of the item's buckets is hot.
    """
    posting_hash = F.hash("bucket", "item")
    shared_buckets = postings.groupBy("bucket").agg(
        (F.min(posting_hash) != F.max(posting_hash)).alias("is_shared")
    )
    shared_buckets = store(shared_buckets.filter("is_shared").select("bucket"))
    members = store(
        bloom_filter_join(postings, shared_buckets, "bucket", distinct=True)
    )
    bucket_sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), set_digest("item").alias("members"))
        .groupBy("size", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    hot_bucket = F.max(
        F.when(F.col("size") >= _HOT_BUCKET_THRESHOLD, F.struct("size", "bucket"))
    )["bucket"]
    return store(
        salted_join(members, bucket_sizes, "bucket")
        .groupBy("item")
        .agg(F.collect_list("bucket").alias("buckets"), hot_bucket.alias("crowd"))
    )


def verify_candidates(candidates: DataFrame, similar: SimilarityFn) -> DataFrame:
    """Return a materialized spanning forest (``source``, ``target``) of ``similar`` candidates.

    ``candidates`` is the output of ``find_bucket_collisions``, materialized with each item's
    ``features``, ``n_rows`` and nullable ``core``. Summing ``n_links`` per source gives the total
    row count of the other items that are similar to it or share its core.
    """
    core_members = candidates.filter(F.col("core").isNotNull()).select(
        "item", "core", "n_rows"
    )
    cores = core_members.groupBy("core").agg(
        F.min("item").alias("target"), F.sum("n_rows").alias("n")
    )
    core_edges = salted_join(core_members, cores, "core").selectExpr(
        "item AS source", "target", "n - n_rows AS n_links"
    )
    item_type = dict(candidates.dtypes)["item"]
    verified_edges = (
        _assign_tiles(candidates)
        .repartition(
            tuning.get_shuffle_partitions(candidates.sparkSession), *_TILE_KEYS
        )
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(
            partial(_compare_tiles, similar),
            f"source {item_type}, target {item_type}, n_links bigint",
        )
    )
    return store(verified_edges).union(store(core_edges))


def count_intersections(
    values: np.ndarray, offsets: np.ndarray, query_rows: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each set in ``query_rows`` with every other set."""
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    set_indices = offsets_to_parent_indices(offsets)[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    n_sets = len(offsets) - 1
    n_columns = int(is_shared.sum())
    batch_width = max(_CELLS_PER_BATCH // n_sets, 1)
    intersection_sizes = np.zeros((len(query_rows), n_sets))
    for start in range(0, n_columns, batch_width):
        in_batch = (columns >= start) & (columns < start + batch_width)
        incidence = np.zeros(
            (n_sets, min(batch_width, n_columns - start)), dtype=np.float32
        )
        incidence[set_indices[in_batch], columns[in_batch] - start] = 1
        intersection_sizes += incidence[query_rows] @ incidence.T
    return intersection_sizes


def _choose_part_size(candidates: DataFrame) -> int:
    """Choose a block size that limits row replication but keeps tiles near the per-task load."""
    spark = candidates.sparkSession
    [(n_postings,)] = candidates.agg(F.sum(F.size("buckets"))).collect()
    postings_per_task = (n_postings or 0) // tuning.get_shuffle_partitions(spark)
    return min(
        max(postings_per_task, _MIN_PART_ROWS),
        _MAX_PART_ROWS,
        tuning.rows_per_task(spark),
    )


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Return one row per (candidate, tile). Blocks of a bucket's largest core are numbered last."""
    block_size = _choose_part_size(candidates)
    load = F.ceil(F.size("features") / _FEATURES_PER_ROW).alias("load")
    postings = candidates.select(
        "item", "core", load, F.explode("buckets").alias("bucket")
    )
    largest_core = F.max(F.when(F.col("core").isNotNull(), F.struct("load", "core")))
    core_load = F.coalesce(largest_core["load"], F.lit(0))
    non_core_load = F.sum("load") - core_load
    # With few non-core items, replicating them is cheap, so the core can use smaller blocks.
    core_block_size = F.least(
        F.greatest(non_core_load, F.lit(_MIN_CORE_ROWS)), F.lit(block_size)
    )
    layouts = store(
        postings.groupBy("bucket", "core")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            largest_core["core"].alias("main_core"),
            F.ceil(core_load / core_block_size).alias("core_parts"),
            F.ceil(non_core_load / block_size).alias("open_parts"),
        )
        .filter("open_parts > 0")
    )
    in_core = F.col("core") == F.col("main_core")
    posting_hash = F.xxhash64("item", "bucket")
    n_core = F.col("core_parts")
    n_non_core = F.col("open_parts")
    block_id = F.when(in_core, n_non_core + F.pmod(posting_hash, n_core)).otherwise(
        F.pmod(posting_hash, n_non_core)
    )
    n_paired_blocks = F.when(in_core, n_non_core).otherwise(n_non_core + n_core)
    assignment = F.struct(
        "bucket", block_id.alias("part"), n_paired_blocks.alias("n_partners")
    )
    assignments = (
        salted_join(postings, layouts, "bucket")
        .groupBy("item")
        .agg(F.collect_list(assignment))
    )
    return (
        candidates.join(assignments.toDF("item", "places"), "item")
        .select("*", F.inline("places"))
        .withColumn(
            "earlier", F.filter("places.bucket", lambda other: other < F.col("bucket"))
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1)))
        .withColumns(
            {"low": F.least("part", "partner"), "high": F.greatest("part", "partner")}
        )
        .select(*_TILE_KEYS, "part", "item", "n_rows", "features", "earlier", "core")
        .withColumn("core", F.coalesce("core", F.xxhash64("item")))
    )


def _compare_tiles(
    similar: SimilarityFn, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    results = (
        _compare_tile(pa.concat_batches(tile_batches), low != high, similar)
        for (_, low, high), tile_batches in iter_groups(batches, _TILE_KEYS)
    )
    while result_batches := list(islice(results, _TILES_PER_BATCH)):
        yield pa.concat_batches(result_batches)


def _compare_tile(
    tile: pa.RecordBatch, is_cross_block: bool, similar: SimilarityFn
) -> pa.RecordBatch:
    block_ids, core_ids, n_rows = (
        tile[name].to_numpy() for name in ("part", "core", "n_rows")
    )
    earlier_buckets, earlier_offsets = from_list_array(tile["earlier"])
    # Most items in a dense cluster share one earlier bucket. Only the others need a matrix row.
    already_compared = np.zeros(len(tile), dtype=bool)
    if len(earlier_buckets):
        buckets, counts = np.unique(earlier_buckets, return_counts=True)
        already_compared[
            offsets_to_parent_indices(earlier_offsets)[
                earlier_buckets == buckets[counts.argmax()]
            ]
        ] = True
    query_rows = np.flatnonzero(~already_compared)

    adjacency = (already_compared | (np.arange(len(tile)) > query_rows[:, None])) & (
        core_ids != core_ids[query_rows, None]
    )
    if is_cross_block:
        adjacency &= block_ids != block_ids[query_rows, None]
    if len(earlier_buckets) and adjacency.any():
        adjacency &= (
            count_intersections(earlier_buckets, earlier_offsets, query_rows) == 0
        )
    if adjacency.any():
        adjacency &= similar(*from_list_array(tile["features"]), query_rows)

    degrees = n_rows[query_rows] @ adjacency
    degrees[query_rows] += adjacency @ n_rows
    left, right = np.nonzero(adjacency)
    roots = find_component_roots(len(tile), np.stack([query_rows[left], right]))
    matched = np.flatnonzero(degrees)
    items = tile["item"]
    return pa.record_batch(
        {
            "source": items.take(matched),
            "target": items.take(roots[matched]),
            "n_links": degrees[matched],
        }
    )
