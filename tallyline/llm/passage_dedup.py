"""Cross-document passage deduplication using MinHash LSH on paragraphs.

Candidate paragraphs that share an LSH bucket are verified by exact Jaccard similarity. In each
connected component, only the earliest document keeps its paragraphs. Identical paragraphs are
collapsed into a single item.

Paragraph-level matching misses a passage embedded in a longer paragraph, because the overall
similarity stays low. A second pass therefore scans the remaining text with sliding windows of the
minimum passage length, and checks windows with the same MinHash for an exact match.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.batches import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    iter_slices,
    concat_ranges,
    iter_text_batches,
)
from tallyline.llm.buckets import (
    find_bucket_collisions,
    count_intersections,
    verify_candidates,
)
from tallyline.llm.corpus import DOCUMENT_KEYS, select_keyed_text, store, text_or_empty
from tallyline.llm.groups import select_representatives
from tallyline.llm.joins import enrich_from_lookup, salted_join, bloom_filter_join
from tallyline.llm.minhash import SKETCH_SCHEMA, Banding, sketch
from tallyline.llm.words import TokenizedTexts, is_visible, ngram_hashes

_MAX_BANDS = 12
_REMOVED_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, n_words: bigint, kept_in: bigint>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 50,
    shingle_words: int = 5,
    similarity: float = 0.8,
    recall: float = 0.998,
) -> DataFrame:
    """Remove ``text`` passages of at least ``min_words`` that also occur in a lower ``doc_id``.

    A passage is either an exactly repeated word sequence at any offset, or a sequence of
    near-duplicate paragraphs (lines). Paragraphs match if the Jaccard similarity of their shingle
    sets is at least ``similarity``. A pair at the threshold is found with probability ``recall``,
    and more similar pairs with higher probability. Words are split on whitespace and lowercased
    for comparison.

    Adds ``n_removed``, ``n_removed_words`` and ``removed``, the array of removed passages. Each has
    ``start`` and ``end`` code point offsets into the original text, ``n_words``, and ``kept_in``,
    the earliest document containing all or part of it. Texts with no removals are unchanged,
    including nulls. Rows with the same id count as one document, and repeats within a document are
    kept. Null ids sort last. Empty input returns an empty DataFrame.
    """
    if min(min_words, shingle_words) < 1 or not (
        0 < similarity <= 1 and 0 < recall < 1
    ):
        raise ValueError(
            "lengths must be positive, similarity lie in (0, 1] and recall in (0, 1)"
        )
    texts = select_keyed_text(docs)
    banding = Banding.tuned(similarity, recall, _MAX_BANDS)
    sketched = texts.mapInArrow(
        partial(sketch, banding, shingle_words, min_words), SKETCH_SCHEMA
    )
    sketches = store(sketched, wide=True)

    paragraphs = _find_repeated_paragraphs(texts, sketches, shingle_words, similarity)
    spans = store(
        _merge_spans(paragraphs).filter(F.col("end") - F.col("first") >= min_words)
    )
    windows = _find_repeated_windows(texts, sketches, spans, min_words)
    passages = _listed(_merge_spans(spans.unionByName(windows)), "kept_in")
    return enrich_from_lookup(
        docs, passages, lambda match: _build_removal_columns(match["ranges"])
    )


def _find_repeated_paragraphs(
    texts: DataFrame, sketches: DataFrame, shingle_words: int, similarity: float
) -> DataFrame:
    paragraphs = sketches.select(*DOCUMENT_KEYS, F.inline("paragraphs"))
    items = store(
        paragraphs.groupBy("item").agg(
            F.count("*").alias("n_rows"), F.min("doc_id").alias("first")
        )
    )
    banded = sketches.select(F.col("paragraphs.item").alias("item"), "bands")
    banded = banded.select(F.inline(F.arrays_zip("item", "bands")))
    collisions = find_bucket_collisions(
        banded.select("item", F.explode("bands").alias("bucket"))
    )

    first_occurrences = (
        bloom_filter_join(paragraphs, collisions.select("item"), "item")
        .groupBy("item")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(F.struct(*DOCUMENT_KEYS, "first", "end")).alias("at"),
        )
        .select("item", "n_rows", "at.*")
    )
    shingled = _with_ranges(
        texts, _listed(first_occurrences, "item", "n_rows")
    ).mapInArrow(
        partial(_build_shingle_sets, shingle_words),
        "item binary, n_rows bigint, features array<bigint>",
    )
    candidates = store(
        shingled.dropDuplicates(["item"]).join(collisions, "item"), wide=True
    )
    candidates = store(_with_cores(candidates, similarity), wide=True)
    edges = verify_candidates(candidates, partial(_are_similar, similarity))
    representatives = select_representatives(items, edges).withColumnRenamed(
        "leader", "kept_in"
    )
    return _select_duplicate_spans(
        bloom_filter_join(paragraphs, representatives, "item")
    ).distinct()


def _with_cores(candidates: DataFrame, similarity: float) -> DataFrame:
    """Add ``core`` to connect paragraphs similar to the most frequent one in their ``crowd``."""
    grouped = candidates.filter(F.col("crowd").isNotNull())
    most_frequent = F.max_by("features", F.struct("n_rows", "item")).alias("centre")
    centres = store(grouped.groupBy("crowd").agg(most_frequent), wide=True)
    overlap = F.size(F.array_intersect("features", "centre"))
    matches_centre = (
        overlap / (F.size("features") + F.size("centre") - overlap) >= similarity
    )
    core = F.when(matches_centre, F.col("crowd"))
    with_core = salted_join(grouped, centres, "crowd").withColumn("core", core)
    ungrouped = candidates.filter(F.col("crowd").isNull())
    return with_core.drop("centre").unionByName(ungrouped, allowMissingColumns=True)


def _find_repeated_windows(
    texts: DataFrame, sketches: DataFrame, removed_spans: DataFrame, window_words: int
) -> DataFrame:
    uncovered_spans = store(
        enrich_from_lookup(
            sketches.select(*DOCUMENT_KEYS, "stretches"),
            _listed(removed_spans),
            lambda match: {"removed": match["ranges"]},
            keys={key: F.col(key) for key in DOCUMENT_KEYS},
        ).mapInArrow(
            _iter_uncovered_spans,
            "doc_id bigint, digest bigint, first bigint, end bigint, anchor bigint",
        )
    )
    non_null_id = F.coalesce("doc_id", F.lit(-(2**63)))
    is_shared = (F.min(non_null_id) != F.max(non_null_id)).alias("is_shared")
    anchors = store(
        uncovered_spans.groupBy("anchor")
        .agg(is_shared)
        .filter("is_shared")
        .select("anchor")
    )
    candidates = _listed(
        bloom_filter_join(uncovered_spans, anchors, "anchor", distinct=True), "anchor"
    )
    windows = store(
        _with_ranges(texts, candidates).mapInArrow(
            partial(_hash_windows, window_words),
            "doc_id bigint, digest bigint, first bigint, anchor bigint, content bigint",
        )
    )
    join_keys = ["anchor", "content"]
    representatives = windows.groupBy(join_keys).agg(
        is_shared, F.min("doc_id").alias("kept_in")
    )
    repeated = salted_join(
        windows, representatives.filter("is_shared").drop("is_shared"), *join_keys
    )
    # Windows starting in the same window-sized bin always overlap, so a groupBy can merge them.
    return (
        _select_duplicate_spans(
            repeated.withColumn("end", F.col("first") + window_words)
        )
        .groupBy(*DOCUMENT_KEYS, F.floor(F.col("first") / window_words).alias("run"))
        .agg(*_span_aggregates())
        .drop("run")
    )


def _select_duplicate_spans(spans: DataFrame) -> DataFrame:
    is_duplicate = F.col("kept_in").isNotNull() & ~F.col("kept_in").eqNullSafe(
        F.col("doc_id")
    )
    return spans.filter(is_duplicate).select(*DOCUMENT_KEYS, "first", "end", "kept_in")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEYS).orderBy("first", "end", "kept_in")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("first") > prev_max_end, F.lit(True)).cast("int")
        )
        .withColumn("run", F.sum("opens").over(doc_window))
        .groupBy(*DOCUMENT_KEYS, "run")
        .agg(*_span_aggregates())
        .drop("run")
    )


def _span_aggregates() -> list[Column]:
    agg_funcs = {"first": F.min, "end": F.max, "kept_in": F.min}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _listed(spans: DataFrame, *fields: str) -> DataFrame:
    sorted_ranges = F.sort_array(F.collect_list(F.struct("first", "end", *fields)))
    return store(spans.groupBy(*DOCUMENT_KEYS).agg(sorted_ranges.alias("ranges")))


def _with_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    return enrich_from_lookup(
        texts, ranges, lambda match: {"ranges": match["ranges"]}, how="inner"
    )


def _flatten_ranges(
    ranges: pa.ListArray, row_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each range's row index, and its start and end shifted by that row's offset."""
    rows = ranges.value_parent_indices().to_numpy()
    flat = ranges.flatten()
    return rows, *(
        flat.field(name).to_numpy() + row_offsets[rows] for name in ("first", "end")
    )


def _build_shingle_sets(
    n: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches):
        words = TokenizedTexts(batch["text"], is_visible)
        ranges = batch["ranges"].flatten()
        shingles = ngram_hashes(words.hashes(), n).view(np.int64)
        _, starts, ends = _flatten_ranges(batch["ranges"], words.bounds)
        sets = [
            np.unique(shingles[start : end - n + 1]) for start, end in zip(starts, ends)
        ]
        yield pa.record_batch(
            {
                "item": ranges.field("item"),
                "n_rows": ranges.field("n_rows"),
                "features": to_list_array(
                    np.concatenate(sets), lengths_to_offsets([*map(len, sets)])
                ),
            }
        )


def _are_similar(
    similarity: float, values: np.ndarray, bounds: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    overlap = count_intersections(values, bounds, rows)
    sizes = np.diff(bounds)
    return overlap / (sizes[rows, None] + sizes - overlap) >= similarity


def _iter_uncovered_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the spans that are not fully contained in an already removed range."""
    for batch in batches:
        row_offsets = np.arange(len(batch)) << 32
        rows, starts, ends = _flatten_ranges(batch["stretches"], row_offsets)
        _, removed_starts, removed_ends = _flatten_ranges(batch["removed"], row_offsets)
        covered_until = np.append(0, removed_ends)[
            np.searchsorted(removed_starts, starts, side="right")
        ]
        is_uncovered = ends > covered_until
        spans = batch["stretches"].flatten().filter(is_uncovered)
        doc_keys = batch.select(list(DOCUMENT_KEYS)).take(rows[is_uncovered])
        names = [*DOCUMENT_KEYS, *spans.type.names]
        yield pa.record_batch([*doc_keys.columns, *spans.flatten()], names)


def _hash_windows(
    n: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches):
        words = TokenizedTexts(batch["text"], is_visible)
        _, starts, ends = _flatten_ranges(batch["ranges"], words.bounds)
        window_starts = concat_ranges(starts, n_windows := ends - starts - n + 1)
        rows = words.owners[window_starts]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "digest": batch["digest"].take(rows),
                "first": window_starts - words.bounds[rows],
                "anchor": np.repeat(
                    batch["ranges"].flatten().field("anchor"), n_windows
                ),
                "content": ngram_hashes(words.hashes(), n)
                .take(window_starts)
                .view(np.int64),
            }
        )


def _build_removal_columns(passages: Column) -> dict[str, Column]:
    @F.arrow_udf(f"text string, removed {_REMOVED_SPANS_TYPE}")
    def remove_passages(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_remove_spans(texts[chunk], ranges[chunk]) for chunk in iter_slices(texts)]
        )

    # Only send a text to the Python worker if it has passages to remove.
    result = remove_passages(F.when(passages.isNotNull(), text_or_empty()), passages)
    n_words = F.aggregate(
        result["removed"]["n_words"], F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return {
        "text": F.when(passages.isNotNull(), result["text"]).otherwise(F.col("text")),
        "n_removed": F.size(result["removed"]).cast("bigint"),
        "n_removed_words": n_words,
        "removed": result["removed"],
    }


def _remove_spans(texts: pa.Array, ranges: pa.ListArray) -> pa.StructArray:
    words = TokenizedTexts(texts, is_visible)
    rows, word_starts, word_ends = _flatten_ranges(ranges, words.bounds)
    char_starts = words.starts[word_starts]
    char_ends = words.ends[word_ends - 1]
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    cleaned = []
    for text, low, high in zip(texts.fill_null("").to_pylist(), bounds, bounds[1:]):
        gaps = zip([0, *char_ends[low:high]], [*char_starts[low:high], len(text)])
        cleaned.append("".join(text[start:end] for start, end in gaps))
    kept_in = ranges.flatten().field("kept_in")
    removed = to_struct_array(
        start=char_starts,
        end=char_ends,
        n_words=word_ends - word_starts,
        kept_in=kept_in,
    )
    return to_struct_array(
        text=pa.array(cleaned, pa.string()), removed=to_list_array(removed, bounds)
    )
