"""Language model scoring with stupid backoff (Brants et al., 2007), using joins on count tables.

A word's score is count(context + word) / count(context) for the longest context it was seen in,
multiplied by a fixed backoff factor for each context word dropped. The plan is relational:

1. Explode documents into n-grams and aggregate them into one count table per order, partitioned
   by n-gram hash.
2. Join the exploded n-grams to their partition of the count table.
3. Join the counts back to the documents and sum the words' log scores per document.

One row per n-gram would take several times the space of the text. Instead, documents are batched
into *blocks*, and each row holds an array of a block's distinct n-grams for one partition. This
also pre-aggregates frequent n-grams before the shuffle. Within a partition, n-grams are keyed by
48 bits of their hash, which gives a few collisions per billion at any corpus size. Both sides of
each step are streamed, so a task holds at most one partition of counts or one block.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline import tuning
from tallyline.llm.batches import (
    to_list_array,
    iter_groups,
    offsets_to_parent_indices,
    pack,
    find_run_offsets,
    iter_text_batches,
    unpack,
)
from tallyline.llm.corpus import select_keyed_text, store
from tallyline.llm.words import TokenizedTexts, ngram_hashes, count_remaining_words

_BYTES_PER_ROW = 16
_NGRAMS_PER_ROW = 4
_KEY_BYTES = 6
_COUNT_OVERFLOW_MARKER = 255
_COUNT_COLUMNS = ("counts", "large_counts")
_BLOCK_SCHEMA = "doc_ids array<bigint>, n_words bigint, bounds binary, vocabulary binary, codes binary"
_NGRAM_SCHEMA = (
    "block bigint, bucket int, keys binary, counts binary, large_counts binary"
)
_SCORE_SCHEMA = "doc_id bigint, n_words bigint, n_unseen bigint, n_backed_off bigint, log_score double"


@dataclass(frozen=True)
class NgramCounts:
    """One materialized table per n-gram order, with sorted ``keys`` and counts per ``bucket``."""

    tables: Sequence[DataFrame]
    n_buckets: int
    n_words: int


def count_ngrams(docs: DataFrame, *, order: int = 3) -> NgramCounts:
    """Count the n-grams of up to ``order`` words in all texts, for scoring another corpus."""
    return _build_count_tables(_build_word_blocks(docs), order, least=1)


def score_documents(
    docs: DataFrame,
    counts: NgramCounts | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_score`` (natural log) and ``perplexity`` for each row.

    Without ``counts``, each text is scored leave-one-out against the other rows of ``docs``, using
    n-grams of up to ``order`` words; otherwise all its own n-grams would count as seen. Words are
    lowercased runs of letters and digits, and the first words of a text have shorter contexts.
    ``n_backed_off`` counts the words not seen in their full context. ``n_unseen`` counts
    out-of-vocabulary words, which back off once more and are then scored as if seen once.

    A text that is null or has no words gets a log score of 0 and a null perplexity. Rows are scored
    individually, even with null or duplicate ids, so duplicate texts raise each other's scores.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be positive and backoff lie in (0, 1]")
    blocks = _build_word_blocks(docs)
    leave_one_out = counts is None
    if leave_one_out:
        # Prune n-grams that occur only once, since no other document contains them.
        counts = _build_count_tables(blocks, order, least=2)
    counts_by_order = [
        store(
            _lookup_corpus_counts(blocks, table, n, counts.n_buckets), wide=True
        ).withColumn("n", F.lit(n))
        for n, table in enumerate(counts.tables, start=1)
    ]
    config = _ScoringConfig(len(counts.tables), counts.n_words, backoff, leave_one_out)
    n_tasks = max(blocks.count(), 1)
    cogroup_inputs = (blocks, reduce(DataFrame.union, counts_by_order))
    grouped_blocks, grouped_counts = (
        df.repartition(n_tasks, "block").groupBy("block") for df in cogroup_inputs
    )
    scores = grouped_blocks.cogroup(grouped_counts).applyInArrow(
        lambda block, block_counts: _aggregate_document_scores(
            config, block, block_counts
        ),
        _SCORE_SCHEMA,
    )
    return scores.withColumn("perplexity", F.exp(-F.try_divide("log_score", "n_words")))


@dataclass(frozen=True)
class _ScoringConfig:
    order: int
    n_words: int
    backoff: float
    leave_own_out: bool


def _build_word_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize all texts into numbered blocks, materialized so that retries see the same blocks."""
    block_bytes = _BYTES_PER_ROW * tuning.rows_per_task(docs.sparkSession)

    def to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in iter_text_batches(batches, block_bytes):
            words = TokenizedTexts(texts["text"])
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(
                        texts["doc_id"], np.array([0, len(texts)])
                    ),
                    "n_words": [len(words.codes)],
                    "bounds": pack(words.bounds),
                    "vocabulary": pack(words.vocabulary_hashes()),
                    "codes": pack(words.codes),
                }
            )

    blocks = select_keyed_text(docs).drop("digest").mapInArrow(to_blocks, _BLOCK_SCHEMA)
    return store(blocks.withColumn("block", F.monotonically_increasing_id()), wide=True)


def _hash_block_ngrams(block: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each n-gram in a block and the position of its last word."""
    word_hashes = unpack(block["vocabulary"], np.uint64)[0].take(
        unpack(block["codes"], np.int32)[0]
    )
    starts = np.flatnonzero(
        count_remaining_words(unpack(block["bounds"], np.int64)[0]) >= n
    )
    return ngram_hashes(word_hashes, n).take(starts), starts + n - 1


def _explode_ngrams(blocks: DataFrame, n: int, n_buckets: int) -> DataFrame:
    """Return each block's distinct n-grams and their counts in it, bucketed by hash range."""

    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (block_id,), [block] in iter_groups(batches, ["block"]):
            hashes = np.sort(_hash_block_ngrams(block, n)[0])
            run_offsets = find_run_offsets(hashes)
            hashes = hashes[run_offsets[:-1]]
            buckets = (((hashes >> 32) * n_buckets) >> 32).astype(np.int32)
            bucket_offsets = find_run_offsets(buckets)
            yield pa.record_batch(
                {
                    "block": np.full(len(bucket_offsets) - 1, block_id),
                    "bucket": buckets[bucket_offsets[:-1]],
                    "keys": _pack_keys(hashes, bucket_offsets),
                    **_pack_counts(np.diff(run_offsets), bucket_offsets),
                }
            )

    return blocks.drop("doc_ids").mapInArrow(explode, _NGRAM_SCHEMA)


def _build_count_tables(blocks: DataFrame, order: int, least: int) -> NgramCounts:
    spark = blocks.sparkSession
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    n_buckets = max(
        tuning.compute_task_count(spark, n_words / _NGRAMS_PER_ROW),
        tuning.get_shuffle_partitions(spark),
    )

    def sum_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (bucket,), group_batches in iter_groups(batches, ["bucket"]):
            keys = np.empty(0, dtype=np.uint64)
            counts = np.empty(0, dtype=np.int64)
            for batch in group_batches:
                keys = np.append(keys, _unpack_keys(batch["keys"])[0])
                counts = np.append(counts, _unpack_counts(batch))
                sort_indices = np.argsort(keys)
                starts = find_run_offsets(keys := keys[sort_indices])[:-1]
                keys = keys[starts]
                counts = np.add.reduceat(counts[sort_indices], starts)
            keys = keys[counts >= least]
            counts = counts[counts >= least]
            offsets = np.array([0, len(keys)])
            yield pa.record_batch(
                {
                    "bucket": pa.array([bucket], pa.int32()),
                    "keys": _pack_keys(keys, offsets),
                    **_pack_counts(counts, offsets),
                }
            )

    tables = (
        _explode_ngrams(blocks, n, n_buckets)
        .drop("block")
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(
            sum_counts, "bucket int, keys binary, counts binary, large_counts binary"
        )
        for n in range(1, order + 1)
    )
    return NgramCounts(
        [store(table, wide=True) for table in tables], n_buckets, n_words
    )


def _lookup_corpus_counts(
    blocks: DataFrame, count_table: DataFrame, n: int, n_buckets: int
) -> DataFrame:
    """Return the n-grams' corpus counts per block and bucket, in hash order, or 0 if not found."""

    def lookup_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A trailing sentinel with the maximum key keeps every search result in bounds.
        table_keys = np.array([2**64 - 1], dtype=np.uint64)
        counts = np.zeros(1, dtype=np.int64)
        for (is_probe,), group_batches in iter_groups(batches, ["asks"]):
            for batch in group_batches:
                keys, offsets = _unpack_keys(batch["keys"])
                if not is_probe:
                    table_keys = np.append(keys, table_keys)
                    counts = np.append(_unpack_counts(batch), counts)
                    continue
                indices = np.searchsorted(table_keys, keys)
                packed_counts = _pack_counts(
                    np.where(table_keys[indices] == keys, counts[indices], 0), offsets
                )
                yield pa.record_batch(
                    {
                        "block": batch["block"],
                        "bucket": batch["bucket"],
                        **packed_counts,
                    }
                )

    probes = (
        _explode_ngrams(blocks, n, n_buckets)
        .drop(*_COUNT_COLUMNS)
        .withColumn("asks", F.lit(True))
    )
    return (
        probes.unionByName(
            count_table.withColumn("asks", F.lit(False)), allowMissingColumns=True
        )
        .repartitionById(n_buckets, "bucket")
        .sortWithinPartitions("asks")
        .mapInArrow(
            lookup_counts,
            "block bigint, bucket int, counts binary, large_counts binary",
        )
    )


def _aggregate_document_scores(
    config: _ScoringConfig, block: pa.Table, block_counts: pa.Table
) -> pa.Table:
    [block] = block.combine_chunks().to_batches()
    block_counts = block_counts.sort_by([("n", "ascending"), ("bucket", "ascending")])
    corpus_counts = _unpack_counts(
        {name: block_counts[name].combine_chunks() for name in _COUNT_COLUMNS}
    )
    offsets = unpack(block["bounds"], np.int64)[0]
    lengths = np.diff(offsets)
    doc_indices = offsets_to_parent_indices(offsets)

    # The count of the empty context is the number of words.
    context_counts = np.maximum(config.n_words - config.leave_own_out * lengths, 1)[
        doc_indices
    ]
    relative_freqs = 1 / context_counts
    matched_order = np.zeros(len(doc_indices), dtype=np.int64)
    for n in range(1, config.order + 1):
        hashes, ends = _hash_block_ngrams(block, n)
        unique_hashes, codes = np.unique(hashes, return_inverse=True)
        counts = corpus_counts.take(codes)
        corpus_counts = corpus_counts[len(unique_hashes) :]
        if config.leave_own_out:
            hit_indices = np.flatnonzero(counts)
            doc_ngram_keys = (
                doc_indices[ends[hit_indices]] * len(unique_hashes) + codes[hit_indices]
            )
            _, inverse, in_doc_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            counts[hit_indices] -= in_doc_counts[inverse]
        ends = ends[counts > 0]
        counts = counts[counts > 0]
        relative_freqs[ends], matched_order[ends] = (
            counts / np.maximum(context_counts[ends - (n > 1)], counts),
            n,
        )
        context_counts[ends] = counts

    max_order = np.minimum(
        np.arange(len(doc_indices)) - offsets[doc_indices] + 1, config.order
    )
    log_scores = np.log(relative_freqs) + (max_order - matched_order) * math.log(
        config.backoff
    )
    return pa.table(
        {
            "doc_id": block["doc_ids"].flatten(),
            "n_words": lengths,
            "n_unseen": np.bincount(
                doc_indices[matched_order == 0], minlength=len(lengths)
            ),
            "n_backed_off": np.bincount(
                doc_indices[matched_order < max_order], minlength=len(lengths)
            ),
            "log_score": np.bincount(
                doc_indices, log_scores, minlength=len(lengths)
            ).astype(np.float64),
        }
    )


def _pack_keys(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    low_bytes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
    return pack(low_bytes.ravel(), offsets * _KEY_BYTES)


def _unpack_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    low_bytes, offsets = unpack(column)
    padded = np.pad(low_bytes.reshape(-1, _KEY_BYTES), [(0, 0), (0, 8 - _KEY_BYTES)])
    return padded.ravel().view("<u8"), offsets // _KEY_BYTES


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Pack each count into one byte; the rare overflows get a marker and are stored separately."""
    overflow_indices = np.flatnonzero(counts >= _COUNT_OVERFLOW_MARKER)
    return {
        "counts": pack(
            np.minimum(counts, _COUNT_OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        "large_counts": pack(
            counts[overflow_indices], np.searchsorted(overflow_indices, offsets)
        ),
    }


def _unpack_counts(columns: pa.RecordBatch | Mapping[str, pa.Array]) -> np.ndarray:
    counts = unpack(columns["counts"])[0].astype(np.int64)
    counts[counts == _COUNT_OVERFLOW_MARKER] = unpack(
        columns["large_counts"], np.int64
    )[0]
    return counts
