"""MinHash sketches (Broder, 1997) of a text's paragraphs and of its sliding windows.

Words are split on whitespace and compared in lower case. Positions are zero-based word indices
within a text, and ranges are half-open: ``[first, end)``.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tallyline.llm.batches import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    find_run_offsets,
    iter_text_batches,
)
from tallyline.llm.words import (
    TokenizedTexts,
    is_visible,
    ngram_hashes,
    mix64,
    count_remaining_words,
)

SKETCH_SCHEMA = """
    doc_id bigint,
    digest bigint,
    paragraphs array<struct<first: bigint, end: bigint, item: binary>>,
    bands array<array<bigint>>,
    stretches array<struct<first: bigint, end: bigint, anchor: bigint>>
"""

_MAX_BAND_SIZE = 16


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets collide if all ``n_rows`` MinHashes match in any of ``n_bands`` bands."""

    n_bands: int
    n_rows: int

    @classmethod
    def tuned(cls, similarity: float, recall: float, most_bands: int) -> "Banding":
        """Choose the largest band size that still reaches ``recall``, to minimize false positives.

        The result exceeds ``most_bands`` if that many aren't enough even with one row per band.
        """
        for n_rows in range(_MAX_BAND_SIZE, 0, -1):
            miss_probability = max(1 - similarity**n_rows, 1e-12)
            n_bands = math.ceil(
                math.log1p(-recall) / math.log(min(miss_probability, 1 - 1e-12))
            )
            if n_bands <= most_bands:
                break
        return cls(n_bands, n_rows)

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide."""
        return 1 - (1 - similarity**self.n_rows) ** self.n_bands

    def keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one row of band keys per set. Sets must be non-empty and stored consecutively."""
        seeds = mix64(np.arange(1, self.n_bands * self.n_rows + 1, dtype=np.uint64))
        band_keys = np.empty((len(starts), self.n_bands), dtype=np.uint64)
        permuted = np.empty_like(hashes)
        for band, multipliers in enumerate(
            (seeds | 1).reshape(self.n_bands, self.n_rows)
        ):
            key = np.full(len(starts), band, dtype=np.uint64)
            for multiplier in multipliers:
                np.multiply(hashes, multiplier, out=permuted)
                key = mix64(key + np.minimum.reduceat(permuted, starts))
            band_keys[:, band] = key
        return band_keys.view(np.int64)


def sketch(
    banding: Banding,
    shingle_words: int,
    window_words: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield record batches with one ``SKETCH_SCHEMA`` row per document.

    A paragraph is a line with at least one word. Its ``item`` is a hash of its words, and it has
    ``bands`` unless it is shorter than a shingle. A window's ``anchor`` is its minimum n-gram hash,
    where n is half the window size. Consecutive windows with the same anchor are merged into one
    range in ``stretches``.
    """
    for batch in iter_text_batches(batches):
        words = TokenizedTexts(batch["text"], is_visible)
        word_hashes = words.hashes()

        line_offsets = words.line_bounds
        n_shingles = np.maximum(np.diff(line_offsets) - shingle_words + 1, 0)
        shingle_starts = np.flatnonzero(
            count_remaining_words(line_offsets) >= shingle_words
        )
        shingles = mix64(ngram_hashes(word_hashes, shingle_words).take(shingle_starts))
        band_keys = banding.keys(
            shingles, lengths_to_offsets(n_shingles)[:-1][n_shingles > 0]
        )
        bands = to_list_array(
            band_keys.ravel(), lengths_to_offsets((n_shingles > 0) * banding.n_bands)
        )
        line_hashes = [
            xxhash.xxh3_128_digest(word_hashes[start:end])
            for start, end in pairwise(line_offsets)
        ]
        paragraphs = _group_by_document(
            words,
            line_offsets[:-1],
            line_offsets[1:],
            item=pa.array(line_hashes, pa.binary()),
        )

        anchor_words = (window_words + 1) // 2
        window_starts = np.flatnonzero(
            count_remaining_words(words.bounds) >= window_words
        )
        min_hashes = _sliding_min(
            ngram_hashes(word_hashes, anchor_words), window_words - anchor_words + 1
        )
        anchors = min_hashes.take(window_starts).view(np.int64)
        run_offsets = find_run_offsets(anchors, words.owners[window_starts])
        starts = window_starts[run_offsets[:-1]]
        ends = window_starts[run_offsets[1:] - 1] + window_words
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": batch["digest"],
                "paragraphs": paragraphs,
                "bands": to_list_array(bands, paragraphs.offsets.to_numpy()),
                "stretches": _group_by_document(
                    words, starts, ends, anchor=anchors[run_offsets[:-1]]
                ),
            }
        )


def _group_by_document(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray, **fields
) -> pa.ListArray:
    doc_starts = words.bounds[words.owners[starts]]
    ranges = to_struct_array(first=starts - doc_starts, end=ends - doc_starts, **fields)
    return to_list_array(ranges, np.searchsorted(starts, words.bounds))


def _sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values
