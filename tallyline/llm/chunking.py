"""Content-defined chunking: split text wherever a rolling hash falls below a threshold.

Boundaries depend on local content rather than position, so a passage is split the same way in
every document that contains it. The rolling hash is a Gear hash (Xia et al., 2014).
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tallyline.llm.batches import iter_text_batches, unpack
from tallyline.llm.words import SPACE, mix64

CHUNK_SCHEMA = "doc_id bigint, digest bigint, start bigint, end bigint, chunk binary"

_WINDOW_BYTES = 16
_MIN_SPACES = 8
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)


def find_chunk_offsets(
    content: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Add a chunk boundary about every ``chunk_bytes`` to the ``offsets`` of UTF-8 texts.

    A boundary may split a word but never a character. Candidates within a few words of the
    previous candidate are skipped, so even a very long word is split at most once.
    """
    hashes = _GEAR_TABLE.take(content)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    candidates = np.flatnonzero(hashes < max(2**_WINDOW_BYTES // chunk_bytes, 1))
    offset_in_text = (
        candidates - offsets[np.searchsorted(offsets, candidates, side="right") - 1]
    )
    is_char_start = (content[candidates] & 0xC0) != 0x80
    boundaries = np.union1d(
        offsets, candidates[is_char_start & (offset_in_text >= _WINDOW_BYTES)]
    )
    spaces_before = np.searchsorted(np.flatnonzero(content <= SPACE), boundaries)
    return np.union1d(offsets, boundaries[1:][np.diff(spaces_before) >= _MIN_SPACES])


def list_chunks(
    chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's document key, byte range and 128-bit hash in ``CHUNK_SCHEMA`` batches."""
    for batch in iter_text_batches(batches):
        content, offsets = unpack(batch["text"])
        chunk_offsets = find_chunk_offsets(content, offsets, chunk_bytes)
        doc_indices = np.searchsorted(offsets, chunk_offsets[:-1], side="right") - 1
        hashes = [
            xxhash.xxh3_128_digest(content[start:end])
            for start, end in pairwise(chunk_offsets)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "digest": batch["digest"].take(doc_indices),
                "start": chunk_offsets[:-1] - offsets[doc_indices],
                "end": chunk_offsets[1:] - offsets[doc_indices],
                "chunk": pa.array(hashes, pa.binary()),
            }
        )
