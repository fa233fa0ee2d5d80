"""Executor-side wrapper for a pretrained BPE tokenizer: encode segments, merge them and decode.

These tokenizers never merge across the whitespace that starts a word. Each distinct word therefore
needs to be tokenized only once, and splitting inside a word affects only that word's tokens.
"""

import os
import re
from bisect import bisect_left
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyline.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    from_list_array,
    pack,
    unpack,
)

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 64
# A word starts at ASCII whitespace, unless the next byte could begin any Unicode whitespace.
_WHITESPACE_BYTES = b" \t\n\r"
_POSSIBLE_WHITESPACE_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
_WORD_START_PATTERN = re.compile(
    b"(?=[%s][^%s])"
    % (re.escape(_WHITESPACE_BYTES), re.escape(_POSSIBLE_WHITESPACE_BYTES))
)
_IS_WHITESPACE = np.isin(np.arange(256), list(_WHITESPACE_BYTES))
_IS_NON_WHITESPACE = ~np.isin(np.arange(256), list(_POSSIBLE_WHITESPACE_BYTES))
_PROBE_TEXT = (
    "It's  one of the\n\n12,345 cafés (ΟΔΟΣ) -- \tisn't it?\r\n  日本語 x\ny "
)


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast a tokenizer with an empty word cache that each worker populates locally."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    per_word_ids, _ = Codec(tokenizer, {}).encode(*unpack(pa.array([_PROBE_TEXT])))
    if (
        per_word_ids.tolist()
        != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    ):
        raise ValueError(f"{tokenizer_file} doesn't encode each word on its own")
    return spark.sparkContext.broadcast((tokenizer, {}))


class Codec:
    """Caching BPE codec. Token ids use the smallest ``dtype`` that fits, as arrays or raw bytes."""

    def __init__(self, tokenizer: Tokenizer, word_cache: dict[bytes, bytes]):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._known = word_cache
        self._n_tokens = tokenizer.get_vocab_size()
        self._tokens = None
        self.dtype = np.min_scalar_type(self._n_tokens)

    def encode(
        self, content: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated UTF-8 texts and return flat token ids with per-text offsets."""
        is_boundary = np.zeros(len(content) + 1, dtype=bool)
        is_boundary[: len(content[1:])] = _IS_WHITESPACE.take(
            content[:-1]
        ) & _IS_NON_WHITESPACE.take(content[1:])
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack(content, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(self._encode_words(distinct_words), pa.large_binary())
        ids, token_offsets = unpack(encoded.take(words.indices), self.dtype)
        return ids, token_offsets[np.searchsorted(word_offsets, offsets)]

    def join(self, text: bytes, segments: Iterable[tuple[int, int, bytes]]) -> bytes:
        """Merge independently encoded (start, end, ids) segments into the token ids of ``text``.

        A window around each boundary is re-encoded. It expands by whole words until its tokens
        match the segments at both ends, then replaces the segments' tokens for that span.
        """
        word_starts = [
            0,
            *(match.start() for match in _WORD_START_PATTERN.finditer(text)),
            len(text),
        ]
        itemsize = self.dtype.itemsize
        merged = bytearray()
        for start, end, ids in segments:
            if not start:
                merged += ids
                continue
            left_idx = bisect_left(word_starts, start - 1)
            right_idx = bisect_left(word_starts, start + 1)
            radius = 1
            while True:
                low = word_starts[max(left_idx - radius, 0)]
                high = word_starts[min(right_idx + radius - 1, len(word_starts) - 1)]
                high = high if high < end - 1 else end
                tail = self._short(text[low:start])
                head = self._short(text[start:high])
                window = self._short(text[low:high])
                matches_left = (
                    merged.endswith(tail) and window[:itemsize] == tail[:itemsize]
                )
                matches_right = (
                    ids.startswith(head) and window[-itemsize:] == head[-itemsize:]
                )
                if (matches_left or low == 0) and (matches_right or high == end):
                    break
                radius *= 2
            merged[len(merged) - len(tail) :] = window + ids[len(head) :]
        return bytes(merged)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list to text, keeping special tokens and skipping null or unknown ids."""
        ids, offsets = from_list_array(token_ids)
        in_vocab = (ids >= 0) & (ids < self._n_tokens)
        if not in_vocab.all():
            ids = ids[in_vocab].astype(np.int32)
            offsets = lengths_to_offsets(in_vocab)[offsets]
        if self._tokenizer.decoder is not None:
            sequences = to_list_array(ids, offsets).to_pylist()
            return pa.array(self._tokenizer.decode_batch(sequences, False), pa.string())
        # Without a decoder, join the tokens with spaces.
        if self._tokens is None:
            self._tokens = pa.array(
                map(self._tokenizer.id_to_token, range(self._n_tokens))
            )
        return pc.binary_join(to_list_array(self._tokens.take(ids), offsets), " ")

    def _short(self, text: bytes) -> bytes:
        return b"".join(self._encode_words(_WORD_START_PATTERN.split(text)))

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        if None not in encoded:
            return encoded
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        uncached_words = [words[i].decode() for i in miss_indices]
        results = self._tokenizer.encode_batch_fast(
            uncached_words, add_special_tokens=False
        )
        for i, result in zip(miss_indices, results):
            word, encoded[i] = words[i], np.array(result.ids, self.dtype).tobytes()
            # Frequent words appear early, so a full cache needs no eviction.
            if (
                len(self._known) < _MAX_CACHED_WORDS
                and len(word) <= _MAX_CACHED_WORD_LENGTH
            ):
                self._known[word] = encoded[i]
        return encoded
