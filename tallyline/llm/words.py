"""Vectorized word tokenization and n-gram hashing for batches of texts, using flat arrays."""

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from tallyline.llm.batches import lengths_to_offsets, offsets_to_parent_indices, pack

SPACE = ord(" ")


def is_letter(character: str) -> bool:
    """Return whether a character is a letter or a combining mark."""
    return unicodedata.category(character)[0] in "LM"


def is_letter_or_digit(character: str) -> bool:
    """Return whether a character is a letter, a combining mark or a digit."""
    return unicodedata.category(character)[0] in "LMN"


def is_visible(character: str) -> bool:
    """Return whether a character is not whitespace."""
    return not character.isspace()


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the code points and text offsets."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    return code_points, lengths_to_offsets([len(text) for text in padded])


def normalize_code_points(
    code_points: np.ndarray, is_word_char: Callable[[str], bool]
) -> np.ndarray:
    """Lowercase word characters and replace all other characters with spaces."""
    counts = np.bincount(code_points)
    lookup = np.full(len(counts), SPACE, dtype=np.uint32)
    for code_point in np.flatnonzero(counts):
        if is_word_char(chr(code_point)):
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return lookup.take(code_points)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every window of ``n`` consecutive words in O(log n) vectorized steps."""
    if n == 1:
        return hashes
    half_n = (n + 1) // 2
    half_hashes = ngram_hashes(hashes, half_n)
    shift = n - half_n
    return mix64(half_hashes[:-shift] + np.uint64(n)) + half_hashes[shift:]


def count_remaining_words(offsets: np.ndarray) -> np.ndarray:
    """Count the words from each position to the end of its list, inclusive."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


class TokenizedTexts:
    """The lowercased words of a batch of texts, flattened and dictionary-encoded.

    For each word, ``codes`` holds its index in ``vocabulary``, ``owners`` the index of its text,
    and ``starts`` and ``ends`` its code point span in that text. ``bounds`` holds the offset of
    each text's first word, and ``line_bounds`` the same for each line that contains words. Both
    end with the total word count.
    """

    def __init__(
        self, texts: pa.Array, is_word_char: Callable[[str], bool] = is_letter_or_digit
    ):
        code_points, text_offsets = to_code_points(texts)
        normalized = normalize_code_points(code_points, is_word_char)
        starts, ends = _find_runs(normalized != SPACE)
        self.bounds = np.searchsorted(starts, text_offsets)
        line_breaks = np.searchsorted(starts, np.flatnonzero(code_points == ord("\n")))
        self.line_bounds = np.union1d(self.bounds, line_breaks)
        self.owners = offsets_to_parent_indices(self.bounds)
        text_starts = text_offsets[self.owners] + 1
        self.starts = starts - text_starts
        self.ends = ends - text_starts

        encoded = np.frombuffer(
            normalized.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        starts, ends = _find_runs(word_mask := encoded != SPACE)
        words = pack(
            encoded[word_mask], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        self.vocabulary = words.dictionary.cast(pa.string())
        self.codes = words.indices.to_numpy()

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.vocabulary_hashes().take(self.codes)


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    return edges[::2], edges[1::2]
