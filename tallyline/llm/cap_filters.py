"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if their cosine similarity exceeds a threshold.
Similar vectors tend to pass the same filters. A product code's directions are all concatenations
of one short codeword per block. The few matching filters among billions can therefore be
list-decoded from a vector's per-block scores without an exhaustive search.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from tallyline.llm.batches import concat_ranges
from tallyline.llm.vectors import normalize_rows
from tallyline.llm.words import mix64

_MATCHES_PER_CODE = 1
_FALSE_POSITIVES_PER_FILTER = 0.01
_MAX_BLOCK_CODEWORDS = 512
_MIN_DIMENSION = 64
_MIN_VECTORS = 1000
_TRIAL_PAIRS = 8000


@dataclass(frozen=True)
class FilterDesign:
    """Parameters for a set of product codes. Tasks generate the codes from ``seed``."""

    n_blocks: int
    block_words: int
    n_codes: int
    seed: int

    @classmethod
    def tuned(
        cls, n_vectors: int, cosine: float, recall: float, seed: int = 0
    ) -> "FilterDesign":
        """Choose enough filters to keep false positives rare and enough codes to reach ``recall``.

        A pair at exactly ``cosine`` shares a filter with probability ``recall``, and closer pairs
        with higher probability. Random rotation makes this independent of the data. The collision
        rate is estimated on random pairs at the minimum dimension, where caps overlap least.
        """
        n_filters = (
            max(n_vectors, _MIN_VECTORS)
            * _MATCHES_PER_CODE
            / _FALSE_POSITIVES_PER_FILTER
        )
        n_blocks = math.ceil(math.log(n_filters, _MAX_BLOCK_CODEWORDS))
        base_design = cls(n_blocks, math.ceil(n_filters ** (1 / n_blocks)), 1, seed)

        shape = (_TRIAL_PAIRS, _MIN_DIMENSION)
        rng = np.random.default_rng(seed)
        anchors = normalize_rows(rng.normal(size=shape))
        orthogonal = rng.normal(size=shape)
        orthogonal = normalize_rows(
            orthogonal - anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
        )
        neighbors = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
        filters = SphericalCapFilters(base_design, _MIN_DIMENSION)
        collisions = set(zip(*filters.passed(anchors))) & set(
            zip(*filters.passed(neighbors))
        )
        n_hits = len({row for row, _ in collisions})
        # Subtract three standard errors so that sampling noise doesn't inflate the estimate.
        hit_rate = max(n_hits - 3 * math.sqrt(n_hits), 1) / _TRIAL_PAIRS
        return replace(
            base_design, n_codes=math.ceil(math.log1p(-recall) / math.log1p(-hit_rate))
        )


class SphericalCapFilters:
    """Product codes generated from a ``FilterDesign`` for vectors of a given dimension.

    The codes share a random rotation and codebooks and differ only in their coordinate
    permutation, so together they use little more memory than a single code.
    """

    def __init__(self, design: FilterDesign, dimension: int):
        rng = np.random.default_rng([design.seed, dimension])
        padded_dim = (
            math.ceil(max(dimension, _MIN_DIMENSION) / design.n_blocks)
            * design.n_blocks
        )
        threshold = _cap_height(
            padded_dim, _MATCHES_PER_CODE / design.block_words**design.n_blocks
        )
        self.dimension = dimension
        self.rotation = np.linalg.qr(rng.normal(size=(padded_dim, dimension))).Q.T
        shape = (design.block_words, padded_dim // design.n_blocks)
        codebooks = [
            normalize_rows(rng.normal(size=shape)) / math.sqrt(design.n_blocks)
            for _ in range(design.n_blocks)
        ]
        permutations = [rng.permutation(padded_dim) for _ in range(design.n_codes)]
        self.codes = [
            ProductCode(order, codebooks, threshold) for order in permutations
        ]
        self._names = rng.integers(2**64, size=design.n_codes, dtype=np.uint64)

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and 64-bit filter ids for every filter that each vector passes."""
        rotated = unit_vectors @ self.rotation
        rows, ids_by_code = zip(*(code.decode(rotated) for code in self.codes))
        filter_ids = [
            mix64(ids.view(np.uint64)) ^ salt
            for ids, salt in zip(ids_by_code, self._names)
        ]
        return np.concatenate(rows), np.concatenate(filter_ids).view(np.int64)


@dataclass(frozen=True)
class ProductCode:
    """Filter directions built from one codeword per block, on coordinates permuted by ``order``."""

    order: np.ndarray
    blocks: list[np.ndarray]
    bar: float

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and filter ids whose cosine similarity is at least ``bar``.

        Choosing the best codeword in every block leaves some slack above the threshold, and any
        other codeword reduces it. Candidates are extended block by block and pruned when their
        slack turns negative, so every surviving prefix leads to a match.
        """
        subvectors = np.split(unit_vectors[:, self.order], len(self.blocks), axis=1)
        scores = [
            subvector @ codebook.T
            for subvector, codebook in zip(subvectors, self.blocks)
        ]
        max_scores = [
            block_scores.max(axis=1, keepdims=True) for block_scores in scores
        ]
        slack = sum(max_scores) - self.bar
        rows = np.flatnonzero(slack >= 0)
        remaining, filter_ids = slack[rows, 0], np.zeros(len(rows), dtype=np.int64)
        for loss in map(np.subtract, max_scores, scores):
            vector_indices, codewords = np.nonzero(loss <= slack)
            offsets = np.searchsorted(vector_indices, np.arange(len(unit_vectors) + 1))
            n_choices = np.diff(offsets)[rows]
            choices = codewords[concat_ranges(offsets[rows], n_choices)]
            rows, remaining, filter_ids = (
                np.repeat(column, n_choices) for column in (rows, remaining, filter_ids)
            )
            remaining, filter_ids = (
                remaining - loss[rows, choices],
                filter_ids * loss.shape[1] + choices,
            )
            rows, remaining, filter_ids = (
                column[remaining >= 0] for column in (rows, remaining, filter_ids)
            )
        return rows, filter_ids


def _cap_height(dimension: int, fraction: float) -> float:
    """Return the cosine threshold of a cap that covers ``fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 40_001)
    tail_mass = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(heights[np.searchsorted(tail_mass, fraction * tail_mass[-1])])
