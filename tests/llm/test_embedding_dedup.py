"""Test spherical cap filters and embedding clusters against brute-force results."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tallyline.llm import cap_filters
from tallyline.llm.cap_filters import FilterDesign, SphericalCapFilters
from tallyline.llm.embedding_dedup import cluster_embeddings
from tallyline.llm.vectors import normalize_rows
from tests.compare import to_sorted_tuples
from tests.conditions import simulate_large_data
from tests.llm.corpora import find_connected_components, create_embeddings_df


def rotate_vectors(rng, unit_vectors, cosine):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal
        - unit_vectors * (unit_vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_neighbor_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(8)
    base_vectors = normalize_rows(rng.normal(size=(200, 24)))
    chain = [base_vectors[:1]]
    for _ in range(30):
        chain.append(rotate_vectors(rng, chain[-1], 0.96))
    clusters = [
        rotate_vectors(rng, base_vectors[[center_index] * size], cosine)
        for center_index, size, cosine in [
            (1, 150, 0.995),
            (1, 60, 0.96),
            (2, 90, 0.975),
            (3, 40, 1),
        ]
    ]
    near_threshold = [
        rotate_vectors(rng, base_vectors[10:40], 0.9501),
        rotate_vectors(rng, base_vectors[40:70], 0.9499),
    ]
    matrix = rng.permutation(
        np.vstack([base_vectors * 7, *chain, *clusters, *near_threshold])
    )

    adjacency = normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.95
    component_ids = {
        i: min(component)
        for i, component in find_connected_components(
            np.argwhere(adjacency).tolist()
        ).items()
    }
    expected = [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(matrix))
    ]
    with simulate_large_data(spark, 40):
        actual = to_sorted_tuples(
            cluster_embeddings(
                create_embeddings_df(spark, list(enumerate(matrix.tolist())))
            )
        )
    assert actual == expected


def test_invalid_vectors_have_no_neighbors_and_all_rows_are_preserved(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector) for vec_id, vector in enumerate(invalid_vectors, 100)]
    rows += [
        (1, [1.0, 0.0, 0.0, 0.0, 0.0]),
        (2, [19.0, 5.0, 3.0, 2.0, 1.0]),
        (3, [1.0]),
    ]
    rows += [
        (4, [1e300, 1e300]),
        (5, [1e-300, 1e-300]),
        (5, [1e-300, 1e-300]),
        (None, [2.0, 2.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (3, *range(100, 112))]
    expected += [(1, 1, 1, True), (2, 1, 1, False), (4, 3, 4, True)]
    expected += [(vec_id, 3, 4, False) for vec_id in (5, 5, None)]
    assert Counter(
        to_sorted_tuples(cluster_embeddings(create_embeddings_df(spark, rows)))
    ) == Counter(expected)


def test_list_decoding_returns_exactly_the_directions_above_threshold():
    filters = SphericalCapFilters(
        FilterDesign(n_blocks=3, block_words=12, n_codes=1, seed=0), 50
    )
    [code] = filters.codes
    directions = np.array(
        [np.concatenate(codewords) for codewords in product(*code.blocks)]
    )
    unit_vectors = (
        normalize_rows(np.random.default_rng(9).normal(size=(2_000, 50)))
        @ filters.rotation
    )
    expected_matches = np.argwhere(
        unit_vectors[:, code.order] @ directions.T >= code.bar
    )
    assert np.array_equal(np.stack(code.decode(unit_vectors), axis=1), expected_matches)
    assert len(expected_matches) / len(unit_vectors) == pytest.approx(
        cap_filters._MATCHES_PER_CODE, rel=0.15
    )


@pytest.mark.parametrize(
    ("n_vectors", "dimension"), [(10**4, 3), (10**4, 768), (10**9, 64)]
)
def test_tuned_filters_reach_target_recall_at_threshold(n_vectors, dimension):
    rng = np.random.default_rng(10)
    unit_vectors = normalize_rows(rng.normal(size=(2_000, dimension)))
    filters = SphericalCapFilters(
        FilterDesign.tuned(n_vectors, cosine=0.95, recall=0.95), dimension
    )
    matches, rotated_matches = (
        set(zip(*filters.passed(vectors)))
        for vectors in (unit_vectors, rotate_vectors(rng, unit_vectors, 0.95))
    )
    assert len({row for row, _ in matches & rotated_matches}) / len(unit_vectors) > 0.94


def test_empty_input_returns_empty_output(spark):
    assert cluster_embeddings(create_embeddings_df(spark, [])).isEmpty()
