"""Test exact top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from tallyline.llm.nearest import compute_segment_statistics, top_k
from tests.compare import to_sorted_tuples
from tests.conditions import simulate_large_data
from tests.llm.corpora import create_embeddings_df

SCORE_FUNCTIONS = {
    "inner_product": lambda a, b: sum(x * y for x, y in zip(a, b)),
    "euclidean": lambda a, b: -sum((x - y) ** 2 for x, y in zip(a, b)),
}


def brute_force_neighbors(queries, candidates, k, metric):
    for query_id, query in sorted(queries):
        same_dimension = [
            (vec_id, vector)
            for vec_id, vector in candidates
            if len(vector) == len(query)
        ]
        neighbors = sorted(
            (-SCORE_FUNCTIONS[metric](query, vector), vec_id)
            for vec_id, vector in same_dimension
            if vec_id != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(neighbors, 1)
        )


@pytest.mark.parametrize("metric", SCORE_FUNCTIONS)
def test_integer_scores_and_ties_are_exact(spark, metric):
    rng = np.random.default_rng(11)
    random_walks = rng.integers(-3, 4, size=(900, 70)).cumsum(axis=1).tolist()
    tied_vectors = rng.integers(-1, 2, size=(300, 3)).tolist()
    beyond_double_precision = (10**9 + rng.integers(3, size=(60, 2))).tolist()
    rows = list(
        enumerate(
            [
                *random_walks,
                *tied_vectors,
                *beyond_double_precision,
                [1, 2],
                *[[]] * 8,
                *[[5]] * 3,
            ],
            -70,
        )
    )
    with simulate_large_data(spark, 400):
        queries_df, candidates_df = (
            create_embeddings_df(spark, subset, "bigint")
            for subset in (rows[::7], rows)
        )
        actual = to_sorted_tuples(top_k(queries_df, candidates_df, 5, metric=metric))
    assert actual == list(brute_force_neighbors(rows[::7], rows, 5, metric))


def test_float_vector_scores_match_brute_force(spark):
    rows = list(
        enumerate(np.random.default_rng(12).normal(size=(300, 20)).cumsum(1).tolist())
    )
    actual = to_sorted_tuples(
        top_k(
            create_embeddings_df(spark, rows[:9]), create_embeddings_df(spark, rows), 3
        )
    )
    assert actual == [
        pytest.approx(row)
        for row in brute_force_neighbors(rows[:9], rows, 3, "inner_product")
    ]


@pytest.mark.parametrize("metric", SCORE_FUNCTIONS)
def test_duplicate_float_vectors_tie_regardless_of_position(spark, metric):
    rng = np.random.default_rng(14)
    rows = list(
        enumerate(rng.normal(size=(20, 67))[rng.integers(20, size=1500)].tolist())
    )
    actual = to_sorted_tuples(
        top_k(
            create_embeddings_df(spark, rows[::50]),
            create_embeddings_df(spark, rows),
            5,
            metric=metric,
        )
    )
    assert actual == [
        pytest.approx(row) for row in brute_force_neighbors(rows[::50], rows, 5, metric)
    ]


def test_skips_invalid_rows_and_deduplicates_ids(spark):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [0.0, 0.0]),
        (3, [1.0, 1.0]),
        (3, [2.0, 0.0]),
    ]
    rows += [(None, [9.0, 9.0]), (4, None), (5, [None, 1.0]), (6, [math.nan, 1.0])]
    rows += [(7, [-math.inf, 1.0]), (8, [1e200, 1e200]), (9, [1.0, 1.0, 1.0])]
    vectors_df = create_embeddings_df(spark, rows)
    neighbors_df = top_k(vectors_df.filter("vec_id NOT IN (2, 3)"), vectors_df, 5)
    assert to_sorted_tuples(neighbors_df) == [(1, 1, 3, 2.0), (1, 2, 2, 0.0)]
    assert top_k(vectors_df, vectors_df.limit(0), 5).isEmpty()
    assert top_k(vectors_df.limit(0), vectors_df, 5).isEmpty()


@pytest.mark.parametrize("dimension", [1, 5, 64, 100])
def test_lower_bounds_tighten_per_level_and_never_exceed_true_distance(dimension):
    matrix = np.random.default_rng(13).normal(size=(500, dimension)).cumsum(axis=1)
    levels = [*compute_segment_statistics(matrix), matrix]
    bounds = np.array([np.linalg.norm(level - level[::-1], axis=1) for level in levels])
    assert (np.diff(bounds, axis=0) > -1e-9).all()
    assert np.median(bounds[-2] / bounds[-1]) > 0.5
