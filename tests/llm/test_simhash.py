"""Test SimHash fingerprints, vantage-point tree search and clustering against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyline.llm.corpus import store
from tallyline.llm.simhash import drop_near_duplicates, cluster_by_simhash
from tallyline.llm.vantage_trees import find_close_pairs
from tests.conditions import simulate_large_data
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    find_connected_components,
    create_documents_df,
    apply_random_edits,
    prose,
    with_edge_case_rows,
)


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    original = prose(rng, 500)
    revisions = [prose(rng, 900)]
    for _ in range(40):
        revisions.append(apply_random_edits(rng, revisions[-1]))
    texts = [
        original,
        prose(rng, 30),
        "Two Words",
        "two\twords ",
        *[original] * 60,
        *revisions,
    ]
    return with_edge_case_rows(
        [*texts, *(apply_random_edits(rng, original, 2) for _ in range(60))]
    )


@pytest.fixture(scope="module")
def expected(rows):
    doc_hashes = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    hashes = {simhash for _, simhash in doc_hashes}
    components = find_connected_components(
        (a, b) for a in hashes for b in hashes if (a ^ b).bit_count() <= 2
    )
    assert any((a ^ b).bit_count() > 2 for a in hashes for b in components[a])
    return [
        (
            doc_id,
            simhash,
            min(n for n, h in doc_hashes if h in components[simhash] and n is not None),
        )
        for doc_id, simhash in doc_hashes
    ]


def test_clusters_match_connected_components_of_close_pairs(spark, rows, expected):
    with simulate_large_data(spark):
        clustered_rows = cluster_by_simhash(create_documents_df(spark, rows)).collect()
    actual = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in clustered_rows
    ]
    assert Counter(actual) == Counter(expected)


def test_deduplication_keeps_one_row_per_cluster(spark, rows, expected):
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    representatives = {
        (doc_id, simhash) for doc_id, simhash, min_id in expected if doc_id == min_id
    }
    actual = [
        (row.doc_id, reference_simhash(row.text)) for row in deduplicated_df.collect()
    ]
    assert sorted(actual) == sorted(representatives)
    assert deduplicated_df.columns == docs_df.columns
    assert_extra_columns_preserved(deduplicated_df)


@pytest.mark.parametrize(("reach", "rows_per_task"), [(2, 300), (5, 10_000)])
def test_tree_search_finds_each_close_pair_once(spark, reach, rows_per_task):
    rng = random.Random(4)
    hashes = {0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(1_500))}
    hashes |= {h ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for h in hashes}
    hashes |= {rng.getrandbits(11) << 20 for _ in range(400)}
    signed_hashes = np.array(sorted(hashes), np.uint64).view(np.int64).tolist()
    with simulate_large_data(spark, rows_per_task):
        hashes_df = store(spark.createDataFrame([(h,) for h in signed_hashes]))
        pairs = find_close_pairs(hashes_df, reach).collect()
    actual = sorted(tuple(sorted(h % 2**64 for h in pair)) for pair in pairs)
    all_pairs = combinations(sorted(hashes), 2)
    assert actual == [(a, b) for a, b in all_pairs if (a ^ b).bit_count() <= reach]


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
