"""Test passage deduplication against a brute-force comparison of all paragraphs and windows."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import pytest

from tallyline.llm.minhash import Banding
from tallyline.llm.passage_dedup import remove_repeated_passages
from tests.conditions import simulate_large_data
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    find_connected_components,
    create_documents_df,
    apply_random_edits,
    prose,
    with_edge_case_rows,
)


def split_paragraphs(text):
    return [
        tuple(line.lower().split()) for line in (text or "").split("\n") if line.split()
    ]


def hash_windows(text):
    words = (text or "").lower().split()
    return [hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)]


def brute_force_dedup(rows):
    """Yield each row's document ID and the words that remain after deduplication."""
    min_doc_ids = defaultdict(lambda: np.inf)
    for doc_id, text in rows:
        for content in (
            [*split_paragraphs(text), *hash_windows(text)] if doc_id is not None else []
        ):
            min_doc_ids[content] = min(min_doc_ids[content], doc_id)
    distinct_paragraphs = {
        paragraph for _, text in rows for paragraph in split_paragraphs(text)
    }
    shingles = {
        p: {p[start : start + 5] for start in range(max(len(p) - 4, 1))}
        for p in distinct_paragraphs
    }
    similar_pairs = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        / (len(shingles[a]) + len(shingles[b]) - overlap)
        >= 0.8
    )
    min_doc_ids |= {
        p: min(min_doc_ids[other] for other in component)
        for p, component in find_connected_components(similar_pairs).items()
    }
    for doc_id, text in rows:
        current_id, removal_mask = np.inf if doc_id is None else doc_id, []
        for is_duplicate, run in groupby(
            split_paragraphs(text), lambda p: min_doc_ids[p] < current_id
        ):
            n_words = sum(map(len, run))
            removal_mask += [is_duplicate and n_words >= 50] * n_words
        for start, window_hash in enumerate(hash_windows(text)):
            if min_doc_ids[window_hash] < current_id:
                removal_mask[start : start + 50] = [True] * 50
        yield doc_id, tuple(
            word
            for word, is_removed in zip((text or "").split(), removal_mask)
            if not is_removed
        )


def test_passage_dedup_matches_brute_force(spark):
    rng = random.Random(5)
    passage = prose(rng, 55)
    notice = prose(rng, 12)
    shared_paragraph = prose(rng, 90)
    short_lines = "\n\n".join(prose(rng, 9) for _ in range(7))
    edit_chain = [prose(rng, 70)]
    for _ in range(8):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1]))
    texts = [
        short_lines,
        f"{prose(rng, 5)}\n{short_lines.upper()}",
        *reversed(edit_chain),
    ]
    texts += [
        f"{prose(rng, n)} {passage} {prose(rng, 80)}\n{notice}" for n in range(40)
    ]
    texts += [
        f"{prose(rng, 20)}\n{apply_random_edits(rng, shared_paragraph, n % 4)}"
        for n in range(150)
    ]
    rows = with_edge_case_rows(texts)

    with simulate_large_data(spark, 30):
        result_df = remove_repeated_passages(
            create_documents_df(spark, rows), recall=1 - 1e-7
        )
        cleaned_rows = result_df.collect()
    actual = [(row.doc_id, tuple((row.text or "").split())) for row in cleaned_rows]
    assert Counter(actual) == Counter(brute_force_dedup(rows))
    assert {row[:2] for row in cleaned_rows if not row.n_removed} <= set(rows)
    assert_extra_columns_preserved(result_df, "removed")


def test_removal_requires_fifty_words_duplicated_in_another_document(spark):
    rng = random.Random(6)
    min_length_passage = prose(rng, 50)
    short_passage = prose(rng, 49)
    intra_doc_passage = prose(rng, 60)
    filler = [prose(rng, 100) for _ in range(4)]
    rows = [
        (7, f"{filler[0]} a {min_length_passage} b {short_passage} c {filler[1]}"),
        (8, f"é😀 {filler[2]} d {short_passage} e {min_length_passage} f {filler[3]}"),
        (9, f"{intra_doc_passage}\n{intra_doc_passage}"),
    ]
    first, second, third = sorted(
        remove_repeated_passages(create_documents_df(spark, rows)).collect()
    )
    assert [first[:2], third[:2]] == [rows[0], rows[2]]
    assert second.removed == [
        (*re.search(min_length_passage, rows[1][1]).span(), 50, 7)
    ]
    assert (second.text, second.n_removed_words) == (
        rows[1][1].replace(min_length_passage, ""),
        50,
    )


def test_tuned_bands_reach_target_recall_at_threshold():
    banding = Banding.tuned(similarity=0.8, recall=0.998, most_bands=12)
    assert banding.recall(0.8) >= 0.998 > 0.1 > banding.recall(0.3)
    shingle_hashes = np.random.default_rng(7).integers(
        2**64, size=(20_000, 50), dtype=np.uint64
    )
    offsets = np.arange(len(shingle_hashes)) * 45
    left_keys, right_keys = (
        banding.keys(hashes.ravel(), offsets)
        for hashes in (shingle_hashes[:, :45], shingle_hashes[:, 5:])
    )
    assert (left_keys == right_keys).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.001
    )


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).isEmpty()
