"""Test Stupid Backoff scores against a dictionary-based reference implementation."""

import math
import random
from collections import Counter

import pytest
import regex

from tallyline.llm.backoff import count_ngrams, score_documents
from tests.compare import to_sorted_tuples
from tests.conditions import simulate_large_data
from tests.llm.corpora import create_documents_df, prose, with_edge_case_rows


def words_of(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text or "")
    return tuple("".join(char.lower()[0] for char in word) for word in words)


def reference_ngram_counts(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(
                words[start : start + n] for start in range(len(words) - n + 1)
            )
    return counts


def reference_score(text, counts, held_out_counts, order):
    words = words_of(text)
    log_score = 0.0
    n_unseen = 0
    n_backed_off = 0
    for end in range(1, len(words) + 1):
        ngram = words[max(end - order, 0) : end]
        factor = 1.0
        while ngram and counts[ngram] == held_out_counts[ngram]:
            ngram, factor = ngram[1:], 0.4 * factor
        ngram_count = counts[ngram] - held_out_counts[ngram] if ngram else 1
        log_score += math.log(
            factor
            * ngram_count
            / max(counts[ngram[:-1]] - held_out_counts[ngram[:-1]], 1)
        )
        n_unseen = n_unseen + (not ngram)
        n_backed_off = n_backed_off + (factor < 1)
    perplexity = math.exp(-log_score / len(words)) if words else None
    return len(words), n_unseen, n_backed_off, log_score, perplexity


def assert_scores(actual_df, expected):
    expected = sorted(expected, key=lambda row: (row[0] is not None, row[0], *row[1:5]))
    assert to_sorted_tuples(actual_df) == [pytest.approx(row) for row in expected]


def test_leave_one_out_scores_match_reference(spark):
    rng = random.Random(16)
    rows = with_edge_case_rows(
        [*(prose(rng, n) for n in range(5, 90)), "Spam, spam SPAM! " * 500]
    )
    counts = reference_ngram_counts((text for _, text in rows), 3)
    expected = [
        (doc_id, *reference_score(text, counts, reference_ngram_counts([text], 3), 3))
        for doc_id, text in rows
    ]
    with simulate_large_data(spark, 2_000):
        assert_scores(score_documents(create_documents_df(spark, rows)), expected)


def test_scores_documents_with_counts_from_another_corpus(spark):
    rng = random.Random(17)
    train_texts = [prose(rng, 300, syllables="a b") for _ in range(20)]
    rows = list(
        enumerate(
            [
                train_texts[0],
                " ".join(reversed(train_texts[0].split())),
                prose(rng, 300),
                None,
            ]
        )
    )
    counts = count_ngrams(
        create_documents_df(spark, list(enumerate(train_texts))), order=5
    )
    expected = [
        (
            doc_id,
            *reference_score(
                text, reference_ngram_counts(train_texts, 5), Counter(), 5
            ),
        )
        for doc_id, text in rows
    ]
    assert expected[0][-1] < expected[1][-1] < expected[2][-1]
    assert_scores(score_documents(create_documents_df(spark, rows), counts), expected)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, None)], [(1, 0, 0, 0, 0.0, None)]),
        ([(1, "alone")], [(1, 1, 1, 1, math.log(0.4), 2.5)]),
    ],
)
def test_scores_empty_and_single_document_corpora(spark, rows, expected):
    assert_scores(score_documents(create_documents_df(spark, rows)), expected)
