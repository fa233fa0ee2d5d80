"""Test maximal segment search against brute force, and the toxicity model on held-out texts.

The toxic terms are synthetic: "grobnik" and any word with the prefix "skarf".
"""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm.segments import maximal_segments
from tallyline.llm.toxicity import ToxicityModel
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    apply_random_edits,
    prose,
    with_edge_case_rows,
    generate_words,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def reference_spans(scores, start, end):
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    total, _, a, b = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=[0] * 4
    )
    if total <= 0:
        return []
    return [
        *reference_spans(scores, start, a),
        (a, b, total),
        *reference_spans(scores, b, end),
    ]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert maximal_segments(np.array(scores, float)) == reference_spans(
        scores, 0, len(scores)
    )


def insulting(rng, n_words):
    words = generate_words(rng, n_words)
    for index in rng.sample(range(n_words), 2 + n_words // 40):
        words[index] = rng.choice(["Grobnik!", f"skarf{generate_words(rng, 1)[0]}"])
    return " ".join(words)


def generate_labelled_texts(rng, n_texts):
    generators = [insulting if n % 8 == 0 else prose for n in range(n_texts)]
    return [
        (generate(rng, rng.randint(10, 300)), int(generate is insulting))
        for generate in generators
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(21)
    base_text = f"{insulting(rng, 60)} bystander {prose(rng, 20)}"
    examples = generate_labelled_texts(rng, 900) + [
        (apply_random_edits(rng, base_text, 2), 1) for _ in range(150)
    ]
    docs_df = create_documents_df(
        spark, with_edge_case_rows([text for text, _ in examples])
    )
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    labels += [labels[0], (None, 1), (1, None), (2, 7), (-5, 1), (len(examples), 0)]
    return ToxicityModel.fit(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), texts_per_label=600
    )


def test_learns_toxic_stems_without_overfitting_to_near_duplicates(model):
    toxic_terms = {
        term for term, log_odds in model.lexicon.entries.items() if log_odds > 0
    }
    assert (
        model.lexicon.log_odds(pa.array(["grobnik", "skarfkakakakakaka"])) > 3
    ).all()
    assert all(term.startswith(("grobnik", "skarf")) for term in toxic_terms)
    assert model.lexicon.background < 0


def test_drop_toxic_keeps_only_clean_held_out_texts(spark, model):
    examples = generate_labelled_texts(random.Random(22), 400)
    docs_df = create_documents_df(
        spark, [(n, text) for n, (text, _) in enumerate(examples)]
    )
    clean_df = model.drop_toxic(docs_df)
    assert to_sorted_tuples(clean_df.select("doc_id")) == [
        (n,) for n, example in enumerate(examples) if not example[1]
    ]
    assert clean_df.columns == docs_df.columns
    assert_extra_columns_preserved(clean_df)


def test_finds_all_toxic_passages_in_long_text_without_flagging_edge_cases(
    spark, model
):
    rng = random.Random(23)
    passages = ["grobnik, ka skarfé lo GROBNIK", "skarfzuzuzuzuzu grobnik"]
    text = f"😀 {prose(rng, 9_000)} {passages[0]} {prose(rng, 9_000)} {passages[1]}."
    rows = with_edge_case_rows([prose(rng, 50), prose(rng, 50), prose(rng, 50), text])
    result_df = model.score(create_documents_df(spark, rows))
    scored_rows = result_df.collect()
    [toxic_row] = [row for row in scored_rows if row.score >= 0.5]
    assert [
        text[passage.start : passage.end] for passage in toxic_row.passages
    ] == passages
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert_extra_columns_preserved(result_df, "score")
    assert model.score(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, 0)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    docs_df = create_documents_df(spark, [(1, "grobnik"), (2, None)])
    model = ToxicityModel.fit(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert to_sorted_tuples(model.score(docs_df).select("score")) == [(0,), (0,)]


def test_scores_match_class_prior_when_texts_are_null(spark):
    docs_df = create_documents_df(spark, [(n, None) for n in range(100)])
    labels_df = spark.createDataFrame(
        [(n, int(n < 20)) for n in range(100)], LABEL_SCHEMA
    )
    scores_df = (
        ToxicityModel.fit(docs_df, labels_df).score(docs_df).select("score").distinct()
    )
    assert to_sorted_tuples(scores_df) == [(pytest.approx(0.2, abs=0.01),)]
