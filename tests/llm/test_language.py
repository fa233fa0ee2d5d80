"""Test language identification on held-out texts in synthetic languages."""

import random

import pytest

from tallyline.llm.language import LanguageModel
from tests.compare import to_sorted_tuples
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    prose,
    with_edge_case_rows,
)

# Languages in the same family share most of their syllables.
SYLLABLES = {
    "es": "la de ra to mi co ción ñe",
    "pt-BR": "la de ra to mi co ção nhe",
    "it": "la de ra to mi co zione gli",
    "da": "en sk er ig og st ør øj",
    "sv": "en sk er ig og st ör äc",
    "tlh": "qa tlh gho vam pu",
}


def generate_texts(rng, texts_per_language, n_words):
    return [
        (doc_id, prose(rng, n_words, syllables=syllables), language)
        for language, syllables in SYLLABLES.items()
        for doc_id in range(texts_per_language)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_texts(random.Random(18), 80, 60)
    rows += [rows[0]] * 300 + [(None, None, "es"), (1, "text", None), (2, "123", "xx")]
    return LanguageModel.fit(
        create_documents_df(spark, rows, "lang"), texts_per_language=40
    )


def test_related_languages_get_dedicated_classifiers(model):
    assert model.families == [["da", "sv"], ["es", "it", "pt-BR"], ["tlh"]]
    assert len(model.machines) == 3 + 1 + 3


def test_classifies_held_out_texts_accurately(spark, model):
    rows = generate_texts(random.Random(19), 100, 15)
    predictions = model.predict(create_documents_df(spark, rows, "lang")).collect()
    assert sum(row.lang_pred == row.lang for row in predictions) >= 0.98 * len(rows)
    assert sum(row.score for row in predictions) >= 0.9 * len(rows)


def test_ambiguous_text_gets_correct_family_with_low_score(spark, model):
    [prediction] = model.predict(
        create_documents_df(spark, [(1, "lade rato mico dela tora")])
    ).collect()
    assert prediction.lang_pred in model.families[1] and prediction.score < 0.8


def test_predict_uses_full_text_and_handles_edge_cases(spark, model):
    rng = random.Random(20)
    danish_prefix = prose(rng, 3_000, syllables=SYLLABLES["da"])
    rows = with_edge_case_rows(
        [f"{danish_prefix} {prose(rng, 30_000, syllables=SYLLABLES['it'])}", "\u0301"]
    )
    result_df = model.predict(create_documents_df(spark, rows))
    predictions = result_df.select("text", "lang_pred", "score").collect()
    assert len(predictions) == len(rows)
    for text, language, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert language in SYLLABLES and 0 < score <= 1
            assert language == "it" or text != rows[0][1]
        else:
            assert (language, score) == ("und", 0)
    assert_extra_columns_preserved(result_df, "score")
    assert model.predict(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("known", "expected"), [([], ("und", 0)), ([(1, "a", "es")], ("es", 1))]
)
def test_handles_fewer_than_two_training_languages(spark, known, expected):
    model = LanguageModel.fit(create_documents_df(spark, known, "lang"))
    assert to_sorted_tuples(
        model.predict(create_documents_df(spark, [(1, "b")]))["lang_pred", "score"]
    ) == [expected]
