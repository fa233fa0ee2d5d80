"""Test that the shared join helpers match a plain join regardless of Bloom filter saturation."""

import pytest

from tallyline.llm import joins
from tallyline.llm.corpus import select_keyed_text, sample_per_label, store
from tests.compare import to_sorted_tuples
from tests.conditions import simulate_large_data
from tests.llm.corpora import create_documents_df


@pytest.mark.parametrize("most_words", [1, 2**21])
def test_enriches_each_row_with_matching_lookup_value_or_null(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(joins, "_MOST_WORDS", most_words)
    rows = [(n // 2, str(n)) for n in range(600)] + [
        (None, "3"),
        (None, None),
        *[(0, "0")] * 300,
    ]
    docs_df = create_documents_df(spark, rows)
    lookup_df = store(
        select_keyed_text(docs_df).distinct().filter("try_cast(text AS int) % 3 = 0")
    )
    with simulate_large_data(spark):
        enriched_df = joins.enrich_from_lookup(
            docs_df, lookup_df, lambda lookup: {"echo": lookup["text"]}
        )
        assert to_sorted_tuples(
            enriched_df.select("doc_id", "text", "echo")
        ) == to_sorted_tuples(
            docs_df.selectExpr("doc_id", "text", "if(int(text) % 3 = 0, text, NULL)")
        )


def test_bloom_filter_join_preserves_all_rows_of_hot_key(spark):
    skewed_df = spark.range(3_000).selectExpr("id", "if(id % 3 = 0, 7, id) AS key")
    lookup_df = store(spark.range(0, 3_000, 7).toDF("key"))
    with simulate_large_data(spark):
        assert to_sorted_tuples(
            joins.bloom_filter_join(skewed_df, lookup_df, "key")
        ) == to_sorted_tuples(skewed_df.join(lookup_df, "key"))


def test_sample_is_bounded_and_independent_of_duplicates_and_partitioning(spark):
    df = spark.range(5_000).selectExpr(
        "int(id < 30) AS label", "least(id, 2000) AS value"
    )
    sample_df = sample_per_label(df, "value", 100)
    assert to_sorted_tuples(sample_df.groupBy("label").count()) == [(0, 100), (1, 30)]
    assert to_sorted_tuples(
        sample_per_label(df.distinct().repartition(5), "value", 100)
    ) == to_sorted_tuples(sample_df)
