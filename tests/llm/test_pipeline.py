"""Test the corpus pipeline end to end, with each stage consuming the previous stage's output."""

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyline.llm.queries import get_tokenizer_path
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    prose,
    with_edge_case_rows,
)
from tests.llm.test_line_dedup import NOTICE
from tests.llm.test_toxicity import LABEL_SCHEMA, generate_labelled_texts


def write_corpus(spark, data_dir, rows, labels):
    docs_df = create_documents_df(spark, rows, "source").selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run all stages on 400 texts (every eighth is toxic) plus ten that differ only in notice position."""
    rng = random.Random(24)
    labelled_texts = generate_labelled_texts(rng, 400)
    body_lines = [prose(rng, 8) for _ in range(9)]
    texts_with_notice = [
        "\n".join([*body_lines[:index], NOTICE, *body_lines[index:]])
        for index in range(10)
    ]
    sources = ["web"] * 7 + ["books", "code", None]
    rows = with_edge_case_rows([text for text, _ in labelled_texts] + texts_with_notice)
    rows = [(doc_id, text, sources[(doc_id or 0) % 10]) for doc_id, text in rows]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(labelled_texts[:300])]
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)

    stage_outputs = {
        "documents": (docs_df := spark.read.parquet(f"{data_dir}/documents.parquet"))
    }
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        stage_outputs[name] = docs_df = spark.read.parquet(f"{data_dir}/{name}")
    return stage_outputs


def count_doc_ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_all_stages_except_last_preserve_document_schema(outputs):
    for df in list(outputs.values())[:-1]:
        assert df.dtypes == outputs["documents"].dtypes
        assert df.filter("NOT n_chars <=> length(text)").isEmpty()
        assert_extra_columns_preserved(df)


def test_toxicity_stage_drops_only_toxic_documents(outputs):
    dropped_ids = count_doc_ids(outputs["documents"]) - count_doc_ids(
        outputs["toxicity"]
    )
    assert dropped_ids == Counter([*range(0, 400, 8), None])


def test_near_dedup_removes_duplicates_created_by_line_dedup(outputs):
    assert count_doc_ids(outputs["line_dedup"]) == count_doc_ids(outputs["toxicity"])
    assert count_doc_ids(
        outputs["line_dedup"].filter(f"contains(text, '{NOTICE}')")
    ) == {409: 1}
    deduplicated_df = outputs["simhash_near_dedup"]
    assert count_doc_ids(deduplicated_df.filter("doc_id BETWEEN 400 AND 409")) == {
        400: 1,
        409: 1,
    }
    assert (
        deduplicated_df.count()
        == deduplicated_df.select("text").distinct().count()
        > 350
    )


def test_mixing_upsamples_small_sources_and_downsamples_large_source(outputs):
    input_df = outputs["simhash_near_dedup"]
    mixed_df = outputs["source_mixing"]
    assert mixed_df.subtract(input_df).isEmpty()
    assert set(count_doc_ids(mixed_df.filter("source = 'code'")).values()) == {3}
    assert (
        mixed_df.filter("source = 'web'").count()
        < input_df.filter("source = 'web'").count()
    )


def test_every_mixed_row_is_encoded(outputs):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = Counter(
        (row.doc_id, *tokenizer.encode(row.text or "", add_special_tokens=False).ids)
        for row in outputs["source_mixing"].collect()
    )
    encoded_rows = outputs["bpe_encoding"].collect()
    assert Counter((row.doc_id, *row.token_ids) for row in encoded_rows) == expected


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert result_df.isEmpty() and "token_ids" in result_df.columns
