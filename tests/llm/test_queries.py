"""Test reports on the sample corpus against DuckDB reference SQL or their expected properties."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyline.llm import queries
from tallyline.llm.__main__ import build_parser
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.test_simhash import reference_simhash


def read_column_by_doc_id(data_dir, table, column):
    columns = pq.read_table(Path(data_dir) / f"{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_doc_id(sample_dir, "documents", "text")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_vectors,
        queries.frequent_line_removals,
        queries.embedding_components,
    ],
    ids=lambda query: query.__name__,
)
def test_report_matches_reference_sql(spark, sample_dir, tmp_path, query):
    # The sample vectors are all far apart, so blend consecutive vectors to add near-duplicates.
    tables = {
        "documents": f"FROM '{sample_dir}/documents.parquet'",
        "embeddings": f"""
            SELECT a.vec_id + 1000 * step AS vec_id,
                   [(x[1] + step * x[2] / 4)::FLOAT FOR x IN list_zip(a.embedding, b.embedding)]
                       AS embedding
            FROM '{sample_dir}/embeddings.parquet' a
            JOIN '{sample_dir}/embeddings.parquet' b ON b.vec_id = a.vec_id + 1, range(4) t(step)
            WHERE step <= a.vec_id % 4
        """,
    }
    with duckdb.connect() as connection:
        for name, statement in tables.items():
            connection.sql(statement).write_parquet(str(tmp_path / f"{name}.parquet"))
            connection.sql(statement).create_view(name)
        expected = connection.sql(queries.get_reference_sql(query)).to_arrow_table()
    assert_same_rows(query(spark, str(tmp_path)), expected)


def test_each_report_has_cli_command():
    for report in queries.REPORTS:
        args = build_parser().parse_args(
            [report.__name__, "--input", "a", "--output", "b"]
        )
        assert args.report is report


def test_line_removal_does_not_use_python_workers(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")
    assert (
        queries.frequent_line_removals(spark, sample_dir)
        .filter("n_dropped > 0")
        .count()
        > 100
    )


def test_token_digests_match_tokenizer_library(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, False)),
        )
        for doc_id, ids in zip(texts, (encoding.ids for encoding in encodings))
    ]
    assert to_sorted_tuples(queries.token_digests(spark, sample_dir)) == sorted(
        expected
    )


def test_fingerprints_are_sixteen_hex_digits(spark, sample_dir, texts):
    result_df = queries.simhash_components(spark, sample_dir).filter("doc_id < 100")
    expected = [
        (doc_id, f"{reference_simhash(texts[doc_id]):016x}") for doc_id in range(100)
    ]
    assert to_sorted_tuples(result_df.select("doc_id", "fingerprint")) == expected


def test_passage_deduplication_empties_later_duplicate_documents(
    spark, sample_dir, texts
):
    first_ids = {text: n for n, text in sorted(texts.items(), reverse=True)}
    duplicate_ids = {
        n
        for n, text in texts.items()
        if first_ids[text] < n and len(text.split()) >= 50
    }
    rows = queries.repeated_passages(spark, sample_dir).collect()
    assert len(duplicate_ids) > 20 and duplicate_ids <= {
        row.doc_id for row in rows if not row.text.strip()
    }
    assert sum(row.text == texts[row.doc_id] for row in rows) > 0.7 * len(texts)


def test_source_mix_approximately_preserves_word_count(spark, sample_dir):
    totals = (
        queries.source_mix(spark, sample_dir)
        .selectExpr("sum(taken)", "sum(size)")
        .first()
    )
    assert totals[0] == pytest.approx(totals[1], rel=0.03)


def test_duplicate_documents_have_low_perplexity(spark, sample_dir, texts):
    text_counts = Counter(texts.values())
    rows = queries.backoff_scores(spark, sample_dir).filter("n_words >= 50").collect()
    median = sorted(row.perplexity for row in rows)[len(rows) // 2]
    assert (
        max(row.perplexity for row in rows if text_counts[texts[row.doc_id]] > 1)
        < median / 100
    )


def test_language_prediction_accuracy_on_held_out_documents(spark, sample_dir):
    languages = read_column_by_doc_id(sample_dir, "documents", "lang")
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_sample_dir
):
    labels = read_column_by_doc_id(large_sample_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, large_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
