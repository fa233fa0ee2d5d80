"""Test pipeline stages: crash recovery, input mismatch detection and temporary table cleanup."""

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallyline.llm.corpus import store
from tallyline.llm.stages import run_stages
from tests.compare import to_sorted_tuples
from tests.conditions import SimulatedCrash, crash_at_commit
from tests.llm.corpora import assert_extra_columns_preserved, create_documents_df


def write_documents(spark, folder, n_docs):
    docs_df = create_documents_df(spark, [(doc_id, "ka") for doc_id in range(n_docs)])
    docs_df.write.parquet(f"{folder}/documents.parquet", mode="append")
    return str(folder)


def even(spark, docs, folder):
    return docs.filter("doc_id % 2 = 0")


def twice(spark, docs, folder):
    return docs.union(docs)


def not_again(spark, docs, folder):
    pytest.fail("a finished stage was run again")


def test_resumed_run_skips_completed_stages(spark, tmp_path):
    input_dir = write_documents(spark, tmp_path, 4)
    output_dir = tmp_path / "output"
    with crash_at_commit("2-twice.json"), pytest.raises(SimulatedCrash):
        run_stages(
            spark, [("even", even), ("twice", twice)], input_dir, str(output_dir)
        )
    result_df = run_stages(
        spark, [("even", not_again), ("twice", twice)], input_dir, str(output_dir)
    )
    assert to_sorted_tuples(result_df.select("doc_id")) == [(0,), (0,), (2,), (2,)]
    assert_extra_columns_preserved(result_df)
    manifest = json.loads((output_dir / "1-even.json").read_text())
    assert (manifest["input"]["n_rows"], manifest["output"]["n_rows"]) == (4, 2)


def test_rejects_checkpoints_from_different_input(spark, tmp_path):
    input_dir = write_documents(spark, tmp_path / "a", 4)
    output_dir = str(tmp_path / "output")
    run_stages(spark, [("even", even), ("twice", twice)], input_dir, output_dir)
    with pytest.raises(ValueError, match="2-twice.json was made from"):
        run_stages(spark, [("renamed", even), ("twice", twice)], input_dir, output_dir)
    for changed_input in write_documents(spark, tmp_path / "b", 4), write_documents(
        spark, input_dir, 1
    ):
        with pytest.raises(ValueError, match="1-even.json was made from"):
            run_stages(spark, [("even", even)], changed_input, output_dir)


def test_temporary_tables_are_deleted_after_stage(spark, tmp_path):
    temp_files = []

    def materialize_docs(spark, docs, folder):
        stored_df = store(docs)
        temp_files.extend(Path(urlparse(uri).path) for uri in stored_df.inputFiles())
        assert all(file.exists() for file in temp_files)
        return stored_df

    assert (
        run_stages(
            spark, [("stored", materialize_docs)], write_documents(spark, tmp_path, 3)
        ).count()
        == 3
    )
    assert temp_files and not any(file.exists() for file in temp_files)
