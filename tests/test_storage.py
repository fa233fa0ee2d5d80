"""Test scratch tables and persistent tables."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tallyline.functions.amounts import sum_columns
from tallyline.operators.upserts import insert_if_absent, upsert_if_newer, upsert
from tallyline.storage.locations import Location
from tallyline.storage.scratch import (
    RollingTable,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tallyline.storage.tables import StoredTable
from tests.compare import to_sorted_tuples
from tests.conditions import SimulatedCrash, crash_at_commit


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "month string, n bigint")


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: StoredTable(
        Location(spark, str(tmp_path / "table")), partition_by="month"
    )


def get_input_files(df):
    return {Path(urlparse(uri).path) for uri in df.inputFiles()}


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_dir = urlparse(get_shared_folder(spark).path).path
    assert all(
        file.is_relative_to(shared_dir)
        for file in get_input_files(materialize(spark.range(3)))
    )


def test_cluster_requires_configured_shared_folder():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert get_shared_folder(mock_spark).path == "hdfs:///shared"


def test_scratch_tables_are_deleted_when_superseded_or_out_of_scope(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        rolling_table = RollingTable()
        first_df = rolling_table.advance(spark.range(3))
        second_df = rolling_table.advance(first_df.selectExpr("id + 1 AS id"))
        assert not any(file.exists() for file in get_input_files(first_df))
        assert to_sorted_tuples(second_df) == [(1,), (2,), (3,)]
    assert not any(file.exists() for file in get_input_files(second_df))
    assert unscoped_df.count() == 3


def test_metadata_file_cannot_be_overwritten(spark, tmp_path):
    metadata_file = Location(spark, str(tmp_path)) / "note"
    metadata_file.write_text("é")
    with pytest.raises(FileExistsError):
        metadata_file.write_text("other")
    assert metadata_file.read_text() == "é"


def test_table_preserves_schema_when_empty_and_supports_null_partition(
    open_table, rows
):
    with pytest.raises(FileNotFoundError):
        open_table().read()
    open_table().replace(rows())
    assert open_table().read().dtypes == rows().dtypes
    open_table().append(rows((None, 1), ("2017", 2)))
    assert to_sorted_tuples(open_table().read()) == [(None, 1), ("2017", 2)]


def test_upsert_rewrites_only_affected_partitions(open_table, rows):
    table = open_table()
    table.replace(rows(("a", 1), ("b", 2)))
    original_files = get_input_files(table.read({"a"}))
    upsert(
        table,
        rows(("b", 5), ("c", 1)),
        lambda combined_df: combined_df.groupBy("month").agg(*sum_columns("n")),
    )
    assert to_sorted_tuples(open_table().read()) == [("a", 1), ("b", 7), ("c", 1)]
    assert get_input_files(open_table().read({"a"})) == original_files


def test_insert_if_absent_skips_duplicates(open_table, rows):
    insert_if_absent(open_table(), rows(("a", 1), ("a", 1)), ["month", "n"])
    insert_if_absent(open_table(), rows(("a", 1), ("a", 2)), ["month", "n"])
    assert to_sorted_tuples(open_table().read()) == [("a", 1), ("a", 2)]


def test_upsert_if_newer_rewrites_only_partitions_with_superseded_rows(
    spark, open_table
):
    def merge(*records):
        updates_df = spark.createDataFrame(
            list(records), "key string, month string, n int"
        )
        upsert_if_newer(open_table(), updates_df, "key", ["n"])

    merge(("stays", "a", 5), ("moves", "b", 1))
    original_files = get_input_files(open_table().read({"a"}))
    merge(("stays", "c", 4), ("moves", "a", 2), ("new", "a", 1))
    assert to_sorted_tuples(open_table().read()) == [
        ("moves", "a", 2),
        ("new", "a", 1),
        ("stays", "a", 5),
    ]
    assert original_files < get_input_files(open_table().read())


def test_writer_deletes_only_its_own_stale_versions(open_table, rows):
    open_table().replace(rows(("a", 0)))
    table = open_table()
    version_files = [get_input_files(open_table().read())]
    for n in (1, 2, 3):
        table.replace(rows(("a", n)))
        version_files.append(get_input_files(table.read()))
    assert [file.exists() for [file] in version_files] == [True, False, True, True]


def test_failed_commit_leaves_rows_and_progress_unchanged(open_table, rows):
    open_table().replace(rows(("a", 1)), progress=1)
    with crash_at_commit("manifests"), pytest.raises(SimulatedCrash):
        open_table().replace(rows(("a", 2)), progress=2)
    assert (to_sorted_tuples(open_table().read()), open_table().progress) == (
        [("a", 1)],
        1,
    )
    assert len(open_table().superseded_folders()) == 1


def test_concurrent_write_is_rejected(open_table, rows):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(rows(("a", 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(rows(("a", 2)))
    assert to_sorted_tuples(open_table().read()) == [("a", 1)]
