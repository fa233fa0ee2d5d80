"""Test that streams match batch results despite restarts and out-of-order input."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyline import Ledger
from tallyline.storage.locations import Location
from tallyline.storage.tables import StoredTable
from tallyline.streaming import feeds, gauges, sessions
from tallyline.streaming.backlog import read_line_stream
from tests.builders import (
    AUGUST_2017,
    DAY_SECONDS,
    Line,
    at,
    block,
    contract,
    line_rows,
    transaction,
    write_ledger,
    write_odd_ledger,
)
from tests.compare import to_sorted_tuples
from tests.conditions import partitions_read


@pytest.fixture(scope="module")
def delivered_dir(tmp_path_factory):
    """Split each edge-case ledger dataset into three files, unordered by event or arrival time."""
    source_dir = tmp_path_factory.mktemp("whole")
    output_dir = tmp_path_factory.mktemp("delivered")
    write_odd_ledger(source_dir, seed=2)
    for path in source_dir.iterdir():
        rows = pq.read_table(path)
        (output_dir / path.name).mkdir()
        for part in range(3):
            part_rows = rows.take(list(range(part, len(rows), 3)))
            pq.write_table(part_rows, output_dir / path.name / f"{part}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("job_type", "state", "most_partitions"),
    [
        (feeds.DeduplicatedIngestStream, "table", 1),
        (feeds.TransactionsWithMinersStream, "seen", 3),
        (sessions.SenderSessionsStream, "table", 1),
    ],
)
def test_late_batch_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, job_type, state, most_partitions
):
    def commit_batch(times, batch_id):
        transactions = [
            Line(transaction(hash=time, block_timestamp=time), time) for time in times
        ]
        exports = [transactions, [Line(block(), time) for time in times]][
            : len(job.sources)
        ]
        job.commit(
            job.transform(*map(spark.createDataFrame, map(line_rows, exports))),
            batch_id,
        )

    job = job_type(Location(spark, str(tmp_path)))
    table = getattr(job, state)
    noon = AUGUST_2017 + DAY_SECONDS // 2
    commit_batch([noon + day * DAY_SECONDS for day in range(120)], 0)
    original_files = set(table.read().inputFiles())
    with partitions_read(table.location.name) as scanned_partitions:
        commit_batch([noon + 9 * DAY_SECONDS + second for second in range(10)], 1)
    assert 0 < len(scanned_partitions) <= most_partitions
    assert (
        len(original_files) >= 120
        and len(original_files - set(table.read().inputFiles())) <= most_partitions
    )


def test_top_contracts_stream_fully_reranks_only_when_top_total_decreases(
    spark, tmp_path
):
    def process_batch(batch_id, **payments):
        lines = [
            transaction(to_address=address, value=value)
            for address, value in payments.items()
        ]
        job.commit(job.transform(spark.createDataFrame(line_rows(lines))), batch_id)
        return to_sorted_tuples(job.read().select("address", "total"))

    contracts_df = spark.createDataFrame(
        [(address,) for address in "abcd"], ["address"]
    )
    job = gauges.TopContractsStream(Location(spark, str(tmp_path)), contracts_df, k=1)
    assert process_batch(0, a=9, b=5, c=1, d=1, e=50) == [("a", 9)]
    original_files = set(job.totals.read().inputFiles())
    assert process_batch(1, c=1) == [("a", 9)]
    assert process_batch(2, b=5) == [("b", 10)]
    assert process_batch(3, b=-7) == [("a", 9)]
    assert original_files < set(job.totals.read().inputFiles())


def test_late_event_merges_two_sessions_in_running_stream(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest_file(name, offsets, mtime):
        lines = [
            transaction(block_timestamp=AUGUST_2017 + offset) for offset in offsets
        ]
        pq.write_table(line_rows(lines), tmp_path / name)
        os.utime(tmp_path / name, (mtime, mtime))
        (tmp_path / name).rename(landing_dir / name)
        query.processAllAvailable()
        return to_sorted_tuples(job.read().selectExpr("last_time - first_time", "n"))

    job = sessions.SenderSessionsStream(Location(spark, str(tmp_path)))
    query = job.start(read_line_stream(spark, str(landing_dir)))
    try:
        assert ingest_file("new.parquet", [-1_800, 1_800], mtime=2 * 10**9) == [
            (0, 1),
            (0, 1),
        ]
        assert ingest_file("years-old.parquet", [0], mtime=10**9) == [(3_600, 3)]
    finally:
        query.stop()


def test_stream_ingest_is_idempotent_for_table_and_quarantine(spark, tmp_path):
    lines = [transaction(value=7), None, transaction(value="007"), transaction(hash="")]
    input_dir = write_ledger(tmp_path / "input", transactions=lines)
    for _ in range(2):
        assert feeds.stream_ingest_once(spark, input_dir, str(tmp_path)).count() == 1
    quarantine_location = Location(
        spark, str(tmp_path / "live_transactions" / "transactions_quarantine")
    )
    reasons_df = StoredTable(quarantine_location).read().select("line_no", "reason")
    assert to_sorted_tuples(reasons_df) == [(2, "blank"), (4, "empty_field")]


def test_new_text_file_is_processed_exactly_once(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    output_dir = str(tmp_path / "output")
    exports_dir.mkdir()
    for name, value, n, total in [("b", 5, 1, 5), ("a", 7, 2, 12)]:
        (exports_dir / f"transactions-{name}.csv").write_text(transaction(value=value))
        monthly_df = gauges.stream_monthly_transactions(
            spark, str(exports_dir), output_dir
        )
        assert to_sorted_tuples(monthly_df.select("n", "total")) == [(n, total)]


def test_top_contracts_stream_handles_decreasing_totals_and_late_contracts(
    spark, tmp_path
):
    def process_exports(file_number, payments, contracts):
        lines = [
            transaction(to_address=address, value=value) for address, value in payments
        ]
        (tmp_path / f"transactions-{file_number}.csv").write_text("\n".join(lines))
        (tmp_path / f"contracts-{file_number}.csv").write_text(
            "\n".join(map(contract, contracts))
        )
        ledger = Ledger(spark, str(tmp_path))
        job = gauges.TopContractsStream(
            ledger.folder / "output", ledger.contracts(), k=1
        )
        return to_sorted_tuples(job.catch_up(ledger).select("address", "total"))

    assert process_exports(1, [("a", 9), ("b", 5), ("c", 20)], contracts="ab") == [
        ("a", 9)
    ]
    assert process_exports(2, [("a", -8)], contracts="") == [("b", 5)]
    assert process_exports(3, [("b", 1)], contracts="cc") == [("c", 40)]
    assert process_exports(4, [], contracts="c") == [("c", 60)]
