"""Test that stateful jobs ingest each line exactly once, however files arrive, grow or are split."""

import gzip
import os

import pytest

from tallyline import Ledger
from tallyline.loads import merges, totals
from tallyline.sources.intake import IngestLog, by_arrival, by_file
from tallyline.sources.layouts import TRANSACTIONS
from tallyline.storage.locations import Location
from tallyline.streaming import feeds, gauges
from tests.builders import contract, scam, transaction, write_ledger
from tests.compare import to_sorted_tuples
from tests.conditions import SimulatedCrash, settings, crash_at_commit


@pytest.fixture
def exports(tmp_path):
    return tmp_path / "my exports+é"


@pytest.fixture
def deliver(exports):
    def append_lines(name, *lines):
        (exports / name).parent.mkdir(parents=True, exist_ok=True)
        with (gzip.open if name.endswith(".gz") else open)(
            exports / name, "at"
        ) as file:
            file.writelines(f"{line}\n" for line in lines)
        return exports / name

    return append_lines


@pytest.fixture
def run(spark, exports, tmp_path):
    return lambda job: job(spark, str(exports), str(tmp_path / "output"))


def test_lines_are_numbered_by_file_and_position_regardless_of_split_size(
    spark, exports, deliver
):
    def ingest_rows(state_dir, split_bytes):
        ingest_log = IngestLog(
            Ledger(spark, str(exports)), TRANSACTIONS, Location(spark, str(state_dir))
        )
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            batches = ingest_log.deliveries(None, by_file)
            return sorted(
                row
                for _, df in batches
                for row in to_sorted_tuples(df.drop("received_at"))
            )

    file_names = [
        "transactions 50%+.csv.gz",
        "transactions/a[1].csv",
        "transactions/b.csv",
    ]
    for name in file_names:
        deliver(name, *range(200))
    unsplit_rows = ingest_rows(exports.parent / "whole", 10**6)
    assert [row[1:] for row in unsplit_rows] == [
        (name, str(n)) for name in file_names for n in range(200)
    ]
    assert ingest_rows(exports.parent / "split", 256) == unsplit_rows


def test_ingested_file_is_not_read_again(spark, exports, deliver):
    file = deliver("transactions-1.csv.gz", "old")
    ledger = Ledger(spark, str(exports))
    state_location = Location(spark, str(exports.parent / "home"))
    *_, (checkpoint, _) = IngestLog(ledger, TRANSACTIONS, state_location).deliveries(
        None, by_arrival
    )
    assert (
        IngestLog(ledger, TRANSACTIONS, state_location).deliveries(
            checkpoint, by_arrival
        )
        == []
    )

    # Corrupt the file so that any read would fail, while preserving its size and mtime.
    original_stat = file.stat()
    file.write_bytes(b"?" * original_stat.st_size)
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    deliver("transactions-0.csv", "new")
    batches = IngestLog(ledger, TRANSACTIONS, state_location).deliveries(
        checkpoint, by_arrival
    )
    assert [row.line for _, df in batches for row in df.collect()] == ["new"]


def test_ingests_same_named_files_in_different_directories_and_appended_lines(
    deliver, run
):
    for dir_suffix, value, expected in [
        (1, 5, (1, 5, 1)),
        (2, 7, (2, 12, 2)),
        (1, 5, (3, 17, 2)),
    ]:
        deliver(f"transactions-{dir_suffix}/part-0.csv", transaction(value=value))
        assert to_sorted_tuples(
            run(totals.incremental_monthly_totals)["n", "total", "n_files"]
        ) == [expected]


def test_reordered_reexport_adds_only_new_lines(deliver, run):
    deliver("scams.csv", scam("0xto"))
    file = deliver("transactions.csv", *(transaction(value=n) for n in (1, 2, 2)))
    run(feeds.stream_scam_alerts)
    file.write_text("\n".join(transaction(value=n) for n in (7, 2, 2, 1, 2, 8)))
    alerts_df = run(feeds.stream_scam_alerts).select("line_no", "value")
    assert to_sorted_tuples(alerts_df) == list(enumerate([1, 2, 2, 7, 2, 8]))


def test_mtime_change_alone_adds_no_rows(deliver, run):
    file = deliver("transactions.csv", transaction(value=5))
    deliver("contracts.csv", contract("0xto"))
    for mtime in (10**9, 2 * 10**9):
        os.utime(file, (mtime, mtime))
        assert to_sorted_tuples(run(totals.incremental_contract_totals)) == [
            ("0xto", 1, 1, 5)
        ]


def test_malformed_line_is_quarantined_once(spark, tmp_path, deliver, run):
    deliver("transactions-b.csv", transaction(hash="b"), "cut,off")
    with crash_at_commit("merged_transactions/manifests"), pytest.raises(
        SimulatedCrash
    ):
        run(merges.merge_transactions)
    deliver("transactions-a.csv", *(transaction(hash=n) for n in range(9)))
    assert run(merges.merge_transactions).count() == 10
    merged = merges.MergedTransactions(Location(spark, str(tmp_path / "output")))
    assert to_sorted_tuples(merged.table.quarantine().read().select("line")) == [
        ("cut,off",)
    ]


def test_alert_line_numbers_are_unique_across_runs(deliver, run):
    deliver("scams.csv", scam("0xto"))
    for value, name in enumerate("bab", 1):
        deliver(f"transactions-{name}.csv", transaction(value=value))
        alerts = dict(
            to_sorted_tuples(run(feeds.stream_scam_alerts).select("line_no", "value"))
        )
        assert sorted(alerts.values()) == list(range(1, value + 1))


def test_uncommitted_landing_data_is_not_streamed(deliver, run):
    deliver("transactions.csv", transaction(value=5))
    with crash_at_commit("landing/transactions/manifests"), pytest.raises(
        SimulatedCrash
    ):
        run(gauges.stream_monthly_transactions)
    deliver("transactions.csv", transaction(value=7))
    assert to_sorted_tuples(run(gauges.stream_monthly_transactions)["n", "total"]) == [
        (2, 12)
    ]


def test_rejects_source_format_change_between_runs(
    spark, tmp_path, exports, deliver, run
):
    deliver("transactions.csv", transaction())
    run(totals.incremental_monthly_totals)
    write_ledger(exports, transactions=[transaction()])
    with pytest.raises(ValueError, match="between text and a table"):
        run(totals.incremental_monthly_totals)

    parquet_dir = tmp_path / "folder" / "transaction_lines.parquet"
    Ledger(spark, str(exports)).lines(TRANSACTIONS).write.parquet(str(parquet_dir))
    gauges.stream_monthly_transactions(
        spark, str(parquet_dir.parent), str(tmp_path / "output")
    )
    with pytest.raises(ValueError, match="follows the folder"):
        run(gauges.stream_monthly_transactions)
