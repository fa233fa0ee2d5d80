"""Test the stored output of loads and exports after reruns, crashes and out-of-order batches."""

import csv
import json
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from tallyline import Ledger
from tallyline.crosscheck import build_crosscheck_sql
from tallyline.loads import exports, ingest, merges, quarantine, settlements, totals
from tallyline.sources.intake import by_file
from tallyline.sources.layouts import BLOCKS, CONTRACTS, SCAMS, TRANSACTIONS
from tallyline.storage.locations import Location
from tallyline.storage.tables import StoredTable
from tests.builders import (
    AUGUST_2017,
    DAY_SECONDS,
    Line,
    block,
    contract,
    line_rows,
    receipt,
    transaction,
    write_ledger,
    write_odd_ledger,
)
from tests.compare import query_typed_lines, assert_same_rows, run_sql, to_sorted_tuples
from tests.conditions import SimulatedCrash, partitions_read, settings, crash_at_commit


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_odd_ledger(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture
def output(spark, tmp_path):
    return Location(spark, str(tmp_path / "output"))


def split_into_loads(lines_df):
    return [lines_df.filter(predicate) for predicate in by_file(lines_df)]


def run_reference_query(query, ledger_dir):
    return run_sql(ledger_dir, build_crosscheck_sql(query))


@pytest.mark.parametrize(
    ("load", "layout", "lines_per_row"),
    [
        (ingest.ingest_transactions, TRANSACTIONS, "1"),
        (ingest.ingest_blocks, BLOCKS, "1"),
        (ingest.ingest_contracts, CONTRACTS, "listings"),
    ],
)
def test_ingest_rerun_leaves_each_line_in_table_or_quarantine(
    spark, odd_dir, output, load, layout, lines_per_row
):
    load(spark, odd_dir, output.path)
    loaded_df = load(spark, odd_dir, output.path)
    assert_same_rows(loaded_df, run_reference_query(load, odd_dir))
    quarantined_df = StoredTable(output / f"{layout.name}_quarantine").read()
    [(loaded_count,)] = loaded_df.selectExpr(f"sum({lines_per_row})").collect()
    assert (
        loaded_count + quarantined_df.count()
        == Ledger(spark, odd_dir).lines(layout).count()
    )
    assert {row.reason for row in quarantined_df.collect()} == {
        "blank",
        "short",
        "long",
        "header",
    }


def test_numeric_overflow_fails_ingest_and_preserves_table(spark, tmp_path, output):
    valid_dir = write_ledger(tmp_path / "good", transactions=[transaction()])
    overflow_dir = write_ledger(
        tmp_path / "bad", transactions=[transaction(nonce=2**63)]
    )
    ingest.ingest_transactions(spark, valid_dir, output.path)
    with pytest.raises(Exception, match="nonce is out of range"):
        ingest.ingest_transactions(spark, overflow_dir, output.path)
    table = StoredTable(output / "transactions")
    assert (table.read().count(), table.partitions) == (1, {"2017-08"})


def test_backlog_splits_into_three_batches_on_file_boundaries(spark, odd_dir):
    lines_df = Ledger(spark, odd_dir).lines(SCAMS)
    batches = split_into_loads(lines_df)
    assert [batch.select("file_name").distinct().count() for batch in batches] == [
        3,
        2,
        2,
    ]
    assert to_sorted_tuples(reduce(DataFrame.union, batches)) == to_sorted_tuples(
        lines_df
    )


def test_merge_is_order_independent_idempotent_and_crash_safe(spark, odd_dir, output):
    lines_df = Ledger(spark, odd_dir).lines(TRANSACTIONS)
    first, second, third = split_into_loads(lines_df)
    merges.MergedTransactions(output).merge(third)
    with crash_at_commit("merged_transactions/manifests"), pytest.raises(
        SimulatedCrash
    ):
        merges.MergedTransactions(output).merge(first)
    merged = merges.MergedTransactions(output)
    merged.merge(first.union(third))
    merged.merge(second)

    assert_same_rows(
        merged.read(), run_reference_query(merges.merge_transactions, odd_dir)
    )
    valid_rows = query_typed_lines(
        odd_dir, "SELECT 1 FROM valued WHERE hash <> '' AND gas + gas_price IS NOT NULL"
    )
    assert merged.table.quarantine().read().count() == lines_df.count() - len(
        valid_rows
    )


def test_remined_transaction_moves_to_new_month_partition(spark, output):
    def merge_transaction(line_no, **fields):
        merged.merge(spark.createDataFrame(line_rows([transaction(**fields)], line_no)))

    merged = merges.MergedTransactions(output)
    merge_transaction(1, hash="stays", block_timestamp=0)
    original_files = merged.table.read().inputFiles()
    merge_transaction(2, hash="moves")
    with partitions_read("merged_transactions") as scanned_months:
        merge_transaction(
            3, hash="moves", block_timestamp=AUGUST_2017 + 40 * DAY_SECONDS
        )
    assert scanned_months == {"2017-08"}
    assert to_sorted_tuples(merged.read().select("hash", "line_no")) == [
        ("moves", 3),
        ("stays", 1),
    ]
    assert merged.table.partitions == {"1970-01", "2017-09"}
    assert merged.table.read({"1970-01"}).inputFiles() == original_files


def test_scam_list_upsert_is_order_independent_and_idempotent(spark, odd_dir, output):
    first, second, third = split_into_loads(Ledger(spark, odd_dir).lines(SCAMS))
    for batch in (third, first, second, first):
        merges.ScamList(output).upsert(batch)
    assert_same_rows(
        merges.ScamList(output).read(),
        run_reference_query(merges.scam_list_upsert, odd_dir),
    )


@pytest.mark.parametrize(
    ("load", "table", "commit"),
    [
        (totals.incremental_monthly_totals, "loaded_files", 2),
        (totals.incremental_monthly_totals, "monthly_totals", 3),
        (totals.incremental_contract_totals, "contract_totals", 2),
        (totals.incremental_contract_totals, "contracts_files", 1),
        (merges.merge_transactions, "merged_transactions", 3),
    ],
)
def test_loads_resume_without_loss_or_double_counting(
    spark, odd_dir, output, load, table, commit
):
    with crash_at_commit(f"{table}/manifests", commit), pytest.raises(SimulatedCrash):
        load(spark, odd_dir, output.path)
    assert_same_rows(
        load(spark, odd_dir, output.path), run_reference_query(load, odd_dir)
    )


def test_late_listing_includes_earlier_payments_and_batch_replay_is_idempotent(
    spark, output
):
    payment_df = spark.createDataFrame(line_rows([transaction(value=5)]))
    listings_df = spark.createDataFrame(line_rows([contract("0xto")] * 2))
    for batch_id, n_listings in [(1, 0), (2, 0), (3, 2)] * 2:
        totals.ContractTotals(output).add(
            payment_df, listings_df.limit(n_listings), batch_id
        )
    assert to_sorted_tuples(totals.ContractTotals(output).read()) == [
        ("0xto", 2, 3, 30)
    ]


def test_next_run_loads_lines_with_tied_or_lagging_arrival_times(
    spark, tmp_path, output
):
    payments = [
        Line(transaction(value=5), arrived=100),
        Line(transaction(value=7), arrived=100),
    ]
    listings = [Line(contract("0xto"), arrived=10), Line(contract("0xto"), arrived=50)]
    for n, total in [(1, 5), (2, 24), (2, 24)]:
        ledger_dir = write_ledger(
            tmp_path / "in", transactions=payments[:n], contracts=listings[:n]
        )
        result = totals.incremental_contract_totals(spark, ledger_dir, output.path)
        assert to_sorted_tuples(result) == [("0xto", n, n, total)]


def test_small_batches_are_appended_until_compaction_threshold(spark, output):
    def add_payments(addresses, batch_id):
        lines_df = spark.createDataFrame(
            line_rows([transaction(to_address=n) for n in addresses])
        )
        contract_totals.add(lines_df, lines_df.limit(0), batch_id)
        return set(contract_totals.table.read().inputFiles())

    contract_totals = totals.ContractTotals(output)
    base_files = add_payments(range(1_000), 1)
    assert base_files < add_payments(range(10), 2) < add_payments(range(990), 3)
    assert contract_totals.table.read().count() == 2_000
    assert not base_files & add_payments(range(10), 4)
    assert to_sorted_tuples(
        contract_totals.table.read().selectExpr("count(*)", "sum(n)")
    ) == [(1_000, 2_010)]


def test_settlement_rerun_routes_lines_to_settled_unmatched_or_quarantine(
    spark, tmp_path, output
):
    lines = [
        transaction(hash=tx_hash, value=9, gas_price=2)
        for tx_hash in ("made", "failed", "waiting")
    ]
    receipts = [
        receipt("made", gas_used=5, contract_address="0xnew"),
        receipt("stray"),
        "cut",
    ]
    receipts += [
        receipt("failed", status=0, contract_address="0xno"),
        receipt("waiting", status=2),
    ]
    (tmp_path / "transactions.csv").write_text(
        "\n".join([*lines, transaction(value="x")])
    )
    (tmp_path / "receipts.csv").write_text("\n".join(receipts))
    for _ in range(2):
        settled_df = settlements.settle_transactions(spark, str(tmp_path), output.path)
    assert to_sorted_tuples(
        settled_df.select("hash", "outcome", "fee", "moved", "created_contract")
    ) == [
        ("failed", "failed", 2, 0, None),
        ("made", "succeeded", 10, 9, "0xnew"),
        ("waiting", "unconfirmed", None, None, None),
    ]
    unmatched_df = StoredTable(output / "settled_transactions_unmatched").read()
    assert to_sorted_tuples(unmatched_df.select("hash")) == [("stray",)]
    quarantined_df = StoredTable(output / "settled_transactions_quarantine").read()
    assert to_sorted_tuples(quarantined_df.select("source", "reason")) == [
        ("receipts", "bad_status"),
        ("receipts", "short"),
        ("transactions", "bad_number"),
    ]


def test_owner_flow_report_commits_separate_directory_per_run(spark, tmp_path):
    transfers = [("a", "b", 10**30 + 1), ("b", "a", 1), ("a", "a2", 7)]
    lines = [
        transaction(hash=v, from_address=a, to_address=b, value=v)
        for a, b, v in transfers
    ]
    owners = [("a", "old"), ("a", "bank"), ("a", ""), ("a2", "bank")]
    receipts = [receipt(value) for *_, value in transfers]
    ledger_dir = write_ledger(
        tmp_path, owners=owners, transactions=lines, receipts=receipts
    )
    for _ in range(2):
        flows_df = settlements.owner_flow_report(spark, ledger_dir, str(tmp_path))
    assert to_sorted_tuples(flows_df.select("from_owner", "to_owner", "net")) == [
        ("", "bank", -(10**30)),
        ("bank", "", 10**30),
        ("bank", "bank", 0),
    ]
    assert len(list(tmp_path.glob("owner_flows-*/_SUCCESS"))) == 2


def test_recipient_totals_are_plain_json_in_files_of_bounded_size(
    spark, odd_dir, tmp_path
):
    exports.export_recipient_totals(spark, odd_dir, str(tmp_path), pairs_per_file=10)
    pairs_by_file = {
        file: json.loads(file.read_text()) for file in tmp_path.glob("*/month=*/part-*")
    }
    actual = [
        (file.parent.name[6:], *pair)
        for file, pairs in pairs_by_file.items()
        for pair in pairs
    ]
    expected = run_reference_query(exports.export_recipient_totals, odd_dir).to_pylist()
    assert sorted(actual) == sorted(tuple(row.values()) for row in expected)
    assert all(type(total) is int for _, _, total in actual)
    assert max(map(len, pairs_by_file.values())) <= 25
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        exports.export_recipient_totals(spark, odd_dir, str(tmp_path))


def test_high_volume_address_statement_spans_multiple_files_in_time_order(
    spark, odd_dir, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        exports.watched_address_statements(spark, odd_dir, str(tmp_path))
    files = sorted(tmp_path.glob("statements/account=0xhot/*.csv"))
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().split("\n"))
    ]
    sort_keys = [(int(row["block_timestamp"]), int(row["line_no"])) for row in rows]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)
    assert {row["address"] for row in rows} == {"0xhot"}


def test_statements_round_trip_special_characters(spark, tmp_path):
    # Synthetic counterparties that cover CSV quoting and encoding edge cases.
    addresses = ["", " ", '"', '""', '"a"', "\\", "#", "\0", "null", "\ufeffé"]
    addresses += ["a\rb", "a\nb", "a\r\nb"]
    lines = [
        transaction(from_address=address, to_address=address or "0xto")
        for address in addresses
    ]
    ledger_dir = write_ledger(
        tmp_path, transactions=lines, watched=[*addresses, "0xto"]
    )
    incoming_df = exports.watched_address_statements(spark, ledger_dir).filter(
        "direction = 'in'"
    )
    assert to_sorted_tuples(
        incoming_df.select("line_no", "counterparty", "address")
    ) == [
        (line_no, address, address or "0xto")
        for line_no, address in enumerate(addresses, 1)
    ]


def test_slim_block_export_drops_only_the_two_large_fields(spark, tmp_path):
    lines = [Line(block(miner=miner), file="a.csv") for miner in ("é", "")] + [
        Line("cut,off")
    ]
    exports.slim_block_export(
        spark, write_ledger(tmp_path, blocks=lines), str(tmp_path)
    )
    [file] = tmp_path.glob("slim_blocks/file=a.csv/part-*")
    records = [line.text.split(",") for line in lines[:2]]
    assert file.read_text().splitlines() == [
        ",".join(fields[:4] + fields[6:]) for fields in records
    ]
    quarantined_df = spark.read.parquet(str(tmp_path / "slim_blocks_set_aside"))
    assert to_sorted_tuples(quarantined_df.select("line")) == [("cut,off",)]


def test_miner_ranking_is_written_in_rank_order(spark, odd_dir, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        exports.miner_size_ranking(spark, odd_dir, str(tmp_path))
    files = sorted(tmp_path.glob("**/*.parquet"))
    ranks = [
        row.place for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert len(files) > 1 and ranks == list(range(1, len(ranks) + 1))


def test_quarantine_is_partitioned_by_source_and_reason(spark, odd_dir, tmp_path):
    quarantine.rejected_lines(spark, odd_dir, str(tmp_path))
    assert len(list(tmp_path.glob("**/source=*/reason=*"))) == 4 * 5 - 1
