"""Test line splitting, validation and type casting. The malformed lines are synthetic."""

import gzip
import os

import pytest
from pyspark.errors import SparkRuntimeException

from tallyline import Ledger
from tallyline.sources.layouts import CONTRACTS, TRANSACTIONS
from tallyline.sources.parsing import parse, get_rejected_lines, with_fields
from tests.builders import AUGUST_2017, at, contract, header, line_rows, transaction
from tests.compare import to_sorted_tuples
from tests.conditions import settings

VALID_INTEGERS = {
    "12": 12,
    " 12 ": 12,
    "12\t": 12,
    "\x0b\x0c1\r\n": 1,
    "+5": 5,
    "-3": -3,
    "0" * 50 + "7": 7,
}
INVALID_INTEGERS = [
    "",
    " ",
    "+",
    "1.5",
    "12.0",
    "1e3",
    "0x10",
    "NaN",
    '"12"',
    "1_000",
    "1 2",
]
INVALID_INTEGERS += ["٣", "1\u2028"]


@pytest.fixture
def lines(spark):
    return lambda *texts: spark.createDataFrame(line_rows(texts))


def test_lines_split_at_every_comma(lines):
    split_df = with_fields(lines('"x,y",1', "a,b,,", "", None)).orderBy("line_no")
    assert [row.fields for row in split_df.collect()] == [
        ['"x', 'y"', "1"],
        ["a", "b", "", ""],
        [""],
        [""],
    ]


@pytest.mark.parametrize("field", ["value", "gas", "block_timestamp"])
def test_numeric_fields_accept_only_integers(lines, field):
    raw_df = lines(
        *(transaction(**{field: text}) for text in [*VALID_INTEGERS, *INVALID_INTEGERS])
    )
    expected = list(enumerate(VALID_INTEGERS.values(), 1))
    assert (
        to_sorted_tuples(parse(raw_df, TRANSACTIONS, [field]).select("line_no", field))
        == expected
    )
    unfiltered = [
        number
        for _, number in to_sorted_tuples(
            parse(raw_df, TRANSACTIONS).select("line_no", field)
        )
    ]
    assert unfiltered == [*VALID_INTEGERS.values()] + [None] * len(INVALID_INTEGERS)


def test_string_fields_are_preserved_verbatim(lines):
    addresses = ["", " 0xA ", "É😀"]
    parsed_df = parse(lines(*map(contract, addresses)), CONTRACTS).orderBy("line_no")
    assert [row.address for row in parsed_df.collect()] == addresses


def test_headers_are_dropped_only_by_skip_headers_or_numeric_validation(lines):
    raw_df = lines(header(CONTRACTS), contract("0xa"))
    assert parse(raw_df, CONTRACTS).count() == 2
    assert parse(raw_df, CONTRACTS, skip_headers=True).count() == 1
    assert parse(raw_df, CONTRACTS, ["block_number"]).count() == 1


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    ("field", "number"),
    [
        ("value", 10**38),
        ("gas", 2**63),
        ("block_timestamp", 253_402_300_800),
        ("block_timestamp", -62_135_596_801),
    ],
)
def test_out_of_range_required_field_raises(spark, lines, field, number, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_df = parse(lines(transaction(**{field: number})), TRANSACTIONS, [field])
        with pytest.raises(
            SparkRuntimeException, match=f"transactions.{field} is out of range"
        ):
            parsed_df.select(field).collect()


def test_unused_out_of_range_value_does_not_raise(lines):
    raw_df = lines(
        transaction(gas=10**50, value=10**38 - 1), transaction(gas="x", value=10**50)
    )
    values_df = (
        parse(raw_df, TRANSACTIONS, ["gas", "value"])
        .filter("value > 0")
        .select("value")
    )
    assert to_sorted_tuples(values_df) == [(10**38 - 1,)]


def test_rejected_lines_report_first_failure_reason(lines):
    raw_df = lines(
        None,
        "",
        " ",
        transaction() + ",",
        header(TRANSACTIONS),
        transaction(hash="", gas="x", value=""),
        transaction(hash=""),
        transaction(nonce="x"),
    )
    rejected_df = get_rejected_lines(
        raw_df, TRANSACTIONS, ["gas", "value"], filled=["hash"]
    )
    assert to_sorted_tuples(
        rejected_df.select("line_no", "n_fields", "reason", "bad_fields")
    ) == [
        (1, 1, "blank", None),
        (2, 1, "blank", None),
        (3, 1, "short", None),
        (4, 16, "long", None),
        (5, 15, "header", None),
        (6, 15, "bad_number", "value,gas"),
        (7, 15, "empty_field", "hash"),
    ]


def test_unknown_field_error_includes_field_name(lines):
    with pytest.raises(ValueError, match="transactions have no field 'miner'"):
        parse(lines(), TRANSACTIONS, ["miner"])


def test_missing_export_error_includes_export_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="has no contracts"):
        Ledger(spark, str(tmp_path)).contracts()


def test_reads_text_files_with_mixed_line_endings_and_compression(spark, tmp_path):
    (tmp_path / "contracts-1.csv").write_bytes(b"\xef\xbb\xbfa\r\n\r\nb\rc\r\n")
    (tmp_path / "contracts-2.csv.gz").write_bytes(gzip.compress("é\nlast".encode()))
    (tmp_path / "watched_addresses.txt").write_text("0xa\n\n0xa\n0xB\n")
    os.utime(tmp_path / "contracts-1.csv", (AUGUST_2017, AUGUST_2017))
    ledger = Ledger(spark, str(tmp_path))

    rows = ledger.lines(CONTRACTS).orderBy("file_name", "line_no").collect()
    assert [row.line for row in rows] == ["a", "", "b\rc", "é", "last"]
    assert len({row.line_no for row in rows}) == 5
    assert (rows[0].file_name, rows[0].received_at) == (
        "contracts-1.csv",
        at(AUGUST_2017),
    )
    assert to_sorted_tuples(ledger.watched_addresses()) == [("0xB",), ("0xa",)]
