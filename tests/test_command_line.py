"""Test the command-line interface for running queries by name."""

import inspect

import pytest

from tallyline.__main__ import build_parser, format_query_list, run
from tallyline.catalog import QUERIES
from tallyline.settings import Settings
from tests.builders import block, write_ledger
from tests.compare import to_sorted_tuples


def test_run_writes_query_result_to_parquet(spark, tmp_path):
    lines = [
        block(miner="a", size=5),
        block(miner="b", size=5),
        block(miner="c", size=4),
    ]
    settings = Settings(write_ledger(tmp_path / "input", blocks=lines), str(tmp_path))
    run(spark, QUERIES["top_miners_by_size"], settings, k=2)
    [output_dir] = tmp_path.glob("top_miners_by_size-*/rows")
    assert to_sorted_tuples(spark.read.parquet(str(output_dir))) == [
        (1, "a", 5),
        (2, "b", 5),
    ]


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ("gas_guzzlers", {"k": 10}),
        ("scam_fund_tracing --max-hops 2", {"max_hops": 2}),
        ("unusual_transactions --threshold 2.5", {"threshold": 2.5}),
        ("all_reports_run --resume folder", {"resume": "folder"}),
        ("monthly_mean_gas_for_contracts --addresses a b", {"addresses": ["a", "b"]}),
    ],
)
def test_keyword_parameters_are_exposed_as_cli_options(arguments, expected):
    assert (
        vars(build_parser().parse_args(arguments.split())).items() >= expected.items()
    )


def test_every_query_is_listed_and_has_help_text(capsys):
    parser = build_parser()
    for name, query in QUERIES.items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert inspect.getdoc(query).replace("``", "") in capsys.readouterr().out
        assert name in format_query_list()
