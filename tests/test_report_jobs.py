"""Test the report jobs end to end, using synthetic text input and hand-computed results."""

import json
import logging
import os
import re
import subprocess
import sys
from pathlib import Path

import pytest

import tallyline
from tallyline.catalog import QUERIES
from tallyline.jobs.all_reports import JOBS, all_reports_run
from tallyline.jobs.block_overhead import block_overhead_job
from tallyline.jobs.top_miners import top_miners_job
from tallyline.plans.headlines import monthly_mean_gas_for_contracts
from tallyline.settings import Settings
from tallyline.sources.layouts import BLOCKS, CONTRACTS, SCAMS, TRANSACTIONS
from tests.builders import (
    AUGUST_2017,
    block,
    contract,
    header,
    scam,
    transaction,
    write_ledger,
)
from tests.compare import to_sorted_tuples
from tests.conditions import SimulatedCrash, crash_at_commit

JANUARY_2018 = 1_514_764_800
LARGE_VALUE = 10**30 + 1

EXPORTS = {
    TRANSACTIONS: [
        transaction(to_address="twice", value=LARGE_VALUE, gas=100, gas_price=10),
        transaction(to_address="once", value=" +007 ", gas=400, gas_price=30),
        transaction(to_address="", value=7, gas="bad", gas_price="1.5"),
        transaction(to_address="ONCE", value="1e3", gas=9, gas_price=50),
        transaction(to_address="thief", value=5, block_timestamp=AUGUST_2017 - 1),
        transaction(to_address="thief", value=6, block_timestamp=JANUARY_2018),
        transaction(to_address="thief", value=8, block_timestamp=JANUARY_2018, gas=""),
        transaction(to_address="once", input='"a,b"'),
        transaction()[:20],
        "",
    ],
    CONTRACTS: [
        contract("twice"),
        contract("twice"),
        contract("once"),
        contract(""),
        "short",
    ],
    SCAMS: [
        scam("thief", id="010"),
        scam("thief", id=9, category="Scamming"),
        scam("thief", id=9, category="phishing"),
        scam("thief", id="x"),
    ],
    BLOCKS: [
        block(miner="b", size=5),
        block(miner="a", size=2),
        block(miner="a", size=3),
        block(miner="c", size="", sha3_uncles=""),
    ],
}

EXPECTED_REPORTS = {
    "monthly_count": [["07 2017", 1], ["08 2017", 3], ["01 2018", 2]],
    "monthly_mean_value": [
        ["07 2017", 5.0],
        ["08 2017", (LARGE_VALUE + 14) / 3],
        ["01 2018", 7.0],
    ],
    "top_contracts": [["twice", 2 * LARGE_VALUE], ["", 7], ["once", 7]],
    "top_miners": [["a", 5], ["b", 5]],
    "monthly_gas_price": [["07 2017", 1.0], ["08 2017", 30.0], ["01 2018", 1.0]],
    "contract_gas": [["08 17", 200.0]],
    "watched_contract_gas": [["08 17", 400.0]],
    "scam_top_ids": [[9, 22], [10, 11]],
    "scam_scamming": [["01 18", 6], ["07 17", 5]],
    "scam_phishing": [["01 18", 6], ["07 17", 5]],
    "scam_fake_ico": [],
    "scam_categories": [["Phishing", 11], ["Scamming", 11], ["phishing", 11]],
    "sha3_uncles_overhead": [["sha3_uncles", [3 * 64 - 2 + 9, 5]]],
    "logs_bloom_overhead": [["logs_bloom", [4 * 512 + 8, 5]]],
}


@pytest.fixture(scope="module")
def text_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("text")
    for layout, lines in EXPORTS.items():
        (input_dir / f"{layout.name}.csv").write_text(
            "\n".join([header(layout), *lines, ""])
        )
    (input_dir / "watched_addresses.txt").write_text("once\nonce\nthief\n")
    return str(input_dir)


def read_published_reports(run_dir):
    return {
        file.stem: json.loads(file.read_text()) for file in run_dir.glob("[a-z]*.json")
    }


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.name)
def test_job_publishes_expected_reports(spark, text_dir, tmp_path, job):
    QUERIES[job.name](spark, text_dir, str(tmp_path))
    [run_dir] = tmp_path.iterdir()
    assert re.fullmatch(rf"{job.name}-\d{{8}}T\d{{6}}Z-\w+", run_dir.name)
    assert read_published_reports(run_dir) == {
        file.name: EXPECTED_REPORTS[file.name] for file in job.files
    }
    assert (run_dir / "_SUCCESS").exists()


def test_each_run_creates_new_output_directory(spark, text_dir, tmp_path):
    for _ in range(2):
        top_miners_job(spark, text_dir, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 2


def test_block_overhead_job_logs_ten_field_widths(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "tallyline"):
        block_overhead_job(spark, write_ledger(tmp_path, blocks=[block()] * 12))
    assert str([64] * 10) in caplog.text and str([512] * 10) in caplog.text


def test_monthly_mean_gas_filters_contracts_by_address_list(spark, text_dir):
    mean_gas_df = monthly_mean_gas_for_contracts(
        spark, text_dir, addresses=["twice", "twice", "thief"]
    )
    assert to_sorted_tuples(mean_gas_df) == [("08 17", 100.0)]


def test_resumed_run_writes_only_missing_reports(spark, text_dir, tmp_path):
    with crash_at_commit("scam_phishing"), pytest.raises(SimulatedCrash):
        all_reports_run(spark, text_dir, str(tmp_path))
    [run_dir] = tmp_path.iterdir()
    original_mtimes = {file: file.stat().st_mtime_ns for file in run_dir.glob("*.json")}
    assert "scam_top_ids" in read_published_reports(
        run_dir
    ) and "scam_phishing" not in read_published_reports(run_dir)
    assert not (run_dir / "_SUCCESS").exists()

    with pytest.raises(ValueError, match="was started on"):
        all_reports_run(spark, str(tmp_path), resume=str(run_dir))
    result = all_reports_run(spark, text_dir, resume=str(run_dir))
    assert read_published_reports(run_dir) == EXPECTED_REPORTS
    assert result.count() == sum(map(len, EXPECTED_REPORTS.values()))
    assert {
        file: file.stat().st_mtime_ns for file in original_mtimes
    } == original_mtimes
    assert (run_dir / "_SUCCESS").exists()


def test_run_with_corrupt_report_is_not_marked_complete(spark, text_dir, tmp_path):
    with crash_at_commit("top_miners"), pytest.raises(SimulatedCrash):
        all_reports_run(spark, text_dir, str(tmp_path))
    [run_dir] = tmp_path.iterdir()
    (run_dir / "top_miners.json").write_text('[["a", 5], ["b"')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        all_reports_run(spark, text_dir, resume=str(run_dir))
    assert not (run_dir / "_SUCCESS").exists()


def test_job_runs_from_module_entry_point(text_dir, tmp_path):
    subprocess.run(
        [sys.executable, "-m", "tallyline.jobs.top_contracts"],
        env=os.environ
        | {
            "TALLYLINE_INPUT": text_dir,
            "TALLYLINE_OUTPUT": str(tmp_path),
            "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell",
        },
        cwd=Path(tallyline.__file__).parents[1],
        check=True,
        timeout=300,
    )
    [run_dir] = tmp_path.iterdir()
    assert read_published_reports(run_dir) == {
        "top_contracts": EXPECTED_REPORTS["top_contracts"]
    }


def test_s3_settings_load_from_environment():
    # The endpoint and credentials are dummy values.
    settings = Settings.from_environment(
        {
            "TALLYLINE_INPUT": "s3a://in",
            "TALLYLINE_OUTPUT": "s3a://out",
            "TALLYLINE_S3_ENDPOINT": "store.example:9000",
            "TALLYLINE_S3_PATH_STYLE": "true",
            "TALLYLINE_S3_SSL": "false",
            "AWS_ACCESS_KEY_ID": "made-up-id",
            "AWS_SECRET_ACCESS_KEY": "made-up-secret",
        }
    )
    assert settings.spark_options().items() >= {
        ("spark.hadoop.fs.s3a.endpoint", "store.example:9000"),
        ("spark.hadoop.fs.s3a.path.style.access", "true"),
        ("spark.hadoop.fs.s3a.connection.ssl.enabled", "false"),
        ("spark.hadoop.fs.s3a.access.key", "made-up-id"),
        ("spark.hadoop.fs.s3a.secret.key", "made-up-secret"),
    }
    assert "made-up-secret" not in repr(settings)
    with pytest.raises(SystemExit, match="TALLYLINE_OUTPUT"):
        Settings.from_environment({"TALLYLINE_INPUT": "in"})
