"""Test the physical plans of the published reports, which determine how they scale."""

import re
from itertools import pairwise
from unittest.mock import patch

import pytest

from tallyline import Ledger
from tallyline.catalog import QUERIES_BY_CATEGORY
from tallyline.jobs.all_reports import all_reports_run
from tallyline.loads.ingest import ingest_transactions
from tallyline.plans import headlines
from tallyline.plans.traffic import Traffic
from tallyline.sources.ingested import INGESTED_FOLDER_KEY
from tallyline.sources.layouts import TRANSACTIONS
from tests.builders import transaction, write_ledger
from tests.conditions import simulate_large_data, settings


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "query", QUERIES_BY_CATEGORY["Single results"], ids=lambda query: query.__name__
)
def test_report_aggregates_in_jvm_before_shuffle(spark, sample_dir, plan_of, query):
    # Without explicit addresses, this query scans eagerly; the next test covers that case.
    kwargs = (
        {"addresses": ["0xa"]}
        if query is headlines.monthly_mean_gas_for_contracts
        else {}
    )
    with simulate_large_data(spark):
        plan = plan_of(query(spark, sample_dir, **kwargs))
    nodes = re.findall(r"Exchange|HashAggregate|parquet \[line#", plan)
    scan_parents = [
        parent for parent, node in pairwise(nodes) if node.startswith("parquet")
    ]
    assert set(scan_parents) == {"HashAggregate"}
    assert not re.search("Python|Pandas|Broadcast|Cartesian", plan)
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) <= {
        "line:string",
        "address:string",
    }
    assert len(re.findall(r"Location: .*(transaction|block)_lines", plan)) == 1
    assert ("TakeOrderedAndProject" in plan) == query.__name__.startswith("top_")


@pytest.mark.parametrize(
    ("query", "n_scam_joins"),
    [(all_reports_run, 1), (headlines.monthly_mean_gas_for_contracts, 0)],
)
def test_query_reads_each_transaction_once(spark, sample_dir, query, n_scam_joins):
    rows_read = spark.sparkContext.accumulator(0)
    original_lines = Ledger.lines

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_and_count_lines(ledger, layout):
        df = original_lines(ledger, layout)
        return df.mapInArrow(count_rows, df.schema) if layout is TRANSACTIONS else df

    scam_join_patch = patch.object(
        Traffic, "scam_takings", autospec=True, side_effect=Traffic.scam_takings
    )
    with patch.object(
        Ledger, "lines", read_and_count_lines
    ), scam_join_patch as scam_join_spy:
        query(spark, sample_dir).collect()
    assert rows_read.value == Ledger(spark, sample_dir).lines(TRANSACTIONS).count()
    assert scam_join_spy.call_count == n_scam_joins


def test_small_scam_list_prefilters_transactions_with_broadcast_semi_join(
    spark, sample_dir, plan_of
):
    plan = plan_of(headlines.top_scam_ids(spark, sample_dir))
    assert re.search(r"BroadcastHashJoin .*LeftSemi", plan)


def test_ingested_table_scan_prunes_columns(spark, tmp_path, plan_of):
    input_dir = write_ledger(tmp_path / "input", transactions=[transaction()])
    ingest_transactions(spark, input_dir, str(tmp_path))
    with settings(spark, {INGESTED_FOLDER_KEY: str(tmp_path)}):
        plan = plan_of(headlines.monthly_mean_value(spark, input_dir))
    assert "ReadSchema: struct<value:decimal(38,0),block_timestamp:bigint>" in plan


def test_rejects_table_ingested_from_different_ledger(spark, tmp_path, sample_dir):
    input_dir = write_ledger(tmp_path / "input", transactions=[transaction()])
    ingest_transactions(spark, input_dir, str(tmp_path))
    with settings(spark, {INGESTED_FOLDER_KEY: str(tmp_path)}):
        assert headlines.monthly_tx_count(spark, f"file://{input_dir}/").count() == 1
        with pytest.raises(ValueError, match="was ingested from"):
            headlines.monthly_tx_count(spark, sample_dir)
