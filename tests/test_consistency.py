"""Test that results computed in different ways are consistent."""

from collections import Counter

import pytest

from tallyline.crosscheck import build_crosscheck_sql
from tallyline.jobs.all_reports import all_reports_run
from tallyline.loads.ingest import ingest_transactions
from tallyline.loads.scam_tables import scam_value_cube
from tallyline.plans import contracts, flows, headlines, network, quality, tokens
from tallyline.sources.ingested import INGESTED_FOLDER_KEY
from tests.builders import write_odd_ledger
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.conditions import simulate_large_data, settings


@pytest.fixture
def rows_of(spark, sample_dir):
    return lambda query, **options: to_sorted_tuples(
        query(spark, sample_dir, **options)
    )


@pytest.fixture(scope="module")
def ingested(spark, tmp_path_factory):
    """Ingest an edge-case ledger's transactions and return the ledger and output directories."""
    ledger_dir = write_odd_ledger(tmp_path_factory.mktemp("odd"), seed=3)
    output_dir = str(tmp_path_factory.mktemp("ingested"))
    ingest_transactions(spark, ledger_dir, output_dir)
    return ledger_dir, output_dir


def test_cube_and_monthly_series_sum_to_category_totals(rows_of):
    totals = {
        category: total for _, category, total in rows_of(headlines.top_scam_categories)
    }
    cube_totals = Counter()
    for _, category, _, _, total in rows_of(scam_value_cube):
        cube_totals[category] += int(total)
    assert dict(cube_totals.most_common(5)) == totals
    for category, monthly_query in [
        ("Scamming", headlines.monthly_scamming_value),
        ("Phishing", headlines.monthly_phishing_value),
        ("Fake ICO", headlines.monthly_fake_ico_value),
    ]:
        assert (
            sum(int(total) for _, total in rows_of(monthly_query))
            == cube_totals[category]
        )


def test_filtered_reports_cover_subset_of_all_months(rows_of):
    def get_months(query):
        return {(month[:2], month[-2:]) for month, _ in rows_of(query)}

    all_months = get_months(headlines.monthly_tx_count)
    contract_months = get_months(headlines.monthly_mean_contract_gas)
    assert (
        get_months(headlines.monthly_mean_gas_for_contracts)
        <= contract_months
        <= all_months
    )
    assert get_months(headlines.monthly_mean_gas_price) == all_months


def test_mean_gas_defaults_to_top_contracts_by_value(rows_of):
    top_addresses = [
        address for _, address, _ in rows_of(headlines.top_contracts_by_value)
    ]
    query = headlines.monthly_mean_gas_for_contracts
    assert rows_of(query) == rows_of(query, addresses=top_addresses)


def test_taint_shares_are_independent_of_partitioning(spark, sample_dir):
    def compute_taint_shares():
        return dict(
            to_sorted_tuples(
                network.scam_taint_shares(spark, sample_dir)["address", "taint_share"]
            )
        )

    baseline = compute_taint_shares()
    assert sum(0 < share < 1 for share in baseline.values()) > 100
    with simulate_large_data(spark, rows_per_task=1_000):
        assert compute_taint_shares() == pytest.approx(baseline, abs=1e-6)


@pytest.mark.parametrize(
    "query",
    [
        all_reports_run,
        contracts.contract_method_gas,
        flows.running_net_flow,
        quality.block_transaction_reconciliation,
        quality.late_line_restatement,
        quality.transaction_field_profile,
        tokens.monthly_token_transfers,
    ],
    ids=lambda query: query.__name__,
)
def test_ingested_and_raw_transactions_produce_same_results(spark, ingested, query):
    ledger_dir, output_dir = ingested
    with settings(spark, {INGESTED_FOLDER_KEY: output_dir}):
        assert_same_rows(
            query(spark, ledger_dir), run_sql(ledger_dir, build_crosscheck_sql(query))
        )
