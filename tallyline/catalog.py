"""Registry of queries that can be run by name. Each takes a session and an input directory."""

from tallyline.jobs import (
    all_reports,
    block_overhead,
    contract_gas,
    monthly_gas_price,
    monthly_transactions,
    scam_categories,
    scam_report,
    top_contracts,
    top_miners,
    watched_contract_gas,
)
from tallyline.loads import (
    exports,
    ingest,
    merges,
    quarantine,
    scam_tables,
    settlements,
    totals,
)
from tallyline.models import (
    anomalies,
    gas_estimates,
    price_forecast,
    scam_scoring,
    segments,
)
from tallyline.plans import (
    activity,
    blocks,
    contracts,
    estimates,
    flows,
    gas,
    headlines,
    network,
    outcomes,
    quality,
    scams,
    tokens,
)
from tallyline.streaming import feeds, gauges, sessions

QUERIES_BY_CATEGORY = {
    "Report jobs": (
        monthly_transactions.monthly_transactions_job,
        top_contracts.top_contracts_job,
        top_miners.top_miners_job,
        monthly_gas_price.monthly_gas_price_job,
        contract_gas.contract_gas_job,
        watched_contract_gas.watched_contract_gas_job,
        scam_report.scam_report_job,
        scam_categories.scam_categories_job,
        block_overhead.block_overhead_job,
        all_reports.all_reports_run,
    ),
    "Single results": (
        headlines.monthly_tx_count,
        headlines.monthly_mean_value,
        headlines.top_contracts_by_value,
        headlines.top_miners_by_size,
        headlines.monthly_mean_gas_price,
        headlines.monthly_mean_contract_gas,
        headlines.monthly_mean_gas_for_contracts,
        headlines.top_scam_ids,
        headlines.top_scam_categories,
        headlines.monthly_scamming_value,
        headlines.monthly_phishing_value,
        headlines.monthly_fake_ico_value,
        headlines.sha3_uncles_overhead,
        headlines.logs_bloom_overhead,
    ),
    "Loads and exports": (
        ingest.ingest_transactions,
        ingest.ingest_blocks,
        ingest.ingest_contracts,
        quarantine.rejected_lines,
        merges.merge_transactions,
        merges.scam_list_upsert,
        totals.incremental_monthly_totals,
        totals.incremental_contract_totals,
        settlements.settle_transactions,
        settlements.owner_flow_report,
        scam_tables.scam_value_cube,
        scam_tables.scam_status_history,
        exports.export_recipient_totals,
        exports.watched_address_statements,
        exports.slim_block_export,
        exports.miner_size_ranking,
    ),
    "Streams": (
        feeds.stream_ingest_once,
        feeds.stream_scam_alerts,
        feeds.stream_transactions_with_miners,
        gauges.stream_monthly_transactions,
        gauges.stream_gas_price_windows,
        gauges.stream_top_contracts,
        sessions.stream_sender_sessions,
    ),
    "Data quality": (
        quality.guard_populations,
        quality.transaction_field_profile,
        quality.block_field_profile,
        quality.quoted_contract_recovery,
        quality.join_fanout_audit,
        quality.late_line_restatement,
        quality.block_transaction_reconciliation,
        quality.missing_block_ranges,
        quality.sender_nonce_gaps,
        quality.monthly_audit_sample,
    ),
    "Traffic and gas": (
        activity.monthly_growth,
        activity.daily_activity_trend,
        activity.recipient_kind_mix,
        activity.monthly_active_addresses,
        activity.sender_cohort_retention,
        gas.gas_price_percentiles,
        gas.gas_price_by_hour_of_week,
        gas.gas_overpayments,
    ),
    "Blocks and miners": (
        blocks.corrected_column_overhead,
        blocks.miner_concentration,
        blocks.miner_fee_income,
        blocks.miner_streaks,
        blocks.block_fill_and_gas_price,
        blocks.main_chain_blocks,
        blocks.miner_abandoned_blocks,
        blocks.monthly_block_pace,
    ),
    "Contracts and tokens": (
        contracts.top_contracts_gas_comparison,
        contracts.monthly_top_contracts,
        contracts.gas_guzzlers,
        contracts.contract_method_gas,
        outcomes.failed_call_costs,
        contracts.contract_lifecycle,
        contracts.bytecode_families,
        contracts.contract_creators,
        tokens.monthly_token_transfers,
        tokens.token_net_flows,
    ),
    "Flows and networks": (
        flows.recipient_value_ranking,
        flows.address_net_flows,
        flows.running_net_flow,
        flows.round_trip_transfers,
        flows.monthly_holding_times,
        flows.exchange_deposit_addresses,
        network.address_pagerank,
        network.address_clusters,
        network.circular_flow_groups,
        network.monthly_circular_volume,
        network.scam_fund_tracing,
        network.scam_taint_shares,
        network.address_communities,
    ),
    "Scams": (
        scams.scam_category_trend,
        scams.scam_lifetimes,
        scams.scam_victim_losses,
        scams.scam_value_by_status,
        scams.scam_cash_out_targets,
        scams.scam_matches_missed,
        scams.scam_campaigns,
    ),
    "Estimates": (
        estimates.approx_active_senders,
        estimates.approx_value_quantiles,
        estimates.frequent_recipients,
        estimates.approx_shared_senders,
    ),
    "Models": (
        anomalies.unusual_transactions,
        gas_estimates.gas_estimator,
        price_forecast.gas_price_forecast,
        scam_scoring.scam_address_scoring,
        segments.contract_usage_segments,
    ),
}

QUERIES = {
    query.__name__: query
    for queries in QUERIES_BY_CATEGORY.values()
    for query in queries
}

# These queries write to the output directory themselves; the others only return a DataFrame.
SELF_PUBLISHING_QUERIES = (
    *QUERIES_BY_CATEGORY["Report jobs"],
    *QUERIES_BY_CATEGORY["Loads and exports"],
    *QUERIES_BY_CATEGORY["Streams"],
)
