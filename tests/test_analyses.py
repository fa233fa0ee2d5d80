"""Test analyses on small synthetic inputs against hand-calculated results."""

from itertools import pairwise

import pytest

from tallyline.plans import (
    blocks,
    contracts,
    flows,
    network,
    outcomes,
    quality,
    scams,
    tokens,
)
from tests.builders import (
    AUGUST_2017,
    DAY_SECONDS,
    block,
    contract,
    receipt,
    scam,
    encode_token_call,
    transaction,
    write_ledger,
)
from tests.compare import to_sorted_tuples


def make_transfer(sender, recipient, value=1, offset_seconds=0):
    return transaction(
        hash=f"{sender} {recipient} {value} {offset_seconds}",
        from_address=sender,
        to_address=recipient,
        value=value,
        block_timestamp=AUGUST_2017 + offset_seconds,
    )


def make_token_transaction(tx_hash, amount, token="token", **kwargs):
    return transaction(
        hash=tx_hash, to_address=token, input=encode_token_call(0xAB, amount, **kwargs)
    )


def test_token_transfer_totals_are_exact_regardless_of_approval_count(spark, tmp_path):
    lines = [
        make_token_transaction("repeated", 10**30),
        make_token_transaction("repeated", 10**30),
        make_token_transaction("largest", 9 * 10**37 + 1, method="0x0000feed"),
        make_token_transaction("oversized", 10**38),
        make_token_transaction("no token", 9, token="game"),
        *(
            make_token_transaction(f"approval {n}", 700, method="0x095ea7b3")
            for n in range(9)
        ),
    ]
    contract_records = [contract("token", is_token="True")] * 2 + [
        contract("game", is_token="False")
    ]
    ledger_dir = write_ledger(tmp_path, transactions=lines, contracts=contract_records)

    total = 9 * 10**37 + 10**30 + 1
    holder = f"0x{0xAB:040x}"
    assert to_sorted_tuples(tokens.monthly_token_transfers(spark, ledger_dir)) == [
        ("token", "2017-08", 3, 1, total, 1, 1)
    ]
    assert to_sorted_tuples(tokens.token_net_flows(spark, ledger_dir)) == [
        ("token", holder, 3, total, 0, 0, 1, total),
        ("token", "0xfrom", 0, 0, 3, total, 1, -total),
    ]
    approvals_df = tokens.token_net_flows(spark, ledger_dir, methods=["0x095ea7b3"])
    assert to_sorted_tuples(approvals_df.select("holder", "net")) == [
        (holder, 6_300),
        ("0xfrom", -6_300),
    ]


def test_defaults_to_standard_transfer_without_method_lookup_table(spark, tmp_path):
    lines = [
        make_token_transaction("one", 5),
        *(make_token_transaction(n, n, method="0x095ea7b3") for n in (700, 800)),
    ]
    (tmp_path / "transactions.csv").write_text("\n".join(lines))
    (tmp_path / "contracts.csv").write_text(contract("token", is_token="True"))
    assert to_sorted_tuples(
        tokens.monthly_token_transfers(spark, str(tmp_path))["n", "total"]
    ) == [(1, 5)]


def test_contract_creator_requires_unique_matching_sender(spark, tmp_path):
    def make_deployment(sender, block_number):
        return transaction(
            from_address=sender, to_address="", input="0x60", block_number=block_number
        )

    lines = [
        make_deployment("maker", 1),
        make_deployment("maker", 2),
        make_deployment("rival", 2),
    ]
    lines += [make_transfer("user", "first", 5), make_transfer("user", "disputed", 7)]
    contract_records = [
        contract("first"),
        contract("twin"),
        contract("disputed", block_number=2),
    ]
    ledger_dir = write_ledger(tmp_path, transactions=lines, contracts=contract_records)
    assert to_sorted_tuples(contracts.contract_creators(spark, ledger_dir)) == [
        ("maker", 2, 1, 1, 5)
    ]


def test_deposit_address_must_forward_funds_to_single_recipient(spark, tmp_path):
    forwarded_amounts = {
        "one": 90,
        "two": 100,
        "spender": 99,
        "saver": 1,
        "richer": 300,
    }
    lines = [
        make_transfer("user", address, 100)
        for address in (*forwarded_amounts, "early", "player", "victim")
    ]
    lines += [
        make_transfer(address, "exchange", value, 60)
        for address, value in forwarded_amounts.items()
    ] * 2
    lines += [
        make_transfer("spender", "shop"),
        make_transfer("early", "exchange", 100, -1),
    ]
    lines += [make_transfer("exchange", "trader"), make_transfer("trader", "exchange")]
    lines += [
        make_transfer("player", "game", 100),
        make_transfer("victim", "thief", 100),
    ]
    lookup_tables = {"contracts": [contract("game")], "scams": [scam("thief")]}
    ledger_dir = write_ledger(tmp_path, transactions=lines, **lookup_tables)
    assert to_sorted_tuples(flows.exchange_deposit_addresses(spark, ledger_dir)) == [
        ("one", "exchange", 1, 100, 90, 2),
        ("two", "exchange", 1, 100, 100, 2),
    ]


@pytest.mark.parametrize("ring", ["ab", "abc", "abcdefg"])
def test_circular_volume_is_limited_by_smallest_transfer_in_cycle(
    spark, tmp_path, ring
):
    lines = [
        *(make_transfer(*edge, 1_000_000) for edge in pairwise(ring)),
        make_transfer(ring[-1], "a", 1),
    ]
    volume_df = network.monthly_circular_volume(
        spark, write_ledger(tmp_path, transactions=lines)
    )
    assert to_sorted_tuples(volume_df.select("n_circular", "circular_total")) == [
        (len(ring), len(ring))
    ]


def test_holding_times_use_fifo_and_do_not_carry_shortfalls_forward(spark, tmp_path):
    lines = [
        make_transfer("mint", "a", 10),
        make_transfer("mint", "a", 30, 360 * DAY_SECONDS),
    ]
    lines += [
        make_transfer("a", "b", 20, 365 * DAY_SECONDS),
        make_transfer("a", "b", 50, 400 * DAY_SECONDS),
    ]
    lines += [
        make_transfer("mint", "a", 5, 430 * DAY_SECONDS),
        make_transfer("a", "b", 5, 432 * DAY_SECONDS),
    ]
    holding_times_df = flows.monthly_holding_times(
        spark, write_ledger(tmp_path, transactions=lines * 2)
    )
    assert to_sorted_tuples(holding_times_df) == [
        ("2017-08", 10, 0, 0, None),
        ("2018-07", 30, 0, 0, None),
        ("2018-08", 20, 20, 10, 185.0),
        ("2018-09", 50, 20, 0, 40.0),
        ("2018-10", 10, 5, 0, 2.0),
    ]


def test_failed_call_cost_uses_gas_from_latest_receipt(spark, tmp_path):
    lines = [
        transaction(hash=tx_hash, gas_price=10**20)
        for tx_hash in ("ok", "bad", "bad", "waiting")
    ]
    lines += [transaction(hash="bad", block_hash="0xabandoned")]
    receipts = [
        receipt("ok", gas_used=3),
        receipt("bad"),
        receipt("bad", gas_used=2, status=0),
    ]
    tables = {
        "transactions": lines,
        "receipts": receipts,
        "contracts": [contract("0xto")] * 2,
    }
    assert to_sorted_tuples(
        outcomes.failed_call_costs(spark, write_ledger(tmp_path, **tables))
    ) == [("2017-08", "0xto", 2, 1, 1, 0.5, 5 * 10**20, 2 * 10**20)]


def test_circular_volume_counts_only_cycles_completed_within_a_day(spark, tmp_path):
    lines = [
        make_transfer("a", "b", 10),
        make_transfer("b", "c", 10),
        make_transfer("c", "a", 10),
    ]
    lines += [make_transfer("c", "d", 20), make_transfer("d", "a", 50, DAY_SECONDS)]
    volume_df = network.monthly_circular_volume(
        spark, write_ledger(tmp_path, transactions=lines)
    )
    assert to_sorted_tuples(volume_df) == [("2017-08", 5, 100, 3, 30, 0.3)]


def test_abandoned_block_is_included_in_miner_stats_and_block_pace(spark, tmp_path):
    def make_block(block_hash, parent_hash, number, offset_seconds, miner="pool"):
        chain_fields = {
            "hash": block_hash,
            "parent_hash": parent_hash,
            "number": number,
        }
        return block(
            **chain_fields,
            miner=miner,
            size=5,
            difficulty=60,
            timestamp=AUGUST_2017 + offset_seconds,
        )

    chain = [
        make_block("a", "", 0, 0),
        make_block("b", "a", 1, 10),
        make_block("c", "b", 2, 30),
    ]
    ledger_dir = write_ledger(
        tmp_path, blocks=[*chain, *chain, make_block("fork", "a", 1, 15, "solo")]
    )
    assert to_sorted_tuples(blocks.miner_abandoned_blocks(spark, ledger_dir)) == [
        ("pool", 3, 0, 15, 0, 0.0),
        ("solo", 1, 1, 0, 5, 1.0),
    ]
    assert to_sorted_tuples(blocks.monthly_block_pace(spark, ledger_dir)) == [
        ("2017-08", 3, 15.0, 60.0, 4.0)
    ]


def test_payers_are_deduplicated_across_addresses_of_a_scam_report(spark, tmp_path):
    recipients_by_payer = {
        "both": "ab",
        "both too": "ab",
        "first": "a",
        "second": "bc",
        "": "a",
    }
    lines = [
        make_transfer(payer, address)
        for payer in recipients_by_payer
        for address in recipients_by_payer[payer]
    ]
    scam_records = [
        scam("a", id=1),
        scam("b", id=1),
        scam("b", id=2),
        scam("unpaid", id=3),
    ]
    ledger_dir = write_ledger(tmp_path, transactions=lines, scams=scam_records)
    result_df = scams.scam_lifetimes(spark, ledger_dir).select(
        "id", "n_payments", "n_payers"
    )
    assert to_sorted_tuples(result_df) == [(1, 7, 4), (2, 3, 3), (3, 0, 0)]


def test_audit_sample_deduplicates_lines(spark, tmp_path):
    lines = [transaction(nonce=n % 12) for n in range(600)]
    sample_df = quality.monthly_audit_sample(
        spark, write_ledger(tmp_path, transactions=lines)
    )
    line_numbers = {row.line_no for row in sample_df.collect()}
    assert len(line_numbers) == 10 and max(line_numbers) <= 12
