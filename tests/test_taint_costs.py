"""Test that balances and taint are correct across many slices, at a cost linear in transfer count."""

import random
from collections import Counter

from tallyline.graph.taint import compute_taint_balances
from tallyline.operators.balances import build_balance_entries
from tests.compare import to_sorted_tuples
from tests.conditions import simulate_large_data
from tests.costs import measured


def test_cost_per_transfer_does_not_grow_with_slice_count(spark, tmp_path):
    def measure_rows_per_transfer(hops, chains=200):
        rows = [
            (n, f"v{n}", f"v{n + chains}", 10, n < chains) for n in range(hops * chains)
        ]
        transfers_df = spark.createDataFrame(
            rows, ["time", "source", "target", "value", "dirty"]
        )
        with simulate_large_data(spark, rows_per_task=chains), measured(
            spark, tmp_path
        ) as costs:
            final_balances = to_sorted_tuples(
                compute_taint_balances(transfers_df, ["time"]).filter("holdings > 0")
            )
        assert final_balances == sorted(
            (row[2], 10, 10.0, 10.0) for row in rows[-chains:]
        )
        return (costs.shuffled_rows + costs.written_rows) / len(rows)

    assert measure_rows_per_transfer(hops=9) < 1.1 * measure_rows_per_transfer(hops=3)


def test_balance_entries_use_single_shuffle_on_skewed_graph(spark, tmp_path):
    rng = random.Random(12)
    vertices = ["hub"] * 60 + ["pool"] * 40 + [f"v{n}" for n in range(400)]
    edges = [
        edge for _ in range(2_000) if len(set(edge := rng.sample(vertices, 2))) == 2
    ]
    rows = [(n, *edge, rng.randint(1, 1_000)) for n, edge in enumerate(edges)]
    balances = Counter()
    received = Counter()
    external_inflow = Counter()
    expected = []
    for time, source, target, value in rows:
        external_inflow[source] += max(value - balances[source], 0)
        received[target] += value
        expected += [
            (time, v, balances[v], received[v], external_inflow[v])
            for v in (source, target)
        ]
        balances[source], balances[target] = (
            max(balances[source] - value, 0),
            balances[target] + value,
        )

    transfers_df = spark.createDataFrame(rows, ["time", "source", "target", "value"])
    with measured(spark, tmp_path) as costs:
        entries_df = build_balance_entries(transfers_df, ["time"])
        actual = to_sorted_tuples(
            entries_df.select("time", "vertex", "held", "received", "from_outside")
        )
    assert actual == sorted(expected)
    assert len(expected) <= costs.shuffled_rows < 1.5 * len(expected)
