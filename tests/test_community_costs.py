"""Test the shuffle cost of community detection when no table is small enough to broadcast."""

from itertools import combinations

from tallyline.graph.communities import louvain_communities
from tests.compare import to_sorted_tuples
from tests.conditions import simulate_large_data
from tests.costs import measured

COLUMNS = ["source", "target", "weight"]


def test_edges_are_shuffled_once_per_iteration(spark, tmp_path):
    ring_edges = [
        (n, (n + step) % 300, 1) for n in range(300) for step in range(7, 147, 7)
    ]
    pair_edges = [(n, n + 1, 1_000) for n in range(0, 300, 2)]
    edges_df = spark.createDataFrame(ring_edges + pair_edges, COLUMNS)

    with simulate_large_data(spark, rows_per_task=1_000), measured(
        spark, tmp_path
    ) as metrics:
        actual = to_sorted_tuples(louvain_communities(edges_df))
    assert actual == [(n, n - n % 2, 2) for n in range(300)]
    n_directed_edges = 2 * len(ring_edges + pair_edges)
    assert n_directed_edges < metrics.shuffled_rows < 16 * n_directed_edges


def test_splitting_hub_edges_across_tasks_preserves_communities(spark):
    cliques = [[f"{letter}{n}" for n in range(8)] for letter in "abcd"]
    edges = [(*pair, 2) for clique in cliques for pair in combinations(clique, 2)]
    edges += [("hub", node, 1) for clique in [*cliques, cliques[2]] for node in clique]
    edges_df = spark.createDataFrame(
        [*edges, ("hub", "hub", 3), ("a0", "a0", 1)], COLUMNS
    )

    with simulate_large_data(spark, rows_per_task=20):
        actual = to_sorted_tuples(louvain_communities(edges_df))
    expected = {node: (clique[0], 8) for clique in cliques for node in clique}
    expected |= dict.fromkeys(["hub", *cliques[2]], ("hub", 9))
    assert actual == sorted((node, *community) for node, community in expected.items())
