"""Test graph operators against sequential references, with graphs that exceed the per-task row limit."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from tallyline import tuning
from tallyline.graph.communities import louvain_communities
from tallyline.graph.components import connected_components
from tallyline.graph.cycles import strongly_connected_components
from tallyline.graph.forest import longest_chains
from tallyline.graph.pagerank import pagerank
from tallyline.graph.taint import compute_taint_balances
from tallyline.graph.trails import earliest_arrivals
from tallyline.plans.network import address_communities, scam_taint_shares
from tests.builders import (
    AUGUST_2017,
    scam,
    transaction,
    write_ledger,
    write_odd_ledger,
)
from tests.compare import query_typed_lines, to_sorted_tuples
from tests.conditions import simulate_large_data, settings


def compute_reachability(edges):
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    reachable = {}
    for start in {vertex for edge in edges for vertex in edge}:
        reachable[start], frontier = set(), {start}
        while frontier:
            reachable[start] |= frontier
            frontier = {
                target for vertex in frontier for target in successors[vertex]
            } - reachable[start]
    return reachable


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(6)
    edges = [(n, n + 1) for n in range(600)] + [(1_200, n) for n in range(1_000, 1_200)]
    edges += [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(150)
    ]
    edges += [(-5, -5), (0, 1)]
    rng.shuffle(edges)
    components = compute_reachability(edges + [edge[::-1] for edge in edges])

    with settings(spark, {tuning.ROWS_PER_TASK_KEY: 20}):
        result = connected_components(
            spark.createDataFrame(edges, "source bigint, target bigint")
        )
    assert to_sorted_tuples(result) == sorted(
        (v, min(c), len(c)) for v, c in components.items()
    )


def test_vertex_ids_differing_only_after_nul_are_distinct(spark):
    edges_df = spark.createDataFrame(
        [("a\0b", "x"), ("a\0c", "y")], ["source", "target"]
    )
    assert [row.size for row in connected_components(edges_df).collect()] == [2] * 4


@pytest.mark.parametrize("rows_per_task", [25, 10_000])
def test_strongly_connected_components_in_large_and_small_subgraphs(
    spark, rows_per_task
):
    rng = random.Random(7)
    subgraphs = [
        [(f"ring{n}", f"ring{(n + 1) % 150}") for n in range(150)],
        [(f"line{n}", f"line{n + 1}") for n in range(40)],
        [(f"mesh{rng.randrange(70)}", f"mesh{rng.randrange(70)}") for _ in range(100)],
        [
            ("a", "b"),
            ("b", "a"),
            ("b", "é"),
            ("é", "😀"),
            ("😀", "é"),
            ("loop", "loop"),
        ],
    ]
    reachable = compute_reachability(
        [edge for subgraph in subgraphs for edge in subgraph]
    )
    components = {
        v: {other for other in reachable[v] if v in reachable[other]} for v in reachable
    }
    rows = [
        (part_id, *edge)
        for part_id, subgraph in enumerate(subgraphs)
        for edge in subgraph
    ]

    with settings(spark, {tuning.ROWS_PER_TASK_KEY: rows_per_task}):
        result = strongly_connected_components(
            spark.createDataFrame(rows, ["part", "source", "target"])
        )
    assert to_sorted_tuples(result) == sorted(
        (v, min(c), len(c)) for v, c in components.items() if len(c) > 1
    )


def test_longest_chains_with_long_forks_ties_and_broken_links(spark):
    rng = random.Random(8)
    nodes = {f"m{n}": (n, f"m{n - 1}") for n in range(400) if n != 250}
    nodes |= {
        f"fork{n}": (n, f"fork{n - 1}" if n > 50 else "m49") for n in range(50, 200)
    }
    nodes |= {f"a{n}": (n, f"a{n - 1}" if n > 380 else "m379") for n in range(380, 400)}
    nodes |= {f"crowd{n}": (11, "m10") for n in range(200)}
    nodes |= {"skips": (7, "m5"), "own": (3, "own"), "lowest": (-(2**63), "m1")}
    for i in range(200):
        parent = rng.choice(list(nodes))
        nodes[f"twig{i}"] = (nodes[parent][0] + 1, parent)

    def get_path_to_root(node):
        height, parent = nodes[node]
        has_valid_parent = parent in nodes and nodes[parent][0] == height - 1
        return [node, *(get_path_to_root(parent) if has_valid_parent else [])]

    tip_by_root = {}
    for node in sorted(nodes, key=lambda name: (-nodes[name][0], name)):
        tip_by_root.setdefault(get_path_to_root(node)[-1], node)
    chain_nodes = {
        node for tip in tip_by_root.values() for node in get_path_to_root(tip)
    }
    rows = [(node, *link) for node, link in nodes.items()]

    with simulate_large_data(spark):
        result = to_sorted_tuples(
            longest_chains(spark.createDataFrame(rows, ["node", "height", "parent"]))
        )
    assert result == sorted(
        (n, nodes[n][0], get_path_to_root(n)[-1], n in chain_nodes) for n in nodes
    )


def test_pagerank_redistributes_dangling_vertex_scores(spark):
    rng = random.Random(9)
    edges = {("hub", f"v{n}") for n in range(80)}
    edges |= {
        (f"v{rng.randrange(40)}", rng.choice(["hub", "v50", "v51"])) for _ in range(60)
    }
    out_degree = Counter(source for source, _ in edges)
    vertices = {vertex for edge in edges for vertex in edge}
    scores = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(4):
        dangling_mass = sum(scores[vertex] for vertex in vertices - set(out_degree))
        prev_scores, scores = scores, dict.fromkeys(
            vertices, (0.15 + 0.85 * dangling_mass) / len(vertices)
        )
        for source, target in edges:
            scores[target] += 0.85 * prev_scores[source] / out_degree[source]

    with simulate_large_data(spark):
        result = pagerank(
            spark.createDataFrame(list(edges), ["source", "target"]), iterations=4
        )
    assert dict(to_sorted_tuples(result)) == pytest.approx(scores, rel=1e-12)


def test_earliest_arrivals_respect_time_order_and_consider_longer_paths(spark):
    edges = [
        ("origin", "far", 90),
        ("origin", "a", 10),
        ("a", "too early", 9),
        ("a", "far", 10),
        ("far", "beyond", 20),
        ("beyond", "too far", 30),
        ("a", "origin", 50),
    ]
    edges_df = spark.createDataFrame(edges, ["source", "target", "time"])
    result = earliest_arrivals(
        edges_df, spark.createDataFrame([("origin",)]), max_hops=3
    )
    assert to_sorted_tuples(result) == [("a", 1, 10), ("beyond", 3, 20), ("far", 1, 10)]


def test_louvain_recovers_planted_communities(spark):
    rng = random.Random(10)
    groups = [[f"{letter}{n:02}" for n in range(25)] for letter in "abcdef"]
    edges = [(group[0], member, 3) for group in groups for member in group[1:]]
    intra_group_pairs = [pair for group in groups for pair in combinations(group, 2)]
    edges += [(*pair, 1) for pair in intra_group_pairs if rng.random() < 0.2]
    edges += [
        (rng.choice(group_a), rng.choice(group_b), 1)
        for group_a, group_b in combinations(groups, 2)
    ]
    edges += [("x", "y", 1)]

    result = louvain_communities(
        spark.createDataFrame(edges, ["source", "target", "weight"])
    )
    expected = [(member, group[0], 25) for group in groups for member in group]
    assert to_sorted_tuples(result) == [*expected, ("x", "x", 2), ("y", "x", 2)]


@pytest.mark.parametrize(
    ("kind", "least_modularity"), [("sample", 0.343), ("odd", 0.1)]
)
def test_communities_cover_all_addresses_and_exceed_min_modularity(
    spark, sample_dir, tmp_path, kind, least_modularity
):
    ledger_dir = sample_dir if kind == "sample" else write_odd_ledger(tmp_path)
    rows = address_communities(spark, ledger_dir).collect()
    membership = {row.address: row.community_id for row in rows}
    transfers = query_typed_lines(
        ledger_dir, "SELECT from_address, to_address FROM transfers"
    )
    edges = [tuple(row.values()) for row in transfers]
    assert len(rows) == len(membership) and set(membership) == {
        vertex for edge in edges for vertex in edge
    }
    assert {row[1:] for row in rows} == set(Counter(membership.values()).items())

    volumes = Counter(membership[vertex] for edge in edges for vertex in edge)
    internal_fraction = sum(
        membership[source] == membership[target] for source, target in edges
    ) / len(edges)
    expected_fraction = sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )
    assert internal_fraction - expected_fraction > least_modularity


@pytest.mark.parametrize("rows_per_task", [60, 10_000])
def test_partitioned_taint_matches_sequential_reference(spark, rows_per_task):
    rng = random.Random(11)
    vertices = ["hub"] * 15 + [f"v{n}" for n in range(30)]
    pairs = [pair for _ in range(500) if len(set(pair := rng.sample(vertices, 2))) == 2]
    rows = [
        (n, *pair, rng.randint(1, 1_000), pair[0] == "v0")
        for n, pair in enumerate(pairs)
    ]
    balances = Counter()
    tainted = Counter()
    taint_received = Counter()
    for _, source, target, value, is_taint_source in rows:
        taint_sent = tainted[source] * value / max(balances[source], value)
        balances[source], tainted[source] = (
            max(balances[source] - value, 0),
            tainted[source] - taint_sent,
        )
        balances[target] += value
        tainted[target] += value if is_taint_source else taint_sent
        taint_received[target] += value if is_taint_source else taint_sent

    transfers_df = spark.createDataFrame(
        rows, ["time", "source", "target", "value", "dirty"]
    )
    with settings(spark, {tuning.ROWS_PER_TASK_KEY: rows_per_task}):
        result = to_sorted_tuples(compute_taint_balances(transfers_df, ["time"]))
    assert [row[0] for row in result] == sorted(balances)
    for vertex, *amounts in result:
        assert amounts == pytest.approx(
            [balances[vertex], tainted[vertex], taint_received[vertex]]
        )


@pytest.mark.parametrize("rows_per_task", [3, 10, 1_000])
def test_large_tainted_balance_does_not_mask_small_transfers(
    spark, tmp_path, rows_per_task
):
    transfers = [("thief", "hoard", 10**24), ("mint", "x", 100)]
    for hop in pairwise(["thief", *"abcdef"]):
        transfers += [(*hop, 10**17), *[("x", "hoard", 1)] * 9]
    lines = [
        transaction(
            hash=n,
            from_address=a,
            to_address=b,
            value=v,
            block_timestamp=AUGUST_2017 + n,
        )
        for n, (a, b, v) in enumerate(transfers)
    ]
    ledger_dir = write_ledger(tmp_path, transactions=lines, scams=[scam("thief")])
    with settings(spark, {tuning.ROWS_PER_TASK_KEY: rows_per_task}):
        last_hop_df = scam_taint_shares(spark, ledger_dir).filter("address = 'f'")
        assert to_sorted_tuples(last_hop_df.select("holdings", "taint_share")) == [
            (10**17, 1.0)
        ]


def test_taint_propagates_proportionally_and_only_forward_in_time(spark, tmp_path):
    transfers = [
        ("mixer", "early", 10),
        ("victim", "thief", 100),
        ("thief", "mixer", 60),
        ("honest", "mixer", 180),
        ("mixer", "shop", 40),
    ]
    lines = [
        transaction(
            hash=n,
            from_address=a,
            to_address=b,
            value=v,
            block_timestamp=AUGUST_2017 + n,
        )
        for n, (a, b, v) in enumerate(transfers)
    ]
    ledger_dir = write_ledger(
        tmp_path, transactions=[*lines, lines[2], None], scams=[scam("thief")]
    )
    shares_df = scam_taint_shares(spark, ledger_dir).select(
        "address", "holdings", "taint_share"
    )
    assert to_sorted_tuples(shares_df) == [
        ("early", 10, 0),
        ("honest", 0, 0),
        ("mixer", 200, pytest.approx(0.25)),
        ("shop", 40, pytest.approx(0.25)),
        ("thief", 40, 1),
        ("victim", 0, 0),
    ]
