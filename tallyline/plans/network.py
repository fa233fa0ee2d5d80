"""Transfer graph analytics: centrality, clustering, circular flows and scam fund tracing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.amounts import count_and_total, safe_divide, sum_columns
from tallyline.functions.columns import coalesce_to_zero
from tallyline.functions.dates import format_month, utc_day, utc_month
from tallyline.graph.communities import louvain_communities
from tallyline.graph.components import connected_components
from tallyline.graph.cycles import (
    compute_cycle_volume_bounds,
    strongly_connected_components,
)
from tallyline.graph.edges import with_labels
from tallyline.graph.pagerank import pagerank
from tallyline.graph.taint import compute_taint_balances
from tallyline.graph.trails import earliest_arrivals
from tallyline.operators.joins import HotKeySalter, fits_broadcast, lookup_join
from tallyline.operators.versions import latest
from tallyline.plans.populations import (
    get_contract_addresses,
    get_scam_addresses,
    get_transfers,
)
from tallyline.sources.ledger import Ledger
from tallyline.storage.scratch import materialize

_DATE_CHARS = len("2017-08-01")


def address_pagerank(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the PageRank of each address in the transfer graph, using 20 iterations.

    Each distinct sender-recipient pair is one edge, regardless of transfer count or value.
    Dangling vertices (no outgoing edges) spread their ``score`` over all, so scores sum to 1.
    """
    edges = _build_edges(Ledger(spark, input_dir)).select("source", "target").distinct()
    return pagerank(edges).toDF("address", "score")


def address_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster non-contract addresses into connected components of the transfer graph.

    Contracts are excluded because they would connect unrelated users. Edge direction and time are
    ignored. Each address is returned with its cluster's smallest member and size.
    """
    ledger = Ledger(spark, input_dir)
    contracts = materialize(get_contract_addresses(ledger))
    can_broadcast = fits_broadcast(contracts)
    non_contract_edges = edges = materialize(
        _build_edges(ledger).select("source", "target").distinct()
    )
    for endpoint in ("source", "target"):
        salter = HotKeySalter(edges, endpoint)
        non_contract_edges = lookup_join(
            non_contract_edges,
            contracts.toDF(endpoint),
            endpoint,
            "left_anti",
            small=can_broadcast,
            hot=salter,
        )
    return connected_components(non_contract_edges).toDF(
        "address", "cluster_id", "cluster_size"
    )


def circular_flow_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find groups of addresses with same-day circular flows, a sign of wash trading.

    A group is a strongly connected component of one day's transfers, ignoring their order.
    Returns one row per ``day`` and member; ``group_id`` is the smallest member.
    """
    edges = _build_daily_edges(Ledger(spark, input_dir)).select(
        "part", "source", "target"
    )
    return strongly_connected_components(edges.distinct()).select(
        F.substring("vertex", 1, _DATE_CHARS).cast("date").alias("day"),
        F.substr("vertex", F.lit(_DATE_CHARS + 1)).alias("address"),
        F.substr("component", F.lit(_DATE_CHARS + 1)).alias("group_id"),
        F.col("size").alias("group_size"),
    )


def monthly_circular_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the monthly volume of circular transfers as an indicator of wash trading.

    ``n_circular`` counts transfers with both endpoints in one of that day's
    ``circular_flow_groups``. ``circular_total`` includes only value that could have returned: each
    edge is capped by its sender's inflow from the group and its recipient's outflow to it, and each
    member contributes the minimum of its inflow and outflow. This is exact for a simple cycle and
    an upper bound where cycles overlap. ``n`` and ``total`` cover all transfers; as in the
    published reports, rows are not deduplicated.
    """
    edges = materialize(
        _build_daily_edges(Ledger(spark, input_dir))
        .groupBy("part", "source", "target", utc_month())
        .agg(*count_and_total())
    )
    components = materialize(
        strongly_connected_components(edges).select("vertex", "component")
    )
    internal_edges = with_labels(edges, components).filter(
        "source_label = target_label"
    )
    internal_edges = materialize(
        internal_edges.select("month", "source", "target", "n", "total")
    )
    outgoing_counts = internal_edges.groupBy(
        "month", F.col("source").alias("vertex")
    ).agg(*sum_columns("n"))
    circular_totals = (
        outgoing_counts.join(compute_cycle_volume_bounds(internal_edges), "vertex")
        .groupBy("month")
        .agg(F.sum("n").alias("n_circular"), F.sum("volume").alias("circular_total"))
    )
    return (
        edges.groupBy("month")
        .agg(*sum_columns("n", "total"))
        .join(circular_totals, "month", "left")
        .select(
            format_month(),
            "n",
            "total",
            *coalesce_to_zero("n_circular", "circular_total")
        )
        .withColumn("circular_share", safe_divide("circular_total", "total"))
    )


def scam_fund_tracing(
    spark: SparkSession, input_dir: str, *, max_hops: int = 5
) -> DataFrame:
    """Find addresses reachable from scam addresses within ``max_hops`` time-ordered transfers.

    Timestamps along a path must be non-decreasing; amounts are not compared. For each reached
    address that is not on the scam list, ``hops`` is the shortest path length and
    ``first_reached`` is the earliest arrival time over all paths.
    """
    ledger = Ledger(spark, input_dir)
    edges = _build_edges(ledger).withColumnRenamed("block_timestamp", "time")
    arrivals = earliest_arrivals(edges, get_scam_addresses(ledger), max_hops)
    return arrivals.toDF("address", "hops", "first_reached")


def scam_taint_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the share of each address's balance that originates from scams.

    Everything a scam address holds or sends is tainted; other addresses propagate taint in
    proportion to their balance at the time. Transactions are deduplicated to their latest version.
    Balances come from transfers only, excluding fees and mining rewards; a non-scam address with
    no balance has a share of 0.
    """
    ledger = Ledger(spark, input_dir)
    scam_addresses = materialize(
        get_scam_addresses(ledger).withColumn("listed", F.lit(True))
    )
    order_columns = ["block_timestamp", "block_number", "transaction_index", "line_no"]
    edges = _build_edges(ledger).filter("hash != ''").fillna(0, order_columns)
    latest_edges = latest(
        edges, ["hash"], ["source", "target", "value", *order_columns]
    ).drop("hash")
    flagged_edges = lookup_join(
        latest_edges, scam_addresses.toDF("source", "dirty"), "source", "left"
    )
    return (
        compute_taint_balances(flagged_edges.fillna(False, "dirty"), order_columns)
        .withColumnRenamed("vertex", "address")
        .join(scam_addresses, "address", "left")
        .fillna(False, "listed")
        .withColumn("tainted", F.expr("if(listed, holdings, tainted)"))
        .withColumn(
            "taint_share",
            F.coalesce(
                safe_divide("tainted", "holdings"), F.col("listed").cast("double")
            ),
        )
        .select(
            "address",
            "listed",
            "holdings",
            "tainted",
            "taint_share",
            "tainted_received",
        )
    )


def address_communities(
    spark: SparkSession, input_dir: str, *, min_gain: float = 0.001
) -> DataFrame:
    """Detect Louvain communities, each identified by its most active address (e.g. an exchange).

    Edges are undirected and weighted by the number of transfers between two addresses. The
    algorithm continues while a local-move pass or an aggregation level improves modularity by more
    than ``min_gain``; with 0 it runs until there is no further improvement.
    """
    weighted_edges = _build_edges(Ledger(spark, input_dir)).withColumn(
        "weight", F.lit(1)
    )
    communities = louvain_communities(weighted_edges, min_gain)
    return communities.toDF("address", "community_id", "community_size")


def _build_edges(ledger: Ledger) -> DataFrame:
    return get_transfers(ledger).withColumnsRenamed(
        {"sender": "source", "recipient": "target"}
    )


def _build_daily_edges(ledger: Ledger) -> DataFrame:
    """Build edges with one subgraph (``part``) per day, using date-prefixed addresses as vertices."""
    date_prefix = utc_day().cast("string")
    return _build_edges(ledger).withColumns(
        {
            "part": F.unix_date(utc_day()).cast("bigint"),
            "source": F.concat(date_prefix, "source"),
            "target": F.concat(date_prefix, "target"),
        }
    )
