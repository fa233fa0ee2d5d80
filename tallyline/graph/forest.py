"""Find the roots and longest chains of a forest whose trees can be millions of nodes deep.

Nodes are sorted by height, so that each chunk holds large subtrees. Each subtree is contracted to
one node of a much smaller forest, which pointer doubling resolves in logarithmic time.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.amounts import to_amount, negate_exact
from tallyline.graph.chunks import map_chunks
from tallyline.operators.joins import lookup_join
from tallyline.storage.scratch import RollingTable, materialize

_SUBTREE_NODE_SCHEMA = "node string, height bigint, parent string, piece string, enter bigint, leave bigint"


def longest_chains(nodes: DataFrame) -> DataFrame:
    """Return each node's ``root`` and whether it is on its tree's longest chain (``on_chain``).

    Expects distinct rows of ``node``, ``height`` and ``parent``. A parent link is valid only if the
    parent exists and its height is exactly one lower. The longest chain runs from the root to the
    tip, which is the highest node, with ties broken by the smaller ``node``.
    """
    sorted_nodes = (
        materialize(nodes.select("node", "height", "parent"))
        .repartitionByRange("height", "node")
        .sortWithinPartitions("height")
    )
    subtree_nodes = materialize(
        map_chunks(sorted_nodes, _split_into_subtrees, _SUBTREE_NODE_SCHEMA)
    )
    subtrees = _resolve_roots_and_tips(_summarize_subtrees(subtree_nodes))

    # The chain exits a subtree where the next subtree towards the tip attaches, or ends at the tip.
    tips = subtrees.where("piece = root").select("root", "tip")
    chain = lookup_join(subtrees, tips.toDF("root", "tree_tip"), "root").where(
        "tip = tree_tip"
    )
    exits = (
        chain.select("above", "hangs_at")
        .dropna()
        .union(tips.select("tip.piece", "tip.enter"))
    )
    subtree_exits = subtrees.select("piece", "root").join(
        exits.toDF("piece", "exit"), "piece", "left"
    )
    on_chain = F.expr("exit IS NOT NULL AND enter <= exit AND exit < leave")
    return subtree_nodes.join(subtree_exits, "piece").select(
        "node", "height", "root", on_chain.alias("on_chain")
    )


def _summarize_subtrees(subtree_nodes: DataFrame) -> DataFrame:
    """Return each subtree's local ``tip``, parent (``above``) and attach point (``hangs_at``)."""
    subtree_roots = subtree_nodes.where("node = piece").selectExpr(
        "piece", "parent AS node", "try_subtract(height, 1) AS height"
    )
    parents = subtree_nodes.selectExpr(
        "node", "height", "piece AS above", "enter AS hangs_at"
    )
    tip_candidate = F.struct(
        negate_exact(to_amount("height")).alias("depth"), "node", "piece", "enter"
    )
    return (
        lookup_join(subtree_roots, parents, ["node", "height"], "left")
        .select("piece", "above", "hangs_at")
        .join(
            subtree_nodes.groupBy("piece").agg(F.min(tip_candidate).alias("tip")),
            "piece",
        )
    )


def _resolve_roots_and_tips(subtrees: DataFrame) -> DataFrame:
    """Add each subtree's ``root`` and set ``tip`` to the best among it and its descendants.

    Each iteration doubles the distance of the ``root`` pointer and propagates tips up along it.
    """
    state_table = RollingTable()
    state = state_table.advance(
        subtrees.withColumns(
            {"root": F.coalesce("above", "piece"), "moving": F.col("above").isNotNull()}
        )
    )
    while not state.where("moving").isEmpty():
        descendant_tips = (
            state.groupBy("root").agg(F.min("tip")).toDF("piece", "offered")
        )
        state = state_table.advance(
            lookup_join(
                state, state.selectExpr("piece AS root", "root AS further"), "root"
            )
            .join(descendant_tips, "piece", "left")
            .selectExpr(
                "piece",
                "above",
                "hangs_at",
                "least(tip, offered) AS tip",
                "further AS root",
                "further != root AS moving",
            )
        )
    return state


def _split_into_subtrees(nodes: pd.DataFrame) -> pd.DataFrame:
    """Label each node with its topmost ancestor in the chunk and its depth-first index.

    Within a subtree, a node and its descendants have the indices in ``[enter, leave)``.
    """
    node_ids = nodes["node"].tolist()
    heights = nodes["height"].tolist()
    row_by_key = {key: row for row, key in enumerate(zip(node_ids, heights))}
    edges = [
        (row, row_by_key[parent, height - 1])
        for row, (parent, height) in enumerate(zip(nodes["parent"], heights))
        if (parent, height - 1) in row_by_key
    ]
    sizes = [1] * len(node_ids)
    for child, parent in reversed(edges):
        sizes[parent] += sizes[child]
    subtree_ids = node_ids.copy()
    entry_indices = [0] * len(node_ids)
    next_index = [1] * len(node_ids)
    for child, parent in edges:
        subtree_ids[child], entry_indices[child] = (
            subtree_ids[parent],
            next_index[parent],
        )
        next_index[child] = entry_indices[child] + 1
        next_index[parent] += sizes[child]
    exit_indices = [
        entry_index + size for entry_index, size in zip(entry_indices, sizes)
    ]
    return nodes.assign(piece=subtree_ids, enter=entry_indices, leave=exit_indices)
