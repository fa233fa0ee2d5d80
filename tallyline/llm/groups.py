"""Grouping of duplicates into connected components, each with a representative row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline import tuning
from tallyline.graph.components import connected_components
from tallyline.llm.corpus import store
from tallyline.llm.joins import salted_join


def select_representatives(items: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``component`` and representative id of each duplicated or connected ``item``.

    ``items`` is a materialized table of distinct contents, each with its row count (``n_rows``)
    and minimum id (``first``). ``edges`` is a materialized table of (``source``, ``target``) item
    pairs. A component is identified by its minimum item, and its representative (``leader``) is
    its minimum id. Items missing from the result are singletons.
    """
    n_tasks = tuning.compute_task_count(edges.sparkSession, edges.count())
    components = connected_components(
        edges.select("source", "target").coalesce(n_tasks)
    )
    members = store(
        items.join(components, F.col("item") == F.col("vertex"), "left")
        .filter("n_rows > 1 OR component IS NOT NULL")
        .select("item", "first", F.coalesce("component", "item").alias("component"))
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    return store(salted_join(members, representatives, "component").drop("first"))
