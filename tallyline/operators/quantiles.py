"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.running import group_sum, running_sum, with_running_aggregates


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Return the row count ``n`` and one column per named percentile for each key.

    Uses the nearest-rank method: the value at position ``ceil(n * percent / 100)`` in ascending
    order, which always occurs in the data. Spark's ``percentile`` would collect a group's distinct
    values in one task, as doubles; this counts each value and accumulates the counts in slices.
    """
    counts = df.groupBy(*keys, value).agg(F.count("*").alias("copies"))
    cumulative_counts = with_running_aggregates(
        counts, keys, [value], reached=running_sum("copies"), n=group_sum("copies")
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.max("n").alias("n"),
        *(
            F.min(
                F.when(F.col("reached") * 100 >= F.col("n") * percent, F.col(value))
            ).alias(name)
            for name, percent in percentiles.items()
        ),
    )
