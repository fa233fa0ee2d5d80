"""Sessionization: merge overlapping or nearby time intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.amounts import to_amount, sum_columns


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: int,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge each key's intervals (in whole seconds) that overlap or are at most ``max_gap`` apart.

    Returns the keys, the merged ``start`` and ``end``, and the sums of ``sum_cols``.

    Intervals starting in the same ``max_gap``-second bucket always share a session, so they are
    pre-aggregated. The window then sees at most one row per bucket and key, so its partition size
    is bounded by the time range regardless of how many rows a key has.
    """

    def merge_by(intervals: DataFrame, group_id: Column) -> DataFrame:
        return (
            intervals.groupBy(*keys, group_id.alias("_together"))
            .agg(
                F.min(start).alias(start),
                F.max(end).alias(end),
                *sum_columns(*sum_cols),
            )
            .drop("_together")
        )

    # Integer division truncates towards 0, so shift the buckets of negative times down by one.
    bucket = F.expr(f"`{start}` div {max_gap + 1} - int(`{start}` < 0)")
    window = Window.partitionBy(*keys).orderBy(start)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    sessionized = (
        merge_by(df, bucket)
        .withColumn("_opens", to_amount(start) - prev_max_end > max_gap)
        .withColumn("_interval", F.count_if("_opens").over(window))
    )
    return merge_by(sessionized, F.col("_interval"))
