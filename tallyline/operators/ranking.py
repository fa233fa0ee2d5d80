"""Top-k and full rankings. Ties are broken by ascending key, so results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.amounts import to_amount, negate_exact
from tallyline.functions.columns import ColumnOrName
from tallyline.operators.running import (
    RunningAggregate,
    running_sum,
    with_running_aggregates,
)


def top_k(df: DataFrame, k: int, measure: str, key: str) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, with the 1-based rank prepended as ``place``.

    Each task keeps its local top ``k``, and only the final ``k`` rows reach the ranking window.
    """
    order = [F.desc(measure), F.asc(key)]
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, k: int, group_cols: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first ``k`` rows of each group according to ``order``.

    Spark applies the limit in each task before the shuffle, so even a huge group shuffles at most
    ``k`` rows per task. This only applies up to a threshold; beyond it, use ``rank_by_measure``.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k > threshold:
        raise ValueError(f"k must be at most {threshold}")
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("_place", rank).filter(F.col("_place") <= k).drop("_place")


def rank_by_measure(
    df: DataFrame,
    measure: str,
    key: str,
    group_cols: Sequence[str] = (),
    **aggs: RunningAggregate,
) -> DataFrame:
    """Add ``place``, each row's 1-based rank within its group by descending ``measure``.

    ``aggs`` are additional running aggregates, computed in the same order and the same pass.
    """
    is_double = dict(df.dtypes)[measure] == "double"
    negated_measure = negate_exact(measure if is_double else to_amount(measure))
    return with_running_aggregates(
        df.withColumn("_falling", negated_measure),
        group_cols,
        ["_falling", key],
        place=running_sum(F.lit(1)),
        **aggs,
    ).drop("_falling")
