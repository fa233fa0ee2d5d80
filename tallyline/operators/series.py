"""Time series with one row per day or month, which are small enough for unpartitioned windows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_periods(series: DataFrame, period_col: str) -> DataFrame:
    """Add the missing periods between the first and the last, with 0 in every other column.

    ``period_col`` holds a date or a month number. Each row is exploded to fill the gap after it,
    so ``series`` is evaluated only once.
    """
    current = F.col(period_col)
    gap_end = F.coalesce(
        F.lead(period_col).over(Window.orderBy(period_col)) - 1, current
    )
    measure_cols = [name for name in series.columns if name != period_col]
    return (
        series.withColumn("_gap_end", gap_end)
        .withColumn("_period", F.explode(F.sequence(current, "_gap_end")))
        .select(
            *(
                F.when(F.col("_period") == current, F.col(name))
                .otherwise(0)
                .alias(name)
                for name in measure_cols
            ),
            F.col("_period").alias(period_col),
        )
    )
