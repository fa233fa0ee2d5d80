"""Running aggregates over groups of any size, the whole table included.

A window sends each of its groups to one task. Here a group that is larger than a task's share is
cut into consecutive slices, and the window runs within each slice. One extra row at the head of a
slice stands in for the other slices of its group, and is dropped afterwards.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyline import tuning
from tallyline.functions.columns import ColumnOrName, as_column
from tallyline.operators.slices import SLICE, RangeSlicer
from tallyline.storage.scratch import materialize

_IS_ROW = "_is_row"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate from the first row of a group to the row ``end`` places past the current one."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    end: int = Window.currentRow

    def over(self, name: str, window: WindowSpec) -> Column:
        """The aggregate of the column ``name``, which holds the value of each row."""
        return self.aggregate(name).over(_cumulative_frame(window, self.end))

    def carried(self, name: str, slices: WindowSpec) -> Column:
        """What a slice takes over from the others, where ``name`` holds the total of each."""
        if self.end == Window.unboundedFollowing:
            return self.over(name, slices) - F.coalesce(name, F.lit(0))
        return self.aggregate(name).over(_cumulative_frame(slices, -1))


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """The sum up to and including the row."""
    return RunningAggregate(value, F.sum)


def group_sum(value: ColumnOrName) -> RunningAggregate:
    """The sum over the whole group."""
    return RunningAggregate(value, F.sum, Window.unboundedFollowing)


def preceding_max(value: ColumnOrName) -> RunningAggregate:
    """The largest value on any earlier row; null if there is none."""
    return RunningAggregate(value, F.max, -1)


def preceding_min(value: ColumnOrName) -> RunningAggregate:
    """The smallest value on any earlier row; null if there is none."""
    return RunningAggregate(value, F.min, -1)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    descending: bool = False,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per ``keys`` (none for the whole table), taken in ``order``.

    ``rows`` is stored once and shuffled once. Ties in ``order`` are taken in no set order.
    """
    stored = materialize(rows)
    pieces = tuning.get_skew_split_count(rows.sparkSession)
    slicing = RangeSlicer(stored, keys, order, pieces, descending=descending)
    valued = stored.withColumns(
        {name: as_column(column.value) for name, column in columns.items()}
    )
    sorting = [F.desc(name) if descending else F.asc(name) for name in order]

    def aggregates(window: WindowSpec) -> dict[str, Column]:
        return {name: column.over(name, window) for name, column in columns.items()}

    if not slicing.is_needed:
        return valued.withColumns(
            aggregates(Window.partitionBy(*keys).orderBy(*sorting))
        )

    slices = Window.partitionBy(*keys).orderBy(SLICE)
    stand_ins = (
        slicing.assign(valued.filter(slicing.in_cut_group))
        .groupBy(*keys, SLICE)
        .agg(*(column.aggregate(name).alias(name) for name, column in columns.items()))
        # There is one row per slice, and the number of slices is bounded.
        .repartition(1)
        .withColumns(
            {name: column.carried(name, slices) for name, column in columns.items()}
        )
        .withColumn(_IS_ROW, F.lit(False))
    )
    return (
        slicing.assign(valued.withColumn(_IS_ROW, F.lit(True)))
        .unionByName(stand_ins, allowMissingColumns=True)
        .withColumns(
            aggregates(Window.partitionBy(*keys, SLICE).orderBy(_IS_ROW, *sorting))
        )
        .filter(_IS_ROW)
        .drop(_IS_ROW, SLICE)
    )


def _cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)
