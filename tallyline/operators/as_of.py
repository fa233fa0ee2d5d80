"""As-of join that matches each row to its previous or next event without a range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.running import (
    preceding_max,
    preceding_min,
    with_running_aggregates,
)


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    forward: bool = False
) -> DataFrame:
    """Add ``event``: the latest event for the row's key at or before its ``time_col``, or null.

    With ``forward``, match the earliest event at or after that time. ``event`` is a struct of the
    event's time and other non-key columns, which break timestamp ties in column order. Rows and
    events are unioned and sorted together, so the work stays linear even for hot keys.
    """
    payload_cols = [
        name for name in events.columns if name != time_col and name not in keys
    ]
    # An event must sort before rows with the same timestamp in the scan direction.
    priority = F.lit(1 if forward else -1).alias("_turn")
    tagged_events = events.select(
        *keys,
        time_col,
        priority,
        F.xxhash64("*").alias("_tie"),
        F.struct(time_col, *payload_cols).alias("_own")
    )
    tagged_rows = df.select("*", F.lit(0).alias("_turn"), F.xxhash64("*").alias("_tie"))
    nearest_event = preceding_min("_own") if forward else preceding_max("_own")
    return (
        with_running_aggregates(
            tagged_rows.unionByName(tagged_events, allowMissingColumns=True),
            keys,
            [time_col, "_turn", "_tie"],
            descending=forward,
            event=nearest_event,
        )
        .filter(F.col("_turn") == 0)
        .select(*df.columns, "event")
    )
