"""Sessionization of sender activity, used to detect bots and bulk payouts.

Spark's ``session_window`` requires a watermark, which would drop late data, and it sends all of a
sender's rows to one task. Instead, each batch is pre-aggregated by sender and 30-minute bucket,
then merged with those senders' stored sessions on days within the session gap of the new data.
"""

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import utc_day
from tallyline.operators.intervals import merge_intervals
from tallyline.operators.joins import lookup_join
from tallyline.operators.upserts import get_affected_partitions
from tallyline.sources.layouts import TRANSACTIONS
from tallyline.sources.ledger import Ledger
from tallyline.sources.parsing import parse
from tallyline.storage.locations import Location
from tallyline.storage.scratch import materialize, resolve_output_folder
from tallyline.storage.tables import StoredTable
from tallyline.streaming.base import StreamJob

SESSION_GAP_SECONDS = 1_800


class SenderSessionsStream(StreamJob):
    """Maintain one row per session, partitioned by its first and last event dates (``days``)."""

    name = "live_sender_sessions"

    def __init__(self, output: Location):
        super().__init__(output)
        self.table = StoredTable(self.home / "sessions", partition_by="days")

    def transform(self, lines: DataFrame) -> DataFrame:
        return (
            parse(lines, TRANSACTIONS, ["value", "block_timestamp"])
            .filter("from_address != ''")
            .selectExpr(
                "from_address AS sender",
                "block_timestamp AS first_time",
                "block_timestamp AS last_time",
                "1L AS n",
                "value AS total",
            )
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.progress == batch_id:
            return
        sessions = _merge_sessions(batch_df)
        affected_partitions = set()
        if self.table.exists:
            batch_sessions = materialize(sessions)
            senders = materialize(batch_sessions.select("sender").distinct())
            candidate_sessions = self.table.read(self._within_reach(batch_sessions))
            matched_df = materialize(lookup_join(candidate_sessions, senders, "sender"))
            affected_partitions = get_affected_partitions(self.table, matched_df)
            unchanged_df = lookup_join(
                self.table.read(affected_partitions), senders, "sender", "left_anti"
            )
            sessions = _merge_sessions(
                batch_sessions.unionByName(matched_df)
            ).unionByName(unchanged_df)
        self.table.replace(sessions, affected_partitions, progress=batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("days")

    def _within_reach(self, sessions: DataFrame) -> set[str]:
        """Return the partitions whose date range overlaps any session padded by the session gap."""
        first_day = utc_day(F.col("first_time") - SESSION_GAP_SECONDS)
        last_day = utc_day(F.col("last_time") + SESSION_GAP_SECONDS)
        days_df = sessions.select(
            F.explode(F.sequence(first_day, last_day).cast("array<string>"))
        ).distinct()
        days = sorted(day for (day,) in days_df.collect())

        def overlaps_batch(start_day: str, end_day: str) -> bool:
            index = bisect_left(days, start_day)
            return index < len(days) and days[index] <= end_day

        return {
            name for name in self.table.partitions if overlaps_batch(*name.split("_"))
        }


def stream_sender_sessions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream transactions into a table of sender sessions with a 30-minute inactivity gap.

    Each session records its first and last event time, line count and total value. A late line
    can extend a session or merge two, in which case the result replaces the original rows.
    """
    job = SenderSessionsStream(resolve_output_folder(spark, output_dir, "stream"))
    return job.catch_up(Ledger(spark, input_dir))


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    sessions = merge_intervals(
        intervals,
        ["sender"],
        "first_time",
        "last_time",
        SESSION_GAP_SECONDS,
        ["n", "total"],
    )
    date_range = F.concat_ws("_", utc_day("first_time"), utc_day("last_time"))
    return sessions.withColumn("days", date_range)
