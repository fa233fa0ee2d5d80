"""Base class for streaming jobs: checkpointing, micro-batch commits and backlog processing.

Lines can arrive months late and must not be lost, so no job drops rows using a watermark.
Time-based aggregates use Spark's state store. State that grows with every line is stored in
tables partitioned by day, and each batch reads only the partitions relevant to its own lines.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyline.sources.layouts import TRANSACTIONS, Layout
from tallyline.sources.ledger import Ledger
from tallyline.storage.locations import Location
from tallyline.storage.scratch import scratch_scope
from tallyline.streaming.backlog import read_backlog


class StreamJob(ABC):
    """A streaming query that commits its micro-batches to stored tables under ``output``.

    Spark may replay the last batch after a restart, so ``commit`` must be idempotent.
    """

    name: str
    sources: tuple[Layout, ...] = (TRANSACTIONS,)
    output_mode = "append"

    def __init__(self, output: Location):
        self.home = output / self.name

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan from one stream of raw lines per entry in ``sources``."""

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of ``transform`` output to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def start(self, *streams: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start the query or resume it from its checkpoint. ``trigger`` is passed to Spark."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.home / "checkpoint").path)
            .foreachBatch(self._commit_and_tidy)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, ledger: Ledger) -> DataFrame:
        """Process the backlog in micro-batches and return the result."""
        landing_dir = self.home / "landing"
        streams = [
            read_backlog(ledger, layout, landing_dir / layout.name)
            for layout in self.sources
        ]
        self.start(*streams, availableNow=True).awaitTermination()
        return self.read()

    def _commit_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.home.spark):
            self.commit(batch_df, batch_id)
