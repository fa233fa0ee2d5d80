"""Streaming sources that read raw lines from an export."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.sources.intake import DELIVERIES, IngestLog, by_arrival
from tallyline.sources.layouts import LINE_SCHEMA, Layout
from tallyline.sources.ledger import Ledger
from tallyline.storage.locations import Location
from tallyline.storage.scratch import scratch_scope
from tallyline.storage.tables import StoredTable

MAX_FILES_PER_BATCH = 10_000


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream a line table's Parquet files as they arrive at ``path``."""
    reader = spark.readStream.schema(LINE_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark skips files that are more than a week older than the latest file.
    return reader.option("maxFileAge", "36500d").parquet(path)


def read_backlog(ledger: Ledger, layout: Layout, landing_dir: Location) -> DataFrame:
    """Stream an export in micro-batches, so a restart reprocesses at most one batch.

    A line table stored as a directory is read in place. Spark can't tail a growing file, so new
    lines from single-file or text sources are first copied to ``landing_dir`` without a shuffle.
    Only fully committed copies are visible to the stream.
    """
    source = ledger.line_table(layout)
    landing_table = StoredTable(landing_dir)
    source_marker = landing_table.companion("followed")
    if source.is_folder() and not landing_table.exists and not source_marker.exists():
        source_marker.write_text(source.uri)
    if source_marker.exists():
        # Spark tracks files by path, so changing the source location would reprocess the same lines.
        if not source.is_folder() or source_marker.read_text() != source.uri:
            raise ValueError(
                f"this stream follows the folder {source_marker.read_text()}"
            )
        path = source.path
        num_files = len(ledger.lines(layout).inputFiles())
    else:
        ingest_log = IngestLog(ledger, layout, landing_table.companion("intake"))
        with scratch_scope(ledger.spark):
            for batch_id, lines in ingest_log.deliveries(
                landing_table.progress, by_arrival
            ):
                landing_table.append(lines, progress=batch_id)
        path = landing_table.pattern
        num_files = len(landing_table.read().inputFiles())
    files_per_batch = min(max(num_files // DELIVERIES, 1), MAX_FILES_PER_BATCH)
    return read_line_stream(ledger.spark, path, files_per_batch)
