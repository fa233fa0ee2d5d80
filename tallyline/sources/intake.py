"""Incremental ingestion of the export lines that a job has not yet processed.

Only new or modified files are read. In a line table, a line is new if its ``line_no`` has not been
seen. In a text file, lines are new if their content occurs more often than before, so the file can
safely be touched, appended to or re-exported in a different order. Each text line gets a stable
number derived from its file and its position among the lines ingested from that file.

New lines are split into a few numbered batches (deliveries). A job commits the delivery number
atomically with its output, and only lines logged up to that number count as ingested. This gives
exactly-once processing no matter when the job is interrupted.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import timedelta
from itertools import count, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.dates import to_epoch_seconds
from tallyline.operators.joins import lookup_join
from tallyline.operators.quantiles import exact_percentiles
from tallyline.operators.running import running_sum, with_running_aggregates
from tallyline.sources.layouts import LINE_SCHEMA, Layout
from tallyline.sources.ledger import Ledger, relative_file_path, read_text_lines
from tallyline.storage.locations import Location
from tallyline.storage.scratch import materialize
from tallyline.storage.tables import StoredTable

# Number of deliveries per backlog. An interruption loses at most one delivery's work.
DELIVERIES = 3

_POSITION_BITS = 38
_FILES_SCHEMA = pa.schema(
    {"file_name": pa.string(), "file_no": pa.int64(), "stamp": pa.string()}
)


class Delivery(NamedTuple):
    """A batch of raw ``lines`` and the ``number`` to commit with its output."""

    number: int
    lines: DataFrame


def by_file(lines: DataFrame) -> list[Column]:
    """Return one file name range filter per delivery, allowing Parquet data skipping."""
    files = lines.select("file_name").distinct()
    percentiles = {f"cut_{i}": 100 * i // DELIVERIES for i in range(1, DELIVERIES)}
    [bounds] = (
        exact_percentiles(files, [], "file_name", **percentiles).drop("n").collect()
    )
    return _build_range_filters(F.col("file_name"), [bound or "" for bound in bounds])


def by_arrival(lines: DataFrame) -> list[Column]:
    """Return one arrival time range filter per delivery, with roughly equal row counts."""
    seconds = F.floor(to_epoch_seconds()).cast("bigint")
    quantiles = [i / DELIVERIES for i in range(1, DELIVERIES)]
    [(bounds,)] = lines.agg(F.percentile_approx(seconds, quantiles, 100)).collect()
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    timestamps = [
        epoch + timedelta(seconds=bound) for bound in bounds or [0] * len(quantiles)
    ]
    return _build_range_filters(F.col("received_at"), timestamps)


class IngestLog:
    """Tracks, in ``state_dir``, what one job has ingested from one export of ``ledger``."""

    def __init__(self, ledger: Ledger, layout: Layout, state_dir: Location):
        self._ledger = ledger
        self._layout = layout
        self._spark = ledger.spark
        self._is_text = not ledger.line_table(layout).exists()
        self._files = StoredTable(
            state_dir / f"{layout.name}_files", "delivery", rebalance=False
        )
        self._lines = StoredTable(
            state_dir / f"{layout.name}_lines", "delivery", rebalance=False
        )
        self._keys = ["line_no", "content"] if self._is_text else ["line_no"]
        if self._lines.exists and self._lines.read().columns[:-1] != self._keys:
            raise ValueError(
                f"a job can't change between text and a table of {layout.name}"
            )

    def deliveries(
        self, last_committed: int | None, split_by: Callable[[DataFrame], list[Column]]
    ) -> list[Delivery]:
        """Return any new lines since delivery ``last_committed``, batched using ``split_by``."""
        next_delivery = (last_committed or 0) + 1
        files = self._changed_files(next_delivery)
        pending = _get_pending_deliveries(
            self._files, next_delivery
        ) | _get_pending_deliveries(self._lines, next_delivery)
        if last_committed and not files and not pending:
            return []
        paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in files]
        manifest = self._spark.createDataFrame(
            pa.Table.from_pylist(list(files.values()), _FILES_SCHEMA)
        )
        committed = self._lines.partitions - pending
        if self._is_text and files:
            lines = self._new_text_lines(
                self._numbered_text(paths, manifest), committed
            )
        else:
            table = self._spark.read.schema(LINE_SCHEMA).parquet(*paths)
            lines = self._new_table_lines(table, committed)

        filters = list(enumerate(split_by(lines), next_delivery))
        delivery_col = F.coalesce(
            *(F.when(condition, n) for n, condition in filters)
        ).alias("delivery")
        self._lines.replace(
            _with_content_hash(lines).select(*self._keys, delivery_col), pending
        )
        # A file counts as changed and is rescanned until its last delivery is committed.
        self._files.replace(
            manifest.withColumn("delivery", F.lit(filters[-1][0])), pending
        )
        return [Delivery(n, lines.filter(condition)) for n, condition in filters]

    def _changed_files(self, next_delivery: int) -> dict[str, dict]:
        """Map new or modified paths to ``_FILES_SCHEMA`` rows. File numbers never change."""
        logged = (
            self._files.read().orderBy("delivery").collect()
            if self._files.exists
            else []
        )
        fingerprints = {
            row.file_name: row.stamp for row in logged if row.delivery < next_delivery
        }
        id_counter = count(max((row.file_no for row in logged), default=-1) + 1)
        file_ids = defaultdict(
            lambda: next(id_counter), ((row.file_name, row.file_no) for row in logged)
        )
        listing = self._spark.read.format("binaryFile").load(
            self._ledger.paths(self._layout)
        )
        size_and_mtime = F.concat_ws(" ", "length", F.unix_micros("modificationTime"))
        current_files = listing.select(
            relative_file_path(self._ledger.folder), "path", size_and_mtime
        ).collect()
        return {
            path: {"file_name": name, "file_no": file_ids[name], "stamp": fingerprint}
            for name, path, fingerprint in sorted(current_files)
            if fingerprints.get(name) != fingerprint
        }

    def _numbered_text(self, paths: Sequence[str], manifest: DataFrame) -> DataFrame:
        """Read text files and number each line by file and position.

        Spark assigns consecutive IDs only within an input split. The text is materialized without
        a shuffle, then each split's IDs are offset to follow those of the preceding splits.
        """
        split = F.col("_metadata.file_block_start").alias("split")
        raw_lines = materialize(
            read_text_lines(self._ledger.folder, paths).select("*", split)
        )
        preceding_rows = F.sum("n").over(
            Window.partitionBy("file_name").orderBy("split")
        ) - F.col("n")
        offset = (
            F.shiftleft("file_no", _POSITION_BITS) + preceding_rows - F.col("lowest")
        )
        split_offsets = materialize(
            raw_lines.groupBy("file_name", "split")
            .agg(F.min("line_no").alias("lowest"), F.count("*").alias("n"))
            .join(manifest, "file_name")
            .select("file_name", "split", offset.alias("shift"))
        )
        joined = lookup_join(raw_lines, split_offsets, ["file_name", "split"])
        return joined.selectExpr(
            "line_no + shift AS line_no", "file_name", "received_at", "line"
        )

    def _taken_among(self, lines: DataFrame, committed: set[str]) -> DataFrame | None:
        """Return committed log entries that may overlap ``lines``, or None if there are none."""
        if not committed:
            return None
        [(low, high)] = lines.agg(F.min("line_no"), F.max("line_no")).collect()
        if self._is_text and high is not None:
            high |= 2**_POSITION_BITS - 1
        ingested = self._lines.read(committed).filter(
            F.col("line_no").between(low, high)
        )
        return None if ingested.isEmpty() else ingested

    def _new_table_lines(self, lines: DataFrame, committed: set[str]) -> DataFrame:
        if (ingested := self._taken_among(lines, committed)) is None:
            return lines
        unseen = lines.select("line_no").join(ingested, "line_no", "left_anti")
        return lookup_join(lines, materialize(unseen), "line_no")

    def _new_text_lines(self, lines: DataFrame, committed: set[str]) -> DataFrame:
        """Return line occurrences not yet ingested, continuing each file's line numbering."""
        if (ingested := self._taken_among(lines, committed)) is None:
            return lines
        file_base = F.shiftleft(
            F.shiftright("line_no", _POSITION_BITS), _POSITION_BITS
        ).alias("base")
        dedup_keys = ["base", "content"]
        row_number = running_sum(F.lit(1))
        content_counts = materialize(ingested.groupBy(file_base, "content").count())
        candidates = _with_content_hash(lines).select("line_no", file_base, "content")
        occurrences = with_running_aggregates(
            candidates, dedup_keys, ["line_no"], nth=row_number
        )
        unseen = lookup_join(occurrences, content_counts, dedup_keys, "left").filter(
            "nth > coalesce(count, 0)"
        )
        positions = with_running_aggregates(
            unseen["line_no", "base"], ["base"], ["line_no"], place=row_number
        )
        ingested_per_file = content_counts.groupBy("base").agg(
            F.sum("count").alias("n_taken")
        )
        line_numbers = lookup_join(
            positions, ingested_per_file, "base", "left"
        ).selectExpr("line_no", "base + coalesce(n_taken, 0) + place - 1 AS number")
        renumbered = lookup_join(lines, materialize(line_numbers), "line_no")
        return renumbered.withColumn("line_no", F.col("number")).drop("number")


def _with_content_hash(lines: DataFrame) -> DataFrame:
    return lines.withColumn("content", F.xxhash64("line"))


def _get_pending_deliveries(log_table: StoredTable, next_delivery: int) -> set[str]:
    """Return uncommitted deliveries logged by an interrupted run, from ``next_delivery`` on."""
    return {
        delivery for delivery in log_table.partitions if int(delivery) >= next_delivery
    }


def _build_range_filters(column: Column, bounds: Sequence) -> list[Column]:
    bound_checks = [F.lit(False), *(column <= bound for bound in bounds), F.lit(True)]
    return [
        ~at_most_lower & at_most_upper
        for at_most_lower, at_most_upper in pairwise(bound_checks)
    ]
