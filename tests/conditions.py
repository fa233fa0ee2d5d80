"""Simulate cluster conditions on small data: exceeded size thresholds and job crashes."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from tallyline import tuning
from tallyline.storage.locations import Location
from tallyline.storage.tables import StoredTable


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def settings(spark: SparkSession, options: dict[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_options = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_options.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def simulate_large_data(spark: SparkSession, rows_per_task: int = 20):
    """Temporarily disable broadcast joins and lower the row limit per task."""
    options = {
        tuning.BROADCAST_BYTES_KEY: -1,
        tuning.ROWS_PER_TASK_KEY: rows_per_task,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return settings(spark, options)


@contextmanager
def partitions_read(table_name: str) -> Iterator[set[str]]:
    """Record which partitions of the named stored table are read inside the ``with`` block."""
    original_read = StoredTable.read
    recorded_partitions = set()

    def read_and_record(
        table: StoredTable, partitions: Collection[str] | None = None
    ) -> DataFrame:
        if table.location.name == table_name:
            recorded_partitions.update(
                name
                for name in table.partitions
                if partitions is None or name in partitions
            )
        return original_read(table, partitions)

    with patch.object(StoredTable, "read", read_and_record):
        yield recorded_partitions


def crash_at_commit(path_part: str, occurrence: int = 1, *, afterwards: bool = False):
    """Simulate a crash just before or after a file is moved to a path containing ``path_part``."""
    original_move_to = Location.move_to
    match_counter = count(1)

    def move_or_crash(source: Location, target: Location) -> None:
        should_crash = path_part in target.path and next(match_counter) == occurrence
        if afterwards or not should_crash:
            original_move_to(source, target)
        if should_crash:
            raise SimulatedCrash(target.path)

    return patch.object(Location, "move_to", move_or_crash)
