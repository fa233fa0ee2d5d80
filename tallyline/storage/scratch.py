"""Scratch tables in the cluster's shared checkpoint directory.

Writing to Parquet truncates lineage. Unlike cached blocks, these tables survive executor loss,
give the optimizer accurate size statistics, and support column pruning for each reader.
"""

import re
import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tallyline.storage.locations import Location, OwnedFolder

_application_folders: dict[str, OwnedFolder] = {}
_scoped_folder: ContextVar[OwnedFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Location(spark, path or _get_local_temp_folder())


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> Location:
    """Return ``output_dir``, defaulting to a new folder under the checkpoint directory."""
    if output_dir is not None:
        return Location(spark, output_dir)
    return (get_shared_folder(spark) / "tallyline-output").new_folder(job_name)


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    The table is deleted when the enclosing ``scratch_scope`` exits, or at application exit if
    there is no scope. ``options`` are passed to the Parquet writer.
    """
    return _write_and_reload(
        df, _get_scratch_folder(df.sparkSession).new_folder("table"), **(options or {})
    )


def materialize_partitioned(partition_column: str, df: DataFrame) -> DataFrame:
    """Materialize ``df`` partitioned by an integer column, to allow partition pruning."""
    path = (_get_scratch_folder(df.sparkSession).new_folder("table") / "rows").path
    df.write.partitionBy(partition_column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit, e.g. after a micro-batch."""
    folder = _get_scratch_folder(spark).new_folder("scope")
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


@contextmanager
def held_by(stored: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Cache a stored table partitioned and sorted by ``keys`` to avoid a shuffle per iteration.

    Cached blocks lost to an executor failure are recomputed from the stored table.
    """
    num_partitions = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = stored.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys
    )
    try:
        yield partitioned_df.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        partitioned_df.unpersist()


class RollingTable:
    """A scratch table that retains only the latest state of an iterative algorithm."""

    def __init__(self) -> None:
        self._folder: OwnedFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, which may depend on the previous version, then delete that version."""
        previous_folder = self._folder
        self._folder = _get_scratch_folder(df.sparkSession).new_folder("state")
        materialized_df = _write_and_reload(df, self._folder)
        if previous_folder is not None:
            previous_folder.remove()
        return materialized_df


class AppendOnlyTable:
    """A scratch table that accumulates iteration results. ``options`` are passed to the writer."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str]) -> None:
        self._path = (_get_scratch_folder(spark).new_folder("steps") / "rows").path
        self._options = options

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df``, which may depend on the existing rows, and return the full table."""
        df.write.options(**self._options).parquet(self._path, mode="append")
        return df.sparkSession.read.schema(df.schema).parquet(self._path)


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tallyline-")


def _get_scratch_folder(spark: SparkSession) -> OwnedFolder:
    if (scoped_folder := _scoped_folder.get()) is not None:
        return scoped_folder
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = get_shared_folder(spark).new_folder("tallyline-work")
        folder.remove_at_exit()
        _application_folders[app_id] = folder
    return _application_folders[app_id]


def _write_and_reload(df: DataFrame, folder: Location, **options: str) -> DataFrame:
    path = (folder / "rows").path
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
