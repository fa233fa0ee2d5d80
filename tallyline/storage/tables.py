"""Parquet tables with atomic commits.

Spark's overwrite mode deletes existing data before writing. Here, each commit writes to a new
folder (``data/version=<id>``) and becomes visible once a manifest (``manifests/<n>.json``)
references it. Unaffected partitions are not rewritten. A table supports one writer at a time,
which deletes the versions it wrote once neither of the last two manifests references them.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyline.storage.locations import Location, OwnedFolder

Progress = int | str | None


@dataclass(frozen=True)
class _Manifest:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    progress: Progress = None

    @property
    def versions(self) -> set[str]:
        return {folder.partition("/")[0] for folder in self.folders}


class StoredTable:
    """A table at ``location``, optionally partitioned by one column of short, path-safe values.

    Partitioned writes are rebalanced to coalesce small partitions into one file and split large
    ones across tasks. ``rebalance`` can be disabled if each task writes to only a few partitions.
    """

    def __init__(
        self,
        location: Location,
        partition_by: str | None = None,
        rebalance: bool = True,
    ):
        self.location = location
        self.partition_by = partition_by
        self._rebalance = rebalance
        self._data = location / "data"
        self._manifests = location / "manifests"
        self._current = self._newest_manifest()
        self._written: list[OwnedFolder] = []

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._current.number > 0

    @property
    def progress(self) -> Progress:
        """The writer's progress marker, committed atomically with the data."""
        return self._current.progress

    @property
    def partitions(self) -> set[str]:
        """The values of all non-empty partitions, as strings."""
        return {_parse_partition_value(folder) for folder in self._current.folders}

    @property
    def pattern(self) -> str:
        """A glob matching the committed folders, for readers that accept only a single path."""
        return (self._data / f"{{{','.join(self._current.folders)}}}").path

    def companion(self, suffix: str) -> Location:
        """Return a sibling location for this table's auxiliary data."""
        return Location(self.location.spark, f"{self.location.path}_{suffix}")

    def quarantine(self) -> StoredTable:
        """Return the sibling table of rejected lines, with their raw text and rejection reason."""
        return StoredTable(self.companion("quarantine"))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally restricted to ``partitions``."""
        if not self.exists:
            raise FileNotFoundError(f"no table at {self.location.path}")
        spark = self.location.spark
        schema = StructType.fromJson(self._current.schema)
        paths = [
            (self._data / folder).path
            for folder in self._current.folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        reader = spark.read.schema(schema).option("basePath", self._data.path)
        return reader.parquet(*paths).select(*schema.names)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        progress: Progress = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, or the whole table by default."""
        retained_folders = [
            folder
            for folder in self._current.folders
            if partitions is not None
            and _parse_partition_value(folder) not in partitions
        ]
        self._commit(df, retained_folders, progress)

    def append(self, df: DataFrame, progress: Progress = None) -> None:
        """Append ``df`` to the table."""
        self._commit(df, self._current.folders, progress)

    def superseded_folders(self) -> list[str]:
        """Return the paths of unreferenced versions, for use by the storage retention policy."""
        active_versions = self._current.versions
        return [
            (self._data / name).path
            for name in self._data.names()
            if name not in active_versions
        ]

    def _commit(
        self, df: DataFrame, retained_folders: list[str], progress: Progress
    ) -> None:
        commit_number = self._current.number + 1
        version = self._data.new_folder(f"version={commit_number}")
        if self.partition_by:
            df = df.hint("rebalance", self.partition_by) if self._rebalance else df
            df.write.partitionBy(self.partition_by).parquet(version.path, mode="append")
            new_folders = [
                f"{version.name}/{name}" for name in version.names() if "=" in name
            ]
        else:
            df.write.parquet(version.path, mode="append")
            new_folders = [version.name]
        manifest = _Manifest(
            number=commit_number,
            schema=df.schema.jsonValue(),
            folders=retained_folders + new_folders,
            progress=self.progress if progress is None else progress,
        )
        (self._manifests / f"{commit_number:010d}.json").write_text(
            json.dumps(asdict(manifest))
        )
        # Concurrent readers may still be using the previous snapshot.
        versions_in_use = self._current.versions | manifest.versions
        self._current = manifest
        self._written.append(version)
        self._remove_own_versions(keep=versions_in_use)

    def _remove_own_versions(self, keep: set[str]) -> None:
        for version in self._written:
            if version.name not in keep:
                version.remove()
        self._written = [version for version in self._written if version.name in keep]

    def _newest_manifest(self) -> _Manifest:
        names = [name for name in self._manifests.names() if name.endswith(".json")]
        if not names:
            return _Manifest()
        return _Manifest(**json.loads((self._manifests / names[-1]).read_text()))


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]
