"""Hadoop file system helpers for the few operations that Spark's writers do not support."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the Hadoop file system for its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI."""
        return self._store.makeQualified(self._handle).toString()

    @property
    def depth(self) -> int:
        """The number of path components below the file system root."""
        return self._store.makeQualified(self._handle).depth()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._store.exists(self._handle)

    def is_folder(self) -> bool:
        """Return whether this path is an existing directory."""
        return self.exists() and self._store.getFileStatus(self._handle).isDirectory()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._store.listStatus(self._handle)
        )

    def read_text(self) -> str:
        """Read a small metadata file as text."""
        stream = self._store.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small metadata file, failing if it already exists."""
        temp_file = (
            Location(self.spark, self._handle.getParent().toString())
            / f".{uuid.uuid4().hex}"
        )
        stream = self._store.create(temp_file._handle, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory, raising ``FileExistsError`` if ``target`` exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._store.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    def new_folder(self, prefix: str) -> OwnedFolder:
        """Create a uniquely named subdirectory."""
        return OwnedFolder(self, prefix)

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _store(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Location):
    """A uniquely named directory created by this run, and the only kind of path it can delete."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(
            parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex[:12]}").path
        )
        if self.exists():
            raise FileExistsError(self.path)
        self._store.mkdirs(self._handle)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._store.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        """Schedule the directory for deletion when the application exits."""
        self._store.deleteOnExit(self._handle)
