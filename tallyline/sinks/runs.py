"""Per-run output directories for published results."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from tallyline.storage.locations import Location

_METADATA_FILE = "_RUN.json"
_SUCCESS_MARKER = "_SUCCESS"


class RunFolder:
    """A timestamped run directory. Files are published atomically and never overwritten."""

    def __init__(self, location: Location):
        self.location = location

    @classmethod
    def start(cls, output_dir: Location, name: str, input_dir: str) -> RunFolder:
        """Create a run directory named ``<name>-<UTC time>-<suffix>`` under ``output_dir``."""
        now = datetime.now(timezone.utc)
        run = cls(output_dir.new_folder(f"{name}-{now:%Y%m%dT%H%M%SZ}"))
        metadata = {"started": now.isoformat(), "input": str(input_dir)}
        (run.location / _METADATA_FILE).write_text(json.dumps(metadata))
        return run

    @classmethod
    def resume(cls, location: Location, input_dir: str) -> RunFolder:
        """Reopen an existing run directory. The input must match that of the original run."""
        if not (location / _METADATA_FILE).exists():
            raise FileNotFoundError(f"{location.path} is not a run folder")
        original_input = json.loads((location / _METADATA_FILE).read_text())["input"]
        if original_input != str(input_dir):
            raise ValueError(
                f"{location.path} was started on {original_input}, not on {input_dir}"
            )
        return cls(location)

    def file(self, name: str) -> Location:
        """Return the output location of the result ``name``."""
        return self.location / f"{name}.json"

    def publish(self, results: DataFrame) -> None:
        """Write each string column of a single-row DataFrame to a file named after the column.

        Files are written to a staging directory and then moved into place.
        """
        staging_dir = self.location.new_folder("_draft")
        try:
            files = results.unpivot([], results.columns, "name", "text")
            files.write.partitionBy("name").mode("append").text(
                staging_dir.path, compression="none"
            )
            for name in results.columns:
                partition_dir = staging_dir / f"name={name}"
                [part_file] = [
                    entry
                    for entry in partition_dir.names()
                    if entry.startswith("part-")
                ]
                (partition_dir / part_file).move_to(self.file(name))
        finally:
            staging_dir.remove()

    @property
    def is_complete(self) -> bool:
        """Whether the run's success marker exists."""
        return (self.location / _SUCCESS_MARKER).exists()

    def mark_complete(self) -> None:
        """Write the success marker to signal that all files have been published."""
        if not self.is_complete:
            (self.location / _SUCCESS_MARKER).write_text("")
