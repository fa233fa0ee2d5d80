"""Shared model utilities: the holdout split and the output directory of a training run."""

import json
import logging

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyline.sinks.runs import RunFolder
from tallyline.storage.scratch import resolve_output_folder

log = logging.getLogger(__name__)


def is_held_out(hex_col: str) -> Column:
    """Flag a deterministic 25% holdout: the hashes or addresses that end in 0 to 3."""
    return F.substring(hex_col, -1, 1).isin("0", "1", "2", "3")


class TrainingRun:
    """A training run's directory, with the model in ``model`` and metrics in ``quality.json``."""

    def __init__(
        self, spark: SparkSession, name: str, input_dir: str, output_dir: str | None
    ):
        self._name = name
        self._run = RunFolder.start(
            resolve_output_folder(spark, output_dir, name), name, input_dir
        )
        self.model = self._run.location / "model"

    def report(self, **metrics: object) -> None:
        """Save and log the metrics, and mark the run complete."""
        self._run.file("quality").write_text(json.dumps(metrics))
        self._run.mark_complete()
        log.info("%s: %s", self._name, metrics)
