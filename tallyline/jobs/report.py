"""Shared report job logic: compute a result once and publish it as lists of key-value pairs."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.plans.traffic import Traffic
from tallyline.settings import Settings
from tallyline.sinks.pair_lists import collect_pair_list
from tallyline.sinks.runs import RunFolder
from tallyline.storage.scratch import materialize, resolve_output_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class KeyValueFile:
    """Definition of one output file.

    ``key``, ``measure``, ``order`` and ``where`` are SQL expressions over the report result.
    """

    name: str
    key: str
    measure: str
    order: str
    where: str = "true"
    result: str = "main"

    def content(self) -> Column:
        """Return an aggregate expression that collects the result into the file's content.

        The result is small: either a top-k list or one row per month.
        """
        exprs = map(F.expr, (self.key, self.measure, self.order, self.where))
        return collect_pair_list(*exprs).alias(self.name)


# Sorts the labels 'MM yyyy' and 'MM yy' by year, then month.
MONTH_SORT_EXPR = "concat(substring(month, 4), month)"


@dataclass(frozen=True)
class ReportJob:
    """A report computation and its output files."""

    name: str
    compute: Callable[[Traffic], DataFrame]
    files: tuple[KeyValueFile, ...]

    def unpublished(self, run: RunFolder) -> list[KeyValueFile]:
        """Return the output files that don't exist in ``run`` yet."""
        return [file for file in self.files if not run.file(file.name).exists()]

    def publish(self, ledger: Traffic, run: RunFolder) -> DataFrame:
        """Compute the report, write any files missing from ``run`` and return the result."""
        result = materialize(self.compute(ledger))
        if missing_files := self.unpublished(run):
            run.publish(result.agg(*(file.content() for file in missing_files)))
            log.info(
                "published %s in %s",
                [file.name for file in missing_files],
                run.location.path,
            )
        return result

    def run(
        self, spark: SparkSession, input_dir: str, output_dir: str | None
    ) -> DataFrame:
        """Publish to a new run folder under ``output_dir`` and return the result."""
        run = RunFolder.start(
            resolve_output_folder(spark, output_dir, self.name), self.name, input_dir
        )
        result = self.publish(Traffic(spark, input_dir), run)
        run.mark_complete()
        return result

    def main(self) -> None:
        """Run the job in a dedicated Spark session configured from the environment."""
        settings = Settings.from_environment()
        with settings.session(self.name) as spark:
            self.run(spark, settings.input_dir, settings.output_dir)
