"""Quarantine for lines rejected by a load, so that no data is silently dropped."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.upserts import insert_if_absent
from tallyline.sources.layouts import EXPORTS
from tallyline.sources.ledger import Ledger
from tallyline.sources.parsing import get_rejected_lines
from tallyline.storage.scratch import resolve_output_folder
from tallyline.storage.tables import StoredTable


def add_to_quarantine(table: StoredTable, rejected: DataFrame) -> None:
    """Insert rejected lines into the quarantine of ``table``, skipping any already present."""
    insert_if_absent(table.quarantine(), rejected, ["file_name", "line_no"])


def rejected_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the rejected lines of all four exports, partitioned by source and reason.

    ``reason`` is ``blank``, ``short``, ``long``, ``header`` or ``bad_number``. For ``bad_number``,
    ``bad_fields`` lists the unparseable numeric fields that a published report requires.
    """
    ledger = Ledger(spark, input_dir)
    rejected_per_export = [
        get_rejected_lines(
            ledger.lines(layout), layout, layout.checked, skip_headers=True
        )
        .withColumn("source", F.lit(layout.name))
        .select("source", "line_no", "n_fields", "reason", "bad_fields", "line")
        for layout in EXPORTS
    ]
    rejected = reduce(DataFrame.unionByName, rejected_per_export)
    path = (
        resolve_output_folder(spark, output_dir, "rejected_lines") / "rejected_lines"
    ).path
    partition_cols = ["source", "reason"]
    rejected.hint("rebalance", *partition_cols).write.partitionBy(
        *partition_cols
    ).parquet(path)
    return spark.read.schema(rejected.schema).parquet(path).select(*rejected.columns)
