"""Report the storage overhead of two large block fields in hex digits, including header lines."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.report import KeyValueFile, ReportJob
from tallyline.plans import reports
from tallyline.sources.layouts import BULKY_FIELDS
from tallyline.sources.ledger import Ledger

log = logging.getLogger("tallyline.jobs.block_overhead")

MAX_LOGGED_LINES = 10


def _compute_overhead(ledger: Ledger) -> DataFrame:
    sample = reports.compute_hex_widths(ledger).take(MAX_LOGGED_LINES)
    for field in BULKY_FIELDS:
        log.info(
            "widths of %s on the first lines: %s", field, [row[field] for row in sample]
        )
    return reports.compute_column_overhead(ledger).select(
        "column_name", "chars", "row_count"
    )


JOB = ReportJob(
    name="block_overhead_job",
    compute=_compute_overhead,
    files=tuple(
        KeyValueFile(
            f"{field}_overhead",
            key="column_name",
            measure="array(chars, row_count)",
            order="column_name",
            where=f"column_name = '{field}'",
            result=field,
        )
        for field in BULKY_FIELDS
    ),
)


def block_overhead_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the size of the two large hex fields in the block export.

    Includes every line with the expected field count, even headers. Returns ``column_name``,
    ``chars`` (total length excluding the ``0x`` prefixes) and ``row_count``, and logs the field
    widths of a few lines as a spot check.
    """
    return JOB.run(spark, input_dir, output_dir)


if __name__ == "__main__":
    JOB.main()
