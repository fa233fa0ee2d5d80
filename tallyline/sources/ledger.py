"""Read a directory of exports as raw lines or typed rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources.ingested import read_ingested_transactions
from tallyline.sources.layouts import (
    BLOCKS,
    CONTRACTS,
    LINE_SCHEMA,
    RECEIPTS,
    SCAMS,
    TRANSACTIONS,
    Layout,
)
from tallyline.sources.parsing import parse
from tallyline.storage.locations import Location

WATCH_LIST_TABLE = "watched_addresses"
OWNERS_TABLE = "address_owners"
METHODS_TABLE = "method_signatures"


def relative_file_path(folder: Location) -> Column:
    """Return each row's source file path relative to ``folder``, aliased as ``file_name``."""
    prefix_pattern = rf"\A[^/]*(//[^/]*)?(/[^/]+){{{folder.depth}}}/"
    encoded_path = F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def read_text_lines(folder: Location, paths: Sequence[str]) -> DataFrame:
    """Read plain or compressed text files with LF or CRLF line endings as a line table.

    ``received_at`` is the file's modification time. ``line_no`` is unique and increases within a
    file, but depends on the input splits. Stateful jobs get stable numbers from ``IngestLog``.
    """
    received_at = (
        "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
        " + INTERVAL 1 MICROSECOND * unix_micros(_metadata.file_modification_time)"
    )
    return folder.spark.read.text(list(paths), lineSep="\n").select(
        F.monotonically_increasing_id().alias("line_no"),
        relative_file_path(folder),
        F.expr(f"{received_at} AS received_at"),
        F.expr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
        ),
    )


class Ledger:
    """Reader for the exports in ``folder``, on any file system that Spark supports.

    An export is read from its Parquet line table (``transaction_lines.parquet``) if one exists,
    and otherwise from text files or a directory prefixed with its name (``transactions.csv``,
    ``transactions-2018-01.csv.gz``, ``transactions/``).

    Each analysis passes the numeric fields it needs as ``required``; invalid values in other fields
    do not drop a row. Previously ingested transactions are not parsed again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)

    def line_table(self, layout: Layout) -> Location:
        """Return the expected location of an export's Parquet line table."""
        return self.folder / f"{layout.table}.parquet"

    def paths(self, layout: Layout) -> list[str]:
        """Return the file and directory paths of an export."""
        table = self.line_table(layout)
        return [table.path] if table.exists() else self._text_paths(layout.name)

    def lines(self, layout: Layout) -> DataFrame:
        """Read an export's raw lines: ``line_no``, ``file_name``, ``received_at`` and ``line``."""
        table = self.line_table(layout)
        if table.exists():
            return self.spark.read.schema(LINE_SCHEMA).parquet(table.path)
        return read_text_lines(self.folder, self._text_paths(layout.name))

    def transactions(self, *required: str, skip_headers: bool = False) -> DataFrame:
        """Return typed transactions, including duplicates."""
        ingested = read_ingested_transactions(self.folder)
        if ingested is None:
            return parse(
                self.lines(TRANSACTIONS),
                TRANSACTIONS,
                required,
                skip_headers=skip_headers,
            )
        valid_rows = ingested.dropna(subset=list(required)) if required else ingested
        return (
            valid_rows.filter(F.col("hash") != "hash") if skip_headers else valid_rows
        )

    def blocks(self, *required: str, skip_headers: bool = False) -> DataFrame:
        """Return typed blocks, including duplicates and competing blocks."""
        return parse(self.lines(BLOCKS), BLOCKS, required, skip_headers=skip_headers)

    def contracts(self, *, skip_headers: bool = False) -> DataFrame:
        """Return typed contract listings. An address may appear more than once."""
        return parse(self.lines(CONTRACTS), CONTRACTS, skip_headers=skip_headers)

    def scams(self) -> DataFrame:
        """Return typed scam listings that have an integer ID."""
        return parse(self.lines(SCAMS), SCAMS, SCAMS.checked)

    def receipts(self) -> DataFrame:
        """Return typed receipts with a hash, ``gas_used`` and status 0 or 1, keeping duplicates."""
        parsed = parse(self.lines(RECEIPTS), RECEIPTS, RECEIPTS.checked)
        return parsed.filter("hash != '' AND status IN (0, 1)")

    def watched_addresses(self) -> DataFrame:
        """Read the distinct watch list addresses from Parquet or text (one per line)."""
        table = self.folder / f"{WATCH_LIST_TABLE}.parquet"
        if table.exists():
            addresses = self.spark.read.schema("address string").parquet(table.path)
        else:
            lines = read_text_lines(self.folder, self._text_paths(WATCH_LIST_TABLE))
            addresses = lines.select(F.nullif("line", F.lit("")).alias("address"))
        return addresses.filter(F.col("address").isNotNull()).distinct()

    def owner_entries(self) -> DataFrame:
        """Read the manually maintained address-to-owner mapping; a higher ``entry_no`` is newer."""
        reader = self.spark.read.schema("entry_no bigint, address string, owner string")
        return reader.parquet((self.folder / f"{OWNERS_TABLE}.parquet").path)

    def method_signatures(self) -> DataFrame | None:
        """Return the ``method`` to ``signature`` lookup table, or None if it does not exist."""
        table = self.folder / f"{METHODS_TABLE}.parquet"
        reader = self.spark.read.schema("method string, signature string")
        return reader.parquet(table.path) if table.exists() else None

    def _text_paths(self, prefix: str) -> list[str]:
        names = [name for name in self.folder.names() if name.startswith(prefix)]
        if not names:
            raise FileNotFoundError(
                f"{self.folder.path} has no {prefix}, as a table or as text"
            )
        return [(self.folder / name).path for name in names]
