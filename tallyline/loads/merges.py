"""Incremental upserts that keep the latest version of each record.

The latest version is determined only by when its line was received, so batches can be applied in
any order or grouping and replayed after a failure. Lines already applied are not read again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import format_month, utc_month
from tallyline.loads.quarantine import add_to_quarantine
from tallyline.operators.upserts import upsert_if_newer, upsert
from tallyline.operators.versions import materialize_latest
from tallyline.sources.intake import IngestLog, by_file
from tallyline.sources.layouts import ARRIVAL_ORDER, SCAMS, TRANSACTIONS
from tallyline.sources.ledger import Ledger
from tallyline.sources.parsing import parse, get_rejected_lines
from tallyline.storage.locations import Location
from tallyline.storage.scratch import resolve_output_folder, scratch_scope
from tallyline.storage.tables import StoredTable


class MergedTransactions:
    """A transaction table deduplicated by hash and partitioned by month."""

    _COLUMNS = (
        "line_no",
        "block_hash",
        "from_address",
        "to_address",
        "value",
        "gas",
        "gas_price",
        "block_timestamp",
    )

    def __init__(self, output: Location):
        self.table = StoredTable(output / "merged_transactions", partition_by="month")

    def merge(self, lines: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch of raw transaction lines, rewriting only the affected partitions."""
        required = TRANSACTIONS.checked
        add_to_quarantine(
            self.table,
            get_rejected_lines(lines, TRANSACTIONS, required, filled=["hash"]),
        )
        versions = parse(lines, TRANSACTIONS, required).filter("hash != ''")
        latest_versions = materialize_latest(
            versions, ["hash"], [*self._COLUMNS, "received_at"]
        )
        updates = latest_versions.select("*", format_month(utc_month()))
        upsert_if_newer(self.table, updates, "hash", ARRIVAL_ORDER, progress=batch_id)

    def read(self) -> DataFrame:
        """Return the current version of every transaction."""
        return self.table.read().select("hash", *self._COLUMNS)


class ScamList:
    """A table of the latest details per scam report and address. Rows are never deleted."""

    def __init__(self, output: Location):
        self.table = StoredTable(output / "scam_list")

    def upsert(self, lines: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch of raw scam lines."""
        add_to_quarantine(self.table, get_rejected_lines(lines, SCAMS, SCAMS.checked))
        updates = parse(lines, SCAMS, SCAMS.checked).selectExpr(
            "id",
            "address",
            "name",
            "category",
            "status",
            "received_at AS first_seen",
            "received_at AS last_seen",
            "line_no",
        )
        upsert(self.table, updates, self._one_per_pair, progress=batch_id)

    def read(self) -> DataFrame:
        """Return the current scam list."""
        return self.table.read().drop("line_no")

    @staticmethod
    def _one_per_pair(entries: DataFrame) -> DataFrame:
        details = F.struct("name", "category", "status", "line_no")
        return (
            entries.groupBy("id", "address")
            .agg(
                F.max_by(details, F.struct("last_seen", "line_no")).alias("latest"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
            .select("id", "address", "latest.*", "first_seen", "last_seen")
        )


def merge_transactions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicate, corrected and re-mined transactions into a table with one row per hash.

    A line must have a hash and a valid value, gas, gas price and timestamp. Invalid lines are
    quarantined and never overwrite existing rows. All fields come from the last line to arrive.
    """
    target = MergedTransactions(
        resolve_output_folder(spark, output_dir, "merge_transactions")
    )
    ingest_log = IngestLog(
        Ledger(spark, input_dir), TRANSACTIONS, target.table.companion("intake")
    )
    with scratch_scope(spark):
        for batch_id, lines in ingest_log.deliveries(target.table.progress, by_file):
            target.merge(lines, batch_id)
    return target.read()


def scam_list_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new reports and status checks into the stored scam list.

    Each (id, address) pair takes the name, category and status of its latest line, even if they
    are empty, and records when it was first and last seen.
    """
    scam_list = ScamList(resolve_output_folder(spark, output_dir, "scam_list"))
    ingest_log = IngestLog(
        Ledger(spark, input_dir), SCAMS, scam_list.table.companion("intake")
    )
    with scratch_scope(spark):
        for batch_id, lines in ingest_log.deliveries(scam_list.table.progress, by_file):
            scam_list.upsert(lines, batch_id)
    return scam_list.read()
