"""Append-only streaming jobs with exactly-once writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import utc_day
from tallyline.operators.joins import fits_broadcast, lookup_join, skew_join
from tallyline.operators.upserts import insert_if_absent, get_affected_partitions
from tallyline.sources.layouts import BLOCKS, TRANSACTIONS
from tallyline.sources.ledger import Ledger
from tallyline.sources.parsing import parse, get_rejected_lines
from tallyline.storage.locations import Location
from tallyline.storage.scratch import materialize, resolve_output_folder
from tallyline.storage.tables import StoredTable
from tallyline.streaming.base import StreamJob


class DeduplicatedIngestStream(StreamJob):
    """Ingest parsed transactions, deduplicating redeliveries regardless of how late they arrive.

    A duplicate has the same timestamp as the original, so only that day's partition is checked.
    """

    name = "live_transactions"

    _NEEDED = ("value", "block_timestamp")
    _COLUMNS = ("hash", "block_hash", "from_address", "to_address", *_NEEDED)

    def __init__(self, output: Location):
        super().__init__(output)
        self.table = StoredTable(self.home / "transactions", partition_by="day")

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = get_rejected_lines(
            batch_df, TRANSACTIONS, self._NEEDED, filled=["hash"]
        )
        _append_batch(self.table.quarantine(), rejected_df, batch_id)
        parsed_df = parse(batch_df, TRANSACTIONS, self._NEEDED).filter("hash != ''")
        transactions = parsed_df.select(*self._COLUMNS, utc_day())
        insert_if_absent(self.table, transactions, transactions.columns)

    def read(self) -> DataFrame:
        return self.table.read().select(*self._COLUMNS)


class ScamAlertsStream(StreamJob):
    """Emit an alert for each payment to a scam address. ``scams`` is read at initialization."""

    name = "live_scam_alerts"

    def __init__(self, output: Location, scams: DataFrame):
        super().__init__(output)
        self.table = StoredTable(self.home / "alerts")
        self._listed = materialize(
            scams.filter("address != ''")
            .groupBy(F.col("address").alias("to_address"))
            .agg(F.min("id").alias("scam_id"), F.count_distinct("id").alias("n_ids"))
        )
        self._list_is_small = fits_broadcast(self._listed)

    def transform(self, lines: DataFrame) -> DataFrame:
        return (
            parse(lines, TRANSACTIONS, ["value", "block_timestamp"])
            .filter(F.col("value") > 0)
            .select("line_no", "from_address", "to_address", "value", "block_timestamp")
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts = lookup_join(
            batch_df, self._listed, "to_address", small=self._list_is_small
        )
        _append_batch(
            self.table, alerts.select(*batch_df.columns, "scam_id", "n_ids"), batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read()


class TransactionsWithMinersStream(StreamJob):
    """Join transaction and block lines that share a block hash and arrive within 24 hours.

    Join state for both sides is partitioned by arrival date. Each batch is joined with itself and
    the state for the same and adjacent days, so no match is lost when one stream lags or files
    arrive out of order.
    """

    name = "live_transactions_with_miners"
    sources = (TRANSACTIONS, BLOCKS)

    def __init__(self, output: Location):
        super().__init__(output)
        self.table = StoredTable(self.home / "pairs")
        self.seen = StoredTable(self.home / "seen", partition_by="day")

    def transform(
        self, transaction_lines: DataFrame, block_lines: DataFrame
    ) -> DataFrame:
        transactions = (
            parse(transaction_lines, TRANSACTIONS, ["value"])
            .filter("block_hash != ''")
            .select("block_hash", "received_at", "line_no", "value")
        )
        blocks = parse(block_lines, BLOCKS, ["number"]).select(
            F.col("hash").alias("block_hash"),
            "received_at",
            F.col("line_no").alias("block_line_no"),
            F.col("number").alias("block_number"),
            "miner",
        )
        combined_df = transactions.unionByName(blocks, allowMissingColumns=True)
        return combined_df.withColumn("day", F.col("received_at").cast("date"))

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.seen.progress == batch_id:
            return
        batch_df = materialize(batch_df)
        if self.seen.exists:
            state_df = self.seen.read(
                get_affected_partitions(self.seen, _explode_adjacent_days(batch_df))
            )
            new_transaction_matches = self._pairs(
                batch_df, state_df.unionByName(batch_df)
            )
            matches = new_transaction_matches.union(self._pairs(state_df, batch_df))
        else:
            matches = self._pairs(batch_df, batch_df)
        # Commit the join state last, so a replayed batch never finds its own rows in the state.
        _append_batch(self.table, matches, batch_id)
        _append_batch(self.seen, batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _pairs(transaction_side: DataFrame, block_side: DataFrame) -> DataFrame:
        """Join on block hash and day, so lines that arrived days apart are never compared."""
        transactions = transaction_side.filter("line_no IS NOT NULL").select(
            "block_hash", "day", "received_at", "line_no", "value"
        )
        blocks = block_side.filter("block_line_no IS NOT NULL").selectExpr(
            "block_hash",
            "day",
            "received_at AS block_at",
            "block_line_no",
            "block_number",
            "miner",
        )
        return (
            skew_join(
                transactions, _explode_adjacent_days(blocks), ["block_hash", "day"]
            )
            .filter("abs(received_at - block_at) <= INTERVAL 24 HOURS")
            .select("line_no", "block_line_no", "block_number", "miner", "value")
        )


def stream_ingest_once(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream transactions into a typed, deduplicated table.

    The deduplication key is hash, block hash, sender, recipient, value and timestamp, so a
    transaction mined again in another block gets a second row. Invalid lines are quarantined.
    """
    job = DeduplicatedIngestStream(resolve_output_folder(spark, output_dir, "stream"))
    return job.catch_up(Ledger(spark, input_dir))


def stream_scam_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream transactions and emit an alert for each payment to a reported scam address.

    Each matching line with a positive value produces one alert, even if it arrives late.
    ``scam_id`` is the lowest report ID for the address and ``n_ids`` is the distinct ID count.
    """
    ledger = Ledger(spark, input_dir)
    job = ScamAlertsStream(
        resolve_output_folder(spark, output_dir, "stream"), ledger.scams()
    )
    return job.catch_up(ledger)


def stream_transactions_with_miners(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Inner join the transaction and block streams, regardless of which side arrives first.

    Each transaction line is enriched with the block number and miner of every matching block line
    received within 24 hours of it. Unmatched lines produce no output.
    """
    job = TransactionsWithMinersStream(
        resolve_output_folder(spark, output_dir, "stream")
    )
    return job.catch_up(Ledger(spark, input_dir))


def _explode_adjacent_days(df: DataFrame) -> DataFrame:
    """Explode each row into three, with ``day`` offset by -1, 0 and +1."""
    return df.withColumn(
        "day", F.explode(F.array(*(F.date_add("day", n) for n in (-1, 0, 1))))
    )


def _append_batch(table: StoredTable, df: DataFrame, batch_id: int) -> None:
    if table.progress != batch_id:
        table.append(df, progress=batch_id)
