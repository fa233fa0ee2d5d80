"""Streaming aggregations: monthly totals, windowed gas prices and a contract leaderboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.amounts import (
    count_and_total,
    exact_mean,
    per_listing,
    sum_columns,
)
from tallyline.functions.dates import format_month, utc_day, utc_month
from tallyline.operators.joins import prefilter_for_join
from tallyline.operators.ranking import top_k
from tallyline.operators.upserts import TIER, append_partial_aggregates, upsert
from tallyline.operators.versions import latest
from tallyline.plans.populations import count_listings
from tallyline.sources.layouts import TRANSACTIONS
from tallyline.sources.ledger import Ledger
from tallyline.sources.parsing import parse
from tallyline.storage.locations import Location
from tallyline.storage.scratch import materialize, resolve_output_folder
from tallyline.storage.tables import StoredTable
from tallyline.streaming.base import StreamJob


class MonthlyTransactionsStream(StreamJob):
    """Aggregate count, total and mean value by month. State and output have one row per month."""

    name = "live_monthly_transactions"
    output_mode = "complete"

    def __init__(self, output: Location):
        super().__init__(output)
        self.table = StoredTable(self.home / "months")

    def transform(self, lines: DataFrame) -> DataFrame:
        return (
            parse(lines, TRANSACTIONS, ["value", "block_timestamp"])
            .groupBy(utc_month())
            .agg(*count_and_total())
            .withColumns(
                {
                    "month": format_month(spelling="MM yyyy"),
                    "mean_value": exact_mean("total", "n"),
                }
            )
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.replace(batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


class GasPriceWindowsStream(StreamJob):
    """Aggregate gas prices over one-hour windows that slide every 15 minutes.

    Each batch upserts only the windows it changed, regardless of their age.
    """

    name = "live_gas_price_windows"
    output_mode = "update"

    def __init__(self, output: Location):
        super().__init__(output)
        self.table = StoredTable(self.home / "windows", partition_by="year")

    def transform(self, lines: DataFrame) -> DataFrame:
        return (
            parse(lines, TRANSACTIONS, ["gas_price", "block_timestamp"])
            .select("gas_price", F.timestamp_seconds("block_timestamp").alias("time"))
            .groupBy(F.window("time", "1 hour", "15 minutes"))
            .agg(
                *count_and_total("gas_price"), F.max("gas_price").alias("max_gas_price")
            )
            .select(
                F.unix_seconds("window.start").alias("window_start"),
                "n",
                exact_mean("total", "n").alias("mean_gas_price"),
                "max_gas_price",
            )
            .withColumn("year", F.year(utc_day("window_start")))
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        # A window's count increases monotonically, so the highest count marks the latest version.
        columns = ["n", "mean_gas_price", "max_gas_price", "year"]
        upsert(
            self.table,
            batch_df,
            lambda df: latest(df, ["window_start"], columns, ["n"]),
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("year")


class TopContractsStream(StreamJob):
    """Maintain the top ``k`` contracts by value received, counting each payment once per listing.

    Totals are stored for every recipient, and each batch appends only its partial aggregates. The
    leaderboard is updated from the current leaders and the contracts paid in the batch. All
    contracts are ranked only at startup, or when a negative payment may have displaced a leader.

    ``contracts`` holds parsed contract lines and is read at initialization, so a restart picks up
    new listings along with the historical totals for those addresses.
    """

    name = "live_top_contracts"

    def __init__(self, output: Location, contracts: DataFrame, k: int = 10):
        super().__init__(output)
        self.totals = StoredTable(self.home / "totals", TIER, rebalance=False)
        self.board = StoredTable(self.home / "board")
        self._listings = materialize(count_listings(contracts))
        self._k = k
        self._board_is_current = False

    def transform(self, lines: DataFrame) -> DataFrame:
        return parse(lines, TRANSACTIONS, ["value", "block_timestamp"]).selectExpr(
            "to_address AS address", "value AS total", "block_timestamp AS last_paid"
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = materialize(self._one_per_address(batch_df))
        if self.totals.progress != batch_id:
            append_partial_aggregates(
                self.totals, batch_totals, self._one_per_address, progress=batch_id
            )
        candidates = self._listings
        if self._board_is_current:
            leaders = self.board.read().select("address")
            if batch_totals.filter("total < 0").join(leaders, "address").isEmpty():
                candidate_keys = leaders.union(batch_totals.select("address"))
                candidates = materialize(
                    prefilter_for_join(self._listings, candidate_keys, "address")
                )
        self._publish(candidates)

    def read(self) -> DataFrame:
        return self.board.read()

    def catch_up(self, ledger: Ledger) -> DataFrame:
        super().catch_up(ledger)
        if not self._board_is_current:
            self._publish(self._listings)
        return self.read()

    def _publish(self, candidates: DataFrame) -> None:
        totals = self._one_per_address(
            prefilter_for_join(self.totals.read(), candidates, "address")
        )
        joined_df = totals.join(candidates, "address")
        contract_totals = joined_df.select("address", per_listing("total"), "last_paid")
        self.board.replace(top_k(contract_totals, self._k, "total", "address"))
        self._board_is_current = True

    @staticmethod
    def _one_per_address(df: DataFrame) -> DataFrame:
        return df.groupBy("address").agg(
            *sum_columns("total"), F.max("last_paid").alias("last_paid")
        )


def stream_monthly_transactions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream transactions into a table of monthly counts and mean values.

    Lines are counted as in the monthly report. Data that is months late still updates its month.
    """
    job = MonthlyTransactionsStream(resolve_output_folder(spark, output_dir, "stream"))
    return job.catch_up(Ledger(spark, input_dir))


def stream_gas_price_windows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream transactions into gas price statistics over sliding one-hour windows.

    A window starts every 15 minutes (``window_start``, in epoch seconds) and reports the line
    count and the mean and maximum gas price.
    """
    job = GasPriceWindowsStream(resolve_output_folder(spark, output_dir, "stream"))
    return job.catch_up(Ledger(spark, input_dir))


def stream_top_contracts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream transactions into a leaderboard of contracts ranked by value received.

    After each batch, the leaderboard matches the top contracts report for the lines processed so
    far, plus each contract's latest payment time (``last_paid``).
    """
    ledger = Ledger(spark, input_dir)
    job = TopContractsStream(
        resolve_output_folder(spark, output_dir, "stream"), ledger.contracts()
    )
    return job.catch_up(ledger)
