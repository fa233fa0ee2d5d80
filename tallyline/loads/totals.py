"""Incremental aggregates, updated from new batches without reparsing earlier lines.

To avoid double counting, each table commits the batch ID atomically with the batch's data and
skips batches it has already applied.
"""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.amounts import (
    count_and_total,
    exact_mean,
    per_listing,
    sum_columns,
)
from tallyline.functions.dates import format_month, utc_month
from tallyline.operators.upserts import TIER, append_partial_aggregates
from tallyline.plans.populations import count_listings
from tallyline.sources.intake import Delivery, IngestLog, by_arrival, by_file
from tallyline.sources.layouts import CONTRACTS, LINE_SCHEMA, TRANSACTIONS
from tallyline.sources.ledger import Ledger
from tallyline.sources.parsing import parse
from tallyline.storage.locations import Location
from tallyline.storage.scratch import resolve_output_folder, scratch_scope
from tallyline.storage.tables import StoredTable


class MonthlyTotals:
    """A monthly summary, backed by a register of partial aggregates per loaded file and month.

    The register is the source of truth. The summary is recomputed from it, which also recovers
    from a failure between the two writes.
    """

    def __init__(self, output: Location):
        self.register = StoredTable(output / "loaded_files")
        self.summary = StoredTable(output / "monthly_totals")

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Apply a batch of raw transaction lines."""
        if batch_id > (self.register.progress or 0):
            partial_totals = (
                parse(lines, TRANSACTIONS, ["value", "block_timestamp"])
                .groupBy("file_name", utc_month())
                .agg(*count_and_total())
                .withColumn("month", format_month())
            )
            self.register.append(partial_totals, progress=batch_id)
        self.summarize()

    def summarize(self) -> DataFrame:
        """Return the summary, refreshing it from the register if it is stale."""
        if self.summary.progress != self.register.progress:
            mean = exact_mean("total", "n").alias("mean_value")
            monthly_totals = (
                self.register.read()
                .groupBy("month")
                .agg(
                    *sum_columns("n", "total"),
                    F.count_distinct("file_name").alias("n_files")
                )
                .select("month", "n", "total", mean, "n_files")
            )
            self.summary.replace(monthly_totals, progress=self.register.progress)
        return self.summary.read()


class ContractTotals:
    """Listing count, call count and value received per address.

    All recipients are tracked, contract or not, because a listing may arrive after its payments.
    """

    def __init__(self, output: Location):
        self.table = StoredTable(output / "contract_totals", TIER, rebalance=False)

    def add(self, transactions: DataFrame, contracts: DataFrame, batch_id: int) -> None:
        """Apply a batch of raw transaction and contract lines."""
        if batch_id <= (self.table.progress or 0):
            return
        received = (
            parse(transactions, TRANSACTIONS, ["value", "block_timestamp"])
            .groupBy(F.col("to_address").alias("address"))
            .agg(*count_and_total())
        )
        deltas = count_listings(parse(contracts, CONTRACTS)).join(
            received, "address", "full"
        )
        append_partial_aggregates(
            self.table, deltas, self._one_per_address, progress=batch_id
        )

    def read(self) -> DataFrame:
        """Return the contracts that received payments, counting their value once per listing."""
        paid_contracts = self._one_per_address(self.table.read()).filter(
            "listings > 0 AND n > 0"
        )
        return paid_contracts.select("address", "listings", "n", per_listing("total"))

    @staticmethod
    def _one_per_address(df: DataFrame) -> DataFrame:
        return df.groupBy("address").agg(*sum_columns("listings", "n", "total"))


def incremental_monthly_totals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored monthly counts and means from transaction files not yet loaded.

    Late-arriving lines are assigned to a month by event time, not by file. ``n_files`` is the
    number of source files per month. The result matches a full recomputation.
    """
    totals = MonthlyTotals(resolve_output_folder(spark, output_dir, "monthly_totals"))
    ingest_log = IngestLog(
        Ledger(spark, input_dir), TRANSACTIONS, totals.register.companion("intake")
    )
    with scratch_scope(spark):
        for batch_id, lines in ingest_log.deliveries(totals.register.progress, by_file):
            totals.add(lines, batch_id)
    return totals.summarize()


def incremental_contract_totals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored value received per contract from new transactions and listings.

    As in the top contracts report, ``total`` is the value of the ``n`` lines sent to the address,
    multiplied by ``listings``. A late-arriving listing also applies to earlier payments.
    """
    totals = ContractTotals(resolve_output_folder(spark, output_dir, "contract_totals"))
    ledger = Ledger(spark, input_dir)
    log_location = totals.table.companion("intake")
    empty_batch = Delivery(0, spark.read.schema(LINE_SCHEMA).parquet())
    with scratch_scope(spark):
        batches_per_source = [
            IngestLog(ledger, layout, log_location).deliveries(
                totals.table.progress, by_arrival
            )
            for layout in (TRANSACTIONS, CONTRACTS)
        ]
        for payments, listings in zip_longest(
            *batches_per_source, fillvalue=empty_batch
        ):
            totals.add(
                payments.lines, listings.lines, max(payments.number, listings.number)
            )
    return totals.read()
