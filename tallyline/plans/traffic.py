"""Transaction aggregates used by all published reports."""

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.amounts import (
    to_amount,
    count_and_total,
    per_listing,
    sum_columns,
)
from tallyline.functions.dates import utc_month
from tallyline.operators.joins import prefilter_for_join
from tallyline.plans.populations import get_incoming_transactions
from tallyline.sources.ledger import Ledger
from tallyline.storage.scratch import materialize

# The column to sum, followed by any other numeric columns that must be valid.
Measure = tuple[str, ...]

VALUE, GAS, GAS_PRICE, SCAM_VALUE = MEASURES = (
    ("value",),
    ("gas",),
    ("gas_price",),
    ("value", "gas"),
)


class Traffic(Ledger):
    """A ledger for a single report that computes aggregates on demand from transaction lines."""

    def totals(
        self, measure: Measure, *keys: str, among: DataFrame | None = None
    ) -> DataFrame:
        """Return a measure's count ``n`` and ``total``, grouped by ``address``, ``month`` or both.

        ``among`` is a DataFrame that the caller will join on ``address``, used for prefiltering.
        """
        transactions = get_incoming_transactions(
            self, *measure, among=among
        ).withColumn("month", utc_month())
        return transactions.groupBy(*keys).agg(*count_and_total(measure[0]))

    def scam_takings(self) -> DataFrame:
        """Return payment count ``n`` and ``total`` by scam ``id``, ``category`` and month number."""
        scams = self.scams()
        listings = scams.groupBy("address", "id", "category").agg(
            F.count("*").alias("listings")
        )
        return (
            self.totals(SCAM_VALUE, "address", "month", among=scams)
            .join(listings, "address")
            .select("id", "category", "month", per_listing("n"), per_listing("total"))
            .groupBy("id", "category", "month")
            .agg(*sum_columns("n", "total"))
        )


class SharedTraffic(Traffic):
    """A ``Traffic`` that shares one transaction scan and one scam list join across reports.

    Materializes one row per recipient and month, with a count and a total for each measure.
    """

    def __init__(
        self, spark: SparkSession, folder: str, measures: Sequence[Measure] = MEASURES
    ):
        super().__init__(spark, folder)
        aggregates = []
        for measure in measures:
            # Invalid numbers are null, so each measure aggregates only the rows valid for it.
            is_valid = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in measure))
            valid_amount = F.when(is_valid, to_amount(measure[0]))
            count_col, total_col = _measure_column_names(measure)
            aggregates += [
                F.count(valid_amount).alias(count_col),
                F.sum(valid_amount).alias(total_col),
            ]
        self._summed = materialize(
            get_incoming_transactions(self)
            .groupBy("address", utc_month())
            .agg(*aggregates)
        )
        self._takings: DataFrame | None = None
        self._takings_lock = Lock()

    def totals(
        self, measure: Measure, *keys: str, among: DataFrame | None = None
    ) -> DataFrame:
        aggregated = (
            self._summed
            if among is None
            else prefilter_for_join(self._summed, among, "address")
        )
        subtotals = (
            aggregated.select(*keys, *_measure_column_names(measure))
            .toDF(*keys, "n", "total")
            .filter("n > 0")
        )
        return (
            subtotals
            if len(keys) == 2
            else subtotals.groupBy(*keys).agg(*sum_columns("n", "total"))
        )

    def scam_takings(self) -> DataFrame:
        with self._takings_lock:
            if self._takings is None:
                self._takings = materialize(super().scam_takings())
            return self._takings


def _measure_column_names(measure: Measure) -> tuple[str, str]:
    suffix = "_with_".join(measure)
    return f"n_{suffix}", f"total_{suffix}"
