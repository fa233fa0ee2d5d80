"""Tables derived from the scam list, fully refreshed on each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import format_month
from tallyline.operators.running import (
    preceding_max,
    preceding_min,
    group_sum,
    running_sum,
    with_running_aggregates,
)
from tallyline.operators.versions import latest
from tallyline.plans.traffic import Traffic
from tallyline.sources.ledger import Ledger
from tallyline.storage.scratch import resolve_output_folder
from tallyline.storage.tables import StoredTable


def scam_value_cube(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store value received by scam id, category and month; all scam reports can be derived from it.

    As in those reports, a payment is counted once for each scam line that lists its recipient.
    """
    table = StoredTable(
        resolve_output_folder(spark, output_dir, "scam_value_cube") / "scam_value_cube"
    )
    table.replace(
        Traffic(spark, input_dir).scam_takings().withColumn("month", format_month())
    )
    return table.read()


def scam_status_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the status history of each scam report and address as an SCD Type 2 table.

    A period runs from the first check with a status to the next check with a different one, and
    ``checks`` counts the checks within it. Of checks with the same timestamp, only the last line
    is kept.
    """
    table = StoredTable(
        resolve_output_folder(spark, output_dir, "scam_history") / "scam_status_history"
    )
    table.replace(build_status_periods(Ledger(spark, input_dir).scams()))
    return table.read()


def build_status_periods(scams: DataFrame) -> DataFrame:
    """Collapse parsed status checks into contiguous periods; ``valid_to`` is null if current."""
    keys = ["id", "address"]
    checks = latest(scams, [*keys, "received_at"], ["status"], order=["line_no"])
    changes = with_running_aggregates(
        checks.withColumnRenamed("received_at", "valid_from"),
        keys,
        ["valid_from"],
        previous=preceding_max(F.struct("valid_from", "status")),
        check_no=running_sum(F.lit(1)),
        n_checks=group_sum(F.lit(1)),
    ).filter("previous IS NULL OR previous.status != status")
    next_change = preceding_min(F.struct("valid_from", "check_no"))
    return with_running_aggregates(
        changes, keys, ["valid_from"], descending=True, next=next_change
    ).selectExpr(
        *keys,
        "valid_from",
        "next.valid_from AS valid_to",
        "status",
        "coalesce(next.check_no, n_checks + 1) - check_no AS checks",
    )
