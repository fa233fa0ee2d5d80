"""UTC date helpers that avoid timestamps so results are independent of the session time zone.

Months are represented as an integer index (``year * 12 + month - 1``), which is cheap to group by
and makes consecutive months differ by one. Use ``format_month`` to format it after aggregation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

# Inclusive epoch-second range for years 1 to 9999. Out-of-range times fail the job, so a table with
# one row per month has fewer than 120,000 rows, and one with a row per day fewer than 3.7 million.
TIME_BOUNDS = (-62_135_596_800, 253_402_300_799)


def utc_day(epoch_seconds: ColumnOrName = "block_timestamp") -> Column:
    """Convert epoch seconds to a UTC date, aliased as ``day``."""
    epoch_days = F.floor(as_column(epoch_seconds) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int")).alias("day")


def utc_month(epoch_seconds: ColumnOrName = "block_timestamp") -> Column:
    """Convert epoch seconds to a UTC month index, aliased as ``month``."""
    return month_of(utc_day(epoch_seconds))


def month_of(day: ColumnOrName) -> Column:
    """Convert a date to a month index, aliased as ``month``."""
    return (F.year(day) * 12 + F.month(day) - 1).alias("month")


def format_month(month: ColumnOrName = "month", spelling: str = "yyyy-MM") -> Column:
    """Format a month index as ``yyyy-MM``, ``MM yyyy`` or ``MM yy``, aliased as ``month``."""
    month = as_column(month)
    mm = F.lpad((month % 12 + 1).cast("string"), 2, "0")
    yyyy = F.lpad(F.floor(month / 12).cast("string"), 4, "0")
    match spelling:
        case "yyyy-MM":
            label = F.concat(yyyy, F.lit("-"), mm)
        case "MM yyyy":
            label = F.concat(mm, F.lit(" "), yyyy)
        case "MM yy":
            label = F.concat(mm, F.lit(" "), F.substring(yyyy, 3, 2))
        case _:
            raise ValueError(f"unknown month spelling: {spelling!r}")
    return label.alias("month")


def to_epoch_seconds(timestamp: ColumnOrName = "received_at") -> Column:
    """Convert a ``TIMESTAMP_NTZ``, interpreted as UTC, to fractional epoch seconds."""
    since_epoch = as_column(timestamp) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return since_epoch.cast("decimal(19,6)")
