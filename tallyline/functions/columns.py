"""General-purpose helpers for column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def coalesce_to_zero(*column_names: str) -> list[Column]:
    """Replace nulls with 0 in the given columns, e.g. after an outer join or an empty sum."""
    return [F.coalesce(name, F.lit(0)).alias(name) for name in column_names]


def set_digest(column: ColumnOrName) -> Column:
    """Aggregate a group of distinct values into an order-independent 192-bit fingerprint."""
    return F.array(*(F.bit_xor(F.xxhash64(F.lit(seed), column)) for seed in range(3)))
