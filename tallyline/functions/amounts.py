"""Exact arithmetic on amounts, which are integers of up to 38 digits."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(38,0)"

_MAX_EXACT_DOUBLE = 2**53
_MAX_DECIMAL_QUOTIENT = Decimal(10**32 - 1)
_FRACTION_DIGITS = 18


def to_amount(column: ColumnOrName) -> Column:
    """Cast an integer to ``decimal(38,0)`` to avoid 64-bit overflow in sums and products."""
    return as_column(column).cast(AMOUNT_TYPE)


def negate_exact(column: ColumnOrName) -> Column:
    """Negate a decimal exactly. Spark's unary minus and ``abs`` keep only 34 digits."""
    return F.lit(0) - as_column(column)


def max_transaction_fee() -> Column:
    """Return the maximum fee a transaction can pay its miner: ``gas * gas_price``."""
    return to_amount("gas") * F.col("gas_price")


def count_and_total(value: ColumnOrName = "value") -> list[Column]:
    """Return the aggregates ``n`` (row count) and ``total`` (exact sum of ``value``)."""
    return [F.count("*").alias("n"), F.sum(to_amount(value)).alias("total")]


def sum_columns(*column_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in column_names]


def sum_if(condition: Column, measure: ColumnOrName) -> Column:
    """Sum ``measure`` over rows matching ``condition``; other rows contribute 0."""
    return F.sum(F.when(condition, as_column(measure)).otherwise(0))


def per_listing(measure: str) -> Column:
    """Multiply a count or total by the address's ``listings`` count, keeping the column name."""
    return (F.col(measure) * F.col("listings")).alias(measure)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def exact_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``total / count`` rounded to the nearest double, or null if ``count`` is 0.

    Casting a sum above 2^53 to double before dividing rounds twice and is often off by one ULP.
    Such sums use integer division instead, and the quotient is built as a string and cast once.
    Sums of 10^32 or more are too large for decimal division and may still be off by one ULP.
    """
    total = to_amount(total)
    count = F.nullif(as_column(count), F.lit(0))
    abs_total = F.greatest(total, negate_exact(total))
    remainder = abs_total % count
    int_part = to_amount((abs_total - remainder) / count)
    frac_part = F.call_function("div", remainder * 10**_FRACTION_DIGITS, count)
    quotient_str = F.concat(
        int_part.cast("string"),
        F.lit("."),
        F.lpad(frac_part.cast("string"), _FRACTION_DIGITS, "0"),
    )
    return F.when(
        abs_total.between(_MAX_EXACT_DOUBLE, _MAX_DECIMAL_QUOTIENT),
        F.signum(total) * quotient_str.cast("double"),
    ).otherwise(safe_divide(total, count))
