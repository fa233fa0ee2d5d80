"""Parse raw lines into typed rows, for both batch and streaming DataFrames.

Lines are split on every comma, with no quote handling and with empty fields preserved. Spark's CSV
reader is not used because it honours quotes, pads short lines and converts empty strings to null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.integers import cast_or_raise, is_integer
from tallyline.sources.layouts import Field, Layout


def with_fields(lines: DataFrame) -> DataFrame:
    """Split ``line`` into a ``fields`` array column, treating a null line as empty.

    The single-row explode blocks predicate pushdown. With a plain projection, Spark would inline
    the split into every filter condition, doubling the cost of the scan.
    """
    return lines.selectExpr(
        "*", "explode(array(split(coalesce(line, ''), ','))) AS fields"
    )


def is_well_formed(layout: Layout, required: Sequence[str] = ()) -> Column:
    """Check that ``fields`` has the expected length and all ``required`` fields are integers."""
    checks = [is_integer(_raw_field_sql(layout, name)) for name in required]
    return F.expr(" AND ".join([f"size(fields) = {layout.width}", *checks]))


def is_header(layout: Layout) -> Column:
    """Check that ``fields`` has the expected length and starts with the first field's name."""
    return F.expr(
        f"size(fields) = {layout.width} AND get(fields, 0) = '{layout.fields[0].name}'"
    )


def parse(
    lines: DataFrame,
    layout: Layout,
    required: Sequence[str] = (),
    *,
    skip_headers: bool = False,
) -> DataFrame:
    """Parse the lines that have the expected field count and integers in all ``required`` fields.

    The result has the input columns, ``fields`` and one typed column per field. Strings are
    unchanged; numeric fields not in ``required`` are null if they are not integers. Spark prunes
    unused columns, so an out-of-range value fails only the jobs that use that column.
    """
    valid_lines = with_fields(lines).filter(is_well_formed(layout, required))
    if skip_headers:
        valid_lines = valid_lines.filter(~is_header(layout))
    return valid_lines.selectExpr(
        "*",
        *(
            f"{_typed_field_sql(layout, field, required)} AS `{field.name}`"
            for field in layout.fields
        ),
    )


def get_rejected_lines(
    lines: DataFrame,
    layout: Layout,
    required: Sequence[str] = (),
    *,
    filled: Sequence[str] = (),
    skip_headers: bool = False,
) -> DataFrame:
    """Return lines that ``parse`` drops or that have an empty ``filled`` field, with the reason.

    Adds ``n_fields``, ``reason`` (the first match among ``blank``, ``short``, ``long``, ``header``,
    ``bad_number`` and ``empty_field``) and, for the last two reasons, ``bad_fields``.
    """
    n_fields = F.size("fields")
    non_integer_fields = _concat_matching_names(
        {
            name: f"NOT {is_integer(_raw_field_sql(layout, name))}"
            for name in sorted(required, key=layout.position)
        }
    )
    empty_fields = _concat_matching_names(
        {name: f"{_raw_field_sql(layout, name)} = ''" for name in filled}
    )
    is_rejected = ~is_well_formed(layout, required) | (empty_fields != "")
    if skip_headers:
        is_rejected |= is_header(layout)
    reason = (
        F.when(F.coalesce("line", F.lit("")) == "", "blank")
        .when(n_fields < layout.width, "short")
        .when(n_fields > layout.width, "long")
        .when(is_header(layout), "header")
        .when(non_integer_fields != "", "bad_number")
        .otherwise("empty_field")
    )
    bad_fields = F.when(F.col("reason") == "bad_number", non_integer_fields).when(
        F.col("reason") == "empty_field", empty_fields
    )
    return (
        with_fields(lines)
        .filter(is_rejected)
        .withColumns({"n_fields": n_fields, "reason": reason})
        .withColumn("bad_fields", bad_fields)
        .drop("fields")
    )


def _raw_field_sql(layout: Layout, name: str) -> str:
    return f"get(fields, {layout.position(name)})"


def _typed_field_sql(layout: Layout, field: Field, required: Sequence[str]) -> str:
    raw_sql = _raw_field_sql(layout, field.name)
    if field.sql_type == "string":
        return raw_sql
    cast_sql = cast_or_raise(
        raw_sql, field.sql_type, f"{layout.name}.{field.name}", field.bounds
    )
    return (
        cast_sql
        if field.name in required
        else f"CASE WHEN {is_integer(raw_sql)} THEN {cast_sql} END"
    )


def _concat_matching_names(conditions: dict[str, str]) -> Column:
    return F.concat_ws(
        ",", *(F.when(F.expr(sql), name) for name, sql in conditions.items())
    )
