"""Strict integer parsing for string columns.

Spark's cast is too lenient (it accepts ``1.5`` and ``1e3`` as decimals), so the format is validated
first. The helpers take and return SQL expression strings, so an entire schema can be parsed in one
``selectExpr`` call.
"""

# An optional sign followed by ASCII digits, optionally surrounded by ASCII whitespace.
INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"


def is_integer(expr: str) -> str:
    """Build a SQL predicate that checks whether ``expr`` is an integer string of any length."""
    return f"{expr} RLIKE r'{INTEGER_PATTERN}'"


def cast_or_raise(
    expr: str, sql_type: str, field_name: str, bounds: tuple[int, int] | None = None
) -> str:
    """Build SQL that casts an integer string, raising on overflow or a value outside ``bounds``.

    Non-integer strings never raise, so the expression is safe even if the optimizer evaluates it
    before an ``is_integer`` filter. The result is undefined for such strings.
    """
    cast_expr = f"try_cast({expr} AS {sql_type})"
    if bounds:
        cast_expr = f"CASE WHEN {cast_expr} >= {bounds[0]} AND {cast_expr} <= {bounds[1]} THEN {cast_expr} END"
    error_expr = f"raise_error(concat('{field_name} is out of range: ', {expr}))"
    return f"coalesce({cast_expr}, CASE WHEN {is_integer(expr)} THEN {error_expr} END)"
