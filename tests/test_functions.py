"""Test column expressions against Python's arithmetic and date handling."""

import random
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException

from tallyline.functions.amounts import (
    count_and_total,
    exact_mean,
    negate_exact,
    safe_divide,
)
from tallyline.functions.dates import (
    TIME_BOUNDS,
    to_epoch_seconds,
    format_month,
    utc_day,
    utc_month,
)
from tallyline.functions.text import (
    extract_method_selector,
    to_safe_dir_name,
    count_hex_digits,
    normalize_address,
)
from tests.builders import AUGUST_2017, at


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        result_df = spark.createDataFrame(rows, schema).select(expression)
        return [value for (value,) in result_df.collect()]

    return evaluate_expression


def test_exact_mean_matches_python_division_bit_for_bit(evaluate):
    rng = random.Random(1)
    cases = [
        (
            rng.choice([1, -1]) * rng.getrandbits(rng.randint(1, 106)),
            1 + rng.getrandbits(n_bits),
        )
        for n_bits in range(40)
        for _ in range(250)
    ]
    rounding_cases = [((2**53 + 1) * 3, 3), ((2**53 + 1) * 10**9 + 1, 10**9)]
    rows = [(Decimal(total), n) for total, n in cases + rounding_cases]
    means = evaluate(exact_mean("total", "n"), "total decimal(38,0), n bigint", rows)
    assert means == [total / n for total, n in cases + rounding_cases]


def test_exact_mean_handles_large_totals_and_zero_counts(evaluate):
    rows = [
        (Decimal(10**38 - 1), 1),
        (Decimal(10**32), 1),
        (Decimal(10**20), 0),
        (None, 0),
    ]
    means = evaluate(exact_mean("total", "n"), "total decimal(38,0), n bigint", rows)
    assert means == [1e38, 1e32, None, None]


def test_negate_exact_preserves_38_digit_precision(evaluate):
    assert evaluate(negate_exact("x"), "x decimal(38,0)", [Decimal(10**38 - 1)]) == [
        1 - 10**38
    ]


def test_safe_divide_returns_null_for_zero_denominator(evaluate):
    assert evaluate(safe_divide("a", "b"), "a int, b int", [(1, 4), (1, 0)]) == [
        0.25,
        None,
    ]


def test_sum_raises_on_decimal_overflow(spark):
    values_df = spark.createDataFrame(
        [(Decimal(10**38 - 1),)] * 2, "value decimal(38,0)"
    )
    with pytest.raises(ArithmeticException):
        values_df.agg(*count_and_total()).collect()


def test_days_and_months_use_utc(evaluate):
    rng = random.Random(2)
    epoch_seconds = [*TIME_BOUNDS, -1, 0, AUGUST_2017 - 1, AUGUST_2017]
    epoch_seconds += [rng.randint(*TIME_BOUNDS) for _ in range(500)]
    datetimes = [at(seconds) for seconds in epoch_seconds]

    def get_month_labels(date_format):
        return evaluate(
            format_month(utc_month("t"), date_format), "t bigint", epoch_seconds
        )

    assert evaluate(utc_day("t"), "t bigint", epoch_seconds) == [
        dt.date() for dt in datetimes
    ]
    assert get_month_labels("yyyy-MM") == [
        f"{dt.year:04}-{dt.month:02}" for dt in datetimes
    ]
    assert get_month_labels("MM yyyy") == [
        f"{dt.month:02} {dt.year:04}" for dt in datetimes
    ]
    assert get_month_labels("MM yy") == [
        f"{dt.month:02} {dt.year % 100:02}" for dt in datetimes
    ]


def test_to_epoch_seconds_ignores_session_timezone_dst_gap(evaluate):
    epoch_seconds = [1_520_735_400.5, -0.25]
    assert (
        evaluate(to_epoch_seconds("t"), "t timestamp_ntz", map(at, epoch_seconds))
        == epoch_seconds
    )


def test_count_hex_digits_counts_code_points_without_clamping(evaluate):
    assert evaluate(count_hex_digits("x"), "x string", ["0xab", "", "😀é😀"]) == [
        2,
        -2,
        1,
    ]


def test_method_selector_requires_eight_hex_digits(evaluate):
    inputs = ["0xA9059cbb00", "0xa9059cb", "0Xa9059cbb", "0xa9059cbg", ""]
    assert (
        evaluate(extract_method_selector(), "input string", inputs)
        == ["0xA9059cbb"] + ["none"] * 4
    )


def test_normalize_address_changes_only_ascii_characters(evaluate):
    addresses = ["\t 0xAb \r\x0b", "0xab", "ÉA", "\u00a0a b"]
    normalized = evaluate(normalize_address("x"), "x string", addresses)
    assert normalized == ["0xab", "0xab", "Éa", "\u00a0a b"]


def test_unsafe_directory_names_are_hashed(evaluate):
    inputs = ["blocks-1.csv", "", "..", "a/b", "é", "a" * 300]
    dir_names = evaluate(to_safe_dir_name("x"), "x string", inputs)
    assert dir_names[0] == "blocks-1.csv"
    assert len(set(dir_names)) == 6
    assert all(len(name) == 64 and name.isalnum() for name in dir_names[1:])
