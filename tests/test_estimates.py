"""Test that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tallyline.plans import estimates
from tests.builders import transaction, write_ledger, write_odd_ledger
from tests.compare import query_typed_lines


@pytest.fixture(scope="module", params=["sample", "odd", "crowded"])
def folder(request, large_sample_dir, tmp_path_factory):
    if request.param == "sample":
        return large_sample_dir
    path = tmp_path_factory.mktemp(request.param)
    if request.param == "odd":
        return write_odd_ledger(path)
    # Sender and recipient cardinalities exceed the capacity of every sketch.
    template = transaction(from_address="{}", to_address="{}", value="{}")
    lines = [template.format(n, "a", n * n) for n in range(160_000)]
    lines += [template.format(n, "b", 5) for n in range(100_000, 250_000)]
    lines += [
        template.format("s", n if n % 9 else "just hot", 10**30) for n in range(32_000)
    ]
    return write_ledger(path, transactions=lines, watched=["a", "b", "1"])


@pytest.fixture(scope="module")
def lines(folder):
    return query_typed_lines(
        folder, "SELECT month, from_address, to_address, value FROM dated"
    )


def test_distinct_senders(spark, folder, lines):
    senders_by_period = defaultdict(list)
    for row in lines:
        if row["from_address"]:
            for period in (row["month"], row["month"][:4], "all"):
                senders_by_period[period].append(row["from_address"])
    result = estimates.approx_active_senders(spark, folder).collect()
    assert sorted(row.period for row in result) == sorted(senders_by_period)
    for period, count, estimate in result:
        assert count == len(senders_by_period[period])
        assert estimate == pytest.approx(
            len(set(senders_by_period[period])), rel=0.03, abs=2
        )


def test_value_quantiles(spark, folder, lines):
    values_by_month = defaultdict(list)
    for row in lines:
        if (row["value"] or 0) > 0:
            values_by_month[row["month"]].append(float(row["value"]))
    result = estimates.approx_value_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in result) == sorted(
        (m, p) for m in values_by_month for p in (50, 90, 99)
    )
    for month, percentile, count, estimate in result:
        sorted_values = sorted(values_by_month[month])
        assert count == len(sorted_values)
        assert bisect_right(sorted_values, estimate) >= count * (percentile - 0.5) / 100
        assert bisect_left(sorted_values, estimate) <= count * (percentile + 0.5) / 100


def test_frequent_recipients(spark, folder, lines):
    exact_counts = Counter((int(row["month"][:4]), row["to_address"]) for row in lines)
    totals_by_year = Counter(int(row["month"][:4]) for row in lines)
    result = estimates.frequent_recipients(spark, folder).collect()
    assert {row[:2] for row in result} >= {
        k for k, n in exact_counts.items() if n >= totals_by_year[k[0]] / 100
    }
    for year, address, year_total, estimate in result:
        assert year_total == totals_by_year[year]
        assert exact_counts[year, address] >= year_total / 200
        assert abs(estimate - exact_counts[year, address]) <= max(year_total / 1_000, 1)


def test_shared_senders(spark, folder, lines):
    watchlist = {
        row["address"]
        for row in query_typed_lines(
            folder, "FROM watched_addresses WHERE address <> ''"
        )
    }
    senders_by_recipient = defaultdict(set)
    for row in lines:
        if row["from_address"] and row["to_address"] in watchlist:
            senders_by_recipient[row["to_address"]].add(row["from_address"])
    result = estimates.approx_shared_senders(spark, folder).collect()
    assert sorted(row[:2] for row in result) == list(
        combinations(sorted(senders_by_recipient), 2)
    )
    for left, right, estimate in result:
        error = abs(
            estimate - len(senders_by_recipient[left] & senders_by_recipient[right])
        )
        assert error <= max(
            0.02 * len(senders_by_recipient[left] | senders_by_recipient[right]), 2
        )
