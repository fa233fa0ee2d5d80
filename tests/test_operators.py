"""Test the operators against brute-force reference results on skewed data."""

import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyline import tuning
from tallyline.operators.as_of import as_of_join
from tallyline.operators.intervals import merge_intervals
from tallyline.operators.joins import (
    HotKeySalter,
    fits_broadcast,
    lookup_join,
    skew_join,
    prefilter_for_join,
    repeated_lookup,
)
from tallyline.operators.quantiles import exact_percentiles
from tallyline.operators.ranking import top_k_per_group, rank_by_measure, top_k
from tallyline.operators.running import (
    preceding_max,
    preceding_min,
    group_sum,
    running_sum,
    with_running_aggregates,
)
from tallyline.operators.series import fill_missing_periods
from tallyline.operators.slices import SLICE, RangeSlicer
from tallyline.operators.versions import earliest, latest
from tests.compare import to_sorted_tuples
from tests.conditions import simulate_large_data, settings

KEYS = ["hot"] * 12 + [None] * 6 + ["", "é", *"abcd"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [
        (
            rng.choice([*KEYS, f"rare{n}"]),
            rng.randrange(50),
            n,
            rng.choice([None, *range(-9, 90)]),
        )
        for n in range(3_000)
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, "key string, time int, id int, value int")


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_carry_across_slices(frame, rows, keys, descending):
    expected = []
    for group in group_by_key(rows).values() if keys else [rows]:
        values = [row[3] for row in group if row[3] is not None]
        seen = []
        for _, _, row_id, value in sorted(
            group, key=lambda row: row[1:3], reverse=descending
        ):
            preceding_extrema = (max(seen, default=None), min(seen, default=None))
            seen += [] if value is None else [value]
            totals = [sum(window) if window else None for window in (seen, values)]
            expected.append((row_id, *totals, *preceding_extrema))

    result = with_running_aggregates(
        frame,
        keys,
        ["time", "id"],
        descending=descending,
        so_far=running_sum("value"),
        whole=group_sum("value"),
        highest=preceding_max("value"),
        lowest=preceding_min("value"),
    )
    assert to_sorted_tuples(
        result.select("id", "so_far", "whole", "highest", "lowest")
    ) == sorted(expected)


def test_range_slicer_splits_hot_key_with_identical_times(frame, rows):
    tied_df = frame.withColumn("time", F.lit(0))
    sliced_df = RangeSlicer(tied_df, ["key"], ["time", "id"], 32).assign(tied_df)
    slice_sizes = sliced_df.groupBy("key", SLICE).count().collect()
    assert max(row["count"] for row in slice_sizes) < len(rows) / 16


def test_ranking_breaks_ties_by_code_point_and_preserves_decimal_precision(spark):
    large = 10**37
    totals = [
        ("😀", 5),
        ("Ａ", 5),
        ("", 5),
        ("low", large + 1),
        ("top", large + 2),
        ("minus", -1),
    ]
    df = spark.createDataFrame(
        [(k, Decimal(v)) for k, v in totals], "k string, v decimal(38,0)"
    )
    expected = list(enumerate(["top", "low", "", "Ａ", "😀", "minus"], 1))
    assert (
        to_sorted_tuples(rank_by_measure(df, "v", "k").select("place", "k")) == expected
    )
    assert to_sorted_tuples(top_k(df, 4, "v", "k").select("place", "k")) == expected[:4]


def test_top_k_per_group_returns_first_rows_and_rejects_large_k(frame, rows):
    expected = [row[2] for group in group_by_key(rows).values() for row in group[:3]]
    result = top_k_per_group(frame, 3, ["key"], ["id"])
    assert sorted(row.id for row in result.collect()) == sorted(expected)
    with pytest.raises(ValueError, match="at most"):
        top_k_per_group(frame, 10**6, ["key"], ["id"])


def test_exact_percentiles_use_nearest_rank(frame, rows):
    result = exact_percentiles(frame, ["key"], "time", p1=1, p50=50, p100=100).collect()
    assert len(result) == len(group_by_key(rows))
    for key, *actual in result:
        times = sorted(row[1] for row in rows if row[0] == key)
        ranks = [-(-len(times) * percent // 100) for percent in (1, 50, 100)]
        assert actual == [len(times), *(times[rank - 1] for rank in ranks)]


def test_latest_and_earliest_select_entire_row_including_nulls(frame, rows):
    for operator_fn, reference_fn in [(latest, max), (earliest, min)]:
        result = operator_fn(
            frame, ["key"], ["time", "id", "value"], order=["time", "id"]
        )
        expected = {
            reference_fn(group, key=lambda row: row[1:3])
            for group in group_by_key(rows).values()
        }
        assert set(to_sorted_tuples(result)) == expected


def test_merge_intervals_combines_overlapping_and_nearby_intervals(spark):
    rng = random.Random(4)
    starts = {(rng.choice("aaab"), rng.randrange(-3_000, 3_000)) for _ in range(1_500)}
    intervals = sorted(
        (key, start, start + rng.choice([0, 0, 0, 2, 40])) for key, start in starts
    )
    intervals += [("wide", -(2**63), -(2**63)), ("wide", 2**63 - 1, 2**63 - 1)]
    intervals += [("zero", -3, -3), ("zero", 3, 3), ("zero", 3, 3)]
    expected = []
    for key, start, end in intervals:
        if expected and expected[-1][0] == key and start - expected[-1][2] <= 3:
            _, prev_start, prev_end, n = expected.pop()
            expected.append((key, prev_start, max(prev_end, end), n + 1))
        else:
            expected.append((key, start, end, 1))

    df = spark.createDataFrame(intervals, "key string, start bigint, end bigint")
    counted_df = df.withColumn("n", F.lit(1))
    assert (
        to_sorted_tuples(merge_intervals(counted_df, ["key"], "start", "end", 3, ["n"]))
        == expected
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_event_including_exact_matches(
    spark, frame, rows, forward
):
    rng = random.Random(5)
    events = [(rng.choice(KEYS), rng.randrange(10, 40), n) for n in range(80)]
    expected = []
    for key, time, row_id, _ in rows:
        key_events = [event[1:] for event in events if event[0] == key]
        if forward:
            expected.append(
                (row_id, min((e for e in key_events if e[0] >= time), default=None))
            )
        else:
            expected.append(
                (row_id, max((e for e in key_events if e[0] <= time), default=None))
            )

    events_df = spark.createDataFrame(events, "key string, time int, id int")
    joined_df = as_of_join(frame, events_df, ["key"], "time", forward=forward)
    assert to_sorted_tuples(joined_df.select("id", "event")) == expected


def test_missing_periods_are_filled_with_zeros(spark):
    series_df = spark.createDataFrame([(5, 1), (8, 2), (9, 3)], "month int, n int")
    filled_df = fill_missing_periods(series_df, "month").select("month", "n")
    assert to_sorted_tuples(filled_df) == [(5, 1), (6, 0), (7, 0), (8, 2), (9, 3)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_salted_lookups_match_plain_join(spark, frame, how):
    entries = [("hot", 1), ("", 2), ("a", 3), ("a", 4), (None, 5), ("unused", 6)]
    lookup_df = spark.createDataFrame(entries, "key string, found int")
    expected = to_sorted_tuples(frame.join(lookup_df, "key", how))
    assert to_sorted_tuples(lookup_join(frame, lookup_df, "key", how)) == expected
    with simulate_large_data(spark), repeated_lookup(frame, "key", how) as lookup:
        assert to_sorted_tuples(lookup_join(frame, lookup_df, "key", how)) == expected
        assert (
            to_sorted_tuples(lookup(lookup_df))
            == to_sorted_tuples(lookup(lookup_df, small=True))
            == expected
        )


def test_skew_join_matches_plain_join_with_skew_on_either_side(spark, frame, rows):
    rare_key = next(key for key, *_ in rows if key not in KEYS)
    entries = [
        (key, n)
        for key, copies in [(rare_key, 500), ("hot", 30)]
        for n in range(copies)
    ]
    right_df = spark.createDataFrame(entries, "key string, found int")
    with simulate_large_data(spark):
        assert to_sorted_tuples(skew_join(frame, right_df, "key")) == to_sorted_tuples(
            frame.join(right_df, "key")
        )


def test_salting_applies_only_to_hot_keys(spark, frame):
    with simulate_large_data(spark, rows_per_task=200):
        salter = HotKeySalter(frame, "key")
        bucket_sizes = Counter(
            to_sorted_tuples(salter.spread(frame).select(*salter.salted_keys))
        )
        rare_df = frame.filter("key LIKE 'rare%'")
        assert salter.replicate(rare_df).count() == rare_df.count()
    assert max(bucket_sizes.values()) < 300


def test_salt_and_slice_assignment_is_deterministic_after_repartition(spark, frame):
    repartitioned_df = frame.orderBy(F.desc("value")).repartition(3)
    with simulate_large_data(spark):
        for assign in (
            HotKeySalter(frame, "key").spread,
            RangeSlicer(frame, ["key"], ["id"], 32).assign,
        ):
            assert to_sorted_tuples(assign(repartitioned_df)) == to_sorted_tuples(
                assign(frame)
            )


def test_repeated_lookup_survives_cache_eviction(spark, frame):
    lookup_df = spark.createDataFrame([("hot", 1), ("a", 2)], "key string, found int")
    with simulate_large_data(spark), repeated_lookup(frame, "key") as lookup:
        before = to_sorted_tuples(lookup(lookup_df))
        spark.catalog.clearCache()
        assert (
            to_sorted_tuples(lookup(lookup_df))
            == before
            == to_sorted_tuples(frame.join(lookup_df, "key"))
        )


def test_broadcast_respects_size_threshold(spark, frame, rows):
    small_df, large_df = (
        spark.createDataFrame([(key,)], "key string") for key in ("a", "a" * 2_000)
    )
    with settings(spark, {tuning.BROADCAST_BYTES_KEY: 1_000}):
        assert fits_broadcast(small_df) and not fits_broadcast(large_df)
        assert prefilter_for_join(frame, small_df, "key").count() == len(
            group_by_key(rows)["a"]
        )
        assert prefilter_for_join(frame, large_df, "key") is frame
