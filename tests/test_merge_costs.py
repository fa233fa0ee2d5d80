"""Test that merging wide rows keeps the latest version and shuffles them only to partition by month."""

import random

import pytest

from tallyline import tuning
from tallyline.loads.merges import MergedTransactions
from tallyline.storage.locations import Location
from tests.builders import AUGUST_2017, DAY_SECONDS, line_rows, transaction
from tests.compare import to_sorted_tuples
from tests.conditions import settings
from tests.costs import measured

WIDTH = 4_000


@pytest.mark.parametrize(("broadcast_bytes", "most_shuffles"), [(5_000, 1.3), (-1, 3)])
def test_merge_shuffle_is_bounded_above_broadcast_threshold(
    spark, tmp_path, broadcast_bytes, most_shuffles
):
    rng = random.Random(13)

    def make_version(key, month_offset):
        # Use artificially long block hashes so that they dominate the shuffle size.
        return (
            f"h{key}",
            rng.randbytes(WIDTH // 2).hex(),
            AUGUST_2017 + 31 * DAY_SECONDS * month_offset,
        )

    early = [make_version(0, 3), make_version("early", 3)]
    middle = [make_version(n, 0) for n in range(300)] + [
        make_version("moves", 1),
        make_version("stays", 1),
    ]
    late = [make_version(n, 2) for n in [*range(300, 600), "moves", 300, 300]] + [
        make_version(301, 4)
    ]
    merged = MergedTransactions(Location(spark, str(tmp_path / "output")))
    conf = {
        tuning.BROADCAST_BYTES_KEY: broadcast_bytes,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, conf), measured(spark, tmp_path) as metrics:
        for first_line_no, versions in [(100, middle), (1_000, late), (1, early)]:
            lines = [
                transaction(hash=h, block_hash=b, block_timestamp=t)
                for h, b, t in versions
            ]
            merged.merge(spark.createDataFrame(line_rows(lines, first_line_no)))

    latest_by_hash = {row[0]: row for row in early + middle + late}
    assert to_sorted_tuples(
        merged.read()["hash", "block_hash", "block_timestamp"]
    ) == sorted(latest_by_hash.values())
    assert 0 < metrics.shuffled_bytes < most_shuffles * WIDTH * len(latest_by_hash)
