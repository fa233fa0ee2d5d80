"""Deduplicate records by selecting the latest or earliest version per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.joins import fits_broadcast, lookup_join
from tallyline.sources.layouts import ARRIVAL_ORDER
from tallyline.storage.scratch import materialize


def latest(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return one row per key, with the ``columns`` of its latest record by ``order``.

    Uses an aggregation instead of a window, so hot keys are partially aggregated before shuffling.
    """
    return _select_version(F.max_by, rows, keys, columns, order)


def materialize_latest(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Materialize the result of ``latest`` in scratch tables, for wide rows read several times.

    Key hashes identify candidate duplicates, and only those rows are shuffled and compared by their
    actual keys. If the duplicate hashes are too large to broadcast, all rows are shuffled.
    """
    required_cols = dict.fromkeys([*keys, *columns, *order])
    hashed = materialize(rows.select(*required_cols)).withColumn(
        "_key", F.xxhash64(*keys)
    )
    duplicate_hashes = materialize(
        hashed.groupBy("_key").count().filter("count > 1").select("_key")
    )
    if not fits_broadcast(duplicate_hashes):
        return materialize(latest(hashed, keys, columns, order))
    candidates = lookup_join(hashed, duplicate_hashes, "_key", "left_semi", small=True)
    unique = lookup_join(hashed, duplicate_hashes, "_key", "left_anti", small=True)
    return unique.select(*keys, *columns).union(
        materialize(latest(candidates, keys, columns, order))
    )


def earliest(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Return one row per key, with the ``columns`` of its earliest record by ``order``."""
    return _select_version(F.min_by, rows, keys, columns, order)


def _select_version(
    agg_fn: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    selected_version = agg_fn(F.struct(*columns), F.struct(*order)).alias("_chosen")
    return rows.groupBy(*keys).agg(selected_version).select(*keys, "_chosen.*")
