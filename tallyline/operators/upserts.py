"""Upsert rows into a stored table, reading and writing only the affected partitions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline import tuning
from tallyline.operators.joins import lookup_join, prefilter_for_join
from tallyline.storage.scratch import materialize, scratch_scope
from tallyline.storage.tables import Progress, StoredTable

TIER = "tier"

_MAX_RECENT_FILES = 200


def get_affected_partitions(table: StoredTable, df: DataFrame) -> set[str] | None:
    """Return the distinct partition values in ``df``, or None if ``table`` is unpartitioned."""
    if table.partition_by is None:
        return None
    values = df.select(F.col(table.partition_by).cast("string")).distinct()
    return {value for (value,) in values.collect()}


def upsert(
    table: StoredTable,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    progress: Progress = None,
) -> None:
    """Merge ``changes`` into ``table``, whose partition column must be determined by its key.

    ``merge_fn`` takes the union of the existing and new rows and returns one row per key.
    """
    with scratch_scope(table.location.spark):
        df = materialize(changes) if table.partition_by else changes
        affected_partitions = get_affected_partitions(table, df)
        if table.exists:
            df = table.read(affected_partitions).unionByName(df)
        table.replace(merge_fn(df), affected_partitions, progress)


def append_partial_aggregates(
    table: StoredTable,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    progress: Progress,
) -> None:
    """Append partial aggregates to a merge-on-read table partitioned by ``TIER``.

    Readers must apply ``merge_fn``. For keys with no time component, an upsert would rewrite the
    whole table. Instead, changes are appended to the ``recent`` tier, which is compacted into
    ``settled`` only once it has at least as many rows. Each row is therefore rewritten only a few
    times on average, however small the batches are.
    """
    tiers_to_compact, target_tier = set(), "settled"
    if table.exists:
        recent = table.read({"recent"})
        n_recent, target_tier = recent.count(), "recent"
        target_file_count = tuning.compute_task_count(table.location.spark, n_recent)
        if n_recent >= table.read({"settled"}).count():
            tiers_to_compact = {"settled", "recent"}
            target_tier = "settled"
        elif len(recent.inputFiles()) > target_file_count + _MAX_RECENT_FILES:
            tiers_to_compact = {"recent"}
    if tiers_to_compact:
        changes = merge_fn(changes.unionByName(table.read(tiers_to_compact).drop(TIER)))
    table.replace(
        changes.withColumn(TIER, F.lit(target_tier)), tiers_to_compact, progress
    )


def insert_if_absent(table: StoredTable, df: DataFrame, keys: Sequence[str]) -> None:
    """Insert one row for each key not already in ``table``. This operation is idempotent.

    The table's partition column must be determined by ``keys``.
    """
    if not table.exists:
        table.append(df.dropDuplicates(list(keys)))
        return
    with scratch_scope(table.location.spark):
        df = materialize(df)
        existing = _prefilter_by_key_hash(
            table.read(get_affected_partitions(table, df)), df, keys
        )
        new_rows = df.dropDuplicates(list(keys)).join(existing, list(keys), "left_anti")
        table.append(new_rows.select(*df.columns))


def upsert_if_newer(
    table: StoredTable,
    df: DataFrame,
    key: str,
    order: Sequence[str],
    progress: Progress = None,
) -> None:
    """Upsert the rows of ``df`` (one per key) that are new, or newer by ``order`` than in ``table``.

    A new version may belong to a different partition than the one it replaces. A narrow index of
    key hashes identifies the rows to compare and the partitions to read; it is written first, so
    it never misses an entry. Only partitions with superseded rows are rewritten; others are at
    most appended to. ``df`` is read several times, so materialize expensive inputs first.
    """
    index = StoredTable(table.companion("index"))
    with scratch_scope(table.location.spark):
        key_hash = F.xxhash64(key).alias("key_hash")
        version = F.struct(*order)
        entries = df.select(key_hash, table.partition_by)
        if not table.exists:
            index.append(entries)
            table.append(df, progress)
            return
        entries = materialize(entries)
        index_hits = materialize(
            prefilter_for_join(index.read(), entries, "key_hash").join(
                entries, "key_hash", "left_semi"
            )
        )
        index.append(entries)
        existing, incoming = (
            prefilter_for_join(side.select("*", key_hash), index_hits, "key_hash")
            for side in (table.read(get_affected_partitions(table, index_hits)), df)
        )
        conflicts = materialize(
            existing.join(incoming.select(key, version.alias("offered")), key).select(
                key, table.partition_by, (F.col("offered") > version).alias("is_newer")
            )
        )
        superseded = conflicts.filter("is_newer")
        ignored = conflicts.filter("NOT is_newer")
        affected_partitions = get_affected_partitions(table, superseded)
        unchanged = lookup_join(
            table.read(affected_partitions), superseded.select(key), key, "left_anti"
        )
        upserts = lookup_join(df, ignored.select(key), key, "left_anti")
        table.replace(unchanged.unionByName(upserts), affected_partitions, progress)


def _prefilter_by_key_hash(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``existing`` by the key hashes of ``incoming``, if small, to avoid a full shuffle."""
    key_hash = F.xxhash64(*keys).alias("_key")
    return prefilter_for_join(
        existing.select("*", key_hash), incoming.select(key_hash), "_key"
    ).drop("_key")
