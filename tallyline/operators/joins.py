"""Skew-resistant joins.

Plans that can pre-aggregate the many side do so and use a regular join. These operators are for
rows that can't be aggregated first. Spark's adaptive skew join optimization can't be relied on
here: it skips joins whose other side comes directly from an aggregation.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType

from tallyline import tuning
from tallyline.storage.scratch import held_by

_SALT = "_salt"
_ROW_OVERHEAD_BYTES = 16
_SAMPLES_PER_TASK = 25
_MAX_HOT_KEYS = 10_000


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast threshold."""
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + 16 * len(df.columns))
    for field in df.schema:
        if not isinstance(field.dataType, NumericType | BooleanType | DateType):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    [(total_bytes,)] = df.agg(F.sum(row_bytes)).collect()
    return (total_bytes or 0) <= tuning.broadcast_bytes(df.sparkSession)


class HotKeySalter:
    """Salts the join keys of ``df`` that exceed the per-task row limit.

    Hot keys are detected from a sample on first use. The sample affects only partitioning, never
    the join result. Salts are a hash of the row, so a retried task sends each row to the same
    partition; rows must differ in at least one column to get different salts.
    """

    def __init__(self, df: DataFrame, on: str | Sequence[str], salt: str = _SALT):
        self._rows = df
        self._keys = _names(on)
        self._salt = salt
        self.salted_keys = [*self._keys, salt]

    @property
    def is_hot(self) -> Column:
        """True for salted keys. The number of such keys is bounded regardless of row count."""
        return self._salt_count > 1

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salt values."""
        salt = F.pmod(F.xxhash64(*df.columns), self._salt_count)
        return df.withColumn(self._salt, salt.cast("int"))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for each of its key's salt values."""
        return df.withColumn(
            self._salt, F.explode(F.sequence(F.lit(0), self._salt_count - 1))
        )

    @cached_property
    def _salt_count(self) -> Column:
        spark = self._rows.sparkSession
        rows_per_task = tuning.rows_per_task(spark)
        max_splits = tuning.get_skew_split_count(spark)
        fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
        key_hash = F.xxhash64(*self._keys)
        hot_keys = (
            self._rows.sample(fraction, seed=0)
            .groupBy(key_hash.alias("key"))
            .agg((F.count("*") / (fraction * rows_per_task)).alias("tasks"))
            .filter(F.col("tasks") > 1)
            .orderBy(F.desc("tasks"))
            .limit(min(max_splits, _MAX_HOT_KEYS))
            .collect()
        )
        # Round salt counts up to powers of two, so each row needs only a few set lookups.
        tiers = defaultdict(list)
        for row in hot_keys:
            tiers[min(2 ** math.ceil(math.log2(row.tasks)), max_splits)].append(row.key)
        return F.coalesce(
            *(F.when(key_hash.isin(hashes), n) for n, hashes in tiers.items()), F.lit(1)
        )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    small: bool | None = None,
    hot: HotKeySalter | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with few rows per key: broadcast if small, otherwise salted.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Either side may be read twice,
    so materialize expensive inputs first. To avoid repeated scans, pass precomputed values for
    ``small`` (from ``fits_broadcast``) and ``hot``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup can't be a {how} join")
    if fits_broadcast(lookup_df) if small is None else small:
        return df.join(F.broadcast(lookup_df), _names(on), how)
    hot = hot or HotKeySalter(df, on)
    return (
        hot.spread(df).join(hot.replicate(lookup_df), hot.salted_keys, how).drop(_SALT)
    )


def skew_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner join two DataFrames that may both be skewed. ``right`` should be the smaller side."""
    if fits_broadcast(right):
        return lookup_join(left, right, on, small=True)
    salter = HotKeySalter(right, on, salt="_right_salt")
    joined = lookup_join(
        salter.replicate(left), salter.spread(right), salter.salted_keys, small=False
    )
    return joined.drop("_right_salt")


@contextmanager
def repeated_lookup(
    stored: DataFrame, on: str, how: str = "inner"
) -> Iterator[Callable]:
    """Yield a ``lookup_join``-style function for loops that shuffles ``stored`` at most once."""
    salter = HotKeySalter(stored, on)
    with ExitStack() as stack:
        get_partitioned = cache(
            lambda: stack.enter_context(
                held_by(salter.spread(stored), salter.salted_keys)
            )
        )

        def join(lookup_df: DataFrame, *, small: bool | None = None) -> DataFrame:
            if fits_broadcast(lookup_df) if small is None else small:
                return stored.join(F.broadcast(lookup_df), on, how)
            return (
                get_partitioned()
                .join(salter.replicate(lookup_df), salter.salted_keys, how)
                .drop(_SALT)
            )

        yield join


def prefilter_for_join(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Filter ``df`` with a semi join on the keys of ``lookup_df``, if they can be broadcast.

    With a small key set, this removes most of the input to an aggregation that precedes an inner
    join. Otherwise ``df`` is returned unchanged, and the later join filters the aggregated rows.
    """
    keys = lookup_df.select(on)
    return df.join(F.broadcast(keys), on, "left_semi") if fits_broadcast(keys) else df


def _names(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
