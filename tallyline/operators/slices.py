"""Range-partition large groups into consecutive slices to parallelize ordered operations."""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

SLICE = "_slice"

_POSITION = "_position"
_SAMPLES_PER_SLICE = 20
_MAX_SLICES = 10_000


class RangeSlicer:
    """Splits ``keys`` groups along ``order`` into slices of up to about ``1 / n_slices`` of ``df``.

    Boundaries come from a sample whose size depends only on ``n_slices``. They affect only
    partitioning and are literals in the plan, so a retried task assigns each row the same slice.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_slices: int,
        *,
        descending: bool = False,
    ):
        self._group = F.xxhash64(F.lit(0), *keys).alias("_group")
        self._order = order
        self._descending = descending
        sort_keys = df.select(self._group, *order)
        self._position_type = sort_keys.schema
        self._cuts = self._sample_cuts(sort_keys, min(n_slices, _MAX_SLICES))

    @property
    def is_needed(self) -> bool:
        """Whether any group is large enough to be split."""
        return bool(self._cuts)

    @property
    def in_cut_group(self) -> Column:
        """True for rows that belong to a split group."""
        return self._group.isin(list({bound["_group"] for bound in self._cuts}))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE``, the number of boundaries at or before the row (0 for unsplit groups)."""
        bounds = F.from_json(
            F.lit(json.dumps(self._cuts, default=str)), ArrayType(self._position_type)
        )
        sort_key = F.when(self.in_cut_group, F.struct(self._group, *self._order))
        df = df.withColumns({"_cuts": bounds, _POSITION: sort_key, SLICE: F.lit(0)})
        # Binary search unrolled into one projection per step, as lambdas don't support codegen.
        comparison_op = ">=" if self._descending else "<="
        for power in reversed(range(len(self._cuts).bit_length())):
            candidate = f"{SLICE} + {2**power}"
            reached_bound = f"get(_cuts, {candidate} - 1) {comparison_op} {_POSITION}"
            df = df.withColumn(
                SLICE, F.expr(f"if({reached_bound}, {candidate}, {SLICE})")
            )
        return df.drop("_cuts", _POSITION)

    def _sample_cuts(self, sort_keys: DataFrame, n_slices: int) -> list[dict]:
        fraction = min(1.0, n_slices * _SAMPLES_PER_SLICE / max(sort_keys.count(), 1))
        sample = sort_keys.sample(fraction, seed=0).dropna().collect()
        by_group = defaultdict(list)
        for sort_key in sorted(sample, reverse=self._descending):
            by_group[sort_key["_group"]].append(sort_key.asDict())
        stride = max(len(sample) // n_slices, 2)
        return [
            bound
            for group_rows in by_group.values()
            for bound in group_rows[stride::stride]
        ]
