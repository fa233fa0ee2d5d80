"""Serialize and parse the published result format: JSON lists of ``[key, measure]`` pairs.

Integers are written unquoted and at full precision. Each list is a single line of text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import ColumnOrName


def collect_pair_list(
    key: ColumnOrName,
    measure: ColumnOrName,
    order: ColumnOrName,
    where: Column | None = None,
) -> Column:
    """Aggregate a group into a sorted JSON pair list. The caller must bound the group size."""
    pair = F.concat(
        F.lit("["),
        _to_json_value(key),
        F.lit(", "),
        _to_json_value(measure),
        F.lit("]"),
    )
    entry = F.struct(order, pair.alias("_pair"))
    sorted_entries = F.sort_array(
        F.collect_list(entry if where is None else F.when(where, entry))
    )
    return F.concat(F.lit("["), F.array_join(sorted_entries["_pair"], ", "), F.lit("]"))


def parse_pair_lists(df: DataFrame) -> DataFrame:
    """Explode the JSON pair list in each ``value`` into rows of ``key`` and ``measure``.

    Both are returned as strings to avoid precision loss. A malformed list fails the job.
    """
    pairs = F.from_json("value", "array<array<string>>", {"mode": "FAILFAST"})
    return (
        df.withColumn("_pair", F.explode(pairs))
        .withColumns({"key": F.col("_pair")[0], "measure": F.col("_pair")[1]})
        .drop("value", "_pair")
    )


def _to_json_value(value: ColumnOrName) -> Column:
    json_array = F.to_json(F.array(value))
    return F.substring(json_array, 2, F.length(json_array) - 2)
