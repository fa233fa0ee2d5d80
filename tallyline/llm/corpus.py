"""Shared operator helpers for document keys, intermediate tables and training samples.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Any columns they add replace
existing columns of the same name. Null text is treated as an empty string.

Document text is not shuffled. Operators work on narrow rows keyed by ``doc_id`` and a ``digest``
of the text, which distinguishes documents with null or duplicate ids.
``joins.enrich_from_lookup`` joins the results back to the documents at the end.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.joins import lookup_join
from tallyline.storage.locations import Location, OwnedFolder
from tallyline.storage.scratch import materialize

DOCUMENT_KEYS = ("doc_id", "digest")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_NARROW_ROW_OPTIONS = {"compression": "zstd"}
# Readers decode up to a full row group at once, so use small row groups for rows with arrays.
_WIDE_ROW_OPTIONS = _NARROW_ROW_OPTIONS | {
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet((Location(spark, input_dir) / f"{name}.parquet").path)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_digest() -> Column:
    """Return a hash of ``text`` that distinguishes documents with the same id."""
    return F.xxhash64(text_or_empty())


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``digest`` and ``text``, replacing null text with an empty string."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return docs.select(
        doc_id, text_digest().alias("digest"), text_or_empty().alias("text")
    )


def hash128(value: Column) -> Column:
    """Return a 128-bit hash of ``value``; 64 bits would collide on the lines of a large corpus."""
    return F.concat(
        *(_long_to_bytes(F.xxhash64(F.lit(seed), value)) for seed in range(2))
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than on every nested lambda call."""
    return F.transform(F.array(value), func)[0]


def store(df: DataFrame, *, wide: bool = False) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return materialize(df, _WIDE_ROW_OPTIONS if wide else _NARROW_ROW_OPTIONS)


def save(df: DataFrame, folder: OwnedFolder) -> None:
    """Write wide rows like ``store``, but to a new folder that outlives the intermediate tables."""
    with _enable_shuffle_cleanup(df.sparkSession):
        df.write.options(**_WIDE_ROW_OPTIONS).parquet(folder.path, mode="append")


def find_unused_prefix(df: DataFrame) -> str:
    """Return a prefix that no column name in ``df`` starts with."""
    columns = [column.lower() for column in df.columns]
    prefixes = (f"_work{i}" for i in count())
    return next(
        prefix
        for prefix in prefixes
        if not any(column.startswith(prefix) for column in columns)
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns."""
    temp_name = find_unused_prefix(df)
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def sample_per_label(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct ``key`` values per ``label``, ranked from 0 in ``place``.

    Sampling is hash-based, so the result doesn't depend on partitioning. Values are prefiltered
    to slightly more than the limit before they are shuffled.
    """
    hash_range = 2**62
    hashed = df.select(
        "label", key, F.pmod(F.xxhash64(key), F.lit(hash_range)).alias("draw")
    ).dropna()
    fraction = (1.3 * limit + 50) / F.approx_count_distinct("draw")
    fractions = store(hashed.groupBy("label").agg(fraction.alias("share")))
    sampled = lookup_join(hashed, fractions, "label").filter(
        F.col("draw") / hash_range < F.col("share")
    )
    candidates = store(sampled.select("label", "draw", key).distinct(), wide=True)
    smallest_hashes = F.slice(F.sort_array(F.collect_set("draw")), 1, limit).alias(
        "draws"
    )
    hashes_by_label = candidates.groupBy("label").agg(smallest_hashes)
    ranks = hashes_by_label.select(
        "label", F.posexplode("draws").alias("place", "draw")
    )
    return lookup_join(candidates, store(ranks), ["label", "draw"]).drop("draw")


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _long_to_bytes(value: Column) -> Column:
    return F.unhex(F.lpad(F.hex(value), 16, "0"))
