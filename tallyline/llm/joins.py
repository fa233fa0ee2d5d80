"""Joins between tables that both grow with the corpus, using the same plan at any scale.

Only a Bloom filter of one side's join keys is broadcast, which lets most unmatched rows skip the
shuffle. Its size is capped: beyond roughly a hundred million keys it saturates, and all rows are
then shuffled once.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.corpus import store, text_digest, find_unused_prefix
from tallyline.operators.joins import lookup_join

# The Bloom filter has one (index, bits) row per 64-bit word. Each key sets a few bits in one word.
_BITS_PER_KEY = 3
_KEYS_PER_WORD = 4
_MOST_WORDS = 2**21


def salted_join(
    df: DataFrame, table: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``table`` with one row per key. Hot keys are salted."""
    return lookup_join(df, table.hint("merge"), keys, how, small=False)


def bloom_filter_join(
    df: DataFrame, table: DataFrame, *keys: str, distinct: bool = False
) -> DataFrame:
    """Prefilter ``df`` with a Bloom filter, then ``salted_join`` it to a materialized ``table``.

    Use this when few rows have a match. With ``distinct``, rows are deduplicated before the join,
    since salting cannot spread identical rows across partitions.
    """
    candidate_df, _ = _split_by_bloom_filter(df, keys, table, keys)
    return salted_join(
        store(candidate_df.distinct()) if distinct else candidate_df, table, *keys
    )


def enrich_from_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    *,
    keys: Mapping[str, Column] | None = None,
    how: str = "left",
) -> DataFrame:
    """Add the columns that ``derive_columns`` builds from each row's match, a nullable struct.

    ``lookup_df`` must be materialized and have at most one row per value of ``keys`` (by default,
    the document id and text digest). The join is null-safe. ``how`` is ``left`` or ``inner``.
    """
    keys = keys or {"doc_id": F.col("doc_id").cast("bigint"), "digest": text_digest()}
    match_col = f"{find_unused_prefix(df)}_found"
    left_keys = [f"{match_col}_{key}" for key in keys]
    keyed_df = df.withColumns(dict(zip(left_keys, keys.values())))
    candidate_df, unmatched_df = _split_by_bloom_filter(
        keyed_df, left_keys, lookup_df, list(keys)
    )
    conditions = [
        F.col(left_key).eqNullSafe(F.col(match_col)[key])
        for left_key, key in zip(left_keys, keys)
    ]
    joined_df = candidate_df.join(
        lookup_df.select(F.struct("*").alias(match_col)).hint("merge"), conditions, how
    )
    if how == "left":
        joined_df = joined_df.union(unmatched_df.withColumn(match_col, F.lit(None)))
    return joined_df.withColumns(dict(derive_columns(F.col(match_col)))).drop(
        match_col, *left_keys
    )


def _split_by_bloom_filter(
    df: DataFrame, df_keys: Sequence[str], table: DataFrame, table_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may have a match in ``table`` and rows that definitely don't."""
    n_words = min(table.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)

    def hash_to_word_and_mask(keys: Sequence[str]) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*keys)
        one = F.lit(1).cast("bigint")
        *bit_hashes, word_hash = (
            F.shiftright(key_hash, 6 * n) for n in range(_BITS_PER_KEY + 1)
        )
        bits = (
            F.call_function("shiftleft", one, h.bitwiseAND(63).cast("int"))
            for h in bit_hashes
        )
        return F.pmod(word_hash, F.lit(n_words)), reduce(Column.bitwiseOR, bits)

    index_col = find_unused_prefix(df)
    word_index, mask = hash_to_word_and_mask(table_keys)
    bloom_df = table.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(mask).alias(f"{index_col}_bits")
    )
    word_index, mask = hash_to_word_and_mask(df_keys)
    probed_df = df.join(F.broadcast(bloom_df), word_index == F.col(index_col), "left")
    might_match = F.coalesce(f"{index_col}_bits", F.lit(0)).bitwiseAND(mask) == mask
    return tuple(
        probed_df.filter(condition).drop(*bloom_df.columns)
        for condition in (might_match, ~might_match)
    )
