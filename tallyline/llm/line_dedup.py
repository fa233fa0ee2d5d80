"""Line-level deduplication of boilerplate such as licences, menus and cookie notices.

Uses only built-in expressions. Counting shuffles only line hashes and positions, and aggregates in
two stages, so even a line found in a third of all documents needs no special skew handling.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.corpus import (
    DOCUMENT_KEYS,
    select_keyed_text,
    evaluate_once,
    store,
    text_or_empty,
)
from tallyline.llm.joins import enrich_from_lookup, bloom_filter_join

_LINE_KEYS = ("hash", "second_hash")


def drop_frequent_lines(
    docs: DataFrame, *, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove frequent lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A to Z.
    A normalized line with at least ``min_length`` code points that occurs in ``min_documents`` or
    more documents is kept only in the one with the largest ``doc_id``, including any repeats there.

    A null or empty text counts as one empty line. A text with nothing to drop is unchanged, even
    if null. Rows with the same id count as one document and are all kept. Rows with a null id don't
    count towards ``min_documents`` but do have frequent lines removed. Empty input gives an empty
    result.
    """

    def rebuild_text_with_counts(found: Column) -> dict[str, Column]:
        return {
            "n_lines": F.size(_lines()).cast("bigint"),
            "n_dropped": F.coalesce(F.array_size(found["positions"]), F.lit(0)).cast(
                "bigint"
            ),
            **_rebuild_text(found),
        }

    return enrich_from_lookup(
        docs,
        _find_lines_to_drop(docs, min_length, min_documents),
        rebuild_text_with_counts,
    )


def strip_frequent_lines(
    docs: DataFrame, *, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove lines from ``text`` like ``drop_frequent_lines``, without adding the count columns."""
    return enrich_from_lookup(
        docs, _find_lines_to_drop(docs, min_length, min_documents), _rebuild_text
    )


def _find_lines_to_drop(
    docs: DataFrame, min_length: int, min_documents: int
) -> DataFrame:
    lines_df = select_keyed_text(docs).select(
        *DOCUMENT_KEYS, F.posexplode(_lines()).alias("position", "line")
    )
    trimmed_df = lines_df.withColumn("line", F.btrim("line", F.lit(string.whitespace)))
    keyed_df = trimmed_df.filter(F.length("line") >= min_length).withColumn(
        "key", _ascii_lower("line")
    )
    hashes = [
        F.xxhash64(F.lit(seed), "key").alias(name)
        for seed, name in enumerate(_LINE_KEYS)
    ]
    occurrences_df = store(keyed_df.select(*DOCUMENT_KEYS, "position", *hashes))

    frequent_lines_df = store(
        occurrences_df.select(*_LINE_KEYS, "doc_id")
        .distinct()
        .groupBy(*_LINE_KEYS)
        .agg(F.count("doc_id").alias("n_documents"), F.max("doc_id").alias("keeper"))
        .filter(F.col("n_documents") >= min_documents)
    )
    return store(
        bloom_filter_join(occurrences_df, frequent_lines_df, *_LINE_KEYS)
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(*DOCUMENT_KEYS)
        .agg(F.collect_set("position").alias("positions"))
    )


def _lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _ascii_lower(col_name: str) -> Column:
    """Lowercase only A to Z. On pure ASCII, ``lower`` matches ``translate`` and is much faster."""
    translated = F.translate(col_name, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(
        F.length(col_name) == F.octet_length(col_name), F.lower(col_name)
    ).otherwise(translated)


def _rebuild_text(found: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), found["positions"]
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    cleaned_text = evaluate_once(_lines(), join_remaining_lines)
    return {"text": F.when(found.isNotNull(), cleaned_text).otherwise(F.col("text"))}
