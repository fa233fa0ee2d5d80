"""Mixing sources to target weights by systematic sampling (Madow, 1949).

Each document is sampled ``target / source_size`` times in expectation. These rates are accumulated
within each source, starting from a single random offset, and a document gets one copy for every
integer in its interval of the cumulative sum. Documents are sorted by size, so the sampled word
count differs from the target by at most the size of the source's largest document.

That error can still be significant for a small source. Documents that are long relative to the
target are therefore sampled first, in the same way, and the remaining rates adjust to compensate.

Sources stay in a DataFrame throughout: there may be millions, or one that holds most documents.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.corpus import store, text_digest, find_unused_prefix, text_or_empty
from tallyline.llm.joins import enrich_from_lookup
from tallyline.operators.joins import lookup_join
from tallyline.operators.running import running_sum, with_running_aggregates

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Null counts as a separate source, so the source key consists of two non-null columns.
_SOURCE_KEYS = ("unnamed", "name")
# Fixed-point sums are exact, so they don't depend on how a source is partitioned.
_FIXED_POINT_TYPE = "decimal(27, 12)"
# Boundaries between document size classes, as fractions of the source's target.
_SIZE_CLASS_FRACTIONS = (0.1, 0.02)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Add the word counts ``size``, ``source_size`` and ``target``, and the sampled ``copies``.

    Words are split on ASCII whitespace. ``budget`` times the total word count is allocated to the
    sources by weight. ``weights`` maps sources to weights (0 if missing), or is a sequence assigned
    round-robin to the sources in code point order. Targets are capped at ``max_epochs`` times the
    source size; the excess is redistributed, and is discarded only when all sources are capped.

    ``copies`` is ``target / source_size``, rounded up or down. A source comes within 2% of its
    target, unless it has too few documents shorter than that to compensate for the longer ones.

    A null text has size 0, and nothing is sampled from a source without words. Rows with a null
    ``source`` form an extra source, which sorts last. Rows with the same id, source and text are
    sampled as one unit, and each gets the same ``copies``. Ties in size are broken by a hash, so
    the same ``seed`` gives the same mix on any cluster. Empty input gives an empty result.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_epochs) < 0:
        raise ValueError(
            "a mix needs weights, and no weight, budget or limit can be negative"
        )
    source = F.col("source").cast("string")
    keys = {
        "doc_id": F.col("doc_id"),
        "digest": text_digest(),
        "unnamed": source.isNull(),
        "name": F.coalesce(source, F.lit("")),
    }
    word_count = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("bigint")
    units_df = store(
        docs.select(
            *(value.alias(key) for key, value in keys.items()), word_count.alias("size")
        )
        .groupBy(*keys, "size")
        .agg(F.sum("size").alias("words"))
    )
    source_sizes_df = units_df.groupBy(*_SOURCE_KEYS).agg(
        F.sum("words").alias("source_size")
    )
    sources_df = store(
        _with_targets(
            store(_with_weights(source_sizes_df, weights)), budget, max_epochs
        )
    )
    output_cols = ("size", "source_size", "target", "copies")
    plan_df = reduce(
        DataFrame.union, _sample_by_size_class(units_df, sources_df, seed)
    ).select(*keys, *output_cols)
    return enrich_from_lookup(
        docs,
        plan_df,
        lambda plan_row: {name: plan_row[name] for name in output_cols},
        keys=keys,
        how="inner",
    )


def mix_sources(docs: DataFrame, weights: Weights, **options: float) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated as many times as ``plan_mix`` samples it."""
    struct_col = find_unused_prefix(docs)
    packed_df = docs.select(
        "doc_id", "source", "text", F.struct("*").dropFields("text").alias(struct_col)
    )
    sampled_df = plan_mix(packed_df, weights, **options).filter("copies > 0")
    exploded_df = sampled_df.select(
        struct_col, "text", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return exploded_df.select(
        *(
            name if name == "text" else F.col(struct_col)[name].alias(name)
            for name in docs.columns
        )
    )


def _sample_by_size_class(
    units_df: DataFrame, sources_df: DataFrame, seed: int
) -> Iterator[DataFrame]:
    """Yield a materialized DataFrame of units and their ``copies`` per size class, longest first.

    For each source, ``wanted`` tracks the words still needed and ``left`` the words still available.
    Each class has its own offset: reusing one that influenced its rate would bias the sample.
    """
    word_count = F.col("words")
    size_class = sum(
        (word_count <= fraction * F.col("target")).cast("int")
        for fraction in _SIZE_CLASS_FRACTIONS
    )
    base_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0)).cast(
        _FIXED_POINT_TYPE
    )
    required_rate = F.coalesce(F.try_divide("wanted", "left"), base_rate)
    rate = F.least(
        F.greatest(required_rate, F.floor(base_rate)), F.ceil(base_rate)
    ).cast(_FIXED_POINT_TYPE)
    sources_df = sources_df.withColumns(
        {"wanted": F.col("target"), "left": F.col("source_size")}
    )
    for class_id in range(len(_SIZE_CLASS_FRACTIONS) + 1):
        class_df = lookup_join(units_df, sources_df, _SOURCE_KEYS).filter(
            size_class == class_id
        )
        sampled_df = _sample_systematically(
            class_df.withColumn("rate", rate).drop("wanted", "left"), [seed, class_id]
        )
        yield sampled_df
        if class_id < len(_SIZE_CLASS_FRACTIONS):
            sources_df = _subtract_sampled(sources_df, sampled_df)


def _sample_systematically(units_df: DataFrame, seeds: list[int]) -> DataFrame:
    """Set ``copies`` to the number of integers in each unit's interval of the cumulative rate."""
    hashed_df = units_df.withColumn(
        "draw", F.xxhash64(F.lit(seeds), "doc_id", "digest")
    )
    cumulative_df = with_running_aggregates(
        hashed_df, _SOURCE_KEYS, ["words", "draw"], expected=running_sum("rate")
    )
    offset = (
        F.pmod(F.xxhash64(F.lit(seeds), *_SOURCE_KEYS), F.lit(10**9)) / 10**9
    ).cast(_FIXED_POINT_TYPE)
    interval_end = F.col("expected").cast(_FIXED_POINT_TYPE) + offset
    copies = (F.floor(interval_end) - F.floor(interval_end - F.col("rate"))).cast(
        "bigint"
    )
    return store(
        cumulative_df.withColumn("copies", copies).drop("draw", "rate", "expected")
    )


def _subtract_sampled(sources_df: DataFrame, sampled_df: DataFrame) -> DataFrame:
    totals_df = sampled_df.groupBy(*_SOURCE_KEYS).agg(
        F.sum(F.col("words") * F.col("copies")).alias("taken"),
        F.sum("words").alias("seen"),
    )
    joined_df = sources_df.join(totals_df, list(_SOURCE_KEYS), "left").fillna(
        0, ["taken", "seen"]
    )
    remaining = {
        "wanted": F.col("wanted") - F.col("taken"),
        "left": F.col("left") - F.col("seen"),
    }
    return store(joined_df.withColumns(remaining).drop("taken", "seen"))


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            _array_literal(named_weights, "string"),
            _array_literal(named_weights.values(), "double"),
        )
        weight = F.when(F.col("unnamed"), float(weights.get(None, 0))).otherwise(
            F.coalesce(F.try_element_at(weight_map, "name"), F.lit(0.0))
        )
        return sources_df.withColumn("weight", weight)
    numbered_df = with_running_aggregates(
        sources_df, [], _SOURCE_KEYS, place=running_sum(F.lit(1))
    )
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return numbered_df.withColumn(
        "weight", _array_literal(weights, "double")[weight_index]
    )


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Compute each source's ``target`` by water-filling.

    The words per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > size * max_epochs
        [(total_words, capped_words, uncapped_weight)] = sources_df.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size)),
            F.sum(F.when(~is_capped, weight)),
        ).collect()
        if not uncapped_weight:
            break
        next_words_per_weight = (
            budget * total_words - max_epochs * (capped_words or 0)
        ) / uncapped_weight
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = F.least(weight * words_per_weight, size * max_epochs).cast("double")
    return sources_df.select(*_SOURCE_KEYS, "source_size", target.alias("target"))


def _array_literal(values: Sequence, element_type: str) -> Column:
    return F.lit(list(values)).cast(f"array<{element_type}>")
