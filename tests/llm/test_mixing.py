"""Test source mixing targets against exact fractions and verify systematic sampling guarantees."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tallyline.llm.mixing import mix_sources, plan_mix
from tests.compare import to_sorted_tuples
from tests.conditions import simulate_large_data
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    prose,
    with_edge_case_rows,
)


def reference_allocation(sizes, weights):
    capped_sources = set()
    while True:
        remaining_budget = sum(sizes.values()) - 3 * sum(
            sizes[source] for source in capped_sources
        )
        budget_per_weight = Fraction(
            remaining_budget,
            sum(weights[source] for source in sizes.keys() - capped_sources),
        )
        sources_over_cap = {
            source
            for source in sizes
            if budget_per_weight * weights[source] > 3 * sizes[source]
        }
        if sources_over_cap <= capped_sources:
            return {
                source: min(budget_per_weight * weights[source], 3 * sizes[source])
                for source in sizes
            }
        capped_sources |= sources_over_cap


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    sources = ["hot"] * 30 + ["Z", "a", "é", "😀", "\uffff"] * 11 + [None, "", "tiny"]
    texts = [prose(rng, int(rng.paretovariate(1.5) * 300)) for _ in range(900)]
    rows_with_source = [
        (doc_id, text, sources[(doc_id or 0) % 88])
        for doc_id, text in with_edge_case_rows(texts)
    ]
    return [*rows_with_source, (-1, None, "wordless")]


def test_sampled_size_per_source_is_within_one_document_of_target(spark, rows):
    with simulate_large_data(spark):
        plan_df = plan_mix(create_documents_df(spark, rows, "source"), (1, 2, 3))
        plan_rows = plan_df.select(
            "text", "source", "size", "source_size", "target", "copies"
        ).collect()
    assert len(plan_rows) == len(rows)
    assert_extra_columns_preserved(plan_df, "size", "target", "copies")

    rows_by_source = defaultdict(list)
    for row in plan_rows:
        assert row.size == len(re.findall(r"[^\x20\x09-\x0D]+", row.text or ""))
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    targets = reference_allocation(
        sizes, {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    )
    assert (
        0
        < sum(targets[source] == 3 * sizes[source] > 0 for source in sizes)
        < len(sizes) - 2
    )
    for source, source_rows in rows_by_source.items():
        [(source_size, target)] = {(row.source_size, row.target) for row in source_rows}
        assert (source_size, target) == (
            sizes[source],
            pytest.approx(float(targets[source])),
        )
        sampling_rate = target / (source_size or 1)
        assert all(
            abs(row.copies - sampling_rate) < 1 and row.copies <= 3
            for row in source_rows
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows)


def test_sampling_meets_budget_without_document_length_bias(spark):
    sizes = [400, 150, 60, 25, *range(1, 11)] + [8] * 120
    rows = [
        (doc_id, "w " * size, f"s{source}")
        for source in range(300)
        for doc_id, size in enumerate(sizes)
    ]
    plan_df = plan_mix(create_documents_df(spark, rows, "source"), (1,), budget=0.4)
    sampled_sizes = Counter()
    copies_by_size = Counter()
    for source, size, copies in plan_df.select("source", "size", "copies").collect():
        sampled_sizes[source] += size * copies
        copies_by_size[size] += copies
    assert list(sampled_sizes.values()) == pytest.approx(
        [0.4 * sum(sizes)] * 300, rel=0.02
    )
    for size, n_copies in copies_by_size.items():
        assert n_copies / (300 * sizes.count(size)) == pytest.approx(0.4, abs=0.1)


def test_mix_depends_on_seed_but_not_partitioning(spark, rows):
    def sample_doc_ids(docs_df, **options):
        return to_sorted_tuples(
            mix_sources(docs_df, (1, 2, 3), **options).select("doc_id")
        )

    docs_df = create_documents_df(spark, rows[:300], "source")
    assert (
        sample_doc_ids(docs_df)
        == sample_doc_ids(docs_df.repartition(7).orderBy("text"))
        != sample_doc_ids(docs_df, seed=1)
    )


def test_named_weights_duplicate_and_drop_whole_rows(spark):
    sources = ["web"] * 4 + ["books", None] + ["spam"] * 2
    docs_df = create_documents_df(
        spark,
        [(doc_id, "two words", source) for doc_id, source in enumerate(sources)],
        "source",
    )
    mixed_df = mix_sources(docs_df, {"web": 1, "books": 100, None: 1.5})
    assert to_sorted_tuples(mixed_df.groupBy("source").count()) == [
        (None, 3),
        ("books", 3),
        ("web", 2),
    ]
    assert mixed_df.columns == docs_df.columns
    assert_extra_columns_preserved(mixed_df)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(create_documents_df(spark, [], "source"), (1, 2, 3)).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        plan_mix(create_documents_df(spark, [], "source"), {"web": -1})
