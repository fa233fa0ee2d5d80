"""Test frequent-line removal against a sequential reference implementation."""

import random
import string
from collections import Counter, defaultdict

from tallyline.llm.line_dedup import drop_frequent_lines, strip_frequent_lines
from tests.compare import to_sorted_tuples
from tests.conditions import simulate_large_data
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    create_documents_df,
    prose,
    with_edge_case_rows,
)

NOTICE = "This made-up notice has forty characters"


def normalize_line(line):
    return line.strip(string.whitespace).encode().lower().decode()


def reference_line_dedup(rows):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)] |= {doc_id} - {None}
    canonical_doc_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_line_dedup_matches_reference_on_edge_cases(spark):
    rng = random.Random(1)
    shared_lines = [
        NOTICE,
        f" \t{NOTICE.upper()}\r",
        NOTICE[:-1],
        "É" * 40,
        "é" * 40,
        "😀" * 39,
        "",
    ]
    shared_lines += [f"\u00a0{NOTICE}", f"É {NOTICE}", f"É {NOTICE.upper()}"]
    shared_lines += [prose(rng, 12) for _ in range(40)]
    texts = [
        "\n".join([NOTICE, *rng.choices(shared_lines, k=4), prose(rng, 9)])
        for _ in range(60)
    ]
    rows = with_edge_case_rows([*texts, f"{NOTICE}\n" * 30_000, NOTICE])
    with simulate_large_data(spark):
        result_df = drop_frequent_lines(create_documents_df(spark, rows))
        actual = to_sorted_tuples(
            result_df.select("doc_id", "text", "n_lines", "n_dropped")
        )
    assert Counter(actual) == Counter(reference_line_dedup(rows))
    assert_extra_columns_preserved(result_df, "n_lines")


def test_repeated_lines_count_once_per_document_and_remain_in_canonical_document(spark):
    rows = [(doc_id, f"{NOTICE}\nown\n{NOTICE}") for doc_id in range(5)]
    assert (
        to_sorted_tuples(
            strip_frequent_lines(create_documents_df(spark, rows[:4]))["doc_id", "text"]
        )
        == rows[:4]
    )
    docs_df = create_documents_df(spark, rows)
    cleaned_df = strip_frequent_lines(docs_df)
    assert to_sorted_tuples(cleaned_df["doc_id", "text"]) == [
        *((doc_id, "own") for doc_id in range(4)),
        rows[4],
    ]
    assert cleaned_df.columns == docs_df.columns


def test_empty_input_returns_empty_output(spark):
    assert drop_frequent_lines(create_documents_df(spark, [])).isEmpty()
