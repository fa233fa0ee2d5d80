"""Small test corpora. All words, edge cases and malformed texts are synthetic."""

import random
import string
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\x0b\x0c\r\n",
    "\n\n",
    "x",
    "12 345 ?!",
    "a\0b \0",
    "ÉCOLE İstanbul ΟΔΟΣ ǅ e\u0301 \u0301",
    "no\u00a0break\u2003em\u0085next\u2028line \u00a0 \u3000x",
    "😀 😀😀 日本語のテキスト 中文",
    "it's <|endoftext|> <|startoftext|>x  'll",
]

# Column names that collide with the operators' own columns or need quoting in SQL.
CONFLICTING_COLUMNS = [
    *"bucket col copies digest features item key label line n_lines name place position".split(),
    *"positions ranges ready removed scan score size target token_ids unnamed".split(),
    *("_work0", "_WORK1_found", "_salt", "a.b", "two words"),
]


def generate_words(
    rng: random.Random, n: int, syllables: str = "ka lo mi nu re sa ti vo zu é"
) -> list[str]:
    syllable_list = syllables.split()
    return ["".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n)]


def prose(rng: random.Random, n: int, **options: str) -> str:
    return " ".join(generate_words(rng, n, **options))


def apply_random_edits(rng: random.Random, text: str, n_edits: int = 1) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = "".join(rng.choices(string.ascii_lowercase, k=6))
    return " ".join(words)


def with_edge_case_rows(
    texts: Sequence[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs from 0, then append edge-case texts, very long texts, and null and duplicate IDs."""
    rng = random.Random(0)
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, prose(rng, 200_000), "é" * 50_000])
    )
    return [
        *rows,
        rows[1],
        rows[1],
        (None, texts[0]),
        (None, None),
        (2, prose(rng, 70)),
    ]


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition DataFrame from rows of an ID, a text and string ``extra_columns``."""
    columns = ["doc_id", "text", *extra_columns]
    schema = pa.schema(
        {name: pa.int64() if name == "doc_id" else pa.string() for name in columns}
    )
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    return _with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def create_embeddings_df(
    spark: SparkSession, rows: Sequence[tuple], element_type: str = "double"
) -> DataFrame:
    records = [
        (vec_id, None if vector is None else list(vector)) for vec_id, vector in rows
    ]
    schema = f"vec_id bigint, embedding array<{element_type}>"
    return _with_conflicting_columns(spark.createDataFrame(records, schema).coalesce(3))


def assert_extra_columns_preserved(df: DataFrame, *overwritten_columns: str) -> None:
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name not in overwritten_columns
    ]
    assert df.select(
        *(f"`{name}`" for name in preserved_columns)
    ).distinct().collect() == [tuple(preserved_columns)]


def find_connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> dict[Hashable, set]:
    """Map each node in ``edges`` to its connected component."""
    components = {}
    for edge in edges:
        left, right = (components.setdefault(node, {node}) for node in edge)
        if left is not right:
            left |= right
            components.update(dict.fromkeys(right, left))
    return components


def _with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))
