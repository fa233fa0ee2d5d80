"""Preprocess raw documents into a tokenized training data mixture.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. Every stage
except the last preserves its input columns.

When run as a script, the pipeline reads ``TALLYLINE_INPUT`` and writes to ``TALLYLINE_OUTPUT``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import bpe
from tallyline.llm.line_dedup import strip_frequent_lines
from tallyline.llm.mixing import mix_sources
from tallyline.llm.queries import SOURCE_WEIGHTS, fit_toxicity, get_tokenizer_path
from tallyline.llm.simhash import drop_near_duplicates
from tallyline.llm.stages import run_stages
from tallyline.settings import Settings


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``."""
    return fit_toxicity(spark, sf_dir).drop_toxic(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents and recompute ``n_chars`` if present."""
    cleaned_df = strip_frequent_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents with SimHash, keeping the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their ID."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE ``token_ids``, token count and SHA-256 of the decoded text."""
    encoded_df = bpe.encode(
        docs.select("doc_id", "source", "text"), get_tokenizer_path(), round_trip=True
    )
    n_tokens = F.size("token_ids").cast("bigint").alias("n_tokens")
    decoded_hash = F.sha2("decoded", 256).alias("decoded_sha256")
    return encoded_df.select("doc_id", "source", n_tokens, "token_ids", decoded_hash)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output.

    Outputs go to the shared directory by default. Pass ``output_dir`` to make the run resumable.
    """
    return run_stages(spark, STAGES, sf_dir, output_dir)


def main() -> None:
    """Run or resume the pipeline in a dedicated Spark session."""
    settings = Settings.from_environment()
    with settings.session("corpus_pipeline") as spark:
        run(spark, settings.input_dir, settings.output_dir)


if __name__ == "__main__":
    main()
