"""Report queries that run each operator on a corpus directory with its production settings.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, toxic) and ``embeddings`` (vec_id, embedding). Long outputs are reported as SHA-256 digests
so that runs can be compared. Queries that can be expressed in DuckDB have a reference query of the
same name in ``sql``.
"""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import bpe
from tallyline.llm.backoff import score_documents
from tallyline.llm.corpus import read_table, text_or_empty
from tallyline.llm.embedding_dedup import cluster_embeddings
from tallyline.llm.language import LanguageModel
from tallyline.llm.line_dedup import drop_frequent_lines
from tallyline.llm.mixing import plan_mix
from tallyline.llm.nearest import top_k
from tallyline.llm.passage_dedup import remove_repeated_passages
from tallyline.llm.simhash import cluster_by_simhash
from tallyline.llm.toxicity import ToxicityModel
from tallyline.llm.vectors import is_finite

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_NAME = "word_bpe_49k.json"


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    cleaned = remove_repeated_passages(read_table(spark, input_dir, "documents"))
    return cleaned.select("doc_id", "n_removed", "n_removed_words", "removed", "text")


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find every 50th vector's top 5 matches by inner product, quantizing components to 1/256."""
    vector = F.col("embedding")
    quantized = F.transform(vector, lambda x: F.floor(256 * x.cast("double")))
    vectors = read_table(spark, input_dir, "embeddings").select(
        "vec_id", F.when(is_finite(vector), quantized).alias("embedding")
    )
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, 5)


def token_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_table(spark, input_dir, "documents").select("doc_id", "text")
    ids = F.col("token_ids")
    return bpe.encode(docs, get_tokenizer_path(), round_trip=True).select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count words sampled per document, with source weights cycling 1, 2, 3 and up to 3 epochs."""
    plan = plan_mix(read_table(spark, input_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def predicted_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, input_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = LanguageModel.fit(docs.filter(~F.col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def simhash_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and cluster at Hamming distance <= 2."""
    clustered = cluster_by_simhash(read_table(spark, input_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return clustered.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, training on 80% of the labels."""
    docs = read_table(spark, input_dir, "documents")
    scored = fit_toxicity(spark, input_dir).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    held_out = (_assign_fold(5) == 0).alias("held_out")
    return scored.select("doc_id", held_out, "score", predicted, "passages")


def backoff_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram backoff model."""
    return score_documents(read_table(spark, input_dir, "documents"))


def frequent_line_removals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each document after dropping long lines shared by five or more documents."""
    cleaned = drop_frequent_lines(read_table(spark, input_dir, "documents"))
    text_digest = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", text_digest)


def embedding_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each vector's matches at cosine similarity >= 0.95, its cluster and its keep flag."""
    return cluster_embeddings(read_table(spark, input_dir, "embeddings"))


REPORTS = (
    repeated_passages,
    nearest_vectors,
    token_digests,
    source_mix,
    predicted_languages,
    simhash_components,
    toxicity_scores,
    backoff_scores,
    frequent_line_removals,
    embedding_components,
)


def fit_toxicity(spark: SparkSession, input_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents in ``input_dir``, holding out 20%."""
    docs, labels = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    return ToxicityModel.fit(docs, labels.filter(_assign_fold(5) != 0))


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the production tokenizer's path in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def get_reference_sql(query: Callable) -> str | None:
    """Return the DuckDB reference SQL for ``query``, or None if it has none."""
    path = Path(__file__).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text() if path.exists() else None


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
