"""Near-duplicate detection using SimHash (Charikar, 2002) and exact vantage-point tree search.

Fingerprints are deduplicated before the search, so the search cost does not depend on how many
documents share a fingerprint.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.corpus import (
    DOCUMENT_KEYS,
    select_keyed_text,
    store,
    find_unused_prefix,
)
from tallyline.llm.groups import select_representatives
from tallyline.llm.joins import enrich_from_lookup, salted_join
from tallyline.llm.vantage_trees import find_close_pairs

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text, reinterpreted as a BIGINT.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A shingle is ``shingle_words``
    words joined by spaces, or all words if the text is shorter. A bit is set if it is set in the
    XXH64 (seed 42) of more than half the shingles, counting duplicates. Returns 0 if the text is
    null or has no words.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        encoded = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
        bits = b"".join(_compute_simhash(text, shingle_words) for text in encoded)
        return pa.array(np.frombuffer(bits, np.int64))

    return simhash(text)


def cluster_by_simhash(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``fingerprint`` and near-duplicate cluster.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Null and empty texts have
    fingerprint 0 and are clustered like any other. Duplicate rows are preserved. Rows with a null
    id are included, and a cluster of only such rows has a null ``component_id``;
    ``least_fingerprint`` identifies a cluster regardless of its ids. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    item = fingerprint(F.col("text"), shingle_words).alias("item")
    fingerprints = store(select_keyed_text(docs).select(*DOCUMENT_KEYS, item))
    items = store(
        fingerprints.groupBy("item").agg(
            F.count("*").alias("n_rows"), F.min("doc_id").alias("first")
        )
    )
    edges = store(find_close_pairs(items.select("item"), max_distance, spanning=True))
    return salted_join(
        fingerprints, select_representatives(items, edges), "item", how="left"
    ).select(
        *DOCUMENT_KEYS,
        F.col("item").alias("fingerprint"),
        F.coalesce("leader", "doc_id").alias("component_id"),
        F.coalesce("component", "item").alias("least_fingerprint"),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return the row with the smallest id in each ``cluster_by_simhash`` cluster, unchanged.

    Exactly one row is kept per cluster, even if several rows share that id or all ids are null.
    """
    clustered = store(cluster_by_simhash(docs, **options))
    has_min_id = F.col("doc_id").eqNullSafe(F.col("component_id"))
    min_id_groups = clustered.filter(has_min_id).groupBy("doc_id", "least_fingerprint")
    representatives = min_id_groups.agg(
        F.min("digest").alias("digest"), F.count("*").alias("n_ties")
    )
    tie_counts = (
        clustered.select(*DOCUMENT_KEYS, F.lit(0).alias("n_ties"))
        .unionByName(representatives.select(*DOCUMENT_KEYS, "n_ties"))
        .groupBy(*DOCUMENT_KEYS)
        .agg(F.max("n_ties").alias("n_ties"))
    )
    # Most documents are kept, so only join back duplicates (n_ties = 0) and tied representatives.
    duplicates_and_ties = store(tie_counts.filter("n_ties != 1"))
    match_col = find_unused_prefix(docs)
    flagged = enrich_from_lookup(
        docs, duplicates_and_ties, lambda match: {match_col: match}
    )
    deduped = flagged.filter(F.col(match_col).isNull())
    if not duplicates_and_ties.filter("n_ties > 1").isEmpty():
        deduped = deduped.union(
            flagged.filter(F.col(match_col)["n_ties"] > 1).dropDuplicates([match_col])
        )
    return deduped.drop(match_col)


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
