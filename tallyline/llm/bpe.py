"""BPE encoding and decoding, with content-defined chunking to avoid encoding duplicate text.

1. Split texts into chunks with a rolling hash. Only the chunk hashes are shuffled and counted.
2. Encode one copy of each chunk that occurs more than once in the corpus.
3. For each document, reuse the token ids of its duplicate chunks, encode the remaining text and
   re-encode around the chunk boundaries.

The result is identical to running the tokenizer on the whole text.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline import tuning
from tallyline.llm.batches import to_list_array, pack, iter_text_batches, unpack
from tallyline.llm.chunking import CHUNK_SCHEMA, list_chunks
from tallyline.llm.codec import Codec, broadcast_tokenizer
from tallyline.llm.corpus import DOCUMENT_KEYS, select_keyed_text, evaluate_once, store
from tallyline.llm.joins import enrich_from_lookup, salted_join, bloom_filter_join


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    chunk_bytes: int = 1024,
    round_trip: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column and, if ``round_trip`` is set, the ``decoded`` text.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the submitting machine. No special tokens,
    truncation or padding are applied. Null or empty text produces no tokens. Each input row
    produces one output row, even if its id is null or duplicated, and empty input produces empty
    output. ``chunk_bytes`` sets the average chunk size and does not affect the result.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    texts = select_keyed_text(docs)
    chunks = store(texts.mapInArrow(partial(list_chunks, chunk_bytes), CHUNK_SCHEMA))
    encoded = _find_duplicate_chunks(texts, chunks).mapInArrow(
        partial(_encode_chunks, tokenizer), "chunk binary, ids binary"
    )
    encoded = store(encoded, wide=True)
    occurrences = store(
        bloom_filter_join(chunks, encoded.select("chunk"), "chunk", distinct=True)
    )
    encoded_spans = salted_join(occurrences, encoded, "chunk")
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end", "ids")))
    spans_by_doc = store(
        encoded_spans.groupBy(*DOCUMENT_KEYS).agg(sorted_spans.alias("ready")),
        wide=True,
    )

    added_fields = StructType.fromDDL("token_ids array<int>, decoded string")[
        : 1 + round_trip
    ]
    input_df = docs.drop(*added_fields.names).withColumn(
        "text", F.col("text").cast("string")
    )
    # ``mapInArrow`` parses column names, so give pass-through columns safe temporary aliases.
    aliases = [
        name if name in ("doc_id", "text") else f"c{i}"
        for i, name in enumerate(input_df.columns)
    ]
    aliased_df = input_df.toDF(*aliases)
    schema = StructType([*aliased_df.schema, *added_fields])
    return (
        enrich_from_lookup(
            aliased_df, spans_by_doc, lambda match: {"ready": match["ready"]}
        )
        .mapInArrow(partial(_encode_texts, tokenizer, round_trip), schema)
        .toDF(*input_df.columns, *added_fields.names)
    )


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, keeping special tokens. Null decodes to empty text."""
    tokenizer = broadcast_tokenizer(df.sparkSession, tokenizer_file)

    @F.arrow_udf("string")
    def decode_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Codec(*tokenizer.value).decode, batches)

    return df.withColumn("decoded", decode_tokens("token_ids"))


def _find_duplicate_chunks(texts: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return each duplicated ``chunk`` with its ``text``, extracted from one source document."""
    first_occurrence = F.min(F.struct(*DOCUMENT_KEYS, "start", "end"))
    spans_by_doc = store(
        chunks.groupBy("chunk")
        .agg(F.count("*").alias("n_uses"), first_occurrence.alias("origin"))
        .filter("n_uses > 1")
        .select("chunk", "origin.*")
        .groupBy(*DOCUMENT_KEYS)
        .agg(F.collect_list(F.struct("chunk", "start", "end")).alias("ranges"))
    )

    def build_chunk_columns(match: Column) -> dict[str, Column]:
        def extract_chunk(content: Column, span: Column) -> Column:
            text = F.substring(content, span["start"] + 1, span["end"] - span["start"])
            return F.struct(span["chunk"].alias("chunk"), text.alias("text"))

        def extract_chunks(content: Column) -> Column:
            return F.transform(
                match["ranges"], lambda span: extract_chunk(content, span)
            )

        return {"pieces": evaluate_once(F.col("text").cast("binary"), extract_chunks)}

    n_partitions = tuning.get_shuffle_partitions(texts.sparkSession)
    chunk_texts = enrich_from_lookup(
        texts, spans_by_doc, build_chunk_columns, how="inner"
    ).select(F.inline("pieces"))
    return chunk_texts.distinct().repartition(n_partitions, "chunk")


def _encode_chunks(
    tokenizer: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = Codec(*tokenizer.value)
    for batch in iter_text_batches(batches):
        ids = pack(*codec.encode(*unpack(batch["text"])))
        yield pa.record_batch({"chunk": batch["chunk"], "ids": ids})


def _encode_texts(
    tokenizer: Broadcast, round_trip: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codec = Codec(*tokenizer.value)
    for batch in iter_text_batches(batches):
        texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
        layouts = list(map(_layout, map(len, texts), batch["ready"].to_pylist()))
        gap_texts = [
            text[start:end]
            for text, layout in zip(texts, layouts)
            for start, end, ids in layout
            if ids is None
        ]
        gap_ids = iter(
            pack(*codec.encode(*unpack(pa.array(gap_texts, pa.binary())))).to_pylist()
        )
        encoded_texts = []
        for text, layout in zip(texts, layouts):
            segments = [
                (*span, next(gap_ids) if ids is None else ids) for *span, ids in layout
            ]
            encoded_texts.append(
                segments[0][2] if len(segments) == 1 else codec.join(text, segments)
            )
        ids, offsets = unpack(pa.array(encoded_texts, pa.binary()), codec.dtype)
        token_ids = to_list_array(ids.astype(np.int32), offsets)
        result = batch.drop_columns("ready").append_column("token_ids", token_ids)
        yield (
            result.append_column("decoded", codec.decode(token_ids))
            if round_trip
            else result
        )


def _layout(
    length: int, ready: Sequence[Mapping] | None
) -> list[tuple[int, int, bytes | None]]:
    """Return ordered (start, end, ids) segments; gaps between encoded chunks have ``None`` ids."""
    segments, prev_end = [], 0
    for chunk in ready or ():
        segments += [
            (prev_end, chunk["start"], None),
            (chunk["start"], chunk["end"], chunk["ids"]),
        ]
        prev_end = chunk["end"]
    return [
        segment
        for segment in [*segments, (prev_end, length, None)]
        if segment[0] < segment[1]
    ]
