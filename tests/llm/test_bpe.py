"""Test BPE encoding and decoding against the tokenizers library run on unchunked texts."""

import os
import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tallyline.llm import bpe
from tallyline.llm.batches import unpack
from tallyline.llm.chunking import find_chunk_offsets
from tallyline.llm.codec import Codec, broadcast_tokenizer
from tests.compare import to_sorted_tuples
from tests.conditions import simulate_large_data
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_documents_df,
    apply_random_edits,
    prose,
    with_edge_case_rows,
)

TEXT_FRAGMENTS = [*" \t\n\r\x0b\x1c\u00a0\u0085\u2003'séÉΣ1日😀\u0301."]
TEXT_FRAGMENTS += ["the", "ing", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def file(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def tokenizer(file):
    return Tokenizer.from_file(file)


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoding_with_reused_chunks_matches_full_text_encoding(spark, file, tokenizer):
    rng = random.Random(14)
    shared_text = prose(rng, 400)
    noise = "".join(rng.choices(TEXT_FRAGMENTS, k=4_000))
    texts = [
        shared_text,
        *(prose(rng, n) + apply_random_edits(rng, shared_text) for n in range(15)),
    ]
    texts += [noise[n:] for n in range(3)] + [
        " ".join(EDGE_CASE_TEXTS[1:]) * 30,
        "a " * 9_000,
    ]
    rows = with_edge_case_rows([*texts, *[prose(rng, 5_000).replace(" ", "")] * 2])
    with simulate_large_data(spark):
        result_df = bpe.encode(
            create_documents_df(spark, rows), file, chunk_bytes=64, round_trip=True
        )
        actual = [
            (*row[:2], tuple(row.token_ids), row.decoded) for row in result_df.collect()
        ]
    expected_encodings = [
        (*row, tuple(encode_token_ids(tokenizer, row[1]))) for row in rows
    ]
    assert Counter(actual) == Counter(
        (*row, tokenizer.decode(row[2], False)) for row in expected_encodings
    )
    assert_extra_columns_preserved(result_df, "token_ids")


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1, max_size=9).map("".join),
        min_size=1,
    )
)
def test_joined_chunks_match_full_text_encoding_for_any_split(tokenizer, chunks):
    codec = Codec(tokenizer, {})
    content, offsets = unpack(pa.array(chunks))
    token_ids, token_offsets = codec.encode(content, offsets)
    ids_per_chunk = [token_ids[start:end] for start, end in pairwise(token_offsets)]
    assert [ids.tolist() for ids in ids_per_chunk] == [
        encode_token_ids(tokenizer, chunk) for chunk in chunks
    ]
    encoded_chunks = [
        (*span, ids.tobytes()) for span, ids in zip(pairwise(offsets), ids_per_chunk)
    ]
    joined_ids = memoryview(codec.join(content.tobytes(), encoded_chunks)).cast(
        codec.dtype.char
    )
    assert joined_ids.tolist() == encode_token_ids(tokenizer, "".join(chunks))


def test_chunk_boundaries_are_content_defined():
    rng = random.Random(15)
    passage = prose(rng, 20_000)
    content, offsets = unpack(
        pa.array([passage, f"{prose(rng, 77)} {passage} {prose(rng, 9)}"])
    )
    chunk_offsets = find_chunk_offsets(content, offsets, 256)
    chunk_counts = Counter(
        content[start:end].tobytes().decode() for start, end in pairwise(chunk_offsets)
    )
    assert sum(
        len(chunk) for chunk in chunk_counts if chunk_counts[chunk] > 1
    ) > 0.98 * len(passage)
    assert 200 < len(content) / len(chunk_offsets) < 500


def test_decode_skips_null_and_unknown_ids(spark, file, tokenizer):
    token_ids = encode_token_ids(tokenizer, "Déjà vu <|endoftext|>")
    rows = [(0, token_ids), (1, [None, *token_ids, 10**6, -1]), (2, []), (3, None)]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "n int, token_ids array<int>"), file
    )
    text = tokenizer.decode(token_ids, skip_special_tokens=False)
    assert to_sorted_tuples(decoded_df.select("n", "decoded")) == [
        (0, text),
        (1, text),
        (2, ""),
        (3, ""),
    ]


def test_rejects_tokenizer_that_does_not_encode_words_independently(
    spark, file, tmp_path
):
    prefix_tokenizer = Tokenizer.from_file(file)
    prefix_tokenizer.normalizer = normalizers.Prepend("_")
    prefix_tokenizer.save(str(tmp_path / "tokenizer.json"))
    with pytest.raises(ValueError, match="each word on its own"):
        broadcast_tokenizer(spark, str(tmp_path / "tokenizer.json"))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text_produce_no_tokens(spark, file, rows):
    encoded_df = bpe.encode(create_documents_df(spark, rows), file, round_trip=True)
    assert to_sorted_tuples(encoded_df.select("token_ids", "decoded")) == [
        ([], "")
    ] * len(rows)
