"""Tests for byte-level BPE, checked against the tokenizer library's output on unsplit text."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.samples import (
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm import bpe, corpus, queries


@pytest.fixture(scope="module")
def encoding():
    return bpe.load_encoding()


@given(text=st.text(" \n\t\r\x1c\x85\u00a0'slt1é.語"), length=st.integers(1, 6))
def test_splitting_at_safe_boundaries_preserves_token_ids(encoding, text, length):
    segments = list(bpe.split_at_safe_boundaries(text, length))
    assert "".join(segments) == text
    assert sum(map(encoding.encode_ordinary, segments), []) == encoding.encode_ordinary(
        text
    )


def test_round_trip_matches_reference_tokenizer(spark, encoding):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "it's  \n\n ok\0",
        "🙂 日本語" * 50,
        "語、" * 500,
        generate_text(1, 50_000),
        "a",
        "a",
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "token_ids decoded"
    )
    decoded_df = bpe.decode(bpe.encode(docs, encoding, segment_chars=64), encoding)
    expected = [
        (encoding.encode_ordinary(text or ""), (text or "").encode()) for text in texts
    ]
    assert collect_by_id(decoded_df, "token_ids", "decoded") == dict(
        enumerate(expected)
    )
    assert collect_by_id(
        bpe.round_trip(docs, encoding), "token_ids", "decoded"
    ) == dict(enumerate(expected))


def test_long_texts_without_safe_boundaries_round_trip(spark, encoding):
    decoded_df = bpe.decode(
        bpe.encode(
            create_documents_df(spark, [" " * 1_200_000 + "a", "ab" * 40_000]), encoding
        ),
        encoding,
    )
    assert decoded_df.where(col("decoded") == col("text").cast("binary")).count() == 2


def test_decode_returns_raw_bytes_or_null(spark, encoding):
    partial_utf8_token = encoding.encode_single_token(b"\xe6")
    tokens_df = spark.createDataFrame(
        enumerate([[partial_utf8_token], [], None, [1, None], [-1], [60_000]]),
        "id int, token_ids array<int>",
    )
    assert collect_by_id(bpe.decode(tokens_df, encoding), "decoded") == dict(
        enumerate([b"\xe6", b"", None, None, None, None])
    )


def test_empty_input_returns_no_rows(spark, encoding):
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), encoding), encoding
        ).collect()
        == []
    )


def test_report_hashes_token_ids_and_decoded_bytes(spark, data_root, encoding):
    sf_dir = str(data_root / "sf0.001")
    expected = {}
    for doc_id, text in collect_by_id(
        corpus.read_table(spark, sf_dir, "documents"), "text"
    ).items():
        ids = encoding.encode_ordinary(text)
        expected[doc_id] = len(ids), *(
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )
    assert (
        collect_by_id(
            queries.bpe_round_trip(spark, sf_dir),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
