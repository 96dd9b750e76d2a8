"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

The ranks are loaded once on the driver and broadcast. Neither encoding nor decoding requires a shuffle.
"""

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.llm.columns import (
    PassthroughColumns,
    make_chunked_udf,
    text_bytes,
    get_tokenizer_path,
)

# Pre-tokenization pattern. BPE merges are applied only within each matched piece.
PIECE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SEGMENT_CHARS = 32_768

# No piece or lookahead crosses from non-whitespace into whitespace, so splitting there does not change the tokens.
_SAFE_BOUNDARY_PATTERN = re.compile(r"(?<=\S)[ \t\r\n]")


def load_encoding(rank_file: str | None = None) -> tiktoken.Encoding:
    """Load an encoding without special tokens from a file with one base64 token and its rank per line."""
    path = Path(rank_file or get_tokenizer_path("byte_bpe_50k.tiktoken"))
    lines = (line.split() for line in path.read_bytes().splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        path.stem, pat_str=PIECE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def split_at_safe_boundaries(text: str, min_length: int) -> Iterator[str]:
    """Split text at the first safe boundary after every `min_length` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY_PATTERN.search(text, start + min_length):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _encode_text(
    encoding: tiktoken.Encoding, text: str, segment_chars: int
) -> np.ndarray:
    encoded_segments = []
    for segment in split_at_safe_boundaries(text, segment_chars):
        if len(segment) <= 2 * segment_chars:
            ids = encoding.encode_ordinary(segment)
        else:
            # A very long whitespace run overflows tiktoken's regex engine, so pre-tokenize oversized segments here.
            pieces = regex.finditer(PIECE_PATTERN, segment)
            ids = [
                token
                for piece in pieces
                for token in encoding._encode_single_piece(piece[0])
            ]
        encoded_segments.append(np.array(ids, np.int32))
    return np.concatenate(encoded_segments)


def _encode_batch(
    encoding: tiktoken.Encoding, texts: pa.Array, segment_chars: int = SEGMENT_CHARS
) -> pa.Array:
    ids = [
        _encode_text(encoding, text.decode(errors="replace"), segment_chars)
        for text in texts.to_pylist()
    ]
    return pa.array(ids, pa.list_(pa.int32()))


def _decoded(encoding: tiktoken.Encoding, id_lists: pa.Array) -> pa.Array:
    def decode_ids(ids: pa.ListScalar) -> bytes | None:
        if not ids.is_valid or ids.values.null_count:
            return None
        try:
            return encoding.decode_bytes(ids.values.to_numpy().tolist())
        except (KeyError, OverflowError):
            return None

    return pa.array(map(decode_ids, id_lists), pa.binary())


def encode(
    docs: DataFrame,
    encoding: tiktoken.Encoding,
    *,
    text_col: str = "text",
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Add a `token_ids` column by tokenizing each full text with an encoding from `load_encoding`.

    Null and empty texts produce an empty array. Long texts are encoded in segments, which does not affect the ids.
    Special token strings are treated as ordinary text, and invalid UTF-8 is replaced with U+FFFD. All rows, including
    duplicates, and all columns are preserved, except that an existing `token_ids` is overwritten. Empty input returns
    an empty result.
    """
    if segment_chars < 1:
        raise ValueError("segment_chars must be at least 1")
    encoding_bc = docs.sparkSession.sparkContext.broadcast(encoding)
    encode_udf = make_chunked_udf(
        lambda texts: _encode_batch(encoding_bc.value, texts, segment_chars),
        "array<int>",
    )
    return docs.withColumn("token_ids", encode_udf(text_bytes(docs[text_col])))


def decode(
    df: DataFrame, encoding: tiktoken.Encoding, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column with the raw bytes of each row's token ids. A partial sequence may not be valid UTF-8.

    The value is null if the array is null or contains a null or unknown id. All rows, including duplicates, and all
    columns are preserved, except that an existing `decoded` is overwritten. Empty input returns an empty result.
    """
    encoding_bc = df.sparkSession.sparkContext.broadcast(encoding)
    return df.withColumn(
        "decoded",
        make_chunked_udf(
            lambda id_lists: _decoded(encoding_bc.value, id_lists), "binary"
        )(df[ids_col]),
    )


def round_trip(
    docs: DataFrame, encoding: tiktoken.Encoding, *, text_col: str = "text"
) -> DataFrame:
    """Return the result of `encode` followed by `decode`, using a single Python UDF."""
    encoding_bc = docs.sparkSession.sparkContext.broadcast(encoding)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _encode_batch(encoding_bc.value, texts)
        return pa.StructArray.from_arrays(
            [ids, _decoded(encoding_bc.value, ids)], ["ids", "bytes"]
        )

    round_trip_udf = make_chunked_udf(
        encode_and_decode, "struct<ids: array<int>, bytes: binary>"
    )
    passthrough = PassthroughColumns(
        docs, both=round_trip_udf(text_bytes(docs[text_col]))
    )
    return passthrough.restore(
        passthrough.rows, token_ids=col("both.ids"), decoded=col("both.bytes")
    )
