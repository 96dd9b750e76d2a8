"""Tests for subword lattice likelihoods, checked against brute-force enumeration of all segmentations."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.samples import (
    collect_by_id,
    create_documents_df,
    run_sql_on_documents,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm import language_model, queries
from tickloom.llm.subwords import END, SubwordVocabulary

SCORES = {
    b" ": -2.0,
    b"a": -1.0,
    b"b": -1.5,
    b" a": -1.2,
    b"ab": -2.5,
    b"aba": -3.0,
    b" bab": -4.0,
}
TINY_VOCAB = SubwordVocabulary.from_scores(SCORES)
PIECES = list(dict.fromkeys([bytes([byte]) for byte in range(256)] + list(SCORES)))
PIECE_PROBABILITIES = dict(zip(PIECES, np.exp(TINY_VOCAB.log_weights), strict=True))


def enumerate_segmentations(data):
    """Return every segmentation of a byte string into `TINY_VOCAB` pieces, with its probability."""
    if not data:
        return [([], 1.0)]
    prefixes = [
        data[:length]
        for length in range(1, len(data) + 1)
        if data[:length] in PIECE_PROBABILITIES
    ]
    return [
        ([prefix, *rest], PIECE_PROBABILITIES[prefix] * p)
        for prefix in prefixes
        for rest, p in enumerate_segmentations(data[len(prefix) :])
    ]


@given(
    st.lists(
        st.text("abé\0", min_size=1, max_size=7).map(str.encode), min_size=1, max_size=4
    )
)
def test_forward_backward_sums_over_all_segmentations(tokens):
    likelihoods, piece_counts = [], Counter()
    for count, token in enumerate(tokens, 1):
        segmentations = enumerate_segmentations(b" " + token)
        likelihoods.append(sum(p for _, p in segmentations))
        for pieces, p in segmentations:
            piece_counts.update(
                {
                    piece: count * pieces.count(piece) * p / likelihoods[-1]
                    for piece in pieces
                }
            )
    assert TINY_VOCAB.log10_probabilities(
        pa.array(tokens)
    ).to_pylist() == pytest.approx(np.log10(likelihoods))
    actual = TINY_VOCAB.expected_uses(pa.array(tokens), np.arange(1, len(tokens) + 1))
    assert actual == pytest.approx([piece_counts[piece] for piece in PIECES])


@pytest.mark.parametrize("frequent_tokens", [1, 100])
def test_document_score_matches_single_lattice_regardless_of_broadcast_size(
    spark, frequent_tokens
):
    model = language_model.train(
        create_documents_df(spark, ["ab AB b", None]), TINY_VOCAB, passes=0
    )
    rows = [(1, " Ab\tbaba\nb "), (1, " Ab\tbaba\nb "), (None, None), (4, "")]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"), "row token score"
    )
    scored = (
        language_model.score(docs, model, frequent_tokens=frequent_tokens)
        .orderBy("n_tokens")
        .collect()
    )
    assert [(row.row, row.n_tokens, row.n_known) for row in scored] == [
        ("mine", 1, 1)
    ] * 2 + [("mine", 4, 3)] * 2
    assert scored[0].score == pytest.approx(math.log10(PIECE_PROBABILITIES[END]))
    assert scored[3].score == pytest.approx(
        math.log10(sum(p for _, p in enumerate_segmentations(b" ab baba b" + END)))
    )
    assert scored[3].word_score == pytest.approx(
        math.log10(2.5 * 0.5 * 1.5 * 2.5 / 7**4)
    )


def test_training_improves_held_out_likelihood_and_long_texts_do_not_underflow(spark):
    vocab = SubwordVocabulary.load()
    train_df = create_documents_df(
        spark, [generate_text(seed, 400) for seed in range(50)]
    )
    docs = create_documents_df(
        spark,
        [
            generate_text("new"),
            generate_text("new")[::-1],
            " ".join([generate_text("new")] * 2000),
            "z" * 50_000,
        ],
    )
    before, after = (
        collect_by_id(
            language_model.score(
                docs, language_model.train(train_df, vocab, passes=passes)
            ),
            "score",
        )
        for passes in (0, 1)
    )
    assert after[0] > max(before[0], after[1])
    assert after[2] == pytest.approx(2000 * after[0], rel=0.02)
    assert math.isfinite(after[3])


def test_train_and_score_handle_empty_input(spark):
    model = language_model.train(create_documents_df(spark, []), TINY_VOCAB)
    assert language_model.score(create_documents_df(spark, []), model).collect() == []
    actual = collect_by_id(
        language_model.score(create_documents_df(spark, [None]), model),
        "n_known",
        "word_score",
        "score",
    )
    assert actual[0] == pytest.approx((0, 0, math.log10(PIECE_PROBABILITIES[END])))


def test_word_baseline_matches_reference_sql(spark, data_root):
    expected = run_sql_on_documents(
        queries.duckdb_sql("word_likelihoods"), data_root / "sf0.01"
    )
    assert_same_rows(
        queries.likelihood_scores(spark, str(data_root / "sf0.01")).select(
            *expected.column_names
        ),
        expected,
    )
