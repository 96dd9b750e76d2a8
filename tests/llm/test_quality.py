"""Tests for the k-nearest-neighbour quality classifier."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.samples import (
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)
from tickloom.llm import corpus, quality, queries
from tickloom.llm.columns import assign_fold
from tickloom.llm.kernels.semantic import KnnClassifier, term_counts


def generate_corrupted_text(seed, word_count=60):
    """Generate synthetic low-quality text: a repeated word, punctuated upper case or pipe-separated words."""
    tokens = words(seed, word_count)
    return [
        " ".join(tokens[:1] * word_count),
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
    ][seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    docs = create_documents_df(
        spark,
        [
            generate_corrupted_text(seed) if seed % 2 else generate_text(seed)
            for seed in range(200)
        ]
        + [None],
    )
    label_rows = [(seed, 1 - seed % 2) for seed in range(200)] + [
        (0, 1),
        (None, 0),
        (2, None),
        (4, 7),
        (999, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int")
    return quality.train(
        with_conflicting_columns(docs.union(docs), "id label draw quality"),
        labels,
        max_examples=150,
    )


def test_training_sample_is_capped_at_max_examples(model):
    assert len(model.labels) == 150
    assert set(model.labels) == {0, 1}


def test_classifies_unseen_documents_using_full_text(spark, model):
    texts = [
        generate_text("a"),
        generate_text("b", 100_000),
        generate_corrupted_text(300),
        generate_corrupted_text(301),
        generate_corrupted_text(302),
        generate_text("c", 500) + generate_corrupted_text(301, 100_000),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, texts), "score")
    assert collect_by_id(quality.filter_by_quality(docs, model), "score") == {
        0: "mine",
        1: "mine",
    }


def test_scores_every_row_using_only_its_text(spark, model):
    rows = [(1, None), (None, ""), (3, generate_text(5)), (3, generate_text(5))]
    scored_df = quality.score(
        with_conflicting_columns(
            spark.createDataFrame(rows, "doc_id long, text string"), "score"
        ),
        model,
    )
    assert scored_df.columns == ["doc_id", "text", "score"]
    null_score, empty_score, original_score, duplicate_score = (
        row.score for row in scored_df.collect()
    )
    assert 0 <= null_score == empty_score <= 1
    assert original_score == duplicate_score


def test_knn_vote_includes_all_tied_neighbours():
    counts = np.stack([term_counts(b"the same text")] * 4)
    assert KnnClassifier.fit(counts, np.array([1, 0, 0, 0]), 8, neighbours=1).scores(
        counts[:1]
    ).tolist() == [0.25]


def test_handles_empty_input_and_missing_model(spark, model):
    empty_df = create_documents_df(spark, [])
    assert quality.train(empty_df, empty_df.withColumn("quality", lit(1))) is None
    assert collect_by_id(
        quality.score(create_documents_df(spark, ["a"]), None), "score"
    ) == {0: 0.5}
    assert quality.score(empty_df, model).collect() == []


def test_training_excludes_held_out_labels(spark, tmp_path):
    docs = create_documents_df(spark, [generate_text(seed) for seed in range(50)])
    labels = docs.select(
        "doc_id", (assign_fold(col("doc_id")) == 0).cast("int").alias("quality")
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert set(corpus.train_quality_model(docs, str(tmp_path)).labels) == {0}


def test_quality_scores_query_is_accurate_on_held_out_documents_of_both_classes(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    holdout_df = (
        queries.quality_scores(spark, data_dir)
        .where("held_out")
        .join(corpus.read_table(spark, data_dir, "labels"), "doc_id")
    )
    acceptance_rates = collect_by_id(
        holdout_df.groupBy("quality").agg(avg("predicted").alias("share")), "share"
    )
    assert acceptance_rates[1] >= 0.98
    assert acceptance_rates[0] <= 0.05
