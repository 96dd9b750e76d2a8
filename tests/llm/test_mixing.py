"""Tests for weighted source mixing with per-source caps (water-filling allocation)."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.samples import collect_by_id, with_conflicting_columns
from tickloom import settings
from tickloom.llm import queries
from tickloom.llm.mixing import assign_cyclic_weights, mix, plan_mix

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents from four sources totalling 100, 1,000, 6,900 and 2,000 words."""
    sources = ["a"] * 10 + ["b"] * 100 + ["c"] * 690 + [None] * 200
    return spark.createDataFrame(
        [
            (doc_id, "word " * (5 + doc_id % 2 * 10), source)
            for doc_id, source in enumerate(sources)
        ],
        SCHEMA,
    )


def weights(spark, rows):
    return spark.createDataFrame(rows, "source string, weight long")


def summarize_by_source(plan):
    sampled_words = F.sum(col("size") * col("copies")).alias("taken")
    return collect_by_id(
        plan.groupBy("source", "target").agg(sampled_words), "target", "taken"
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark, docs):
    """With a 10,000-word budget, capping a at 300 pushes b over its 3,000 cap, leaving 6,700 for the other two."""
    summary = summarize_by_source(
        plan_mix(docs, weights(spark, [("a", 5), ("b", 2), ("c", 1), (None, 1)]))
    )
    assert summary["a"] == (300, 300) and summary["b"] == (3000, 3000)
    for source in "c", None:
        assert summary[source] == (3350, pytest.approx(3350, abs=7.5))


def test_budget_above_all_caps_fills_only_weighted_sources(spark, docs):
    weights_df = weights(
        spark, [("a", 1), ("a", 0), ("b", 0), ("c", None), ("absent", 9)]
    )
    assert summarize_by_source(plan_mix(docs, weights_df)) == {
        "a": (300, 300),
        "b": (0, 0),
        "c": (0, 0),
        None: (0, 0),
    }


def test_sample_depends_on_seed_but_not_partitioning(spark, docs):
    weights_df = assign_cyclic_weights(docs, [1])
    baseline_copies = collect_by_id(plan_mix(docs, weights_df), "copies")
    with settings.overridden(spark, {settings.SHUFFLE_PARTITIONS: 3}):
        assert Counter(
            row.doc_id for row in mix(docs.repartition(5), weights_df).collect()
        ) == +Counter(baseline_copies)
    assert (
        collect_by_id(plan_mix(docs, weights_df, seed=1), "copies") != baseline_copies
    )


def test_weights_cycle_by_code_point_across_partitions(spark):
    names = ["", "Z", "a", "a10", "a2", "é", "\uffff", "🙂", None]
    sources_df = spark.createDataFrame(
        [(name,) for name in names[::-1] * 2], "source string"
    )
    with settings.overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_by_id(
            assign_cyclic_weights(sources_df, [5, 2, 1]), "weight"
        ) == dict(zip(names, [5, 2, 1] * 3, strict=True))


def test_duplicate_null_and_blank_rows_count_as_separate_documents(spark):
    rows = [(1, "a b", "x")] * 4 + [
        (None, "w\n" * 200_000, "y"),
        (3, None, "z"),
        (4, " ", "z"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "size draw stratum weight copies"
    )
    plan = plan_mix(
        docs, weights(spark, [("x", 1), ("z", 1)]), budget=12 / 200_008
    ).collect()
    assert sorted((row.size, row.copies) for row in plan) == [(0, 0)] * 2 + [
        (2, 1)
    ] * 2 + [(2, 2)] * 2 + [(200_000, 0)]
    assert {row.draw for row in plan} == {"mine"}


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert mix(empty_df, assign_cyclic_weights(empty_df, [1])).collect() == []


def test_source_mix_query_meets_each_target_within_half_a_document(spark, data_root):
    rows = queries.source_mix(spark, str(data_root / "sf0.01")).collect()
    assert all(row.taken <= 3 * row.size for row in rows)
    sources = {(row.source_size, row.target) for row in rows}
    assert sum(target for _, target in sources) == pytest.approx(
        sum(row.size for row in rows)
    )
    for size, target in sources:
        source_rows = [row for row in rows if row.source_size == size]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
