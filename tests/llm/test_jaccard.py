"""Tests for the n-gram Jaccard similarity join, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.samples import (
    collect_by_id,
    compute_connected_components,
    create_documents_df,
    run_sql_on_documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tickloom.llm import jaccard, queries
from tickloom.llm.jaccard import drop_near_duplicates, jaccard_join
from tickloom.llm.kernels.incidence import IncidenceMatrix, overlap_counts


def brute_force_jaccard(texts, width, percent):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    pairs = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), *node_stats)
        for doc_id, node_stats in compute_connected_components(
            range(len(texts)), pairs
        ).items()
    }


def replace_random_words(base_words, n_replacements, rng):
    positions = rng.sample(range(len(base_words)), n_replacements)
    return " ".join(
        f"x{rng.random()}" if i in positions else word
        for i, word in enumerate(base_words)
    )


def build_edge_case_corpus():
    rng = random.Random(1)
    cluster_words = words("crowd", 150)
    chain_words = words("chain", 400)
    long_doc_words = words("long", 60_000)
    numbered_words = [f"w{number}" for number in range(23)]
    texts = [
        replace_random_words(cluster_words, rng.choice([1, 1, 1, 2, 3, 6]), rng)
        for _ in range(150)
    ]
    variant_words = cluster_words[:-8] + words("another ending", 8)
    texts += [replace_random_words(variant_words, 1, rng) for _ in range(40)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [generate_text("copied")] * 120 + [
        generate_text("copied").upper().replace(" ", "\t\n")
    ]
    texts += [
        f"{generate_text('shared', 55)} {generate_text(seed, seed)}"
        for seed in range(1, 30)
    ]
    texts += [
        " ".join(long_doc_words),
        replace_random_words(long_doc_words, 300, rng),
        " ".join(long_doc_words[:30_000] + words("tail", 30_000)),
    ]
    texts += [
        " ".join(numbered_words),
        " ".join(numbered_words[:20]),
        " ".join(numbered_words[4:]),
    ]
    texts += [
        None,
        None,
        "",
        " \n ",
        "one",
        "ONE",
        "one two",
        "two one",
        "É b",
        "é b",
        "a\u00a0b",
        "a " * 9,
        "a " * 4,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "panel_rows"), [(4, 85, 16), (5, 80, 1024)]
)
def test_components_and_link_counts_match_brute_force(
    spark, width, percent, panel_rows
):
    texts = build_edge_case_corpus()
    result_df = jaccard_join(
        create_documents_df(spark, texts), width, percent, panel_rows=panel_rows
    )
    assert collect_by_id(
        result_df, "n_shingles", "component_id", "n_links"
    ) == brute_force_jaccard(texts, width, percent)


@given(*[st.lists(st.sets(st.integers(0, 30), min_size=1), min_size=1, max_size=8)] * 2)
def test_overlap_counts_match_intersection_sizes(left, right):
    counts = overlap_counts(
        *(
            [np.array(sorted(shingles), np.uint64) for shingles in side]
            for side in (left, right)
        )
    )
    assert counts.tolist() == [[len(a & b) for b in right] for a in left]


def test_dense_cluster_is_linked_without_matrix_multiplication(spark, monkeypatch):
    rng = random.Random(2)
    base_words = words("crowd", 150)
    tile_counts = []
    plan_tiles = jaccard._tiles

    def plan_and_count_tiles(*args):
        tiles_df = plan_tiles(*args)
        tile_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard, "_tiles", plan_and_count_tiles)
    result_df = jaccard_join(
        create_documents_df(
            spark, [replace_random_words(base_words, 1, rng) for _ in range(3000)]
        )
    )
    assert set(collect_by_id(result_df, "component_id", "n_links").values()) == {
        (0, 2999)
    }
    assert tile_counts == [0]


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (5, generate_text(1)),
        (3, generate_text(1)),
        (3, generate_text(1)),
        (7, "a"),
        (7, "b"),
        (None, generate_text(1)),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string"),
        "id size component_id n_rows",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {3: generate_text(1), 7: "b", None: generate_text(1), 8: None, 9: None}
    assert collect_by_id(deduplicated_df, "text", "id") == {
        doc_id: (text, "mine") for doc_id, text in expected.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, data_root):
    sf_dir = data_root / "sf0.01"
    expected = run_sql_on_documents(queries.duckdb_sql("jaccard_classes"), sf_dir)
    assert_same_rows(queries.jaccard_classes(spark, str(sf_dir)), expected)


def test_group_without_voting_rows_has_no_core_nodes():
    table = pa.table({"node": [1, 2], "text": [b"one two three"] * 2})
    assert IncidenceMatrix(2, 80, 1).core_nodes(table) == table.select(["node"]).slice(
        0, 0
    )
