"""Tests for embedding deduplication with product quantization, checked against brute-force cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    collect_by_id,
    compute_connected_components,
    create_embeddings_df,
    with_conflicting_columns,
)
from tickloom.llm.embedding_dedup import find_near_duplicate_vectors
from tickloom.llm.kernels.arrays import normalize_rows
from tickloom.llm.kernels.quantizer import Quantizer


@pytest.fixture(scope="module")
def planted():
    """Return embedding rows and their expected connected components.

    Includes singletons, pairs near the threshold, a dense cluster with outlying members, and many exact duplicates.
    """
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.standard_normal((1200, 30)))

    def perturb(centres, distance):
        return centres + distance * normalize_rows(rng.standard_normal(centres.shape))

    cluster = perturb(base[[700] * 300], 0.1), perturb(base[[700] * 60], 0.3)
    parts = base, 3 * perturb(base[:600], 0.32), *cluster, base[[800] * 300]
    vectors = rng.permutation(np.vstack(parts)).astype(np.float32).astype(float)
    pairs = np.argwhere(
        np.triu(normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95, 1)
    ).tolist()
    return list(enumerate(vectors.tolist())), compute_connected_components(
        range(len(vectors)), pairs
    )


def test_full_recall_is_exact_when_inverted_lists_are_split(spark, planted):
    rows, expected = planted
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, rows), recall=1, training_rows=500, panel_rows=100
    )
    assert collect_by_id(result_df, "component_id", "n_links") == expected


def test_tuned_probes_have_high_recall_and_no_false_positives(spark, planted):
    rows, expected = planted
    actual = collect_by_id(
        find_near_duplicate_vectors(create_embeddings_df(spark, rows), recall=0.998),
        "component_id",
        "n_links",
    )
    assert all(
        actual[vec_id][1] <= n_links for vec_id, (_, n_links) in expected.items()
    )
    paired_ids = [vec_id for vec_id, (_, n_links) in expected.items() if n_links == 1]
    assert len(paired_ids) > 400
    assert sum(
        actual[vec_id] == expected[vec_id] for vec_id in paired_ids
    ) >= 0.98 * len(paired_ids)


def generate_borderline_pairs(rank):
    """Generate pairs of 64-dimensional vectors with cosine similarity 0.951, spanning a `rank`-dimensional subspace."""
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.standard_normal((3000, rank)))
    noise = rng.standard_normal((3000, rank))
    orthogonal = normalize_rows(
        noise - base * (noise * base).sum(axis=1, keepdims=True)
    )
    basis = np.linalg.qr(rng.standard_normal((64, rank))).Q
    vectors = (
        np.vstack([base, 0.951 * base + np.sqrt(1 - 0.951**2) * orthogonal]) @ basis.T
    )
    return vectors.astype(np.float32).astype(float)


def compute_link_recall(spark, rank, **options):
    vectors = generate_borderline_pairs(rank)
    expected = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95).sum(
        axis=1
    ) - 1
    actual = collect_by_id(
        find_near_duplicate_vectors(
            create_embeddings_df(spark, list(enumerate(vectors.tolist()))), **options
        ),
        "n_links",
    )
    assert all(actual[vec_id] <= n_links for vec_id, n_links in enumerate(expected))
    return sum(actual.values()) / expected.sum()


def test_finds_all_links_with_eight_training_rows_per_inverted_list(spark):
    assert compute_link_recall(spark, 64, training_rows=600) == 1


def test_tuned_probes_keep_recall_when_every_tuning_row_could_be_a_centroid():
    index = Quantizer.fit(
        np.random.default_rng(1).standard_normal((32_768, 64)), 4096, 0.95, 0.998
    )
    vectors = generate_borderline_pairs(64)
    nodes = {
        "node": np.arange(len(vectors)),
        "copies": np.ones(len(vectors), int),
        "vector": vectors.tolist(),
    }
    encoded = pa.Table.from_batches(map(index.encode, pa.table(nodes).to_batches(512)))
    assert len(index.link_tile(encoded, encoded)) >= 0.99 * len(vectors)


@pytest.mark.parametrize(("options", "least"), [({}, 1), ({"recall": 0.998}, 0.99)])
def test_finds_links_in_low_rank_embeddings(spark, options, least):
    assert compute_link_recall(spark, 8, **options) >= least


def test_invalid_vectors_form_singleton_components(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 1.0, 0.0],
    ]
    valid_rows = [
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (1, [3e38, 3e38]),
        (3, [1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(spark, [*valid_rows, *enumerate(invalid_vectors, 10)]),
        "id node kept n_links component_id vector",
    )
    singletons = {vec_id: (0, vec_id, True) for vec_id in [3, *range(10, 19)]}
    result_df = find_near_duplicate_vectors(embeddings_df, training_rows=1)
    assert (
        collect_by_id(result_df, "n_links", "component_id", "kept")
        == {1: (1, 1, True), 2: (1, 1, False)} | singletons
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_embeddings_df(spark, [])).collect() == []
