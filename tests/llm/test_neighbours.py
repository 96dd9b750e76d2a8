"""Tests for collision-counting approximate nearest-neighbour search against a brute-force baseline."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import create_embeddings_df, with_conflicting_columns
from tickloom.llm import queries
from tickloom.llm.neighbours import nearest_neighbours


def compute_recall(results, ids, vectors, query_ids):
    """Return recall@10 after asserting that distances are exact and ranks are in order."""
    hits = 0
    for query_id in query_ids:
        distance_by_id = dict(
            zip(
                ids,
                np.linalg.norm(vectors - vectors[ids.index(query_id)], axis=1),
                strict=True,
            )
        )
        del distance_by_id[query_id]
        neighbours = sorted(row[1:] for row in results if row[0] == query_id)
        assert [rank for rank, _, _ in neighbours] == list(range(1, 11))
        assert [distance for _, _, distance in neighbours] == pytest.approx(
            sorted(distance_by_id[row[1]] for row in neighbours), abs=1e-12
        )
        hits += len(
            {row[1] for row in neighbours}
            & set(
                sorted(
                    distance_by_id, key=lambda vec_id: (distance_by_id[vec_id], vec_id)
                )[:10]
            )
        )
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize(("scale", "shard_rows"), [(1e-12, 50), (1e6, 10_000)])
def test_recall_is_high_at_any_vector_scale(spark, scale, shard_rows):
    vectors = (
        (np.random.default_rng(0).standard_normal((3000, 32)) * scale)
        .astype(np.float32)
        .astype(float)
    )
    vectors[2000:] = vectors[1999]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    results = nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 40 = 0"), shard_rows=shard_rows
    ).collect()
    assert (
        compute_recall(results, list(range(3000)), vectors, range(0, 3000, 40)) >= 0.97
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_vector_rows = [
        (0, [1.0, 1.0]),
        (3, [1.0, 2.0]),
        (2, [2.0, 1.0]),
        (1, [4.0, 5.0]),
        (1, [9.0, 9.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(
            spark,
            [*valid_vector_rows, *valid_vector_rows, *enumerate(invalid_vectors, 10)],
        ),
        "id dim shard rank distance query_id",
    )
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, 5.0),
    ]


def test_empty_corpus_or_query_set_returns_no_rows(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(1, [1.0])])
    assert (
        nearest_neighbours(empty_df, single_row_df).collect()
        == nearest_neighbours(single_row_df, empty_df).collect()
        == []
    )


def test_embedding_neighbours_query_has_at_least_90_percent_recall(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").to_pydict()
    results = queries.embedding_neighbours(spark, str(data_root / "sf0.1")).collect()
    query_ids = [vec_id for vec_id in table["vec_id"] if vec_id % 100 == 0]
    assert (
        compute_recall(
            results, table["vec_id"], np.array(table["embedding"]), query_ids
        )
        >= 0.9
    )
