"""Approximate nearest neighbour search using collision-counting locality-sensitive hashing (LSH).

Vectors are hash-partitioned by id into shards of bounded size, which spreads dense regions and duplicates evenly.
Queries are partitioned into blocks. Each task indexes one shard as one sorted array per random projection. For each
query in its block, it expands a window around the query in every array, verifies vectors that fall into enough windows,
and stops once the search radius contains k verified vectors. Shard results are merged with a top-k that prunes rows
before the shuffle.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.group import GroupedData
from pyspark.sql.window import Window

from tickloom.kernels.adapters import make_cogroup_udf
from tickloom.llm.kernels.collisions import CollisionSearch, collision_threshold
from tickloom.llm.vectors import filter_valid_vectors


def _group_into_tiles(
    vectors: DataFrame,
    partition_col: str,
    replica_col: str,
    n_partitions: dict[str, int],
) -> GroupedData:
    """Hash-partition vectors into `partition_col`, replicate them across `replica_col`, and group by tile."""
    partition_id = (
        pmod(xxhash64("id"), n_partitions[partition_col])
        .cast("int")
        .alias(partition_col)
    )
    replica_id = explode(sequence(lit(0), lit(n_partitions[replica_col] - 1))).alias(
        replica_col
    )
    return vectors.select("*", partition_id, replica_id).groupBy(
        "dim", "shard", "block"
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    projections: int = 128,
    miss_rate: float = 0.02,
    shard_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return each query's `k` nearest vectors by Euclidean distance: `query_id`, 1-based `rank`, id and `distance`.

    A true neighbour is missed with probability at most `miss_rate`; more `projections` mean fewer vectors to verify.
    Distances are exact, and ties are broken by the smaller id. A query never matches a row with its own id, and returns
    fewer than `k` rows only if there are not enough candidates.

    Rows are skipped if their id is null, or if their vector is null, empty, zero or has null or non-finite components.
    Only vectors of the same dimension are compared. Duplicate ids on either side count once, at their minimum distance.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or projections < 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "k and projections must be at least 1, and miss_rate between 0 and 1"
        )
    inputs = {"shard": vectors, "block": queries}
    n_partitions = {
        name: max(1, math.ceil(df.count() / shard_rows)) for name, df in inputs.items()
    }
    shards = _group_into_tiles(
        filter_valid_vectors(vectors, id_col, vector_col),
        "shard",
        "block",
        n_partitions,
    )
    blocks = _group_into_tiles(
        filter_valid_vectors(queries, id_col, vector_col),
        "block",
        "shard",
        n_partitions,
    )

    search = CollisionSearch(
        k, projections, collision_threshold(projections, miss_rate), seed
    )
    candidates = shards.cogroup(blocks).applyInArrow(
        make_cogroup_udf(search.search_shard), "query_id long, id long, distance double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    ranked = candidates.select(
        "query_id", rank.alias("rank"), col("id").alias(id_col), "distance"
    )
    return ranked.where(col("rank") <= k)
