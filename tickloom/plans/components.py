"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than with its diameter.
Each node's minimum neighbour is found by aggregation, so no adjacency list is collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, lit

from tickloom.plans.scratch import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("centre")).agg(
        F.min("other").alias("smallest")
    )
    joined = edges.join(min_neighbours, col("other") == col("centre"), "left")
    return joined.select(
        "node", coalesce("smallest", "other").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("smallest"))
    rewired = (
        edges.join(min_neighbours, "node")
        .where(col("other") != col("smallest"))
        .select("other", "smallest")
    )
    return min_neighbours.union(rewired).toDF("node", "other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that points to a smaller node has exactly one edge."""
    endpoints = edges.select("node", lit(True).alias("points")).union(
        edges.select("other", lit(False))
    )
    has_extra_edges = (bool_or("points") & (count("*") > 1)).alias("tangled")
    return endpoints.groupBy("node").agg(has_extra_edges).where("tangled").isEmpty()


def component_roots(edges: DataFrame) -> DataFrame:
    """Given (`node`, `other`) edges, map each non-root node to its `root`, the minimum node in its component."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    edges = materialize(
        edges.where(col("node") != col("other")).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")
