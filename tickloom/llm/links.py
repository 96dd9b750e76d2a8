"""Compute connected components from similarity links without materializing a table of pairs.

Exact duplicates are collapsed into one *node*, identified by their smallest id and weighted by its number of `copies`.
Matchers report links as *summaries*: for each node, a `root` it is connected to and the number of rows it is directly
linked to. Each pair of nodes must be reported by at most one matcher.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tickloom.plans.components import component_roots
from tickloom.plans.frames import with_group_totals

LINK_SUMMARY_SCHEMA = "node long, root long, links long"


def group_exact_duplicates(df: DataFrame) -> DataFrame:
    """Map each `id` with a non-null `fingerprint` to its `node` and that node's row count (`copies`)."""
    aggs = {"node": (F.min, col("id")), "copies": (F.sum, lit(1))}
    return with_group_totals(
        df.select("id", "fingerprint"), ["fingerprint"], "id", **aggs
    ).drop("fingerprint")


def summarize_cliques(nodes: DataFrame) -> DataFrame:
    """Build link summaries for nodes known to link to every other node in their `clique`. Null means no clique."""
    aggs = {"root": (F.min, col("node")), "members": (F.sum, col("copies"))}
    cliques = with_group_totals(
        nodes.select("node", "copies", "clique"), ["clique"], "node", **aggs
    )
    return cliques.select(
        "node", "root", (col("members") - col("copies")).alias("links")
    )


def with_connected_components(
    df: DataFrame, duplicate_groups: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Add `component_id` and `n_links` by joining on `id`. An id without a node forms a singleton component."""
    roots = component_roots(summaries.select("node", col("root").alias("other")))
    degrees = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    # With a shuffle on both sides of the join, AQE can split partitions skewed by nodes with many duplicates.
    linked_nodes = degrees.join(roots, "node", "left").hint("rebalance")
    components = duplicate_groups.join(linked_nodes, "node", "left")
    return df.join(components, "id", "left").select(
        *df.columns,
        coalesce("root", "node", "id").alias("component_id"),
        (coalesce("copies", lit(1)) - 1 + coalesce("links", lit(0))).alias("n_links"),
    )
