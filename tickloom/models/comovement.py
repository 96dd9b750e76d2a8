"""Group symbols with correlated returns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from tickloom.functions.numeric import TOLERANCE
from tickloom.functions.time import bucket_index
from tickloom.kernels import moments
from tickloom.kernels.adapters import make_group_udf
from tickloom.operators.returns import MIN_OBSERVATIONS, RETURN_WIDTH
from tickloom.plans.components import component_roots
from tickloom.plans.frames import empty_dataframe
from tickloom.plans.tiles import BLOCK_SYMBOLS, SeriesMatrix


def return_matrix(
    returns: DataFrame, block_symbols: int = BLOCK_SYMBOLS
) -> SeriesMatrix:
    """Build a returns matrix with one row per time bucket and one column per symbol with enough observations."""
    row = bucket_index("ts", RETURN_WIDTH).alias("row")
    entries = returns.select(row, "symbol", col("return_pct").alias("value"))
    return SeriesMatrix.of(entries, MIN_OBSERVATIONS, block_symbols)


def _find_group_leaders(matrix: SeriesMatrix, threshold: float) -> DataFrame:
    """Map symbols to their `leader`, the smallest symbol in their connected component. Leaders get no row."""
    if not matrix.size:
        return empty_dataframe(
            matrix.entries.sparkSession, "symbol string, leader string"
        )
    find_edges = make_group_udf(
        moments.correlated, matrix.width, threshold + TOLERANCE, MIN_OBSERVATIONS
    )
    roots = component_roots(
        matrix.tiles().applyInArrow(find_edges, "node bigint, other bigint")
    )
    return roots.join(matrix.symbols, "node").join(
        matrix.symbols.toDF("leader", "root"), "root"
    )


def comovement_groups(
    symbols: DataFrame, matrix: SeriesMatrix, threshold: float = 0.5
) -> DataFrame:
    """Return each symbol with its group's smallest member and size.

    Groups are the connected components of a graph that links two symbols when their correlation over shared
    time buckets exceeds the threshold. An isolated symbol forms its own group.
    """
    members = _find_group_leaders(matrix, threshold).select("symbol", "leader")
    sizes = members.groupBy(col("leader").alias("group_symbol")).agg(
        (count("*") + 1).alias("group_size")
    )
    return (
        symbols.join(members, "symbol", "left")
        .withColumn("group_symbol", coalesce("leader", "symbol"))
        .join(sizes, "group_symbol", "left")
        .select(
            "symbol", "group_symbol", coalesce("group_size", lit(1)).alias("group_size")
        )
    )
