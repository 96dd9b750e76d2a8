"""Small helpers for combining DataFrames."""

import operator
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, pmod, xxhash64
from pyspark.sql.types import StructType

from tickloom.settings import shuffle_partitions

# Row limit for broadcasting a DataFrame of a few numeric columns, checked with an explicit count.
MAX_BROADCAST_ROWS = 1_000_000


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Predicate pushdown inlines a plain projection into every predicate that references it. A generator acts as a
    pushdown barrier, and this one yields exactly one row per input row.
    """
    return explode(array(expr))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()),
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def prefilter_by_broadcast(
    rows: DataFrame, lookup: DataFrame, condition: Column
) -> DataFrame:
    """Filter `rows` with a broadcast semi-join, or return them unchanged if `lookup` is too large to broadcast.

    Use only where the filter does not affect the final result. `lookup` must be materialized and entirely numeric.
    """
    return (
        rows.join(broadcast(lookup), condition, "left_semi")
        if lookup.count() <= MAX_BROADCAST_ROWS
        else rows
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it is small enough. Otherwise the join shuffles."""
    return broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **totals: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group-level aggregates to each row, like a window aggregate but salted to avoid skew.

    Each total is a (function, argument) pair whose function must support re-aggregation (sum, min, max). Groups are
    salted by `salt_by`, and only one partial aggregate per salt is merged. Rows with a null key are dropped.
    """
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(salt_by), shuffle_partitions(rows.sparkSession))
    )
    partials = salted.groupBy(*keys, "_salt").agg(
        *(func(expr).alias(name) for name, (func, expr) in totals.items())
    )
    window = Window.partitionBy(*keys)
    merged = partials.withColumns(
        {name: func(col(name)).over(window) for name, (func, _) in totals.items()}
    )
    return salted.join(merged, [*keys, "_salt"]).drop("_salt")


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key. Spark limits each group before the shuffle, so hot keys cause no skew."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number).where(col("_place") <= n).drop("_place")
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> None:
    """Run independent Spark jobs concurrently, so that one job's stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            future.result()
