"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tickloom.plans.frames import join_null_safe
from tickloom.plans.timeline import RunningAggregate, Timeline


def medians(
    frequencies: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str = "count",
) -> DataFrame:
    """Compute the exact `median` per key from a table of distinct values and counts, which should be materialized.

    Spark's built-in `median` holds all of a group's distinct values in one task's memory. This instead ranks
    values with a sliced cumulative count and keeps only the middle one or two.
    """
    ranked = (
        Timeline.of_events(frequencies, [value_col], keys)
        .running(_through=RunningAggregate("sum", count_col))
        .rows
    )
    sizes = frequencies.groupBy(*keys).agg(F.sum(count_col).alias("_size"))
    cumulative_count = col("_through")
    prior_count = col("_through") - col(count_col)
    size = col("_size")
    middle = join_null_safe(ranked, sizes, keys).where(
        (2 * prior_count <= size) & (2 * cumulative_count >= size)
    )
    return middle.groupBy(*keys).agg(avg(value_col).alias("median"))
