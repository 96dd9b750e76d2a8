"""Exact per-tick sums over a trailing time window, at a cost independent of the window size.

Spark's sliding frame re-aggregates the whole window for every row. This module uses only cumulative sums.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    unix_micros,
    when,
)

from tickloom.functions.time import bucket_index, to_micros, shift_timestamp
from tickloom.plans.timeline import RunningAggregate, Timeline

# Block length as a multiple of the window. The last window of each block is replicated into the next block.
WINDOWS_PER_BLOCK = 12

_BLOCK = ("symbol", "_block")


def trailing_sums(ticks: DataFrame, window: timedelta, **values: Column) -> DataFrame:
    """Add per-symbol rolling sums over the interval `(ts - window, ts]`. Values must be exact and non-null."""
    span = WINDOWS_PER_BLOCK * window
    block_id = bucket_index("ts", span)
    blocks = ticks.withColumn(
        "_block",
        explode(sequence(block_id, bucket_index(shift_timestamp("ts", window), span))),
    )
    small_blocks, hot_blocks = Timeline.of_events(blocks, ["ts", "seq"], _BLOCK).split()
    sums = _sum_by_prefix_difference(small_blocks, window, values)
    if hot_blocks is not None:
        sums = sums.unionByName(_sum_by_sweep_line(hot_blocks, window, values))
    return sums.where(col("_block") == block_id).drop("_block")


def _sum_by_prefix_difference(
    ticks: DataFrame, window: timedelta, values: Mapping[str, Column]
) -> DataFrame:
    """Compute rolling sums as the difference of two prefix sums, for blocks that fit in one task."""
    window_spec = Window.partitionBy(*_BLOCK).orderBy("_micros")
    current, lagged = (
        window_spec.rangeBetween(Window.unboundedPreceding, end)
        for end in (0, -to_micros(window))
    )
    sums = {
        name: F.sum(name).over(current) - coalesce(F.sum(name).over(lagged), lit(0))
        for name in values
    }
    return (
        ticks.withColumns({"_micros": unix_micros("ts"), **values})
        .withColumns(sums)
        .drop("_micros")
    )


def _sum_by_sweep_line(
    ticks: DataFrame, window: timedelta, values: Mapping[str, Column]
) -> DataFrame:
    """Compute rolling sums for hot blocks from add and read events at `ts` and a subtract event at `ts + window`.

    This triples the row count, but a single running total can be split anywhere, even within one timestamp.
    """
    sign = col("_sign")
    events = ticks.withColumn("_sign", explode(lit([1, -1, 0]))).withColumns(
        {
            "_at": when(sign < 0, shift_timestamp("ts", window)).otherwise(col("ts")),
            "_is_reading": sign == 0,
        }
    )
    deltas = {
        name: when(sign > 0, value).when(sign < 0, -value).otherwise(0)
        for name, value in values.items()
    }
    timeline = Timeline.of_events(events, ["_at", "_is_reading", "seq"], _BLOCK)
    totals = timeline.running(
        **{name: RunningAggregate("sum", delta) for name, delta in deltas.items()}
    )
    return totals.rows.where("_is_reading").drop("_sign", "_at", "_is_reading")
