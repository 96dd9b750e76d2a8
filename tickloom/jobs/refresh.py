"""Refresh stored bars outside the streaming job: on demand, after late ticks, or at read time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, struct, xxhash64

from tickloom.functions.time import (
    MICROSECOND,
    Period,
    bucket_index,
    in_period,
    floor_to_bucket,
)
from tickloom.operators import bars
from tickloom.operators.bars import BAR_KEY, BarSpec
from tickloom.operators.ticks import LOOK_BACK, is_late
from tickloom.plans.frames import join_null_safe, prefilter_by_broadcast
from tickloom.plans.scratch import materialize
from tickloom.sources.warehouse import Warehouse


def trim_to_full_buckets(spec: BarSpec, start: datetime, end: datetime) -> Period:
    """Trim a time range to the buckets it fully contains."""
    return Period(
        floor_to_bucket(start + spec.width - MICROSECOND, spec.width),
        floor_to_bucket(end, spec.width),
    )


def refresh_range(
    ticks: DataFrame,
    warehouse: Warehouse,
    spec: BarSpec,
    start: datetime,
    end: datetime,
) -> None:
    """Recompute the bars fully contained in a time range. Only that range is read and written."""
    period = trim_to_full_buckets(spec, start, end)
    table = warehouse.bars(spec)
    table.upsert(
        spec(ticks.where(in_period("ts", period))), replacing=table.read(period)
    )


def repair_late_bars(
    ticks: DataFrame,
    warehouse: Warehouse,
    spec: BarSpec,
    look_back: timedelta = LOOK_BACK,
) -> DataFrame:
    """Recompute only the bars with late ticks that missed the lookback window.

    Returns the new bars with a `late_ticks` count and the previously stored bar, if any, in the `old` struct.
    Bars are rebuilt from ticks rather than updated incrementally, so the repair is idempotent.
    """
    table = warehouse.bars(spec)
    late = is_late(look_back=look_back)
    bar_hash = xxhash64("symbol", bucket_index("ts", spec.width))
    affected_keys = materialize(
        ticks.where(late).select(bar_hash.alias("affected")).distinct()
    )
    stored = table.read().select(*BAR_KEY, struct("*").alias("old"))
    ticks, stored = (
        prefilter_by_broadcast(df, affected_keys, bar_hash == col("affected"))
        for df in (ticks, stored)
    )
    rebuilt = bars.aggregate(
        ticks,
        spec.width,
        lambda bar: spec.columns(bar) | {"late_ticks": count_if(late)},
    )
    changes = materialize(
        join_null_safe(rebuilt.where(col("late_ticks") > 0), stored, BAR_KEY, "left")
    )
    table.upsert(changes)
    return changes


def realtime_bars(
    ticks: DataFrame, warehouse: Warehouse, spec: BarSpec, refreshed_until: datetime
) -> DataFrame:
    """Union stored bars up to the last refresh with bars computed from later ticks, tagged with their `origin`."""
    is_live = col("ts") >= floor_to_bucket(refreshed_until, spec.width)
    stored = (
        warehouse.bars(spec).read().where(~is_live).withColumn("origin", lit("stored"))
    )
    return stored.unionByName(
        spec(ticks.where(is_live)).withColumn("origin", lit("live"))
    )
