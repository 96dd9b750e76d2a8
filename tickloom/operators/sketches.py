"""Approximate aggregations using mergeable sketches whose size is independent of the input size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    percentile_approx,
    when,
    xxhash64,
)

from tickloom.functions.time import DAY, HOUR, bucket_start, seconds_between
from tickloom.operators.ticks import is_late

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# With this many counters, a key's count is underestimated by less than 0.25% of the total record count.
KEY_COUNTERS = 400
KEY_SUMMARY_SCHEMA = "msg_key binary, records bigint"


def _percentiles(column: Column | str, levels: Sequence[int]) -> list[Column]:
    estimates = percentile_approx(
        column, [level / 100 for level in levels], QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{level:02d}") for index, level in enumerate(levels)
    ]


def return_quantiles(returns: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of each symbol's returns."""
    quantiles = _percentiles("return_pct", (1, 5, 50, 95, 99))
    return returns.groupBy("symbol").agg(count("*").alias("return_count"), *quantiles)


def arrival_delays(ticks: DataFrame) -> DataFrame:
    """Compute delay percentiles in seconds, and exact counts of early and late ticks, per ingestion hour."""
    delay = seconds_between("ts", "ingested_at")
    return ticks.groupBy(bucket_start("ingested_at", HOUR).alias("hour_start")).agg(
        count("*").alias("tick_count"),
        count_if(delay < 0).alias("early_ticks"),
        count_if(is_late()).alias("late_ticks"),
        F.max(delay).alias("max_delay"),
        *_percentiles(delay, (50, 95, 99)),
    )


def hourly_sketches(ticks: DataFrame) -> DataFrame:
    """Build hourly tick counts and HyperLogLog sketches of symbols and (symbol, price) pairs."""
    # Symbols are hashed too, because a sketch ignores the empty string.
    return ticks.groupBy(bucket_start("ts", HOUR).alias("hour_start")).agg(
        count("*").alias("tick_count"),
        hll_sketch_agg(xxhash64("symbol"), HLL_LOG_REGISTERS).alias("symbols"),
        hll_sketch_agg(xxhash64("symbol", "price"), HLL_LOG_REGISTERS).alias("levels"),
    )


def distinct_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct symbols and price levels per hour, per day and overall by merging the hourly sketches."""
    grain = (
        when(isnotnull("hour_start"), "hour")
        .when(isnotnull("day_start"), "day")
        .otherwise("all")
    )
    counts = (
        sketches.withColumn("day_start", bucket_start("hour_start", DAY))
        .rollup("day_start", "hour_start")
        .agg(
            F.sum("tick_count").alias("tick_count"),
            hll_sketch_estimate(hll_union_agg("symbols")).alias("symbol_count"),
            hll_sketch_estimate(hll_union_agg("levels")).alias("price_levels"),
        )
    )
    period_start = coalesce("hour_start", "day_start").alias("period_start")
    return counts.select(
        grain.alias("grain"), period_start, "tick_count", "symbol_count", "price_levels"
    )


def add_to_key_summary(
    summary: DataFrame, records: DataFrame, num_counters: int = KEY_COUNTERS
) -> DataFrame:
    """Merge records into a Misra-Gries summary of their keys (Agarwal et al., 2012).

    The summary keeps the top `num_counters` counts, each decremented by the largest evicted count. The row with a
    null key holds the exact total. At most `num_counters + 2` rows are collected to the driver.
    """
    batch_counts = (
        records.where(isnotnull("msg_key"))
        .rollup("msg_key")
        .agg(count("*").alias("records"))
    )
    merged = (
        summary.unionByName(batch_counts)
        .groupBy("msg_key")
        .agg(F.sum("records").alias("records"))
    )
    top_counts = (
        merged.orderBy(desc("records"), asc_nulls_first("msg_key"))
        .limit(num_counters + 2)
        .toArrow()
    )
    decrement = (
        top_counts["records"][-1].as_py()
        if top_counts.num_rows == num_counters + 2
        else 0
    )
    new_count = col("records") - when(isnotnull("msg_key"), decrement).otherwise(0)
    return (
        records.sparkSession.createDataFrame(top_counts)
        .withColumn("records", new_count)
        .where(col("records") > 0)
    )


def find_heavy_hitters(
    summary: DataFrame, min_share: float = 0.02, num_counters: int = KEY_COUNTERS
) -> DataFrame:
    """Return every key that may account for at least `min_share` of the records, given the summary's error bound."""
    total = summary.where(isnull("msg_key")).agg(F.max("records")).scalar()
    return (
        summary.where(isnotnull("msg_key"))
        .select(
            "msg_key",
            col("records").alias("estimated_records"),
            total.alias("total_records"),
        )
        .where(
            col("estimated_records")
            >= col("total_records") * (min_share - 1 / (num_counters + 1))
        )
    )
