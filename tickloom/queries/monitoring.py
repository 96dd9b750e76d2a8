"""Monitoring queries for feed health, topic health and data quality."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.time import get_max_timestamp
from tickloom.jobs import loading
from tickloom.operators import codec, monitoring, quality, sessions, sketches, throttle
from tickloom.operators.bars import price_bars
from tickloom.operators.ticks import filter_priced_ticks
from tickloom.plans.scratch import new_scratch_path
from tickloom.schemas import TICK_COLUMNS
from tickloom.sources.inputs import FRAMES, RECORDS, TICKS, TRADES, WATCHLISTS


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many topic records can be ingested and the rate at which they were sent."""
    return monitoring.ingest_stats(codec.decode(RECORDS.read(spark, data_dir)))


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load skew and missing offset counts across the topic's partitions."""
    return monitoring.partition_load(RECORDS.read(spark, data_dir))


def volume_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each symbol's daily volume in the tick table against the vendor-reported total."""
    return monitoring.volume_coverage(
        quality.deduplicate(quality.passing(TICKS.read(spark, data_dir)))
    )


def feed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the publisher's running totals at 30-second intervals."""
    return monitoring.feed_stats(FRAMES.read(spark, data_dir))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the feed delivered any data in each 15-second interval."""
    return monitoring.feed_health(FRAMES.read(spark, data_dir))


def symbol_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify observed or subscribed symbols that have had no bar in the last minute."""
    ticks = TICKS.read(spark, data_dir)
    subscriptions = sessions.get_watchlist_symbols(WATCHLISTS.read(spark, data_dir))
    return monitoring.symbol_freshness(
        price_bars(ticks), subscriptions, get_max_timestamp(ticks, "ingested_at")
    )


def throttle_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trades and volume each symbol would lose at throttle intervals of 0.25, 1 and 5 seconds."""
    return throttle.throttle_loss(TRADES.read(spark, data_dir))


def dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks and count the occurrences of each."""
    return quality.deduplicate(TICKS.read(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily failures of each data quality check."""
    return quality.daily_report(TICKS.read(spark, data_dir))


def clean_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ticks that pass the data quality checks, quarantining the rest."""
    valid_table, _ = loading.clean(
        TICKS.read(spark, data_dir), new_scratch_path(spark, "cleaning")
    )
    return valid_table.read().select("seq", *TICK_COLUMNS)


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bad prints: ticks that deviate more than 10% from the local median price."""
    return quality.price_spikes(filter_priced_ticks(TICKS.read(spark, data_dir)))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly arrival latency and count ticks that arrived early or too late for the live bars."""
    return sketches.arrival_delays(TICKS.read(spark, data_dir))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly sketches of symbols and price levels, then estimate distinct counts at three grains."""
    hourly_sketches = sketches.hourly_sketches(
        filter_priced_ticks(TICKS.read(spark, data_dir))
    )
    path = new_scratch_path(spark, "hourly-sketches")
    hourly_sketches.write.parquet(path)
    return sketches.distinct_rollup(
        spark.read.schema(hourly_sketches.schema).parquet(path)
    )
