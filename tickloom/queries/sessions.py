"""Tick queries by trading day, market session and watchlist."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.time import MARKET_OPEN_TIME
from tickloom.operators import sessions
from tickloom.operators.ticks import filter_priced_ticks
from tickloom.sources.inputs import TICKS, WATCHLISTS


def filter_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aggregate ticks for symbols on the default watchlist."""
    subscribed_ticks = sessions.filter_subscribed(
        TICKS.read(spark, data_dir),
        sessions.get_watchlist_symbols(WATCHLISTS.read(spark, data_dir)),
    )
    return subscribed_ticks.select(
        "seq", "ts", "symbol", "price", "volume", "trade_count"
    )


def tag_market_session(
    spark: SparkSession, data_dir: str, opens: timedelta = MARKET_OPEN_TIME
) -> DataFrame:
    """Tag each tick with its trading day and market session in New York time."""
    return sessions.tag_sessions(
        TICKS.read(spark, data_dir).select("seq", "ts", "symbol"), opens
    )


def session_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks that a subscription to each market session's watchlist would have received."""
    subscribed_ticks = sessions.filter_by_session_watchlist(
        TICKS.read(spark, data_dir), WATCHLISTS.read(spark, data_dir)
    )
    return subscribed_ticks.select(
        "seq", "ts", "symbol", "market_session", "price", "volume"
    )


def session_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open-to-close price change per symbol and trading day."""
    return sessions.day_changes(filter_priced_ticks(TICKS.read(spark, data_dir)))


def session_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trading day's open and running high, low, volume and trade count as of each tick."""
    return sessions.running_day_stats(filter_priced_ticks(TICKS.read(spark, data_dir)))


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily trading activity by market session."""
    return sessions.session_activity(TICKS.read(spark, data_dir))


def relative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each half hour's volume to the symbol's typical volume at that time of day."""
    return sessions.relative_volume(TICKS.read(spark, data_dir))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's daily volume into ten-cent price buckets."""
    return sessions.volume_profile(filter_priced_ticks(TICKS.read(spark, data_dir)))
