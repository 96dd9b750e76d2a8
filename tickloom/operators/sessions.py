"""Trading day and market session statistics, and watchlist filters."""

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    struct,
)

from tickloom.functions.numeric import pct_change, positive_or, ratio
from tickloom.functions.time import (
    MARKET_OPEN_TIME,
    MINUTE,
    exchange_time_of_day,
    market_session,
    to_micros,
    trading_day,
)
from tickloom.operators.ticks import tick_order
from tickloom.plans.timeline import RunningAggregate, Timeline
from tickloom.schemas import PRICE

DEFAULT_WATCHLIST = "default"


def get_watchlist_symbols(
    watchlists: DataFrame, name: str = DEFAULT_WATCHLIST
) -> DataFrame:
    """Return the symbols on the named watchlist. The result may contain duplicates."""
    return watchlists.where(col("list_name") == name).select("symbol")


def filter_subscribed(
    ticks: DataFrame, symbols: DataFrame, event_types: Sequence[str] = ("aggregate",)
) -> DataFrame:
    """Keep ticks that match the given event types and symbols.

    There is no broadcast hint: Spark broadcasts `symbols` if it is small enough, and uses a shuffle join otherwise.
    """
    return ticks.where(col("event_type").isin(*event_types)).join(
        symbols, "symbol", "left_semi"
    )


def tag_sessions(
    ticks: DataFrame, open_time: timedelta = MARKET_OPEN_TIME
) -> DataFrame:
    """Add each tick's `trading_day` and `market_session`."""
    return ticks.withColumns(
        {
            "trading_day": trading_day("ts"),
            "market_session": market_session("ts", open_time),
        }
    )


def filter_by_session_watchlist(ticks: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Keep ticks whose symbol is on the watchlist named after their market session."""
    session_watchlists = watchlists.withColumnRenamed("list_name", "market_session")
    return tag_sessions(ticks).join(
        session_watchlists, ["market_session", "symbol"], "left_semi"
    )


def _opening_price() -> Column:
    return positive_or("open_price", "price")


def day_changes(ticks: DataFrame) -> DataFrame:
    """Compute the opening price, last price and price change per symbol and trading day."""
    order = tick_order(ticks)
    daily_prices = ticks.groupBy("symbol", trading_day("ts").alias("trading_day")).agg(
        min_by(_opening_price(), order).alias("session_open"),
        max_by("price", order).alias("last_price"),
    )
    change = col("last_price") - col("session_open")
    return daily_prices.withColumns(
        {"price_change": change, "change_pct": pct_change("last_price", "session_open")}
    )


def running_day_stats(ticks: DataFrame) -> DataFrame:
    """Compute the day's opening price and running high, low, volume and trade count at each tick."""
    with_trading_day = ticks.withColumn("trading_day", trading_day("ts"))
    timeline = Timeline.of_events(
        with_trading_day, ["ts", "seq"], keys=["symbol", "trading_day"]
    ).running(
        session_open=RunningAggregate("first", _opening_price()),
        high=RunningAggregate("max", positive_or("high_price", "price")),
        low=RunningAggregate("min", positive_or("low_price", "price")),
        running_volume=RunningAggregate("sum", "volume"),
        running_trades=RunningAggregate("sum", "trade_count"),
    )
    return timeline.rows.select(
        "seq",
        "ts",
        "symbol",
        "trading_day",
        "session_open",
        greatest("session_open", "high").alias("running_high"),
        least("session_open", "low").alias("running_low"),
        "running_volume",
        "running_trades",
    )


def session_activity(ticks: DataFrame) -> DataFrame:
    """Compute tick count, symbol count, volume, turnover and share of daily volume per trading day and session."""
    by_session = tag_sessions(ticks).groupBy("trading_day", "market_session")
    totals = by_session.agg(
        count("*").alias("tick_count"),
        count_distinct("symbol").alias("symbol_count"),
        F.sum("volume").alias("volume"),
        F.sum(col("volume") * col("price")).alias("turnover"),
    )
    return totals.withColumn(
        "volume_share",
        ratio("volume", F.sum("volume").over(Window.partitionBy("trading_day"))),
    )


def relative_volume(
    ticks: DataFrame, slot_width: timedelta = 30 * MINUTE, lookback_days: int = 20
) -> DataFrame:
    """Compare each symbol's volume per time-of-day slot (exchange time) with that slot's average on prior days."""
    slot_index = floor(exchange_time_of_day("ts") / to_micros(slot_width)).cast("int")
    # Each window partition has one row per day.
    lookback_window = (
        Window.partitionBy("symbol", "slot")
        .orderBy("trading_day")
        .rowsBetween(-lookback_days, -1)
    )
    return (
        ticks.where(isnotnull("symbol") & (col("volume") > 0))
        .groupBy(
            "symbol", trading_day("ts").alias("trading_day"), slot_index.alias("slot")
        )
        .agg(F.sum("volume").alias("volume"))
        .withColumn("usual_volume", avg("volume").over(lookback_window))
        .withColumn("volume_ratio", ratio("volume", "usual_volume"))
    )


def volume_profile(ticks: DataFrame, bin_width: Decimal = Decimal("0.10")) -> DataFrame:
    """Compute each symbol's daily volume per price bin of size `bin_width`, with `price_level` as its lower bound.

    The point of control is the day's highest-volume level, with ties broken by the lowest price.
    """
    price_level = (col("price") - col("price") % lit(bin_width)).cast(PRICE)
    level_volumes = (
        ticks.where(col("volume") > 0)
        .groupBy(
            "symbol",
            trading_day("ts").alias("trading_day"),
            price_level.alias("price_level"),
        )
        .agg(F.sum("volume").alias("volume"))
    )
    daily_totals = level_volumes.groupBy("symbol", "trading_day").agg(
        F.sum("volume").alias("day_volume"),
        min_by("price_level", struct(-col("volume"), "price_level")).alias("busiest"),
    )
    return level_volumes.join(daily_totals, ["symbol", "trading_day"]).select(
        *level_volumes.columns,
        ratio("volume", "day_volume").alias("volume_share"),
        (col("price_level") == col("busiest")).alias("point_of_control"),
    )
