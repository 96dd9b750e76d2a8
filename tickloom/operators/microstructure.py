"""Market microstructure metrics from trades and quotes: prevailing quotes, spreads, order flow and VWAP.

Time-based joins union both sides into one timeline instead of using a range join, so the cost
scales with the number of events rather than the number of trade-quote pairs.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickloom.functions.numeric import pct_change, ratio, sum_where
from tickloom.functions.time import (
    MINUTE,
    SECOND,
    bucket_index,
    bucket_start,
    to_micros,
    offset_in_bucket,
    seconds_between,
    shift_timestamp,
    trading_day,
)
from tickloom.kernels.recurrences import FillNumber
from tickloom.operators.ticks import time_order
from tickloom.plans.frames import stack
from tickloom.plans.timeline import RunningAggregate, Timeline
from tickloom.plans.trailing import trailing_sums

TRADE_ORDER = ("ts", "trade_seq")
QUOTE_WINDOW = 10 * SECOND
VWAP_WINDOW, VWAP_SLIDE = 5 * MINUTE, MINUTE


def _has_symbol_and_ts() -> Column:
    return isnotnull("symbol") & isnotnull("ts")


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a symbol, a timestamp and a positive, uncrossed bid and ask."""
    return quotes.where(
        _has_symbol_and_ts()
        & (col("bid_price") > 0)
        & (col("bid_price") <= col("ask_price"))
    )


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a symbol, a timestamp and a positive price."""
    return trades.where(_has_symbol_and_ts() & (col("price") > 0))


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Keep priced trades that also have a positive size."""
    return filter_priced_trades(trades).where(col("trade_size") > 0)


def _trade_timeline(trades: DataFrame) -> Timeline:
    valid_trades = filter_valid_trades(trades).select(
        "symbol", *TRADE_ORDER, "price", "trade_size"
    )
    return Timeline.of_events(valid_trades, TRADE_ORDER, copies_count=False).distinct()


def with_prevailing_quote(
    trades: DataFrame, quotes: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """As-of join each trade to its symbol's latest valid quote at or before it, and infer `side` from the midpoint.

    `keep` lists additional trade columns to include in the output.
    """
    columns = ["trade_seq", "ts", "symbol", "price", *keep]
    trade_events = trades.select(
        *columns, lit(True).alias("is_trade"), col("trade_seq").alias("event_id")
    )
    quote_events = filter_valid_quotes(quotes).select(
        "ts",
        "symbol",
        "bid_price",
        "ask_price",
        lit(False).alias("is_trade"),
        col("quote_seq").alias("event_id"),
    )
    events = stack([trade_events.where(_has_symbol_and_ts()), quote_events])
    quote = struct(col("event_id").alias("quote_seq"), "bid_price", "ask_price", "ts")
    timeline = Timeline.of_events(
        events, ["ts", "is_trade", "event_id"], copies_count=False
    )
    forward_filled = timeline.running(
        quote=RunningAggregate("last", when(~col("is_trade"), quote))
    )
    matched = forward_filled.distinct().rows.where("is_trade")

    signed_spread = 2 * col("price") - col("quote.bid_price") - col("quote.ask_price")
    side = (
        when(signed_spread > 0, "buy")
        .when(signed_spread < 0, "sell")
        .when(signed_spread == 0, "mid")
    )
    return stack(
        [matched, trade_events.where(~_has_symbol_and_ts()).distinct()]
    ).select(
        *columns,
        "quote.quote_seq",
        "quote.bid_price",
        "quote.ask_price",
        seconds_between("quote.ts", "ts").alias("quote_age_seconds"),
        when(col("price") > 0, side).alias("side"),
    )


def execution_quality(
    trades: DataFrame, quotes: DataFrame, max_quote_age: timedelta = MINUTE
) -> DataFrame:
    """Compute execution quality per day and venue, for trades whose prevailing quote is at most `max_quote_age` old.

    The effective spread is twice a trade's distance from the midpoint. Spreads are volume-weighted, and
    `improved_share` is the fraction of volume that traded strictly inside the quote.
    """
    matched = with_prevailing_quote(
        filter_valid_trades(trades), quotes, keep=["exchange_id", "trade_size"]
    )
    price, bid, ask, size = map(col, ("price", "bid_price", "ask_price", "trade_size"))

    def weighted_mean_bps(spread: Column) -> Column:
        return ratio(F.sum(size * ratio(spread, bid + ask)), F.sum(size)) * 20_000

    return (
        matched.where(col("quote_age_seconds") <= max_quote_age.total_seconds())
        .groupBy(trading_day("ts").alias("trading_day"), "exchange_id")
        .agg(
            count("*").alias("trades"),
            F.sum(size).alias("volume"),
            weighted_mean_bps(ask - bid).alias("quoted_spread_bps"),
            weighted_mean_bps(F.abs(2 * price - bid - ask)).alias(
                "effective_spread_bps"
            ),
            ratio(sum_where((bid < price) & (price < ask), size), F.sum(size)).alias(
                "improved_share"
            ),
        )
    )


def with_recent_quotes(
    trades: DataFrame, quotes: DataFrame, lookback: timedelta = QUOTE_WINDOW
) -> DataFrame:
    """Return the quote count, lowest bid and highest ask for each trade with quotes in its `lookback` window.

    Both inputs must be valid and deduplicated. With time bucketed into blocks of length `lookback`, a
    trade's window is a prefix of its own block plus a suffix of the previous block (van Herk, 1992). Each is
    a running aggregate, the suffix in reverse time order, so every event is processed exactly twice.
    """
    trade_events = trades.select(
        "symbol",
        "ts",
        "price",
        lit(True).alias("is_trade"),
        col("trade_seq").alias("event_id"),
    )
    quote_events = quotes.select(
        "symbol",
        "ts",
        "bid_price",
        "ask_price",
        lit(False).alias("is_trade"),
        col("quote_seq").alias("event_id"),
    )
    is_backward = col("backwards")
    offset = offset_in_bucket("ts", lookback)
    events = stack([trade_events, quote_events]).withColumn(
        "backwards", explode(lit([False, True]))
    )
    events = events.withColumns(
        {
            "block": bucket_index("ts", lookback)
            - (is_backward & col("is_trade")).cast("int"),
            "position": when(is_backward, -offset).otherwise(offset),
        }
    )
    timeline = Timeline.of_events(
        events,
        ["position", "is_trade", "event_id"],
        keys=["symbol", "block", "backwards"],
    )
    partial_aggs = timeline.running(
        quote_count=RunningAggregate("sum", (~col("is_trade")).cast("int")),
        lowest_bid=RunningAggregate("min", "bid_price"),
        highest_ask=RunningAggregate("max", "ask_price"),
    )
    merge_funcs = {"quote_count": F.sum, "lowest_bid": F.min, "highest_ask": F.max}
    return (
        partial_aggs.rows.where(col("is_trade") & (col("quote_count") > 0))
        .groupBy(col("event_id").alias("trade_seq"), "ts", "symbol", "price")
        .agg(*(merge(name).alias(name) for name, merge in merge_funcs.items()))
        .withColumn(
            "outside_quotes",
            ~col("price").between(col("lowest_bid"), col("highest_ask")),
        )
    )


def spread_bars(
    quotes: DataFrame, width: timedelta = MINUTE, max_quote_age: timedelta = MINUTE
) -> DataFrame:
    """Compute time-weighted spreads per symbol and bucket. Quotes expire when replaced or after `max_quote_age`."""
    valid_quotes = filter_valid_quotes(quotes).select(
        "symbol", "ts", "quote_seq", "bid_price", "ask_price"
    )
    start = unix_micros("ts")
    bucket = col("bucket")
    width_micros = to_micros(width)
    # No deduplication is needed: every duplicate of a quote except the last has zero duration.
    quote_intervals = Timeline.of_events(
        valid_quotes, ["ts", "quote_seq"], copies_count=False
    ).neighbours(
        lambda window: {
            "end": unix_micros(
                least(lead("ts").over(window), shift_timestamp("ts", max_quote_age))
            )
        },
        after=1,
    )
    buckets = sequence(
        start - offset_in_bucket("ts", width), col("end") - 1, lit(width_micros)
    )
    weight = least("end", bucket + width_micros) - greatest(start, bucket)
    spread = (col("ask_price") - col("bid_price")).cast("double")
    spread_bps = 20_000 * ratio(spread, col("ask_price") + col("bid_price"))
    return (
        quote_intervals.rows.where(col("end") > start)
        .withColumn("bucket", explode(buckets))
        .groupBy(timestamp_micros(bucket).alias("ts"), "symbol")
        .agg(
            (F.sum(weight) / 1e6).alias("quoted_seconds"),
            ratio(F.sum(weight * spread), F.sum(weight)).alias("avg_spread"),
            ratio(F.sum(weight * spread_bps), F.sum(weight)).alias("avg_spread_bps"),
        )
    )


def order_flow_bars(trades: DataFrame, width: timedelta = 15 * SECOND) -> DataFrame:
    """Compute buy and sell volume per bucket using the tick test, which signs a trade by the last price change."""
    price = col("price")
    prev_price = col("previous")
    timeline = _trade_timeline(trades).neighbours(
        lambda window: {"previous": lag(price).over(window)}, before=1
    )
    signed_trades = timeline.running(
        is_buy=RunningAggregate("last", when(price != prev_price, price > prev_price))
    )
    bars = signed_trades.rows.groupBy(
        bucket_start("ts", width).alias("ts"), "symbol"
    ).agg(
        sum_where(col("is_buy"), "trade_size").alias("buy_volume"),
        sum_where(~col("is_buy"), "trade_size").alias("sell_volume"),
        sum_where(isnull("is_buy"), "trade_size").alias("unsigned_volume"),
    )
    delta = col("buy_volume") - col("sell_volume")
    bars = bars.withColumn(
        "imbalance", ratio(delta, col("buy_volume") + col("sell_volume"))
    )
    # If each symbol's trades fit in a single slice, its bars do too.
    layout = Timeline.of_bars if timeline.has_cuts else Timeline.of_short_histories
    return (
        layout(bars)
        .materialized()
        .running(cumulative_delta=RunningAggregate("sum", delta))
        .rows
    )


def volume_bars(trades: DataFrame, target_volume: int = 2000) -> DataFrame:
    """Build bars that close on reaching `target_volume`. Trades are not split and excess is not carried over."""
    order = time_order(*TRADE_ORDER)
    with_bar_no = (
        _trade_timeline(trades)
        .scan(bar_no=FillNumber("trade_size", target_volume))
        .rows
    )
    return with_bar_no.groupBy("symbol", "bar_no").agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        min_by("price", order).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", order).alias("close_price"),
        count("*").alias("trades"),
        F.sum("trade_size").alias("volume"),
        (F.sum("trade_size") >= target_volume).alias("complete"),
    )


def rolling_vwap(ticks: DataFrame, lookback: timedelta = 5 * MINUTE) -> DataFrame:
    """Compute the VWAP over each tick's trailing `lookback` window, including ticks with the same timestamp."""
    shares = greatest("volume", lit(0))
    projected = ticks.select("seq", "ts", "symbol", "price", "volume")
    totals = trailing_sums(
        projected, lookback, window_volume=shares, turnover=shares * col("price")
    )
    with_vwap = totals.withColumn("vwap_5min", ratio("turnover", "window_volume")).drop(
        "volume", "turnover"
    )
    return with_vwap.withColumn("price_vs_vwap_pct", pct_change("price", "vwap_5min"))


def sliding_vwap(
    trades: DataFrame, duration: timedelta = VWAP_WINDOW, slide: timedelta = VWAP_SLIDE
) -> DataFrame:
    """Compute the VWAP per symbol over sliding windows. Trades must be valid and deduplicated."""
    window = F.window(
        "ts", f"{to_micros(duration)} microseconds", f"{to_micros(slide)} microseconds"
    )
    totals = trades.groupBy(window, "symbol").agg(
        count("*").alias("trades"),
        F.sum("trade_size").alias("volume"),
        ratio(F.sum(col("price") * col("trade_size")), F.sum("trade_size")).alias(
            "vwap"
        ),
    )
    return totals.select(
        col("window.start").alias("window_start"), "symbol", "trades", "volume", "vwap"
    )


def venue_condition_volume(trades: DataFrame) -> DataFrame:
    """Compute trade count, volume and share of daily venue volume per day, venue and condition code.

    A trade counts under each of its distinct codes (null if it has none), but only once in the venue total.
    """
    codes = array_distinct(array_compact("conditions"))
    size = coalesce("trade_size", lit(0))
    venue_day_keys = ["trading_day", "exchange_id"]
    return (
        trades.where(isnotnull("ts"))
        .select(
            "trade_seq",
            trading_day("ts").alias("trading_day"),
            "exchange_id",
            "trade_size",
            "conditions",
        )
        .distinct()
        .select("*", posexplode_outer(codes).alias("position", "condition_code"))
        .groupBy(*venue_day_keys, "condition_code")
        .agg(
            count("*").alias("trades"),
            F.sum(size).alias("volume"),
            sum_where(coalesce("position", lit(0)) == 0, size).alias("counted_once"),
        )
        .withColumn(
            "venue_share",
            ratio(
                "volume",
                F.sum("counted_once").over(Window.partitionBy(*venue_day_keys)),
            ),
        )
        .drop("counted_once")
    )
