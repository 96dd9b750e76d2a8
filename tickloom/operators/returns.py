"""Bar-to-bar returns and the risk, correlation and beta metrics aggregated from them."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lag,
    last,
    log1p,
    sqrt,
    stddev_pop,
    unix_micros,
    var_pop,
    when,
)

from tickloom.functions.numeric import clip, pct_change, percent, ratio
from tickloom.functions.time import (
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    trading_day,
)
from tickloom.operators.bars import closes, price_bars
from tickloom.plans.timeline import Layout, Timeline, with_bounded_window_columns

CLOCK_HORIZONS = {"1min": MINUTE, "3min": 3 * MINUTE, "5min": 5 * MINUTE}
RETURN_WIDTH = 10 * SECOND

# Minimum number of paired returns required to report a correlation or regression.
MIN_OBSERVATIONS = 10

# Floating-point tolerance within which two percentage returns are treated as equal.
_RETURN_TOLERANCE = 1e-13


def adjacent_returns(ticks: DataFrame, width: timedelta = RETURN_WIDTH) -> DataFrame:
    """Compute `return_pct` between the closes of consecutive buckets, dropping bars that follow a gap."""

    def get_previous_close(window: WindowSpec) -> dict[str, Column]:
        is_adjacent = micros_between(lag("ts").over(window), "ts") == to_micros(width)
        return {"previous": when(is_adjacent, lag("close").over(window))}

    bars = with_bounded_window_columns(
        closes(ticks, width), get_previous_close, before=width
    ).where(col("previous") > 0)
    return bars.select(
        "ts", "symbol", pct_change("close", "previous").alias("return_pct")
    )


def clipped_returns(ticks: DataFrame, limit_pct: float = 1.0) -> DataFrame:
    """Clip adjacent returns to +/- `limit_pct` so that a single outlier cannot dominate a correlation."""
    return adjacent_returns(ticks).withColumn(
        "return_pct", clip("return_pct", -limit_pct, limit_pct)
    )


def horizon_returns(
    bars: DataFrame,
    horizons: Mapping[str, timedelta] = CLOCK_HORIZONS,
    layout: Layout = Timeline.of_bars,
) -> DataFrame:
    """Compute each price bar's percentage change from the last price known one horizon earlier, however stale."""

    def get_lagged_prices(window: WindowSpec) -> dict[str, Column]:
        by_time = window.orderBy(unix_micros("ts"))
        frames = {
            name: by_time.rangeBetween(Window.unboundedPreceding, -to_micros(h))
            for name, h in horizons.items()
        }
        return {
            f"ago_{name}": last("current_price").over(frame)
            for name, frame in frames.items()
        }

    # The row lookback is bounded by the number of bars that fit in the longest horizon, rounded up.
    max_lookback_bars = -(-max(horizons.values()) // price_bars.width)
    changes = (
        pct_change("current_price", f"ago_{name}").alias(f"pct_change_{name}")
        for name in horizons
    )
    timeline = layout(bars).neighbours(get_lagged_prices, before=max_lookback_bars)
    return timeline.rows.select(
        "ts", "symbol", "current_price", "volume_10sec", *changes
    )


def daily_risk(bars: DataFrame) -> DataFrame:
    """Compute the realized volatility and maximum drawdown of `current_price` per symbol and trading day."""
    close = col("current_price")
    window = Window.partitionBy("symbol", "trading_day").orderBy("ts")
    intraday_bars = bars.withColumn("trading_day", trading_day("ts")).withColumns(
        {
            "previous": lag(close).over(window),
            "peak": F.max(close).over(window.rowsBetween(Window.unboundedPreceding, 0)),
        }
    )
    log_return = log1p(ratio(close - col("previous"), "previous"))
    return intraday_bars.groupBy("symbol", "trading_day").agg(
        count("*").alias("bar_count"),
        (100 * sqrt(F.sum(log_return * log_return))).alias("realized_volatility_pct"),
        F.max(percent(col("peak") - close, "peak")).alias("max_drawdown_pct"),
    )


def _varies(column: str) -> Column:
    return F.max(column) - F.min(column) > _RETURN_TOLERANCE


def _safe_corr(left: str, right: str) -> Column:
    """Return a Pearson correlation aggregate that is null for a constant series, where Spark's `corr` would fail."""
    correlation = ratio(covar_pop(left, right), stddev_pop(left) * stddev_pop(right))
    return when(_varies(left) & _varies(right), correlation)


def watchlist_correlations(returns: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Correlate each watchlist symbol with every other symbol over their common buckets.

    Each return joins only to watchlist returns in the same bucket, so the cost is the number of returns times
    the size of the manually maintained watchlist. The pairs are partially aggregated before the next shuffle.
    """
    other_returns = returns.select(
        "ts", col("symbol").alias("other_symbol"), col("return_pct").alias("other_pct")
    )
    return (
        returns.join(watchlist, "symbol", "left_semi")
        .join(other_returns, "ts")
        .where(col("symbol") != col("other_symbol"))
        .groupBy("symbol", "other_symbol")
        .agg(
            count("*").alias("common_bars"),
            _safe_corr("return_pct", "other_pct").alias("correlation"),
        )
        .where(col("common_bars") >= MIN_OBSERVATIONS)
    )


def market_beta(returns: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Fit an OLS regression of each symbol's returns on the market return, defined as the watchlist's mean return."""
    market = (
        returns.join(watchlist, "symbol", "left_semi")
        .groupBy("ts")
        .agg(avg("return_pct").alias("market_pct"))
    )
    beta = when(
        _varies("market_pct"),
        ratio(covar_pop("return_pct", "market_pct"), var_pop("market_pct")),
    )
    return (
        returns.join(market, "ts")
        .groupBy("symbol")
        .agg(
            count("*").alias("observations"),
            (avg("return_pct") - beta * avg("market_pct")).alias("alpha"),
            beta.alias("beta"),
            F.pow(_safe_corr("return_pct", "market_pct"), 2).alias("r_squared"),
        )
        .where(col("observations") >= MIN_OBSERVATIONS)
    )
