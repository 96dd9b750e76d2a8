"""Queries for trading signals, returns and risk."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import (
    bars,
    indicators,
    quality,
    returns,
    sessions,
    signals,
    sketches,
)
from tickloom.operators.analytics import MOMENTUM_VIEW, RISK_VIEW, TRADE_VIEW
from tickloom.operators.ticks import filter_priced_ticks
from tickloom.plans.timeline import Layout, layout_for_ticks
from tickloom.sources.inputs import TICKS, WATCHLISTS


def _ticks_and_layout(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Layout]:
    ticks = TICKS.read(spark, data_dir)
    return ticks, layout_for_ticks(ticks)


def signal_confluence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return strong trend signals and whether rising activity and low risk confirmed them at signal time."""
    ticks, layout = _ticks_and_layout(spark, data_dir)
    momentum, trade, risk = (
        view.of_ticks(ticks, layout) for view in (MOMENTUM_VIEW, TRADE_VIEW, RISK_VIEW)
    )
    return signals.confluence(momentum, trade, risk, layout)


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 4- and 20-bar forward returns for each combination of trend and volume label."""
    return signals.forward_returns(MOMENTUM_VIEW.of_ticks(TICKS.read(spark, data_dir)))


def risk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive risk alerts into episodes, one row per episode."""
    ticks, layout = _ticks_and_layout(spark, data_dir)
    return signals.risk_episodes(RISK_VIEW.of_ticks(ticks, layout), layout)


def macd_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12/26/9 MACD and its signal line crossovers from each symbol's 15-second closes."""
    ticks, layout = _ticks_and_layout(spark, data_dir)
    return indicators.macd(
        bars.momentum_bars(filter_priced_ticks(ticks)), layout=layout
    )


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar RSI of each symbol's 15-second closes and flag overbought or oversold bars."""
    ticks, layout = _ticks_and_layout(spark, data_dir)
    return indicators.relative_strength(
        bars.momentum_bars(filter_priced_ticks(ticks)), layout=layout
    )


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-bar Bollinger Bands from each symbol's 15-second closes and flag closes outside the bands."""
    ticks, layout = _ticks_and_layout(spark, data_dir)
    return indicators.bollinger_bands(
        bars.momentum_bars(filter_priced_ticks(ticks)), layout=layout
    )


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a strategy that trades on every strong trend signal, reporting its positions and their returns."""
    ticks, layout = _ticks_and_layout(spark, data_dir)
    return signals.backtest(MOMENTUM_VIEW.of_ticks(ticks, layout), layout)


def true_horizon_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns over 1, 3 and 5 minutes of elapsed time from valid, deduplicated ticks."""
    ticks, layout = _ticks_and_layout(spark, data_dir)
    return returns.horizon_returns(
        bars.price_bars(quality.deduplicate(quality.passing(ticks))), layout=layout
    )


def daily_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility and maximum drawdown per symbol and trading day."""
    return returns.daily_risk(
        bars.risk_bars(filter_priced_ticks(TICKS.read(spark, data_dir)))
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles and median of each symbol's 10-second returns."""
    return sketches.return_quantiles(
        returns.adjacent_returns(filter_priced_ticks(TICKS.read(spark, data_dir)))
    )


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return correlations between every symbol and each symbol on the default watchlist."""
    clipped_returns = returns.clipped_returns(
        filter_priced_ticks(TICKS.read(spark, data_dir))
    )
    return returns.watchlist_correlations(
        clipped_returns,
        sessions.get_watchlist_symbols(WATCHLISTS.read(spark, data_dir)),
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's alpha and beta, using the default watchlist as the market proxy."""
    clipped_returns = returns.clipped_returns(
        filter_priced_ticks(TICKS.read(spark, data_dir))
    )
    return returns.market_beta(
        clipped_returns,
        sessions.get_watchlist_symbols(WATCHLISTS.read(spark, data_dir)),
    )
