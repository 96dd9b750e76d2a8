"""Queries for bar aggregations and bar analytics."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import analytics, bars
from tickloom.operators.ticks import filter_priced_ticks
from tickloom.sources.inputs import TICKS


def trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trade count, tick count and volume per symbol in 30-second bars."""
    return bars.trade_bars(TICKS.read(spark, data_dir))


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OHLC, volume and VWAP per symbol in 10-second bars."""
    return bars.price_bars(TICKS.read(spark, data_dir))


def risk_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price dispersion per symbol in 20-second bars."""
    return bars.risk_bars(TICKS.read(spark, data_dir))


def momentum_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price change, volume and number of price levels per symbol in 15-second bars."""
    return bars.momentum_bars(TICKS.read(spark, data_dir))


def trade_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether trading is accelerating in each trade bar and how its activity compares with recent bars."""
    return analytics.TRADE_VIEW.of_ticks(TICKS.read(spark, data_dir))


def price_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price bar's change at lags of 1, 6, 18 and 30 bars, and its deviation from VWAP."""
    return analytics.PRICE_VIEW.of_ticks(TICKS.read(spark, data_dir))


def risk_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each risk bar's volatility with the previous bar and the recent average."""
    return analytics.RISK_VIEW.of_ticks(TICKS.read(spark, data_dir))


def momentum_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each momentum bar's price direction and whether volume confirms it."""
    return analytics.MOMENTUM_VIEW.of_ticks(TICKS.read(spark, data_dir))


def typical_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price bar's typical price (the mean of high, low and close) alongside its VWAP."""
    return bars.typical_prices(price_bars(spark, data_dir))


def candle_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute, five-minute, hourly and daily candles for multi-resolution charts."""
    return bars.candles(TICKS.read(spark, data_dir))


def align_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price bars with gaps of up to five minutes forward-filled from the last close."""
    return bars.fill_gaps(
        bars.price_bars(filter_priced_ticks(TICKS.read(spark, data_dir)))
    )
