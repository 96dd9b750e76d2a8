"""Dashboard queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.operators import dashboard, sessions
from tickloom.operators.analytics import (
    MOMENTUM_VIEW,
    PRICE_VIEW,
    RISK_VIEW,
    TRADE_VIEW,
)
from tickloom.operators.ticks import filter_priced_ticks
from tickloom.sources.inputs import TICKS


def price_tracking(
    spark: SparkSession, data_dir: str, symbol: str = "ZUVRA"
) -> DataFrame:
    """Return one symbol's price series with its recent changes, latest bar first."""
    ticks = TICKS.read(spark, data_dir).where(col("symbol") == symbol)
    return dashboard.price_tracking(PRICE_VIEW.of_ticks(ticks), symbol)


def momentum_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for bars in which trading accelerated."""
    return dashboard.momentum_alerts(TRADE_VIEW.of_ticks(TICKS.read(spark, data_dir)))


def risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for bars that were unusually volatile for their symbol."""
    return dashboard.risk_alerts(RISK_VIEW.of_ticks(TICKS.read(spark, data_dir)))


def bullish_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signals for bars that closed higher, with the supporting volume."""
    return dashboard.bullish_signals(
        MOMENTUM_VIEW.of_ticks(TICKS.read(spark, data_dir))
    )


def latest_view_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main fields of the latest row in each analytics view."""
    return dashboard.latest_samples(TICKS.read(spark, data_dir))


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tick for each symbol."""
    return dashboard.latest_prices(TICKS.read(spark, data_dir)).select(
        "symbol", "seq", "ts", "price"
    )


def signal_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per symbol with its current price and signal labels."""
    return dashboard.signal_board(TICKS.read(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return the top gainers and losers for each trading day."""
    return dashboard.top_movers(
        sessions.day_changes(filter_priced_ticks(TICKS.read(spark, data_dir))), places
    )


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to at most four ticks per symbol and five-minute bucket, preserving the shape of the price chart."""
    return dashboard.downsample(filter_priced_ticks(TICKS.read(spark, data_dir)))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining symbols per 15-second bucket, with the cumulative advance-decline line."""
    return dashboard.market_breadth(filter_priced_ticks(TICKS.read(spark, data_dir)))
