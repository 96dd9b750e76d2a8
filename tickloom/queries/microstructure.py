"""Market microstructure queries over individual trades, quotes and ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import microstructure
from tickloom.operators.ticks import filter_priced_ticks
from tickloom.sources.inputs import QUOTES, TICKS, TRADES


def rolling_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tick's deviation from the trailing five-minute VWAP."""
    return microstructure.rolling_vwap(filter_priced_ticks(TICKS.read(spark, data_dir)))


def trades_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to its prevailing quote and classify it as buyer- or seller-initiated."""
    return microstructure.with_prevailing_quote(
        TRADES.read(spark, data_dir), QUOTES.read(spark, data_dir)
    )


def execution_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare venues per day by how close to the quote midpoint they fill trades."""
    return microstructure.execution_quality(
        TRADES.read(spark, data_dir), QUOTES.read(spark, data_dir)
    )


def quote_spread_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average bid-ask spread per minute."""
    return microstructure.spread_bars(QUOTES.read(spark, data_dir))


def order_flow_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uptick and downtick volume in 15-second bars, with the cumulative imbalance."""
    return microstructure.order_flow_bars(TRADES.read(spark, data_dir))


def venue_condition_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily volume by venue and trade condition."""
    return microstructure.venue_condition_volume(TRADES.read(spark, data_dir))


def volume_bars(spark: SparkSession, data_dir: str, shares: int = 2000) -> DataFrame:
    """Build candles with a volume of about `shares` each, regardless of duration."""
    return microstructure.volume_bars(TRADES.read(spark, data_dir), shares)
