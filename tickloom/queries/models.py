"""Queries that fit models to tick data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.models import anomalies, comovement, factors, forecasts, peers, regimes
from tickloom.operators.returns import clipped_returns
from tickloom.operators.ticks import filter_priced_ticks
from tickloom.plans.scratch import materialize, new_scratch_path
from tickloom.sources.inputs import TICKS

HELD_OUT_FROM = datetime(2025, 11, 4, tzinfo=UTC)


def _held_out_forecasts(
    forecaster: forecasts.Forecaster, ticks: DataFrame, split: datetime
) -> DataFrame:
    examples = materialize(forecaster.examples(filter_priced_ticks(ticks)))
    model_path = new_scratch_path(ticks.sparkSession, "model")
    forecaster.train(examples, split, model_path)
    return forecaster.score(examples.where(col("ts") >= split), model_path)


def next_bar_direction(
    spark: SparkSession, data_dir: str, split: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Train on price bars before `split` and predict the probability of a higher next close for each held-out bar."""
    return _held_out_forecasts(forecasts.DIRECTION, TICKS.read(spark, data_dir), split)


def volatility_forecast(
    spark: SparkSession, data_dir: str, split: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Train on risk bars before `split` and predict the next bar's range for each held-out bar."""
    return _held_out_forecasts(forecasts.VOLATILITY, TICKS.read(spark, data_dir), split)


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four groups with similar trading behaviour."""
    return peers.peer_groups(
        peers.symbol_features(filter_priced_ticks(TICKS.read(spark, data_dir)))
    )


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-symbol anomaly score for each 15-second bar."""
    return anomalies.anomaly_scores(filter_priced_ticks(TICKS.read(spark, data_dir)))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols with correlated returns. Positions within a group do not diversify each other."""
    ticks = filter_priced_ticks(TICKS.read(spark, data_dir))
    matrix = comovement.return_matrix(clipped_returns(ticks))
    return comovement.comovement_groups(ticks.select("symbol").distinct(), matrix)


def statistical_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's exposure to the top three statistical risk factors."""
    return factors.risk_factors(
        comovement.return_matrix(
            clipped_returns(filter_priced_ticks(TICKS.read(spark, data_dir)))
        )
    )


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each risk bar into a calm, normal or turbulent volatility regime for its symbol."""
    return regimes.volatility_regimes(TICKS.read(spark, data_dir))
