"""Next-bar forecasting models trained on each symbol's recent bars.

To avoid look-ahead bias, features use only the current and earlier bars, and training uses only bars whose
label was known before the train/test split.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    first,
    isnotnull,
    lead,
    least,
    lit,
    log,
    signum,
    unix_seconds,
    when,
)

from tickloom.functions.numeric import clip, pct_change, ratio
from tickloom.functions.time import SECOND, to_micros, micros_between
from tickloom.operators import bars
from tickloom.plans.timeline import with_bounded_window_columns

# Clipping limits, in percent, for price moves and bar ranges. They reduce the impact of bad ticks.
MOVE_LIMIT = 0.5
VOLATILITY_LIMIT = 2.0

# L2 regularization strength.
RIDGE = 0.01


def _trailing_window(window: WindowSpec, lookback: timedelta) -> WindowSpec:
    return window.orderBy(unix_seconds("ts")).rangeBetween(-(lookback // SECOND), 0)


def _next_bar_value(column: str, window: WindowSpec, width: timedelta) -> Column:
    is_adjacent = micros_between("ts", lead("ts").over(window)) == to_micros(width)
    return when(is_adjacent, lead(column).over(window))


def _as_features(values: list[Column]) -> Column:
    return array(*(coalesce(value.cast("double"), lit(0.0)) for value in values))


def direction_examples(ticks: DataFrame) -> DataFrame:
    """Build price bar examples with a `went_up` label and features for intrabar close position and recent trend."""
    width = bars.price_bars.width
    lookbacks = {f"close_{count}_back": count * width for count in (1, 2, 8)}

    def bar_columns(bar: bars.Measures) -> dict[str, Column]:
        return {
            "close": bar.close.cast("double"),
            "ticks": bar.ticks,
            "move": clip(pct_change(bar.close, bar.open), -MOVE_LIMIT, MOVE_LIMIT),
            "stretch": clip(
                pct_change(bar.close, bar.mean_price), -MOVE_LIMIT, MOVE_LIMIT
            ),
            "position": ratio(bar.close - bar.low, bar.range) - 0.5,
        }

    def window_columns(window: WindowSpec) -> dict[str, Column]:
        past_closes = {
            name: first("close").over(_trailing_window(window, span))
            for name, span in lookbacks.items()
        }
        return past_closes | {
            "went_up": _next_bar_value("close", window, width) > col("close")
        }

    trends = (
        clip(pct_change("close", name), -MOVE_LIMIT, MOVE_LIMIT) for name in lookbacks
    )
    pct_changes = [col("move"), col("stretch"), *trends]
    features = _as_features(
        [*pct_changes, *map(signum, pct_changes), col("position"), log("ticks")]
    )
    examples = with_bounded_window_columns(
        bars.aggregate(ticks, width, bar_columns),
        window_columns,
        before=max(lookbacks.values()),
        after=width,
    )
    return examples.select("ts", "symbol", "went_up", features.alias("inputs"))


def volatility_examples(ticks: DataFrame) -> DataFrame:
    """Build risk bar examples with a `next_volatility_pct` label and rolling volatility and activity features."""
    width = bars.risk_bars.width
    lookbacks = (timedelta(0), 4 * width, 20 * width)

    def bar_columns(bar: bars.Measures) -> dict[str, Column]:
        volatility = least(bar.volatility_pct, lit(VOLATILITY_LIMIT))
        # A more tightly clipped copy distinguishes sustained volatility from a single bad tick.
        clipped_volatility = least(volatility, lit(MOVE_LIMIT))
        return {
            "volatility_pct": volatility,
            "damped": clipped_volatility,
            "activity": log(bar.ticks),
        }

    def window_columns(window: WindowSpec) -> dict[str, Column]:
        frames = [_trailing_window(window, span) for span in lookbacks]
        features = [
            avg(name).over(frame)
            for frame in frames
            for name in ("volatility_pct", "damped", "activity")
        ]
        return {
            "next_volatility_pct": _next_bar_value("volatility_pct", window, width),
            "inputs": _as_features(features),
        }

    examples = with_bounded_window_columns(
        bars.aggregate(ticks, width, bar_columns),
        window_columns,
        before=max(lookbacks),
        after=width,
    )
    return examples.select(
        "ts", "symbol", "volatility_pct", "next_volatility_pct", "inputs"
    )


@dataclass(frozen=True)
class Forecaster:
    """Ridge regression that predicts `outcome` and outputs a `forecast` column clipped to [0, `ceiling`].

    The normal equation solver trains in a single pass regardless of history size. For a binary label this is
    a linear probability model, which closely approximates logistic regression at probabilities near 0.5.
    """

    examples: Callable[[DataFrame], DataFrame]
    width: timedelta
    feature_count: int
    outcome: str
    forecast: str
    ceiling: float

    def train(self, examples: DataFrame, cutoff: datetime, path: str) -> None:
        """Fit on bars whose next bar ended by `cutoff`, and save the model to a new directory."""
        eligible = examples.where(
            (col("ts") <= cutoff - 2 * self.width) & isnotnull(self.outcome)
        )
        labelled = eligible.select(
            col(self.outcome).cast("double").alias("label"), "inputs"
        )
        # Add-one smoothing: all-zero rows labelled 0 and 1 keep the fit defined on empty or single-class data.
        prior = examples.sparkSession.range(0, 2, 1, 1).select(
            "id", array_repeat(lit(0.0), self.feature_count)
        )
        training = labelled.union(prior).select(
            "label", array_to_vector(col("inputs")).alias("features")
        )
        LinearRegression(regParam=RIDGE, solver="normal").fit(training).save(path)

    def score(self, examples: DataFrame, path: str) -> DataFrame:
        """Load the saved model and add its forecast column to the examples."""
        model = LinearRegressionModel.load(path)
        scored = model.transform(
            examples.withColumn("features", array_to_vector(col("inputs")))
        )
        forecast = clip("prediction", 0.0, self.ceiling).alias(self.forecast)
        return scored.select(*examples.drop("inputs").columns, forecast)


DIRECTION = Forecaster(
    examples=direction_examples,
    width=bars.price_bars.width,
    feature_count=12,
    outcome="went_up",
    forecast="up_probability",
    ceiling=1.0,
)

VOLATILITY = Forecaster(
    examples=volatility_examples,
    width=bars.risk_bars.width,
    feature_count=9,
    outcome="next_volatility_pct",
    forecast="forecast_pct",
    ceiling=VOLATILITY_LIMIT,
)
