"""Classic technical indicators computed on `current_price` over each symbol's full bar history."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lag, lit, stddev_pop, when

from tickloom.functions.numeric import exceeds_with_tolerance, percent, ratio
from tickloom.kernels.recurrences import ExponentialMovingAverage, Macd
from tickloom.plans.frames import stack
from tickloom.plans.timeline import Layout, Timeline

# RSI thresholds for the overbought and oversold zones.
OVERBOUGHT, OVERSOLD = 70.0, 30.0


def macd(
    bars: DataFrame,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    layout: Layout = Timeline.of_bars,
) -> DataFrame:
    """Compute the moving average convergence-divergence (MACD) of `current_price` over each symbol's full history."""
    prices = bars.select(
        "ts",
        "symbol",
        "current_price",
        col("current_price").cast("double").alias("close"),
    )
    macd_lines = layout(prices).scan(line=Macd("close", fast, slow, signal)).rows
    macd_value = col("line.fast") - col("line.slow")
    is_above = exceeds_with_tolerance(macd_value, col("line.signal"))
    was_above = exceeds_with_tolerance(col("line.previous_gap"), lit(0.0))
    return macd_lines.select(
        "ts",
        "symbol",
        "current_price",
        col("line.fast").alias("ema_fast"),
        col("line.slow").alias("ema_slow"),
        macd_value.alias("macd"),
        col("line.signal").alias("macd_signal"),
        when(is_above & ~was_above, "up")
        .when(was_above & ~is_above, "down")
        .alias("crossover"),
    )


def relative_strength(
    bars: DataFrame, period: int = 14, layout: Layout = Timeline.of_bars
) -> DataFrame:
    """Compute Wilder's relative strength index (RSI): smoothed gains as a percentage of smoothed absolute changes.

    The RSI is null for a symbol's first `period` bars and until its price first changes. Smoothing is seeded with the
    simple averages of the first `period` changes.
    """
    price = col("current_price")
    change = col("change")
    inputs = {"gain": greatest(change, lit(0.0)), "move": F.abs(change)}

    def seed_ema_inputs(window: WindowSpec) -> dict[str, Column]:
        is_warmed_up, is_past_seed = (
            lag("ts", offset).over(window).isNotNull()
            for offset in (period, period + 1)
        )
        seeds = {
            name: avg(value).over(window.rowsBetween(1 - period, 0))
            for name, value in inputs.items()
        }
        return {"is_warm": is_warmed_up} | {
            name: when(is_past_seed, inputs[name]).otherwise(seeds[name])
            for name in inputs
        }

    changes = layout(bars.select("ts", "symbol", price)).neighbours(
        lambda window: {"change": (price - lag(price).over(window)).cast("double")},
        before=1,
    )
    seeded = changes.neighbours(seed_ema_inputs, before=period + 1).materialized().rows
    # Wilder's smoothing factor of 1/period is equivalent to an EMA with span 2 * period - 1.
    emas = {
        f"mean_{name}": ExponentialMovingAverage(name, 2 * period - 1)
        for name in inputs
    }
    smoothed = stack(
        [layout(seeded.where("is_warm")).scan(**emas).rows, seeded.where("NOT is_warm")]
    )
    rsi = col("rsi")
    overbought = exceeds_with_tolerance(rsi, lit(OVERBOUGHT))
    oversold = exceeds_with_tolerance(lit(OVERSOLD), rsi)
    with_rsi = smoothed.select(
        "ts", "symbol", price, percent("mean_gain", "mean_move").alias("rsi")
    )
    return with_rsi.withColumn(
        "zone", when(overbought, "overbought").when(oversold, "oversold")
    )


def bollinger_bands(
    bars: DataFrame,
    period: int = 20,
    num_stddev: float = 2.0,
    layout: Layout = Timeline.of_bars,
) -> DataFrame:
    """Compute Bollinger Bands over the last `period` closes and flag breakouts.

    Bars whose window contains fewer than `period` closes are dropped.
    """
    close = col("close")

    def compute_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - period, 0)
        return {
            "closes": count("*").over(frame),
            "middle_band": avg(close).over(frame),
            "reach": stddev_pop(close).over(frame) * num_stddev,
        }

    prices = bars.select(
        "ts",
        "symbol",
        "current_price",
        col("current_price").cast("double").alias("close"),
    )
    stats = (
        layout(prices)
        .neighbours(compute_rolling_stats, before=period - 1)
        .rows.where(col("closes") == period)
    )
    lower = col("middle_band") - col("reach")
    upper = col("middle_band") + col("reach")
    return stats.select(
        "ts",
        "symbol",
        "current_price",
        lower.alias("lower_band"),
        "middle_band",
        upper.alias("upper_band"),
        (ratio("reach", "middle_band") * 200).alias("band_width_pct"),
        when(exceeds_with_tolerance(close, upper), "up")
        .when(exceeds_with_tolerance(lower, close), "down")
        .alias("breakout"),
    )
