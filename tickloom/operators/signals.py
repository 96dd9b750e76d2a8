"""Trading and risk signals derived from the analytics views, and their performance evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lead,
    lit,
    min_by,
    when,
)

from tickloom.functions.numeric import pct_change, ratio, sum_where
from tickloom.functions.time import bucket_index, shift_timestamp, trading_day
from tickloom.operators.bars import BarSpec, momentum_bars, risk_bars, trade_bars
from tickloom.operators.dashboard import ALERT_LEVELS
from tickloom.plans.frames import stack
from tickloom.plans.median import medians
from tickloom.plans.scratch import materialize
from tickloom.plans.timeline import Layout, RunningAggregate, Timeline

FORWARD_HORIZONS = (1, 4, 20)


def _strong_signals(momentum_view: DataFrame) -> DataFrame:
    signals = momentum_view.where(
        isnotnull("symbol") & col("trend_strength").startswith("STRONG_")
    )
    return signals.select("ts", "symbol", "current_price", "trend_strength")


def confluence(
    momentum_view: DataFrame,
    trade_view: DataFrame,
    risk_view: DataFrame,
    layout: Layout = Timeline.of_bars,
) -> DataFrame:
    """Enrich each strong trend signal with the trade momentum and risk level as of its bar close.

    A signal is confirmed when trade momentum is accelerating or growing and risk is normal or low. Only bars
    that have already closed are used, which avoids look-ahead bias.
    """

    def to_close_events(view: DataFrame, bar_spec: BarSpec, *columns: str) -> DataFrame:
        is_signal = lit(bar_spec is momentum_bars).alias("is_signal")
        return view.select(
            "symbol",
            shift_timestamp("ts", bar_spec.width).alias("known_at"),
            is_signal,
            *columns
        )

    events = stack(
        [
            to_close_events(
                _strong_signals(momentum_view),
                momentum_bars,
                "ts",
                "current_price",
                "trend_strength",
            ),
            to_close_events(trade_view, trade_bars, "trade_momentum"),
            to_close_events(risk_view, risk_bars, "risk_level"),
        ]
    )
    timeline = layout(events, order=["known_at", "is_signal"]).materialized()
    forward_filled = timeline.running(
        trade_momentum=RunningAggregate("last", "trade_momentum"),
        risk_level=RunningAggregate("last", "risk_level"),
    )
    has_rising_momentum = col("trade_momentum").isin("ACCELERATING", "GROWING")
    has_acceptable_risk = col("risk_level").isin("NORMAL_RISK", "LOW_RISK")
    return (
        forward_filled.rows.where("is_signal")
        .select(
            "ts",
            "symbol",
            "current_price",
            "trend_strength",
            "trade_momentum",
            "risk_level",
        )
        .withColumn(
            "confirmed", coalesce(has_rising_momentum & has_acceptable_risk, lit(False))
        )
    )


def forward_returns(
    momentum_view: DataFrame, horizons: Sequence[int] = FORWARD_HORIZONS
) -> DataFrame:
    """Summarize intraday forward returns by trend strength, volume classification and horizon in bars."""
    label_cols = ["trend_strength", "volume_classification"]
    group_cols = [*label_cols, "horizon_bars"]

    def compute_returns(window: WindowSpec) -> dict[str, Column]:
        future_prices = {
            str(horizon): lead("current_price", horizon).over(window)
            for horizon in horizons
        }
        return {
            name: when(price > 0, pct_change(price, "current_price"))
            for name, price in future_prices.items()
        }

    bars = momentum_view.where(isnotnull("symbol")).withColumn("day", trading_day("ts"))
    # Returns never span trading days, and each (symbol, day) partition is small.
    returns = (
        Timeline.of_short_histories(bars, keys=["symbol", "day"])
        .neighbours(compute_returns, after=max(horizons))
        .rows
    )
    frequencies = materialize(
        returns.unpivot(
            label_cols,
            [str(horizon) for horizon in horizons],
            "horizon_bars",
            "return_pct",
        )
        .where(isnotnull("return_pct"))
        .groupBy(
            *label_cols,
            col("horizon_bars").cast("int").alias("horizon_bars"),
            "return_pct"
        )
        .count()
    )
    signal_count = F.sum("count")
    summary = frequencies.groupBy(*group_cols).agg(
        signal_count.alias("signals"),
        ratio(F.sum(col("return_pct") * col("count")), signal_count).alias(
            "mean_return_pct"
        ),
        ratio(sum_where(col("return_pct") > 0, "count"), signal_count).alias(
            "up_share"
        ),
    )
    return summary.join(
        medians(frequencies, group_cols, "return_pct"), group_cols
    ).select(
        *group_cols,
        "signals",
        "mean_return_pct",
        col("median").alias("median_return_pct"),
        "up_share"
    )


def risk_episodes(risk_view: DataFrame, layout: Layout = Timeline.of_bars) -> DataFrame:
    """Group each symbol's consecutive risk alerts into episodes."""
    alerts = risk_view.where(col("risk_level").isin(*ALERT_LEVELS)).select(
        "symbol",
        "ts",
        (col("risk_level") == "HIGH_RISK").alias("is_high"),
        "volatility_pct_20sec",
        "volume_20sec",
    )
    numbered_alerts = (
        layout(alerts)
        .materialized()
        .running(alert_no=RunningAggregate("sum", lit(1)))
        .rows
    )
    # Gaps and islands: bucket index minus alert number is constant within a run of consecutive alerts.
    run_id = (bucket_index("ts", risk_bars.width) - col("alert_no")).alias("run")
    episodes = numbered_alerts.groupBy("symbol", run_id).agg(
        F.min("ts").alias("started_at"),
        shift_timestamp(F.max("ts"), risk_bars.width).alias("ended_at"),
        count("*").alias("bar_count"),
        count_if("is_high").alias("high_risk_bars"),
        F.max("volatility_pct_20sec").alias("peak_volatility_pct"),
        F.sum("volume_20sec").alias("volume"),
    )
    return episodes.drop("run")


def backtest(momentum_view: DataFrame, layout: Layout = Timeline.of_bars) -> DataFrame:
    """Simulate round-trip trades that buy on a strong bullish bar and sell on the next strong bearish one.

    Every bearish signal closes any open position, so these signals split a symbol's history into independent
    segments. A position opens at the first bullish signal of a segment.
    """
    is_exit = col("trend_strength") == "STRONG_BEARISH"
    signals = _strong_signals(momentum_view).where(col("current_price") > 0)
    with_exit_count = (
        layout(signals)
        .materialized()
        .running(exits=RunningAggregate("sum", is_exit.cast("int")))
        .rows
    )
    segments = with_exit_count.groupBy(
        "symbol", (col("exits") - is_exit.cast("int")).alias("earlier_exits")
    ).agg(
        F.min(when(~is_exit, col("ts"))).alias("entry_ts"),
        min_by("current_price", "ts").alias("entry_price"),
        F.max(when(is_exit, col("ts"))).alias("exit_ts"),
        F.max(when(is_exit, col("current_price"))).alias("exit_price"),
    )
    positions = segments.where(isnotnull("entry_ts")).drop("earlier_exits")
    return positions.withColumn("return_pct", pct_change("exit_price", "entry_price"))
