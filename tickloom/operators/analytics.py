"""The four analytics views, which compute growth, changes and labels for each bar from its symbol's preceding bars.

Lookbacks are row-based rather than time-based: "one minute ago" is six price bars back, regardless of gaps.
For time-based lookbacks, use `bars.fill_gaps` or `returns.horizon_returns`. The formulas are SQL expressions,
so DataFrames and named SQL views share the same definitions.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import expr

from tickloom.functions.formulas import (
    to_select_exprs,
    bucket_start,
    label,
    pct_change,
    percent,
    ratio,
    passthrough_formulas,
)
from tickloom.functions.numeric import TOLERANCE
from tickloom.operators.bars import (
    BAR_KEY,
    CHART_PRICES,
    BarSpec,
    momentum_bars,
    price_bars,
    risk_bars,
    trade_bars,
)
from tickloom.plans.timeline import Layout, RunningAggregate, Timeline, layout_for_ticks

# Moving average window sizes in bars, including the current bar.
TRADE_AVERAGE_BARS = 5
RISK_AVERAGE_BARS = 5
MOMENTUM_AVERAGE_BARS = 4

# Price horizons: column suffix mapped to the lag in bars.
PRICE_HORIZONS = {"10sec": 1, "1min": 6, "3min": 18, "5min": 30}

# Level thresholds are multiples of the moving average; trend thresholds are multiples of the previous bar's volatility.
HIGH, ELEVATED, LOW, LOW_RISK = 1.5, 1.2, 0.8, 0.5
RISING, FALLING = 1.1, 0.9


class LookBack(NamedTuple):
    """A window function that needs `reach` preceding bars. Aggregates set `framed` to get a matching row frame."""

    function: str
    reach: int
    framed: bool

    def over(self, window: WindowSpec) -> Column:
        return expr(self.function).over(
            window.rowsBetween(-self.reach, 0) if self.framed else window
        )

    def sql(self, partition_keys: str) -> str:
        frame = f" ROWS {self.reach} PRECEDING" if self.framed else ""
        return (
            f"{self.function} OVER (PARTITION BY {partition_keys} ORDER BY ts{frame})"
        )


def _lag(column: str, offset: int = 1) -> LookBack:
    return LookBack(f"lag({column}, {offset})", offset, framed=False)


def _rolling(agg_expr: str, window_size: int) -> LookBack:
    return LookBack(agg_expr, window_size - 1, framed=True)


@dataclass(frozen=True, eq=False)
class AnalyticsView:
    """A view whose `columns` are SQL expressions over `bars`, window functions (`look_backs`) and running `totals`."""

    name: str
    bars: BarSpec
    look_backs: Mapping[str, LookBack]
    columns: Mapping[str, str]
    totals: Mapping[str, str] = field(default_factory=dict)

    @property
    def depth(self) -> int:
        """Number of bars needed to compute one row, excluding running totals."""
        return 1 + max(lookback.reach for lookback in self.look_backs.values())

    def compute(self, bars: DataFrame, layout: Layout = Timeline.of_bars) -> DataFrame:
        """Compute the view, returning one row per bar."""
        timeline = layout(bars)
        if self.totals:
            timeline = timeline.running(
                **{
                    name: RunningAggregate("sum", column)
                    for name, column in self.totals.items()
                }
            )
        timeline = timeline.neighbours(
            lambda window: {
                name: lookback.over(window)
                for name, lookback in self.look_backs.items()
            },
            before=self.depth - 1,
        )
        return timeline.rows.selectExpr(*BAR_KEY, *to_select_exprs(self.columns))

    def of_ticks(self, ticks: DataFrame, layout: Layout | None = None) -> DataFrame:
        """Compute the view directly from ticks, without stored bars."""
        return self.compute(self.bars(ticks), layout or layout_for_ticks(ticks))

    def sql(self, slice_width: timedelta) -> str:
        """Build the view's SQL query, which reads from the relation named `self.bars.name`.

        As in `Timeline`, each symbol's history is partitioned into slices of `slice_width`, and only the slices'
        boundary rows are shuffled to a single task.
        """
        max_lookback = self.depth - 1
        slice_window = "OVER (PARTITION BY symbol, slice ORDER BY ts)"
        sliced_sql = f"SELECT *, {bucket_start('ts', slice_width)} AS slice FROM {self.bars.name}"
        for name, column in self.totals.items():
            sliced_sql = f"""
                SELECT *, earlier + sum({column}) {slice_window} AS {name}
                FROM ({sliced_sql}) JOIN (
                    SELECT symbol AS owner, slice AS part,
                        sum(sum({column})) OVER (PARTITION BY symbol ORDER BY slice) - sum({column}) AS earlier
                    FROM ({sliced_sql}) GROUP BY symbol, slice
                ) ON symbol <=> owner AND slice = part
            """
        within_slice_exprs, cross_slice_exprs = (
            ", ".join(
                to_select_exprs(
                    {
                        name: lookback.sql(partition_keys)
                        for name, lookback in self.look_backs.items()
                    }
                )
            )
            for partition_keys in ("symbol, slice", "symbol")
        )
        return f"""
            WITH marked AS (
                SELECT *, row_number() {slice_window} <= {max_lookback} AS opens, lead(ts, {max_lookback}) {slice_window} IS NULL AS closes
                FROM ({sliced_sql})
            )
            SELECT {", ".join([*BAR_KEY, *to_select_exprs(self.columns)])} FROM (
                SELECT * FROM (SELECT *, {within_slice_exprs} FROM marked) WHERE NOT opens
                UNION ALL
                SELECT * FROM (SELECT *, {cross_slice_exprs} FROM marked WHERE opens OR closes) WHERE opens
            )
        """


def _classify_level(
    suffix: str,
    excess: Callable[[float], str],
    low_threshold: float = LOW,
    tolerance: float = 0,
) -> str:
    """Build a SQL expression that labels a value by its `excess` over multiples of its moving average."""
    levels = {
        f"HIGH_{suffix}": f"{excess(HIGH)} > {tolerance}",
        f"ELEVATED_{suffix}": f"{excess(ELEVATED)} > {tolerance}",
        f"LOW_{suffix}": f"{excess(low_threshold)} < -{tolerance}",
    }
    return label(levels, f"NORMAL_{suffix}")


def _excess_over_mean(count_column: str, total_column: str) -> Callable[[float], str]:
    """Return a builder for SQL that is positive when the count exceeds a multiple of `total_column / recent_bars`.

    Counts often fall exactly on a threshold, where floating-point error would determine the result, so the
    comparison is cross-multiplied in exact decimal arithmetic instead.
    """
    scaled_count = (
        f"CAST({count_column} AS DECIMAL(20, 0)) * CAST(recent_bars AS DECIMAL(10, 0))"
    )
    return lambda multiple: f"{scaled_count} - {total_column} * {multiple}BD"


TRADE_VIEW = AnalyticsView(
    "trade_analytics",
    trade_bars,
    look_backs={
        "previous": _lag("trades_30sec"),
        "before_previous": _lag("trades_30sec", 2),
        "recent_trades": _rolling("sum(trades_30sec)", TRADE_AVERAGE_BARS),
        "recent_bars": _rolling("count(*)", TRADE_AVERAGE_BARS),
    },
    totals={"cumulative_trades": "trades_30sec"},
    columns={
        **passthrough_formulas(
            "trades_30sec", "cumulative_trades", "avg_trades_per_tick", "volume_30sec"
        ),
        "avg_trades_150sec": ratio("recent_trades", "recent_bars"),
        "trade_growth_30sec": "coalesce(trades_30sec - previous, 0)",
        "trade_growth_pct": pct_change("trades_30sec", "previous"),
        "trade_momentum": label(
            {
                "ACCELERATING": "trades_30sec > previous AND previous > before_previous",
                "GROWING": "trades_30sec > previous",
                "DECLINING": "trades_30sec < previous",
            },
            "STABLE",
        ),
        "activity_level": _classify_level(
            "ACTIVITY", _excess_over_mean("trades_30sec", "recent_trades")
        ),
    },
)

_BASE_PRICE_COLUMNS = {"period": "open_price"} | {
    suffix: f"ago_{suffix}" for suffix in PRICE_HORIZONS
}
PRICE_VIEW = AnalyticsView(
    "price_analytics",
    price_bars,
    look_backs={
        f"ago_{suffix}": _lag("current_price", offset)
        for suffix, offset in PRICE_HORIZONS.items()
    },
    columns={
        **passthrough_formulas(
            *CHART_PRICES,
            "volume_10sec",
            "trades_10sec",
            "price_range_10sec",
            "vwap_10sec",
        ),
        "volatility_pct_period": percent("price_range_10sec", "open_price"),
        **{
            f"price_change_{suffix}": f"current_price - {base}"
            for suffix, base in _BASE_PRICE_COLUMNS.items()
        },
        **{
            f"pct_change_{suffix}": pct_change("current_price", base)
            for suffix, base in _BASE_PRICE_COLUMNS.items()
        },
        "price_vs_vwap_pct": pct_change("current_price", "vwap_10sec"),
    },
)

RISK_VIEW = AnalyticsView(
    "risk_analytics",
    risk_bars,
    look_backs={
        "previous": _lag("volatility_pct_20sec"),
        "average": _rolling("avg(volatility_pct_20sec)", RISK_AVERAGE_BARS),
    },
    columns={
        **passthrough_formulas(
            "current_price", "volatility_pct_20sec", "price_stddev_20sec", "vwap_20sec"
        ),
        **passthrough_formulas("price_updates_20sec", "volume_20sec"),
        "avg_volatility_100sec": "average",
        "volatility_change": "volatility_pct_20sec - coalesce(previous, 0)",
        "price_vs_vwap_pct": pct_change("current_price", "vwap_20sec"),
        "risk_level": _classify_level(
            "RISK",
            lambda multiple: f"volatility_pct_20sec - average * {multiple}D",
            LOW_RISK,
            TOLERANCE,
        ),
        "volatility_trend": label(
            {
                "INCREASING_VOLATILITY": f"volatility_pct_20sec - previous * {RISING}D > {TOLERANCE}",
                "DECREASING_VOLATILITY": f"previous * {FALLING}D - volatility_pct_20sec > {TOLERANCE}",
            },
            "STABLE_VOLATILITY",
        ),
    },
)

_VOLUME_EXCESS = _excess_over_mean("volume_15sec", "recent_volume")
MOMENTUM_VIEW = AnalyticsView(
    "momentum_analytics",
    momentum_bars,
    look_backs={
        "previous_price": _lag("current_price"),
        "previous_volume": _lag("volume_15sec"),
        "recent_prices": _rolling("sum(current_price)", MOMENTUM_AVERAGE_BARS),
        "recent_volume": _rolling("sum(volume_15sec)", MOMENTUM_AVERAGE_BARS),
        "recent_bars": _rolling("count(*)", MOMENTUM_AVERAGE_BARS),
    },
    columns={
        **passthrough_formulas(
            "current_price",
            "high_15sec",
            "low_15sec",
            "volume_15sec",
            "trades_15sec",
            "price_spread",
        ),
        **passthrough_formulas("tick_count_15sec", "avg_volume_per_trade"),
        "price_momentum": "current_price - period_open",
        "momentum_pct": pct_change("current_price", "period_open"),
        "volume_momentum": "volume_15sec - coalesce(previous_volume, 0)",
        "volume_vs_avg_ratio": ratio(
            "volume_15sec", ratio("recent_volume", "recent_bars")
        ),
        "price_vs_avg_pct": pct_change(
            "current_price * int(recent_bars)", "recent_prices"
        ),
        "price_position_pct": f"coalesce({percent('current_price - low_15sec', 'price_spread')}, 50)",
        "trend_strength": label(
            {
                "STRONG_BULLISH": f"current_price > previous_price AND {_VOLUME_EXCESS(ELEVATED)} > 0",
                "BULLISH": "current_price > previous_price",
                "STRONG_BEARISH": f"current_price < previous_price AND {_VOLUME_EXCESS(ELEVATED)} > 0",
                "BEARISH": "current_price < previous_price",
            },
            "NEUTRAL",
        ),
        "volume_classification": _classify_level("VOLUME", _VOLUME_EXCESS),
    },
)

VIEWS = (TRADE_VIEW, PRICE_VIEW, RISK_VIEW, MOMENTUM_VIEW)


def trade_analytics(bars: DataFrame, layout: Layout = Timeline.of_bars) -> DataFrame:
    """Compute trade growth, momentum and activity level from trade bars."""
    return TRADE_VIEW.compute(bars, layout)


def price_analytics(bars: DataFrame, layout: Layout = Timeline.of_bars) -> DataFrame:
    """Compute each price bar's change over several horizons and its deviation from VWAP.

    Without enough history, absolute changes are null and percentage changes are 0.
    """
    return PRICE_VIEW.compute(bars, layout)


def risk_analytics(bars: DataFrame, layout: Layout = Timeline.of_bars) -> DataFrame:
    """Compute volatility level and trend from risk bars."""
    return RISK_VIEW.compute(bars, layout)


def with_risk_labels(bars: DataFrame, layout: Layout = Timeline.of_bars) -> DataFrame:
    """Add the average, change, level and trend of `volatility_pct_20sec` to any bars that have that column."""
    risk_columns = (
        "avg_volatility_100sec",
        "volatility_change",
        "risk_level",
        "volatility_trend",
    )
    columns = passthrough_formulas(*bars.drop(*BAR_KEY).columns) | {
        name: RISK_VIEW.columns[name] for name in risk_columns
    }
    return replace(RISK_VIEW, columns=columns).compute(bars, layout)


def momentum_analytics(bars: DataFrame, layout: Layout = Timeline.of_bars) -> DataFrame:
    """Compute price and volume momentum from momentum bars. A move on elevated volume is labelled a strong trend."""
    return MOMENTUM_VIEW.compute(bars, layout)
