"""Time bars: one row per symbol and non-empty epoch-aligned bucket.

Input ticks are not filtered, and all bar prices come from the `price` column. Bars are plain aggregations,
so partial aggregation before the shuffle prevents a hot symbol from causing skew.
The measures are SQL expressions, so DataFrames and named SQL views share the same definitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lead,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from tickloom.functions import formulas
from tickloom.functions.time import DAY, HOUR, MINUTE, SECOND, to_micros, micros_between
from tickloom.plans.frames import alias_columns
from tickloom.plans.timeline import with_bounded_window_columns

CANDLE_WIDTHS = (MINUTE, 5 * MINUTE, HOUR, DAY)
BAR_KEY = ("ts", "symbol")

# The packed sort key is a 38-digit decimal: 29 digits for `seq` and nine for the microsecond offset in the bucket.
_SEQ_RANGE = 10**29
_MAX_PACKED_WIDTH = 1000 * SECOND


def _order_in_bucket(width: timedelta) -> str:
    """Return a SQL sort key that orders a bucket's ticks by `ts`, then `seq`.

    A single numeric key lets `min_by` and `max_by` use hash aggregation, whereas a struct forces sort aggregation.
    """
    if width > _MAX_PACKED_WIDTH:
        return "struct(ts, seq)"
    return f"CAST({formulas.offset_in_bucket('ts', width)} AS DECIMAL(9, 0)) * {_SEQ_RANGE} + seq"


class Measures:
    """Bar aggregate expressions, exposed as SQL strings in `sql` and as Column attributes with the same names."""

    def __init__(self, **base_exprs: str):
        price_range = f"{base_exprs['high']} - {base_exprs['low']}"
        mean_price = formulas.ratio(base_exprs["price_total"], base_exprs["ticks"])
        self.sql = base_exprs | {
            "range": price_range,
            "mean_price": mean_price,
            "mean_trades": formulas.ratio(base_exprs["trades"], base_exprs["ticks"]),
            "mean_volume": formulas.ratio(base_exprs["volume"], base_exprs["ticks"]),
            "vwap": formulas.ratio(base_exprs["turnover"], base_exprs["volume"]),
            "volatility_pct": formulas.percent(price_range, mean_price),
        }

    def __getattr__(self, name: str) -> Column:
        if name not in self.sql:
            raise AttributeError(f"bars have no measure {name}")
        return expr(self.sql[name])


_TICK_MEASURES = Measures(
    open="min_by(price, _order)",
    close="max_by(price, _order)",
    high="max(price)",
    low="min(price)",
    ticks="count(*)",
    volume="sum(volume)",
    trades="sum(trade_count)",
    price_total="sum(price)",
    turnover="sum(price * volume)",
    price_stddev="stddev_samp(price)",
    unique_prices="bigint(size(collect_set(price)))",
)
_ROLLUP_MEASURES = Measures(
    open="min_by(open, ts)",
    close="max_by(close, ts)",
    high="max(high)",
    low="min(low)",
    ticks="sum(ticks)",
    volume="sum(volume)",
    trades="sum(trades)",
    price_total="sum(price_total)",
    turnover="sum(turnover)",
    price_stddev="double(NULL)",
    unique_prices="bigint(NULL)",
)

BarColumns = Callable[[Measures], dict[str, Column]]


def _aggregate_by_bucket(
    df: DataFrame, width: timedelta, columns: Mapping[str, Column]
) -> DataFrame:
    return df.groupBy(
        expr(formulas.bucket_start("ts", width)).alias("ts"), "symbol"
    ).agg(*alias_columns(columns))


def aggregate(ticks: DataFrame, width: timedelta, columns: BarColumns) -> DataFrame:
    """Aggregate ticks into bars with the given width and columns; `ts` becomes the bucket start."""
    return _aggregate_by_bucket(
        ticks.withColumn("_order", expr(_order_in_bucket(width))),
        width,
        columns(_TICK_MEASURES),
    )


def cell_columns(bar: Measures) -> dict[str, Column]:
    """Return the columns for cells: fine-grained bars that `roll_up` combines without rescanning the ticks."""
    names = (
        "open",
        "close",
        "high",
        "low",
        "ticks",
        "volume",
        "trades",
        "price_total",
        "turnover",
    )
    return {name: getattr(bar, name) for name in names}


def roll_up(cells: DataFrame, width: timedelta, columns: BarColumns) -> DataFrame:
    """Roll up cells into bars. The cell width must divide `width`. Standard deviations and distinct counts are null."""
    return _aggregate_by_bucket(cells, width, columns(_ROLLUP_MEASURES))


@dataclass(frozen=True, eq=False)
class BarSpec:
    """Definition of a standard bar table: its width, streaming refresh interval and column-to-measure mapping."""

    name: str
    width: timedelta
    refresh_every: timedelta
    measures: Mapping[str, str]

    def columns(self, bar: Measures) -> dict[str, Column]:
        """Return the table's non-key columns."""
        return {name: getattr(bar, measure) for name, measure in self.measures.items()}

    def __call__(self, ticks: DataFrame) -> DataFrame:
        """Build these bars from ticks."""
        return aggregate(ticks, self.width, self.columns)

    def sql(self, ticks: str) -> str:
        """Return a SQL query that builds these bars from the `ticks` subquery."""
        start_expr = formulas.bucket_start("tick.ts", self.width)
        columns = formulas.to_select_exprs(
            {
                name: _TICK_MEASURES.sql[measure]
                for name, measure in self.measures.items()
            }
        )
        return f"""
            SELECT {start_expr} AS ts, symbol, {", ".join(columns)}
            FROM (SELECT *, {_order_in_bucket(self.width)} AS _order FROM ({ticks})) AS tick
            GROUP BY {start_expr}, symbol
        """


_TRADE_COLUMNS = {
    "trades_30sec": "trades",
    "ticks_30sec": "ticks",
    "avg_trades_per_tick": "mean_trades",
    "volume_30sec": "volume",
}
_PRICE_COLUMNS = {
    "current_price": "close",
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
    "volume_10sec": "volume",
    "trades_10sec": "trades",
    "tick_count": "ticks",
    "price_range_10sec": "range",
    "avg_price_10sec": "mean_price",
    "vwap_10sec": "vwap",
}
_RISK_COLUMNS = {
    "current_price": "close",
    "avg_price_20sec": "mean_price",
    "price_stddev_20sec": "price_stddev",
    "high_20sec": "high",
    "low_20sec": "low",
    "price_updates_20sec": "ticks",
    "volume_20sec": "volume",
    "volatility_pct_20sec": "volatility_pct",
    "vwap_20sec": "vwap",
}
_MOMENTUM_COLUMNS = {
    "current_price": "close",
    "period_open": "open",
    "high_15sec": "high",
    "low_15sec": "low",
    "volume_15sec": "volume",
    "trades_15sec": "trades",
    "tick_count_15sec": "ticks",
    # This is the mean volume per tick, but dashboards depend on this column name.
    "avg_volume_per_trade": "mean_volume",
    "unique_prices": "unique_prices",
    "price_spread": "range",
}

trade_bars = BarSpec("trade_bars", 30 * SECOND, 10 * SECOND, _TRADE_COLUMNS)
price_bars = BarSpec("price_bars", 10 * SECOND, 5 * SECOND, _PRICE_COLUMNS)
risk_bars = BarSpec("risk_bars", 20 * SECOND, 10 * SECOND, _RISK_COLUMNS)
momentum_bars = BarSpec("momentum_bars", 15 * SECOND, 8 * SECOND, _MOMENTUM_COLUMNS)
BAR_SPECS = (trade_bars, price_bars, risk_bars, momentum_bars)

# Price bar columns used by candlestick charts.
CHART_PRICES = ("current_price", "open_price", "high_price", "low_price")
CHART_COLUMNS = (*BAR_KEY, *CHART_PRICES, "volume_10sec", "tick_count")


def closes(ticks: DataFrame, width: timedelta) -> DataFrame:
    """Return the last price (`close`) and total volume per symbol and bucket."""
    return aggregate(
        ticks, width, lambda bar: {"close": bar.close, "volume": bar.volume}
    )


def typical_prices(bars: DataFrame) -> DataFrame:
    """Return each price bar's mean of high, low and close, rounded to cents, alongside the VWAP it approximates."""
    typical_price = (col("high_price") + col("low_price") + col("current_price")) / 3
    return bars.select(
        *BAR_KEY,
        F.round(typical_price, 2).cast("decimal(18,2)").alias("typical_price"),
        "vwap_10sec",
    )


def candles(ticks: DataFrame, widths: Sequence[timedelta] = CANDLE_WIDTHS) -> DataFrame:
    """Build OHLCV candles at several widths in one pass over the ticks; the smallest width must divide the others."""
    min_width = min(widths)
    if min_width % SECOND or any(width % min_width for width in widths):
        raise ValueError(
            "candle widths must be whole seconds and multiples of the narrowest"
        )
    bar = _ROLLUP_MEASURES
    start_seconds = unix_seconds("ts") - pmod(unix_seconds("ts"), "width_seconds")
    return (
        aggregate(ticks, min_width, cell_columns)
        .withColumn(
            "width_seconds", explode(lit([width // SECOND for width in widths]))
        )
        .groupBy(
            "width_seconds", timestamp_seconds(start_seconds).alias("ts"), "symbol"
        )
        .agg(
            bar.open.alias("open_price"),
            bar.high.alias("high_price"),
            bar.low.alias("low_price"),
            bar.close.alias("close_price"),
            bar.volume.alias("volume"),
            bar.ticks.alias("tick_count"),
            bar.vwap.alias("vwap"),
        )
    )


def fill_gaps(bars: DataFrame, max_gap: timedelta = 5 * MINUTE) -> DataFrame:
    """Resample price bars to a regular interval by forward-filling the last close across gaps up to `max_gap`.

    Longer gaps mean that the symbol was not trading and are left unfilled.
    """
    step_micros = to_micros(price_bars.width)
    bars_with_gaps = with_bounded_window_columns(
        bars.select(*CHART_COLUMNS),
        lambda window: {
            "gap": micros_between("ts", lead("ts").over(window)) - step_micros
        },
        after=max_gap + price_bars.width,
    )
    fill_micros = when(col("gap") <= to_micros(max_gap), col("gap")).otherwise(0)
    is_filled = col("offset") > 0
    return bars_with_gaps.withColumn(
        "offset", explode(sequence(lit(0), fill_micros, lit(step_micros)))
    ).select(
        timestamp_micros(unix_micros("ts") + col("offset")).alias("ts"),
        "symbol",
        *(
            when(is_filled, col("current_price")).otherwise(col(name)).alias(name)
            for name in CHART_PRICES
        ),
        *(
            when(is_filled, 0).otherwise(col(name)).alias(name)
            for name in ("volume_10sec", "tick_count")
        ),
        is_filled.alias("filled"),
    )
