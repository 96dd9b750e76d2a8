"""Dashboard panels and alert lists."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from tickloom.functions.numeric import sum_where
from tickloom.functions.time import MINUTE, SECOND, bucket_index, bucket_start
from tickloom.operators import bars
from tickloom.operators.analytics import TRADE_VIEW, VIEWS
from tickloom.operators.ticks import tick_order
from tickloom.plans.frames import (
    join_null_safe,
    stack,
    top_n_per_key,
    prefilter_by_broadcast,
)
from tickloom.plans.scratch import materialize
from tickloom.plans.timeline import RunningAggregate, Timeline, layout_for_ticks

ALERT_LEVELS = ("HIGH_RISK", "ELEVATED_RISK")

# Greatest common divisor of the bar table widths.
CELL_WIDTH = 5 * SECOND

# The main fields of each view, as shown in its sample row and on the signal board.
SAMPLE_FIELDS = {
    "trade_analytics": (
        "trades_30sec",
        "cumulative_trades",
        "trade_growth_pct",
        "trade_momentum",
        "activity_level",
    ),
    "price_analytics": (
        "current_price",
        "pct_change_1min",
        "pct_change_5min",
        "price_vs_vwap_pct",
    ),
    "risk_analytics": (
        "current_price",
        "volatility_pct_20sec",
        "risk_level",
        "volatility_trend",
    ),
    "momentum_analytics": (
        "current_price",
        "momentum_pct",
        "trend_strength",
        "volume_classification",
    ),
}
BOARD_FIELDS = {
    "price_analytics": ("ts", "current_price", "pct_change_1min", "pct_change_5min"),
    "trade_analytics": ("cumulative_trades", "trade_momentum", "activity_level"),
    "risk_analytics": ("risk_level", "volatility_trend"),
    "momentum_analytics": ("trend_strength", "volume_classification"),
}

# Columns shown in the union of all bar tables and views.
HEADLINE_FIELDS = (
    "current_price",
    "cumulative_trades",
    "trade_momentum",
    "pct_change_5min",
    "risk_level",
    "trend_strength",
)


def union_headline_metrics(
    tables: Mapping[str, DataFrame], name_column: str
) -> DataFrame:
    """Union all eight bar tables and views, keeping the source table name, bar key, `volume` and headline fields."""
    volume_renames = {
        f"volume_{spec.width // SECOND}sec": "volume" for spec in bars.BAR_SPECS
    }
    combined = stack(
        table.withColumnsRenamed(volume_renames).withColumn(name_column, lit(name))
        for name, table in tables.items()
    )
    return combined.select(name_column, *bars.BAR_KEY, "volume", *HEADLINE_FIELDS)


def price_tracking(price_view: DataFrame, symbol: str) -> DataFrame:
    """Return one symbol's prices with their one- and five-minute changes, newest first."""
    return (
        price_view.where(col("symbol") == symbol)
        .select("ts", "symbol", "current_price", "pct_change_1min", "pct_change_5min")
        .orderBy(desc("ts"))
    )


def momentum_alerts(trade_view: DataFrame) -> DataFrame:
    """Return bars whose trade count increased twice in a row."""
    accelerating = trade_view.where(col("trade_momentum") == "ACCELERATING")
    return accelerating.select(
        "symbol", "trade_momentum", "trade_growth_pct", "activity_level"
    )


def risk_alerts(risk_view: DataFrame) -> DataFrame:
    """Return bars whose volatility is high or elevated relative to the symbol's moving average."""
    alerts = risk_view.where(col("risk_level").isin(*ALERT_LEVELS))
    return alerts.select(
        "symbol", "risk_level", "volatility_pct_20sec", "volatility_trend"
    )


def bullish_signals(momentum_view: DataFrame) -> DataFrame:
    """Return bars that closed above the previous close, with their volume classification."""
    bullish = momentum_view.where(col("trend_strength").endswith("BULLISH"))
    return bullish.select(
        "symbol", "trend_strength", "momentum_pct", "volume_classification"
    )


def latest_prices(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest tick by event time, with its total tick count and volume.

    Also supports streaming input, where a late tick adds to the totals but never overwrites a newer price.
    """
    latest_values = (
        max_by(name, "_order").alias(name) for name in ("seq", "ts", "price")
    )
    by_symbol = ticks.withColumn("_order", tick_order(ticks)).groupBy("symbol")
    return by_symbol.agg(
        *latest_values, count("*").alias("tick_count"), F.sum("volume").alias("volume")
    )


def _recent_ticks(ticks: DataFrame) -> DataFrame:
    """Prefilter ticks to a superset of those in each symbol's latest bars.

    Every non-empty minute contains at least one complete bar of each type.
    """
    symbol_hash = xxhash64("symbol")
    minute = bucket_index("ts", MINUTE)
    active_minutes = ticks.select("symbol", minute.alias("minute")).distinct()
    latest_minutes = top_n_per_key(
        active_minutes, ["symbol"], [desc("minute")], max(view.depth for view in VIEWS)
    )
    cutoffs = materialize(
        latest_minutes.groupBy(symbol_hash.alias("symbol_hash")).agg(
            F.min("minute").alias("first_minute")
        )
    )
    return prefilter_by_broadcast(
        ticks,
        cutoffs,
        (symbol_hash == col("symbol_hash")) & (minute >= col("first_minute")),
    )


def get_latest_view_rows(
    ticks: DataFrame, recent_ticks: DataFrame, fields: Mapping[str, tuple[str, ...]]
) -> DataFrame:
    """Return the latest row per symbol in each analytics view, projected to `fields` and tagged with `view_name`.

    Each row depends only on the symbol's last few bars, which `recent_ticks` must cover, so all four views
    are computed from each symbol's latest cells. Only the running trade total needs all `ticks`.
    """
    max_cells = max(view.depth * (view.bars.width // CELL_WIDTH) for view in VIEWS)
    cells = bars.aggregate(recent_ticks, CELL_WIDTH, bars.cell_columns)
    recent_cells = materialize(
        top_n_per_key(cells, ["symbol"], [desc("ts")], max_cells)
    ).repartition("symbol")
    trade_totals = ticks.groupBy("symbol").agg(
        F.sum("trade_count").alias("cumulative_trades")
    )
    view_dfs = []
    for view in VIEWS:
        view_rows = view.compute(
            bars.roll_up(recent_cells, view.bars.width, view.bars.columns),
            Timeline.of_short_histories,
        )
        latest_rows = top_n_per_key(view_rows, ["symbol"], [desc("ts")])
        if view is TRADE_VIEW:
            latest_rows = join_null_safe(
                latest_rows.drop("cumulative_trades"), trade_totals, ["symbol"]
            )
        columns = dict.fromkeys([*bars.BAR_KEY, *fields[view.name]])
        view_dfs.append(latest_rows.select(lit(view.name).alias("view_name"), *columns))
    return stack(view_dfs)


def signal_board(ticks: DataFrame) -> DataFrame:
    """Return one row per symbol with its latest price and its activity, risk and trend labels."""
    pivot_columns = [
        F.max(when(col("view_name") == view_name, col(field))).alias(field)
        for view_name, fields in BOARD_FIELDS.items()
        for field in fields
    ]
    return (
        get_latest_view_rows(ticks, _recent_ticks(ticks), BOARD_FIELDS)
        .groupBy("symbol")
        .agg(*pivot_columns)
    )


def latest_samples(ticks: DataFrame) -> DataFrame:
    """Return the latest row of each analytics view, breaking ties by ascending symbol with nulls last.

    One symbol per view is selected first, so that only those symbols' ticks are read in full.
    """
    latest_symbol_exprs = [
        F.min(struct(-bucket_index("ts", view.bars.width), isnull("symbol"), "symbol"))[
            "symbol"
        ]
        for view in VIEWS
    ]
    symbols = (
        ticks.groupBy("symbol")
        .agg(F.max("ts").alias("ts"))
        .agg(*latest_symbol_exprs)
        .collect()[0]
    )
    is_selected = col("symbol").isin(*set(symbols) - {None}) | (
        isnull("symbol") & lit(None in tuple(symbols))
    )
    latest_rows = get_latest_view_rows(
        ticks.where(is_selected), ticks.where(is_selected), SAMPLE_FIELDS
    )
    return top_n_per_key(
        latest_rows, ["view_name"], [desc("ts"), asc_nulls_last("symbol")]
    )


def top_movers(day_changes: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's top gainers and losers from the output of `sessions.day_changes`."""
    # Rank on a decimal quotient so that equal returns tie exactly and the symbol breaks the tie.
    abs_return = F.abs(col("price_change") / col("session_open"))
    rank = row_number().over(
        Window.partitionBy("trading_day", "side").orderBy(abs_return.desc(), "symbol")
    )
    return (
        day_changes.where(col("price_change") != 0)
        .withColumn("side", when(col("price_change") > 0, "gainer").otherwise("loser"))
        .withColumn("place", rank)
        .where(col("place") <= top_n)
        .select(
            "trading_day",
            "side",
            "place",
            "symbol",
            "session_open",
            "last_price",
            "change_pct",
        )
    )


def downsample(ticks: DataFrame, bucket_width: timedelta = 5 * MINUTE) -> DataFrame:
    """Downsample to the first, last, lowest and highest tick per symbol and bucket.

    This is the M4 aggregation of Jugel et al. (2014): with one bucket per pixel column, it renders the same
    line chart as the full data. Price ties are broken by the earliest tick.
    """
    tick = struct("ts", "seq", "price")
    lowest, highest = (
        min_by(tick, struct(price, "ts", "seq"))
        for price in (col("price"), -col("price"))
    )
    return (
        ticks.groupBy("symbol", bucket_start("ts", bucket_width).alias("bucket_start"))
        .agg(
            array_distinct(array(F.min(tick), F.max(tick), lowest, highest)).alias(
                "kept"
            )
        )
        .select("symbol", "bucket_start", inline("kept"))
        .select("seq", "symbol", "bucket_start", "ts", "price")
    )


def market_breadth(ticks: DataFrame, width: timedelta = 15 * SECOND) -> DataFrame:
    """Compute advancing and declining symbol counts and volume per bucket, and the cumulative advance-decline line."""
    price_changes = layout_for_ticks(ticks)(bars.closes(ticks, width)).neighbours(
        lambda window: {
            "move": coalesce(col("close") - lag("close").over(window), lit(0))
        },
        before=1,
    )
    is_advancing = col("move") > 0
    is_declining = col("move") < 0
    breadth = price_changes.rows.groupBy("ts").agg(
        count_if(is_advancing).alias("advancers"),
        count_if(is_declining).alias("decliners"),
        count_if(~is_advancing & ~is_declining).alias("unchanged"),
        sum_where(is_advancing, "volume").alias("up_volume"),
        sum_where(is_declining, "volume").alias("down_volume"),
    )
    cumulative_net_advances = RunningAggregate(
        "sum", col("advancers") - col("decliners")
    )
    return (
        Timeline.of_bars(breadth, keys=())
        .running(advance_decline_line=cumulative_net_advances)
        .rows
    )
