"""Data quality: tick validation, bar table audits, deduplication and price spike detection."""

import operator
from collections.abc import Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    shiftright,
    size,
    sort_array,
    when,
)

from tickloom.functions.numeric import pct_change, ratio
from tickloom.functions.time import utc_date
from tickloom.operators.ticks import time_order
from tickloom.plans.frames import alias_columns, stack
from tickloom.plans.timeline import Timeline
from tickloom.schemas import TICK_COLUMNS

# Column names per bar table, in order: tick count, volume and, where present, low price, high price and VWAP.
AUDITED_COLUMNS = {
    "trade_bars": ("ticks_30sec", "volume_30sec"),
    "price_bars": (
        "tick_count",
        "volume_10sec",
        "low_price",
        "high_price",
        "vwap_10sec",
    ),
    "risk_bars": (
        "price_updates_20sec",
        "volume_20sec",
        "low_20sec",
        "high_20sec",
        "vwap_20sec",
    ),
    "momentum_bars": ("tick_count_15sec", "volume_15sec", "low_15sec", "high_15sec"),
}
MIN_PRICE_STEP = 1e-6


def tick_quality_checks() -> dict[str, Column]:
    """Return the failure condition of each tick quality check, keyed by check name."""
    return {
        "unknown_symbol": isnull("symbol")
        | col("symbol").rlike(r"(?i)\A *+(unknown)? *\z"),
        "bad_price": col("price") <= 0,
        "negative_volume": col("volume") < 0,
        "high_below_low": col("high_price") < col("low_price"),
    }


def _fails_any_check() -> Column:
    return reduce(operator.or_, tick_quality_checks().values())


def passing(ticks: DataFrame) -> DataFrame:
    """Return the ticks that pass every quality check."""
    return ticks.where(~_fails_any_check())


def get_invalid_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks that fail any quality check, with the failed check names in `failed_tests`."""
    failed_checks = array_compact(
        array(*(when(fails, name) for name, fails in tick_quality_checks().items()))
    )
    return ticks.where(_fails_any_check()).withColumn("failed_tests", failed_checks)


def daily_report(ticks: DataFrame) -> DataFrame:
    """Count the failures of each check, and the total failed and passed ticks, per UTC date."""
    conditions = tick_quality_checks() | {
        "failed": _fails_any_check(),
        "passed": ~_fails_any_check(),
    }
    counts = {name: count_if(condition) for name, condition in conditions.items()}
    return ticks.groupBy(utc_date("ts").alias("tick_date")).agg(
        F.count("*").alias("tick_count"), *alias_columns(counts)
    )


def deduplicate(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks, keeping the lowest `seq` and recording the number of occurrences in `copies`.

    Partial aggregation collapses even a very large group of duplicates before the shuffle.
    """
    deduplicated = ticks.groupBy(*TICK_COLUMNS).agg(
        F.min("seq").alias("seq"), F.count("*").alias("copies")
    )
    return deduplicated.select("seq", *TICK_COLUMNS, "copies")


def deduplicate_by_arrival(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks, keeping the earliest ingested record."""
    deduplicated = ticks.groupBy(*TICK_COLUMNS).agg(
        min_by("seq", time_order("ingested_at")).alias("seq"),
        F.min("ingested_at").alias("ingested_at"),
    )
    return deduplicated.select("seq", *TICK_COLUMNS, "ingested_at")


def price_spikes(
    ticks: DataFrame, half_window: int = 5, tolerance: float = 0.1
) -> DataFrame:
    """Find ticks more than `tolerance` (a fraction) from the rolling median over `half_window` ticks on each side."""

    def collect_window_prices(window: WindowSpec) -> dict[str, Column]:
        return {
            "prices": collect_list("price").over(
                window.rowsBetween(-half_window, half_window)
            )
        }

    # Pre-filter to skip the sort: in nearly all windows the price range is too narrow to contain a spike.
    has_wide_range = ratio(array_max("prices"), array_min("prices")) > 1 + tolerance / 2
    count, median = size("prices"), col("median")
    middle_prices = [
        get(sort_array("prices"), shiftright(position, 1))
        for position in (count - 1, count)
    ]
    return (
        Timeline.of_events(ticks, ["ts", "seq"])
        .neighbours(collect_window_prices, before=half_window, after=half_window)
        .rows.where((count >= 3) & has_wide_range)
        .withColumn(
            "median", (middle_prices[0] + middle_prices[1]) * lit(Decimal("0.5"))
        )
        .where(F.abs(col("price") - median) > median * lit(Decimal(str(tolerance))))
        .withColumns(
            {
                "median_price": median.cast("double"),
                "deviation_pct": pct_change("price", median),
            }
        )
        .select("seq", "ts", "symbol", "price", "median_price", "deviation_pct")
    )


def _audit_bar_table(
    bars: DataFrame,
    count_col: str,
    volume_col: str,
    low_col: str | None = None,
    high_col: str | None = None,
    vwap_col: str | None = None,
) -> DataFrame:
    metrics = {
        "bar_count": F.count("*"),
        "tick_count": coalesce(F.sum(count_col), lit(0)),
        "volume": coalesce(F.sum(volume_col), lit(0)),
        "null_symbol_bars": count_if(isnull("symbol")),
        "negative_volume_bars": count_if(col(volume_col) < 0),
        "bad_low_bars": (
            count_if(col(low_col) <= 0) if low_col else lit(None).cast("long")
        ),
        "vwap_outside_bars": lit(None).cast("long"),
    }
    if vwap_col:
        distance_outside_range = greatest(
            col(low_col) - col(vwap_col), col(vwap_col) - col(high_col)
        )
        metrics["vwap_outside_bars"] = count_if(distance_outside_range > MIN_PRICE_STEP)
    return bars.agg(*alias_columns(metrics))


def audit_bars(tables: Mapping[str, DataFrame], ticks: DataFrame) -> DataFrame:
    """Count the invalid bars in each bar table and reconcile its totals against the tick table."""
    expected = ticks.agg(
        F.count("*").alias("tick_count"),
        coalesce(F.sum("volume"), lit(0)).alias("volume"),
    )
    audits = [
        _audit_bar_table(bars, *AUDITED_COLUMNS[name]).withColumn(
            "bar_table", lit(name)
        )
        for name, bars in tables.items()
    ]
    # The tick table's row has a null `bar_table`; a bar table is reconciled when its totals match that row.
    is_reconciled = bool_or(isnull("bar_table")).over(
        Window.partitionBy("tick_count", "volume")
    )
    violation_cols = (
        "null_symbol_bars",
        "negative_volume_bars",
        "bad_low_bars",
        "vwap_outside_bars",
    )
    return (
        stack([*audits, expected])
        .select(
            "bar_table",
            "bar_count",
            "tick_count",
            "volume",
            is_reconciled.alias("reconciled"),
            *violation_cols
        )
        .where(isnotnull("bar_table"))
    )
