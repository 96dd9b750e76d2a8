"""Tests that approximate results stay within their error bounds."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.compare import records, run_sql, run_reference_query
from tickloom.operators import sketches
from tickloom.plans.frames import empty_dataframe
from tickloom.queries.monitoring import approx_arrival_delay, approx_distinct_rollup
from tickloom.queries.signals import approx_return_quantiles
from tickloom.queries.streams import approx_heavy_symbols

RANK_ERROR = 0.002


@pytest.fixture(params=["hostile", "recorded"])
def data_dir(request, hostile, data_root):
    return hostile if request.param == "hostile" else data_root / "sf0.1"


def assert_quantiles(
    row: dict, exact_values: list[float], percentiles: tuple[int, ...]
) -> None:
    exact_values = sorted(exact_values)
    for percentile in percentiles:
        min_rank = max(
            math.floor((percentile / 100 - RANK_ERROR) * len(exact_values)), 1
        )
        max_rank = min(
            math.ceil((percentile / 100 + RANK_ERROR) * len(exact_values)),
            len(exact_values),
        )
        assert (
            exact_values[min_rank - 1] - 1e-9
            <= row[f"p{percentile:02d}"]
            <= exact_values[max_rank - 1] + 1e-9
        )


def test_return_quantiles(spark, data_dir):
    returns_by_symbol = defaultdict(list)
    for row in run_reference_query("adjacent_returns", data_dir).to_pylist():
        returns_by_symbol[row["symbol"]].append(row["unclipped"])
    rows = records(approx_return_quantiles(spark, str(data_dir)))
    assert {row["symbol"]: row["return_count"] for row in rows} == {
        symbol: len(returns) for symbol, returns in returns_by_symbol.items()
    }
    for row in rows:
        assert_quantiles(row, returns_by_symbol[row["symbol"]], (1, 5, 50, 95, 99))


def test_arrival_delays(spark, data_dir):
    delays_by_hour = defaultdict(list)
    for row in records(run_sql("SELECT ts, ingested_at FROM stock_prices", data_dir)):
        hour = row["ingested_at"].replace(minute=0, second=0, microsecond=0)
        delays_by_hour[hour].append((row["ingested_at"] - row["ts"]).total_seconds())
    rows = records(approx_arrival_delay(spark, str(data_dir)))
    assert len(rows) == len(delays_by_hour)
    for row in rows:
        delays = delays_by_hour[row["hour_start"]]
        expected = (
            len(delays),
            sum(delay < 0 for delay in delays),
            sum(delay > 3600 for delay in delays),
            max(delays),
        )
        assert (
            row["tick_count"],
            row["early_ticks"],
            row["late_ticks"],
            row["max_delay"],
        ) == expected
        assert_quantiles(row, delays, (50, 95, 99))


def test_distinct_counts(spark, data_dir):
    ticks_by_period = defaultdict(list)
    for row in records(
        run_reference_query("priced_ticks", data_dir).select(["ts", "symbol", "price"])
    ):
        hour = row["ts"].replace(minute=0, second=0, microsecond=0)
        for period in (("hour", hour), ("day", hour.replace(hour=0)), ("all", None)):
            ticks_by_period[period].append((row["symbol"], row["price"]))
    rows = records(approx_distinct_rollup(spark, str(data_dir)))
    assert len(rows) == len(ticks_by_period)
    for row in rows:
        symbol_prices = ticks_by_period[row["grain"], row["period_start"]]
        assert row["tick_count"] == len(symbol_prices)
        assert row["symbol_count"] == pytest.approx(
            len(dict(symbol_prices)), rel=0.05, abs=2
        )
        assert row["price_levels"] == pytest.approx(
            len(set(symbol_prices)), rel=0.05, abs=2
        )


def assert_heavy_keys(report: list[dict], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {row["msg_key"] for row in report} >= {
        key for key, count in exact_counts.items() if count >= 0.02 * total
    }
    for row in report:
        assert row["total_records"] == total
        assert exact_counts[row["msg_key"]] >= 0.01 * total
        assert (
            abs(row["estimated_records"] - exact_counts[row["msg_key"]])
            <= 0.005 * total
        )


def test_heavy_hitter_symbols(spark, data_dir):
    keys = run_sql(
        "SELECT msg_key FROM topic_records WHERE msg_key IS NOT NULL", data_dir
    )["msg_key"].to_pylist()
    assert_heavy_keys(
        records(approx_heavy_symbols(spark, str(data_dir))), Counter(keys)
    )


def test_key_summary_stays_bounded_and_accurate_with_high_cardinality_keys(spark):
    rng = random.Random(3)
    exact_counts = Counter()
    summary_df = empty_dataframe(spark, sketches.KEY_SUMMARY_SCHEMA)
    for batch_id in range(4):
        keys = (
            [b"%d" % rng.randrange(3000) for _ in range(4500)]
            + [b"steady"] * 100
            + [b"burst %d" % batch_id] * 400
        )
        exact_counts.update(keys)
        batch_df = spark.createDataFrame(
            [(key,) for key in [*keys, None]], "msg_key binary"
        )
        summary_df = sketches.add_to_key_summary(summary_df, batch_df)
        assert summary_df.count() <= sketches.KEY_COUNTERS + 1
    assert_heavy_keys(records(sketches.find_heavy_hitters(summary_df)), exact_counts)
