"""Tests for bar aggregation and analytics against hand-computed results."""

from datetime import timedelta

import pytest
from pytest import approx

from tests.compare import assert_same_rows, records, values
from tests.rows import at, money, make_tick, ticks
from tickloom.functions.time import HOUR, MINUTE
from tickloom.operators import analytics, bars, dashboard
from tickloom.operators.analytics import (
    MOMENTUM_VIEW,
    PRICE_VIEW,
    RISK_VIEW,
    TRADE_VIEW,
)


def test_bucket_includes_start_and_excludes_end(spark):
    result = bars.price_bars(
        ticks(spark, [make_tick(0), make_tick(9.999999), make_tick(10)])
    )
    assert values(result, "ts", "tick_count") == [(at(0), 2), (at(10), 1)]


def test_buckets_before_the_epoch_round_down(spark):
    epoch_offset = -at(0).timestamp()
    assert values(
        bars.price_bars(ticks(spark, [make_tick(epoch_offset - 1)])), "ts"
    ) == [at(epoch_offset - 10)]


@pytest.mark.parametrize("width", [timedelta(seconds=10), HOUR])
def test_open_and_close_are_ordered_by_timestamp_then_seq(spark, width):
    rows = [
        make_tick(0, 7, seq=2**63 - 2),
        make_tick(0, 8, seq=2**63 - 1),
        make_tick(1e-6, 4, seq=-(2**63)),
        make_tick(1e-6, 5, seq=0),
    ]
    result = bars.aggregate(ticks(spark, rows), width, bars.cell_columns)
    assert values(result, "open", "close") == [(7, 5)]


def test_single_tick_has_null_stddev_and_midrange_price_position(spark):
    single_tick_df = ticks(spark, [make_tick(0)])
    assert values(
        bars.risk_bars(single_tick_df), "price_stddev_20sec", "volatility_pct_20sec"
    ) == [(None, 0)]
    assert values(MOMENTUM_VIEW.of_ticks(single_tick_df), "price_position_pct") == [50]


def test_zero_volume_and_zero_open_do_not_divide_by_zero(spark):
    view = PRICE_VIEW.of_ticks(
        ticks(spark, [make_tick(0, 0, volume=5), make_tick(1, 4, volume=-5)])
    )
    ratio_columns = (
        "vwap_10sec",
        "price_vs_vwap_pct",
        "volatility_pct_period",
        "pct_change_period",
    )
    assert values(view, *ratio_columns) == [(None, 0, None, 0)]


def test_lookback_counts_bars_regardless_of_time_gaps(spark):
    sparse_ticks = [make_tick(i * 5 * 86400, 100 + i) for i in range(31)]
    view = PRICE_VIEW.of_ticks(ticks(spark, sparse_ticks))
    assert values(view, "price_change_5min", "pct_change_5min") == [(None, 0)] * 30 + [
        (30, 30)
    ]


def test_trade_labels(spark):
    rows = [
        make_tick(30 * i, trade_count=count)
        for i, count in enumerate([10, 15, 30, 30, 27, 10])
    ]
    view = TRADE_VIEW.of_ticks(ticks(spark, rows))
    assert values(
        view,
        "cumulative_trades",
        "trade_growth_30sec",
        "trade_momentum",
        "activity_level",
    ) == [
        (10, 0, "STABLE", "NORMAL_ACTIVITY"),
        (25, 5, "GROWING", "NORMAL_ACTIVITY"),
        (55, 15, "ACCELERATING", "HIGH_ACTIVITY"),
        (85, 0, "STABLE", "ELEVATED_ACTIVITY"),
        (112, -3, "DECLINING", "ELEVATED_ACTIVITY"),
        (122, -17, "DECLINING", "LOW_ACTIVITY"),
    ]


def test_trade_count_equal_to_threshold_is_not_elevated(spark):
    # The threshold is 1.2 times the mean of 55/3, exactly 22, but double precision would put it just below 22.
    rows = [
        make_tick(30 * i, trade_count=count) for i, count in enumerate([16, 17, 22])
    ]
    assert (
        values(TRADE_VIEW.of_ticks(ticks(spark, rows)), "activity_level")[-1]
        == "NORMAL_ACTIVITY"
    )


def test_risk_labels(spark):
    spreads = enumerate([2, 2, 6, 5, 1, 2])
    rows = [
        make_tick(20 * i, 100 + side * spread / 2)
        for i, spread in spreads
        for side in (-1, 1)
    ]
    assert values(
        RISK_VIEW.of_ticks(ticks(spark, rows)),
        "volatility_change",
        "risk_level",
        "volatility_trend",
    ) == [
        (approx(2), "NORMAL_RISK", "STABLE_VOLATILITY"),
        (approx(0), "NORMAL_RISK", "STABLE_VOLATILITY"),
        (approx(4), "HIGH_RISK", "INCREASING_VOLATILITY"),
        (approx(-1), "ELEVATED_RISK", "DECREASING_VOLATILITY"),
        (approx(-4), "LOW_RISK", "DECREASING_VOLATILITY"),
        (approx(1), "NORMAL_RISK", "INCREASING_VOLATILITY"),
    ]


def test_momentum_labels(spark):
    prices_and_volumes = [
        (10, 100),
        (11, 100),
        (12, 400),
        (11, 300),
        (10, 50),
        (10, 200),
    ]
    rows = [
        make_tick(15 * i, price, volume)
        for i, (price, volume) in enumerate(prices_and_volumes)
    ]
    view = analytics.momentum_analytics(bars.momentum_bars(ticks(spark, rows)))
    assert values(
        view, "volume_momentum", "trend_strength", "volume_classification"
    ) == [
        (100, "NEUTRAL", "NORMAL_VOLUME"),
        (0, "BULLISH", "NORMAL_VOLUME"),
        (300, "STRONG_BULLISH", "HIGH_VOLUME"),
        (-100, "STRONG_BEARISH", "ELEVATED_VOLUME"),
        (-250, "BEARISH", "LOW_VOLUME"),
        (150, "NEUTRAL", "NORMAL_VOLUME"),
    ]


def test_typical_prices_round_half_away_from_zero(spark):
    result = bars.typical_prices(
        bars.price_bars(
            ticks(
                spark,
                [make_tick(0, 1.005), make_tick(10, -1.005), make_tick(20, 1.004999)],
            )
        )
    )
    assert values(result, "typical_price") == [money(1.01), money(-1.01), 1]


def test_only_gaps_up_to_the_limit_are_filled(spark):
    result = bars.fill_gaps(
        bars.price_bars(
            ticks(spark, [make_tick(0, 1), make_tick(310, 2), make_tick(630, 3)])
        )
    )
    assert values(result, "open_price", "filled") == [
        (1, False),
        *[(1, True)] * 30,
        (2, False),
        (3, False),
    ]


def test_rejects_candle_widths_that_are_not_multiples(spark):
    with pytest.raises(ValueError, match="multiples"):
        bars.candles(ticks(spark, []), [2 * MINUTE, 3 * MINUTE])


def test_price_panel_is_sorted_by_timestamp_descending(spark):
    view = PRICE_VIEW.of_ticks(
        ticks(
            spark,
            [make_tick(10), make_tick(30), make_tick(0), make_tick(20, symbol="aaa")],
        )
    )
    assert [row["ts"] for row in records(dashboard.price_tracking(view, "AAA"))] == [
        at(30),
        at(10),
        at(0),
    ]


def test_latest_samples_include_null_symbol(spark):
    samples = dashboard.latest_samples(
        ticks(spark, [make_tick(0), make_tick(19, symbol=None)])
    )
    assert dict(values(samples, "view_name", "symbol")) == {
        "trade_analytics": "AAA",
        "risk_analytics": "AAA",
        "price_analytics": None,
        "momentum_analytics": None,
    }


def test_signal_board_from_recent_ticks_matches_full_history(spark, monkeypatch):
    sparse_ticks = [
        make_tick(61 * i, 100 + i % 7, i % 5, symbol)
        for i in range(50)
        for symbol in ("A", None)
    ]
    ticks_df = ticks(
        spark,
        [
            *sparse_ticks,
            *(make_tick(i, 50 + i % 3, symbol="DENSE") for i in range(2400)),
        ],
    )
    recent_board_df = dashboard.signal_board(ticks_df)
    monkeypatch.setattr(dashboard, "_recent_ticks", lambda df: df)
    assert_same_rows(recent_board_df, dashboard.signal_board(ticks_df))
