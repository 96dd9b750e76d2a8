"""Tests that check queries on small synthetic inputs against hand-calculated results."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pytest

from tests.compare import records
from tests.rows import (
    START,
    create_arrow_table,
    at,
    make_feed_frames,
    append_parquet_file,
    money,
    add_sequence_numbers,
    make_tick,
)
from tickloom.queries.catalog import all_queries
from tickloom.sources.inputs import INPUTS

DAY = 86400
MONDAY = date(2025, 11, 3)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given input rows and return the selected columns, sorted and rounded to six decimals."""

    def run_query(query_name: str, columns: str, **tables: list[dict]) -> list[tuple]:
        data_dir = str(tmp_path / uuid4().hex)
        for table in (table for table in INPUTS if table.name in tables):
            append_parquet_file(
                Path(table.path(data_dir)),
                create_arrow_table(
                    add_sequence_numbers(tables[table.name], table.schema.split()[0]),
                    table.schema,
                ),
            )
        rows = records(
            all_queries()[query_name](spark, data_dir)
            .select(*columns.split())
            .orderBy(*columns.split())
        )
        return [
            tuple(
                round(float(x), 6) if isinstance(x, float | Decimal) else x
                for x in row.values()
            )
            for row in rows
        ]

    return run_query


def make_tick_series(prices, interval_seconds, symbol="AAA", **others):
    return [
        make_tick(interval_seconds * i, price, symbol=symbol, **others)
        for i, price in enumerate(prices)
    ]


def make_trade(seconds, price, size=1, **others):
    return {
        "ts": at(seconds),
        "symbol": "AAA",
        "price": money(price),
        "trade_size": size,
        "exchange_id": 1,
    } | others


def make_quote(seconds, bid, ask):
    return {
        "ts": at(seconds),
        "symbol": "AAA",
        "bid_price": money(bid),
        "ask_price": money(ask),
    }


def tick_on(moment, **others):
    return make_tick(
        (datetime.fromisoformat(moment).replace(tzinfo=UTC) - START).total_seconds(),
        **others,
    )


def test_session_boundaries_follow_daylight_saving_time(run):
    sessions = {
        "2025-10-31 12:59:59.999999": (31, "pre_market"),
        "2025-10-31 13:00": (31, "open"),
        "2025-10-31 19:59:59.999999": (31, "open"),
        "2025-10-31 20:00": (31, "after_hours"),
        "2025-11-01 03:59:59": (31, "after_hours"),
        "2025-11-01 04:00": (1, "weekend"),
        "2025-11-03 04:59:59": (2, "weekend"),
        "2025-11-03 05:00": (3, "pre_market"),
        "2025-11-03 13:59:59.999999": (3, "pre_market"),
        "2025-11-03 14:00": (3, "open"),
        "2025-11-03 20:59:59.999999": (3, "open"),
        "2025-11-03 21:00": (3, "after_hours"),
    }
    tagged = run(
        "tag_market_session",
        "seq trading_day market_session",
        stock_prices=list(map(tick_on, sessions)),
    )
    assert [(day.day, session) for _, day, session in tagged] == list(sessions.values())


def test_watchlist_and_daily_volume_share_are_per_session(run):
    rows = [make_tick(0, 2, 30), make_tick(0, 5, 30, "BBB"), make_tick(6 * 3600, 3, 20)]
    watchlist_rows = [{"list_name": "open", "symbol": "AAA"}] * 2
    assert run(
        "session_watchlist", "seq", stock_prices=rows, watchlists=watchlist_rows
    ) == [(0,)]
    activity = run(
        "session_activity",
        "market_session symbol_count turnover volume_share",
        stock_prices=rows,
    )
    assert activity == [("after_hours", 1, 60, 0.25), ("open", 2, 210, 0.75)]


def test_session_stats_use_first_tick_open_price_and_reset_daily(run):
    rows = [
        make_tick(0, 11, open_price=money(10)),
        make_tick(1, 9, 2, high_price=money(15)),
        make_tick(1, 12, 4),
        make_tick(DAY, 7),
    ]
    changes = run(
        "session_change", "session_open last_price change_pct", stock_prices=rows
    )
    assert changes == [(7, 7, 0), (10, 12, 20)]
    running_stats = run(
        "session_running_stats",
        "seq running_high running_low running_volume",
        stock_prices=rows,
    )
    assert running_stats == [(0, 11, 10, 1), (1, 15, 9, 3), (2, 15, 9, 7), (3, 7, 7, 1)]


def test_repeated_dst_hour_maps_to_same_time_slot(run):
    rows = [
        tick_on(f"2025-11-0{day_time}", volume=volume)
        for day_time, volume in [("2 05:10", 4), ("2 06:10", 6), ("3 06:10", 25)]
    ]
    assert run("relative_volume", "volume slot volume_ratio", stock_prices=rows) == [
        (10, 2, None),
        (25, 2, 2.5),
    ]


def test_top_movers_break_ties_by_symbol(run):
    prices_by_symbol = {
        "B": (10, 11),
        "A": (30, 33),
        "C": (10, 12),
        "D": (10, 5),
        "FLAT": (10, 10),
    }
    rows = [
        row
        for symbol, prices in prices_by_symbol.items()
        for row in make_tick_series(prices, 1, symbol)
    ]
    expected = [
        ("gainer", 1, "C", 20),
        ("gainer", 2, "A", 10),
        ("gainer", 3, "B", 10),
        ("loser", 1, "D", -50),
    ]
    assert (
        run("top_movers", "side place symbol change_pct", stock_prices=rows) == expected
    )


def test_downsampling_keeps_bucket_endpoints_and_earliest_min_and_max(run):
    assert run(
        "chart_downsample",
        "seq",
        stock_prices=make_tick_series([5, 9, 1, 9, 1, 4, 7], 50),
    ) == [(0,), (1,), (2,), (5,), (6,)]


def test_market_breadth_compares_prices_across_missing_bars(run):
    rows = make_tick_series([1, 2, 3], 15, volume=10) + make_tick_series(
        [5, 4], 30, "BBB", volume=7
    )
    columns = (
        "ts advancers decliners unchanged up_volume down_volume advance_decline_line"
    )
    expected = [
        (at(0), 0, 0, 2, 0, 0, 0),
        (at(15), 1, 0, 0, 10, 0, 1),
        (at(30), 1, 1, 0, 10, 7, 1),
    ]
    assert run("market_breadth", columns, stock_prices=rows) == expected


def test_feed_totals_are_forward_filled_over_empty_intervals(run):
    trade_event = {"ev": "T", "sym": "AAA"}
    quote_event = {"ev": "Q", "sym": "BBB"}
    frames = make_feed_frames(
        [[trade_event, trade_event, {"ev": "status"}], [trade_event, quote_event]],
        spacing=60,
    )
    totals = run(
        "feed_stats", "report_at received published active_symbols", feed_frames=frames
    )
    assert totals == [(at(30), 3, 1, 1), (at(60), 3, 1, 1), (at(90), 5, 3, 2)]


def test_price_spikes_deviate_more_than_ten_percent_from_median(run):
    rows = make_tick_series([100, 110, 100, 89, 100], 1) + make_tick_series(
        [1, 50], 1, "SHORT"
    )
    assert run(
        "price_spikes", "price median_price deviation_pct", stock_prices=rows
    ) == [(89, 100, -11)]


def test_daily_volatility_and_drawdown(run):
    rows = [*make_tick_series([100, 200, 50, 100], 20), make_tick(DAY, 1)]
    summary = run(
        "daily_risk_summary",
        "bar_count realized_volatility_pct max_drawdown_pct",
        stock_prices=rows,
    )
    assert summary == [
        (1, None, 0),
        (4, round(100 * math.log(2) * math.sqrt(1 + 4 + 1), 6), 75),
    ]


def test_beta_and_correlation_for_inverse_and_constant_series(run):
    """Every return is clipped to +/-1%, so MIRROR's returns are the exact negative of AAA's."""
    rows = (
        make_tick_series([10, 20] * 6, 10)
        + make_tick_series([30, 10] * 6, 10, "MIRROR")
        + make_tick_series([5] * 12, 10, "FLAT")
    )
    tables = {
        "stock_prices": rows + make_tick_series([1, 2] * 5, 10, "SHORT"),
        "watchlists": [{"list_name": "default", "symbol": "AAA"}],
    }
    regressions = run(
        "market_beta", "symbol observations alpha beta r_squared", **tables
    )
    assert regressions == [
        ("AAA", 11, 0, 1, 1),
        ("FLAT", 11, 0, 0, None),
        ("MIRROR", 11, 0, -1, 1),
    ]
    assert run("watchlist_correlations", "other_symbol correlation", **tables) == [
        ("FLAT", None),
        ("MIRROR", -1),
    ]


def test_asof_join_matches_trades_to_latest_valid_quote(run):
    quotes = [make_quote(10, 1, 2), make_quote(10, 99, 101), make_quote(11, 105, 100)]
    trades = [
        make_trade(9, 100),
        make_trade(10, 101, 1),
        make_trade(12, 99.5, 2),
        make_trade(13, 100, 1),
        make_trade(500, 90),
    ]
    tables = {"market_trades": trades, "market_quotes": quotes}
    matched = run(
        "trades_with_quotes", "trade_seq quote_seq quote_age_seconds side", **tables
    )
    assert matched == [
        (0, None, None, None),
        (1, 1, 0, "buy"),
        (2, 1, 2, "sell"),
        (3, 1, 3, "mid"),
        (4, 1, 490, "sell"),
    ]
    costs = run(
        "execution_quality",
        "volume quoted_spread_bps effective_spread_bps improved_share",
        **tables,
    )
    assert costs == [(4, 200, 100, 0.75)]


def test_spreads_are_time_weighted(run):
    quotes = [make_quote(0, 1, 2), make_quote(0, 99, 101), make_quote(45, 97, 103)]
    spreads = run(
        "quote_spread_bars",
        "ts quoted_seconds avg_spread avg_spread_bps",
        market_quotes=quotes,
    )
    assert spreads == [(at(0), 60, 3, 300), (at(60), 45, 6, 600)]


def test_zero_tick_trade_inherits_previous_trade_side(run):
    trades = [
        make_trade(0, 10, 1),
        make_trade(1, 10, 2),
        make_trade(2, 11, 4),
        make_trade(100, 11, 8),
        make_trade(101, 9, 24),
    ]
    order_flow = run(
        "order_flow_bars",
        "buy_volume sell_volume unsigned_volume imbalance cumulative_delta",
        market_trades=trades,
    )
    assert order_flow == [(4, 0, 3, 1, 4), (8, 24, 0, -0.5, -12)]


def test_bollinger_bands_are_two_standard_deviations_from_mean(run):
    """Eighteen closes of 10 and two of 20 have a mean of 11 and a standard deviation of 3."""
    bands = run(
        "bollinger_bands",
        "lower_band middle_band upper_band breakout",
        stock_prices=make_tick_series([10] * 18 + [20] * 2, 15),
    )
    assert bands == [(5, 11, 17, "up")]


def test_rsi_is_seeded_with_fourteen_period_average(run):
    """Seven gains of 3 and seven losses of 1 average 1.5 and 0.5. A loss of 13 then makes both averages 19.5 / 14."""
    closes = [100 + 2 * (i // 2) + 3 * (i % 2) for i in range(15)] + [101]
    actual = [
        row[1:]
        for row in run(
            "relative_strength_index",
            "ts rsi zone",
            stock_prices=make_tick_series(closes, 15),
        )
    ]
    assert actual == [(None, None)] * 14 + [(75, "overbought"), (50, None)]


def test_volume_coverage_uses_daily_max_accumulated_volume(run):
    rows = [
        make_tick(0, volume=30, accumulated_volume=200),
        make_tick(1, volume=20),
        make_tick(0, symbol="UNREPORTED"),
    ]
    assert run(
        "volume_coverage", "symbol trading_day coverage_pct", stock_prices=rows
    ) == [("AAA", MONDAY, 25)]


def test_partition_load_and_missing_offsets(run):
    messages = [(0, 5, b"ab"), (0, 6, None), (0, 9, b"c"), (1, 0, None)]
    rows = [
        dict(
            zip(("partition_no", "offset_no", "msg_value"), message, strict=True),
            sent_at=START,
        )
        for message in messages
    ]
    load = run(
        "topic_partition_load",
        "partition_no records value_bytes missing_offsets load",
        topic_records=rows,
    )
    assert load == [(0, 3, 3, 2, 1.5), (1, 1, 0, 0, 0.5)]


def test_strong_signal_confirmation_backtest_and_forward_returns(run):
    """The fourth bar rises and the fifth falls, both on heavy volume. Trade count rises in the second half minute."""
    rows = [
        *make_tick_series([100, 100, 100], 15),
        make_tick(45, 125, 100, trade_count=5),
        make_tick(60, 100, 1000),
    ]
    signals = run(
        "signal_confluence",
        "ts trend_strength trade_momentum risk_level confirmed",
        stock_prices=rows,
    )
    assert signals == [
        (at(seconds), f"STRONG_{direction}", "GROWING", "NORMAL_RISK", True)
        for seconds, direction in [(45, "BULLISH"), (60, "BEARISH")]
    ]
    assert run(
        "trend_backtest", "entry_price exit_price return_pct", stock_prices=rows
    ) == [(125, 100, -20)]
    columns = (
        "trend_strength horizon_bars signals mean_return_pct median_return_pct up_share"
    )
    expected = [
        ("NEUTRAL", 1, 3, 8.333333, 0, 0.333333),
        ("NEUTRAL", 4, 1, 0, 0, 0),
        ("STRONG_BULLISH", 1, 1, -20, -20, 0),
    ]
    assert run("signal_forward_returns", columns, stock_prices=rows) == expected


def test_empty_bucket_ends_risk_episode(run):
    spreads = {0: 0, 20: 0, 40: 1, 60: 2, 100: 10}
    rows = [
        make_tick(seconds, 100 + sign * spread)
        for seconds, spread in spreads.items()
        for sign in (-1, 1)
    ]
    episodes = run(
        "risk_episodes",
        "started_at ended_at bar_count peak_volatility_pct",
        stock_prices=rows,
    )
    assert episodes == [(at(40), at(80), 2, 4), (at(100), at(120), 1, 20)]
