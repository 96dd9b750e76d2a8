"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest

from tickloom import settings
from tickloom.operators.analytics import TRADE_VIEW
from tickloom.plans.timeline import WEEK_SECONDS, Timeline
from tickloom.queries.catalog import all_queries
from tickloom.sources.inputs import TICKS


@pytest.fixture
def plan(spark, data_root, capsys):
    def explain(name: str, executed: bool = False) -> str:
        result_df = all_queries()[name](spark, str(data_root / "sf0.001"))
        if executed:
            result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize("name", ["tag_market_session"])
def test_row_wise_queries_avoid_shuffles_and_python_udfs(plan, name):
    assert not re.search("Exchange|Python|Arrow", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "trade_bars",
        "price_bars",
        "risk_bars",
        "dedup_ticks",
        "latest_prices",
        "session_change",
    ],
)
def test_aggregations_use_partial_hash_aggregate_before_single_shuffle(plan, name):
    operators = re.findall("HashAggregate|SortAggregate|Exchange", plan(name))
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]


def test_distinct_prices_add_no_extra_shuffle(plan):
    assert plan("momentum_bars").count("Exchange") == 1


def test_bars_prune_unused_columns(plan):
    assert (
        "ReadSchema: struct<ts:timestamp,symbol:string,volume:bigint,trade_count:int>"
        in plan("trade_bars")
    )


def test_symbol_filter_on_view_is_pushed_down_to_every_scan(plan):
    plan_text = plan("price_tracking")
    assert plan_text.count("EqualTo(symbol,ZUVRA)") == plan_text.count("FileScan") > 0


def test_symbol_filter_is_pushed_down_through_sliced_view(spark, data_root, capsys):
    view_df = TRADE_VIEW.of_ticks(
        TICKS.read(spark, str(data_root / "sf0.001")), Timeline.of_bars
    )
    view_df.where("symbol = 'ZUVRA'").explain()
    plan_text = capsys.readouterr().out
    assert plan_text.count("EqualTo(symbol,ZUVRA)") == plan_text.count("FileScan") > 0


@pytest.mark.parametrize(
    "slice_seconds", [3600, WEEK_SECONDS], ids=["long history", "short history"]
)
@pytest.mark.parametrize(
    "name",
    [
        "trade_analytics",
        "price_analytics",
        "risk_alerts",
        "momentum_alerts",
        "true_horizon_returns",
        "bar_anomaly_scores",
        "macd_signals",
        "market_breadth",
        "volume_profile",
    ],
)
def test_plan_branches_reuse_single_tick_scan(spark, plan, name, slice_seconds):
    with settings.overridden(spark, {settings.SLICE_SECONDS: slice_seconds}):
        assert plan(name, executed=True).count("FileScan") == 1


@pytest.mark.parametrize("name", ["order_flow_bars", "quote_spread_bars"])
def test_dedup_sort_and_aggregation_share_one_shuffle_without_hot_keys(plan, name):
    assert plan(name).count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    ["trades_with_quotes", "rolling_vwap", "quote_spread_bars", "true_horizon_returns"],
)
def test_time_based_lookups_avoid_joins(plan, name):
    assert not re.search("Join|Cartesian", plan(name))
