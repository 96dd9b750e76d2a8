"""Tests that sliced computations match their unsliced equivalents and split hot keys."""

import random
import statistics

import pytest
from pyspark.sql import Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    first,
    last,
    lead,
    lit,
    unix_seconds,
)

from tests.compare import assert_same_rows
from tests.rows import make_tick, ticks
from tickloom import settings
from tickloom.functions.time import MINUTE
from tickloom.plans.components import component_roots
from tickloom.plans.median import medians
from tickloom.plans.slices import SLICE
from tickloom.plans.timeline import (
    RunningAggregate,
    Timeline,
    layout_for_ticks,
    with_bounded_window_columns,
)
from tickloom.plans.trailing import trailing_sums


def full_history_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("ts", "seq")


@pytest.fixture
def events(spark, fine_slices):
    rng = random.Random(0)
    rows = [
        make_tick(
            rng.choice([0, rng.randrange(3000)]),
            symbol=rng.choice(["A", "A", None]),
            volume=rng.choice([None, n]),
        )
        for n in range(300)
    ]
    return ticks(spark, [*rows, make_tick(5, symbol="RARE")]).select(
        "symbol", "ts", "seq", "volume"
    )


@pytest.mark.parametrize("layout", [Timeline.of_events, Timeline.of_bars])
@pytest.mark.parametrize(("before", "after"), [(1, 0), (0, 1), (3, 2), (40, 25)])
def test_bounded_row_windows(events, layout, before, after):
    def build_columns(window):
        return {"seen": collect_list("seq").over(window.rowsBetween(-before, after))}

    timeline = layout(events, order=["ts", "seq"]).neighbours(
        build_columns, before, after
    )
    assert_same_rows(
        timeline.rows, events.withColumns(build_columns(full_history_window()))
    )


@pytest.mark.parametrize("layout", [Timeline.of_events, Timeline.of_bars])
def test_running_aggregates(events, layout):
    agg_names = ("sum", "min", "max", "first", "last")
    timeline = layout(events, order=["ts", "seq"]).running(
        **{name: RunningAggregate(name, "volume") for name in agg_names}
    )
    agg_exprs = [
        F.sum("volume"),
        F.min("volume"),
        F.max("volume"),
        first("volume", True),
        last("volume", True),
    ]
    expected = {
        name: column.over(full_history_window())
        for name, column in zip(agg_names, agg_exprs, strict=True)
    }
    assert_same_rows(timeline.rows, events.withColumns(expected))


def test_bounded_time_range_windows(events):
    def build_columns(window):
        return {
            "nearby": count("*").over(
                window.orderBy(unix_seconds("ts")).rangeBetween(-300, 60)
            )
        }

    assert_same_rows(
        with_bounded_window_columns(events, build_columns, 5 * MINUTE, MINUTE),
        events.withColumns(build_columns(full_history_window())),
    )


def test_trailing_sums_in_small_and_hot_blocks(events):
    volume = coalesce("volume", lit(0))
    trailing_window = (
        Window.partitionBy("symbol").orderBy(unix_seconds("ts")).rangeBetween(-59, 0)
    )
    expected_df = events.withColumn("total", F.sum(volume).over(trailing_window))
    assert_same_rows(trailing_sums(events, MINUTE, total=volume), expected_df)


def test_hot_key_with_identical_timestamps_is_split(spark):
    df = spark.range(60_000).selectExpr(
        "id AS seq", "timestamp_seconds(0) AS ts", "if(id < 20000, 0, id) AS symbol"
    )
    with settings.overridden(spark, {settings.SLICE_ROWS: 1000}):
        slice_sizes_df = (
            Timeline.of_events(df, ["ts", "seq"]).frame.groupBy("symbol", SLICE).count()
        )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2000


def test_skewed_duplicates_are_dropped_only_when_duplicates_are_not_counted(spark):
    df = spark.range(60_000).selectExpr(
        "greatest(id, 20000) AS seq", "timestamp_seconds(0) AS ts", "'A' AS symbol"
    )
    with settings.overridden(spark, {settings.SLICE_ROWS: 1000}):
        assert Timeline.of_events(df, ["ts", "seq"]).rows.count() == 60_000
        slice_sizes_df = (
            Timeline.of_events(df, ["ts", "seq"], copies_count=False)
            .frame.groupBy("symbol", SLICE)
            .count()
        )
    max_slice_rows, total_rows = slice_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert max_slice_rows < 2000 and total_rows == 40_000


def test_duplicates_at_slice_boundary_preserve_order(events):
    def build_columns(window):
        return {"following": lead("seq").over(window)}

    tripled_df = events.union(events).union(events)
    timeline = Timeline.of_events(tripled_df, ["ts", "seq"])
    assert_same_rows(
        timeline.neighbours(build_columns, after=1).rows,
        tripled_df.withColumns(build_columns(full_history_window())),
    )
    assert_same_rows(timeline.distinct().rows, events)


@pytest.mark.parametrize(
    ("days", "layout"), [(7, Timeline.of_short_histories), (8, Timeline.of_bars)]
)
def test_bars_are_sliced_once_they_span_more_than_a_week(spark, days, layout):
    assert (
        layout_for_ticks(ticks(spark, [make_tick(0), make_tick(days * 86400)]))
        == layout
    )


def test_keys_that_fit_in_one_slice_are_not_split(spark):
    assert not Timeline.of_events(
        ticks(spark, [make_tick(0), make_tick(1)]), ["ts", "seq"]
    ).has_cuts


def test_exact_medians(spark, fine_slices):
    rng = random.Random(1)
    groups = {
        key: [float(rng.randrange(80)) for _ in range(size)]
        for key, size in enumerate([1, 2, 3, 200, 201])
    }
    groups[None] = [1.0, 1.0, 4.0, 4.0]
    df = spark.createDataFrame(
        [(key, x) for key, group in groups.items() for x in group], "key int, x double"
    )
    result_df = medians(df.groupBy("key", "x").count(), ["key"], "x")
    assert dict(result_df.collect()) == {
        key: statistics.median(group) for key, group in groups.items()
    }


def test_connected_components_handle_long_chains_and_large_star_graphs(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(200, 500)),
        (900, 901),
        (901, 900),
    ]
    roots_df = component_roots(
        spark.createDataFrame([*edges, (950, 950)], "node bigint, other bigint")
    )
    assert dict(roots_df.collect()) == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        range(201, 501), 200
    ) | {901: 900}
