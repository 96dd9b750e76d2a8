"""Tests for the helpers that prune scans, handle skewed keys and store intermediate state."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import assert_same_rows
from tests.rows import at, create_df
from tickloom.functions.time import (
    EARLIEST,
    LATEST,
    MINUTE,
    get_covering_periods,
    in_any_period,
)
from tickloom.plans.frames import with_group_totals
from tickloom.plans.scratch import scratch_tables
from tickloom.sources.files import HighWaterMark

DAY = 86400


def test_covering_periods_exclude_the_longest_gaps(spark):
    df = create_df(
        spark,
        [{"ts": at(second)} for second in (1, 61, DAY, 9 * DAY, 10 * DAY)],
        "ts timestamp",
    )
    assert get_covering_periods(df, "ts", MINUTE, limit=2) == [
        (at(0), at(DAY + 60)),
        (at(9 * DAY), at(10 * DAY + 60)),
    ]
    assert get_covering_periods(df.limit(0), "ts", MINUTE) == []


def test_covering_periods_include_min_and_max_timestamps(spark):
    df = create_df(spark, [{"ts": EARLIEST}, {"ts": LATEST}], "ts timestamp")
    assert (
        df.where(in_any_period("ts", get_covering_periods(df, "ts", MINUTE))).count()
        == 2
    )


def test_group_totals_match_window_aggregates(spark):
    df = spark.range(300).selectExpr("id", "if(id < 200, 0, id % 7) AS key")
    window = Window.partitionBy("key")
    expected = df.select(
        "key",
        "id",
        F.sum("id").over(window).alias("total"),
        F.min("id").over(window).alias("first"),
    )
    actual = with_group_totals(
        df, ["key"], "id", total=(F.sum, col("id")), first=(F.min, col("id"))
    )
    assert_same_rows(actual, expected)


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark, "test") as materialize:
        table = materialize(spark.range(3))
        table_dir = Path(urlparse(table.inputFiles()[0]).path).parent
        assert table.count() == 3
    assert not table_dir.exists() and table_dir.parent.exists()


def test_high_water_mark_is_monotonic_and_prunes_only_its_own_values(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(HighWaterMark, "KEPT_VALUES", 1)
    high_water_mark = HighWaterMark(spark, str(tmp_path))
    statement = f"SELECT {high_water_mark.sql()}"
    assert high_water_mark.read() is spark.sql(statement).first()[0] is None
    HighWaterMark(spark, str(tmp_path)).advance(-5)
    for value in (9, 10, 2):
        high_water_mark.advance(value)
    assert high_water_mark.read() == spark.sql(statement).first()[0] == 10
    assert {entry.name for entry in tmp_path.glob("[!.]*")} == {"-5", "10"}
