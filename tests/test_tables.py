"""Tests for stored tables, topics and the batch jobs that maintain them."""

import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.compare import records, values
from tests.rows import START, at, create_df, make_topic_records, make_tick, ticks
from tickloom import schemas
from tickloom.functions.time import Period
from tickloom.operators import quality
from tickloom.operators.analytics import VIEWS
from tickloom.operators.bars import price_bars, trade_bars
from tickloom.plans import frames
from tickloom.sources import files, keyed_table
from tickloom.sources.dated_table import DatedTable
from tickloom.sources.inputs import RECORDS
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.topics import KafkaTopic, from_kafka, to_kafka


@pytest.fixture
def tick_table(spark, tmp_path):
    return DatedTable(spark, str(tmp_path / "ticks"), schemas.STORED_TICKS, ["seq"])


def test_scan_prunes_date_partitions(spark, tick_table):
    tick_table.append(
        ticks(
            spark,
            [
                make_tick(-86400),
                make_tick(0),
                make_tick(9 * 3600 - 1),
                make_tick(9 * 3600),
            ],
        )
    )
    for day in ("2025-11-02", "2025-11-04"):
        (file,) = Path(tick_table.path, f"tick_date={day}").glob("*.parquet")
        file.write_text("corrupted on purpose for this test")
    assert values(tick_table.scan(at(0), at(9 * 3600), ["AAA"]), "seq") == [1, 2]


@pytest.mark.parametrize("merge", [DatedTable.merge, DatedTable.merge_batch])
def test_merge_inserts_only_missing_rows(spark, tick_table, merge):
    rows = [make_tick(0), make_tick(0), make_tick(86400)]
    for count in (1, 3, 3, 0):
        merge(tick_table, ticks(spark, rows[:count]))
    assert values(tick_table.read(), "seq", order="seq") == [0, 1, 2]


def test_merge_batch_pushes_down_batch_time_range(
    spark, tick_table, monkeypatch, capsys
):
    tick_table.append(ticks(spark, [make_tick(0), make_tick(3600)]))
    monkeypatch.setattr(DatedTable, "append", lambda table, df: df.explain("formatted"))
    tick_table.merge_batch(ticks(spark, [make_tick(3600)]))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts,.*LessThan\(ts,",
        capsys.readouterr().out,
    )


def test_append_ignores_uncommitted_files_from_killed_writer(spark, tick_table):
    tick_table.append(ticks(spark, [make_tick(0)]))
    partition = "tick_date=2025-11-03"
    shutil.copytree(
        Path(tick_table.path, partition),
        Path(tick_table.path, "_temporary/0/task_1_0001_m_000000", partition),
    )
    for file in Path(tick_table.path, "_temporary").rglob("part-*"):
        file.rename(file.with_name("part-left-behind.parquet"))
    tick_table.append(ticks(spark, [make_tick(1, seq=1)]))
    assert values(tick_table.read(), "seq") == [0, 1]


def test_upserts_deletes_and_compaction(spark, tmp_path):
    def open_table():
        return KeyedTable(spark, str(tmp_path), "key string, value int", ["key"])

    def to_df(values_by_key):
        return spark.createDataFrame(
            list(values_by_key.items()), "key string, value int"
        )

    writer = open_table()
    assert writer.read().count() == 0
    writer.upsert(to_df({"a": 1, "b": 1, "c": 1, None: 1}))
    snapshot_df = open_table().read()
    open_table().upsert(to_df({"a": 2, None: 2}))
    writer.upsert(to_df({"a": 3, "d": 3}), replacing=to_df({"a": 0, "b": 0}))
    assert dict(open_table().read().collect()) == {"a": 3, "c": 1, "d": 3, None: 2}

    open_table().compact()
    writer.upsert(to_df({"b": 4}))
    assert dict(snapshot_df.collect()) == {"a": 1, "b": 1, "c": 1, None: 1}
    assert len(open_table().superseded()) == 3
    assert not any(
        directory in file
        for directory in open_table().superseded()
        for file in open_table().read().inputFiles()
    )
    assert dict(open_table().read().collect()) == {
        "a": 3,
        "b": 4,
        "c": 1,
        "d": 3,
        None: 2,
    }


def create_daily_table(spark, table_dir) -> KeyedTable:
    return KeyedTable(
        spark, str(table_dir), "ts timestamp, value int", ["ts"], time="ts"
    )


def create_daily_df(spark, values_by_day: dict[int, int]):
    rows = [
        {"ts": at(day * 86400), "value": value} for day, value in values_by_day.items()
    ]
    return create_df(spark, rows, "ts timestamp, value int")


def test_compaction_rewrites_only_changed_partitions(spark, tmp_path):
    table = create_daily_table(spark, tmp_path)
    table.replace_all(create_daily_df(spark, {0: 1, 1: 1, 2: 1}))
    table.upsert(
        create_daily_df(spark, {1: 2, 3: 2}), replacing=create_daily_df(spark, {2: 0})
    )
    table.compact()
    assert values(table.read(), "ts", "value") == [
        (at(0), 1),
        (at(86400), 2),
        (at(3 * 86400), 2),
    ]
    assert values(table.read(Period(at(1), at(3 * 86400))), "ts") == [at(86400)]
    assert {Path(file).parts[-3:-1] for file in table.read().inputFiles()} == {
        ("snapshot=1", "date=2025-11-03"),
        ("compacted=2", "date=2025-11-04"),
        ("compacted=2", "date=2025-11-05"),
        ("compacted=2", "date=2025-11-06"),
    }

    table.replace_all(create_daily_df(spark, {}))
    table.upsert(create_daily_df(spark, {2: 3}))
    assert values(table.read(), "ts", "value") == [(at(2 * 86400), 3)]


def test_long_running_writer_compacts_and_deletes_only_its_own_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 2)
    monkeypatch.setattr(keyed_table, "KEPT_COMPACTIONS", 1)
    create_daily_table(spark, tmp_path).upsert(create_daily_df(spark, {0: 0}))
    create_daily_table(spark, tmp_path).upsert(create_daily_df(spark, {1: 0}))
    table = create_daily_table(spark, tmp_path)
    for value in range(1, 7):
        table.upsert(
            create_daily_df(spark, {1: value} | ({2: value} if value == 1 else {}))
        )
    assert values(table.read(), "value") == [0, 6, 1]
    previous_run_dirs = {"snapshot=1", "changes=2", "compacted=2"}
    active_dirs = {"compacted=4", "compacted=8"}
    retained_for_readers = {"compacted=6", "changes=7", "changes=8"}
    assert {
        entry.name for entry in tmp_path.iterdir()
    } == previous_run_dirs | active_dirs | retained_for_readers


def test_concurrent_upserts_apply_in_commit_order(spark, tmp_path, monkeypatch):
    slow_writer = create_daily_table(spark, tmp_path)
    fast_writer = create_daily_table(spark, tmp_path)
    fast_writer.upsert(create_daily_df(spark, {0: 1}))

    def write_with_concurrent_upsert(*args):
        monkeypatch.undo()
        staged_dir = files.WrittenFolder(*args)
        fast_writer.upsert(create_daily_df(spark, {0: 2, 1: 2}))
        return staged_dir

    monkeypatch.setattr(files, "WrittenFolder", write_with_concurrent_upsert)
    slow_writer.upsert(create_daily_df(spark, {0: 3}))
    assert values(fast_writer.read(), "value") == [3, 2]


def test_audit_detects_missing_ticks(spark):
    ticks_df = ticks(spark, [make_tick(0), make_tick(1)])
    tables = {
        "trade_bars": trade_bars(ticks_df),
        "price_bars": price_bars(ticks_df.where("seq = 0")),
    }
    audit_df = quality.audit_bars(tables, ticks_df).select("bar_table", "reconciled")
    assert dict(audit_df.collect()) == {"trade_bars": True, "price_bars": False}


def test_kafka_settings_are_read_from_environment(spark):
    # Dummy broker address and credentials.
    environment = {
        "KAFKA_BOOTSTRAP_SERVERS": "broker.invalid:9092",
        "KAFKA_API_KEY": "key",
        "KAFKA_API_SECRET": 'a"b',
    }
    topic = KafkaTopic.from_environment(spark, "ticks", environment)
    assert (
        topic.consumer_options().items()
        >= {"subscribe": "ticks", "startingOffsets": "earliest"}.items()
    )
    assert (
        topic.producer_options().items()
        >= {"kafka.acks": "all", "kafka.security.protocol": "SASL_SSL"}.items()
    )
    assert topic.producer_options()["kafka.sasl.jaas.config"].endswith(
        'username="key" password="a\\"b";'
    )
    assert 'a"b' not in repr(topic)
    for missing_var in environment:
        with pytest.raises(ValueError, match="Kafka"):
            KafkaTopic.from_environment(
                spark, "ticks", environment | {missing_var: ""}
            ).check()


def test_records_round_trip_through_kafka_schema(spark):
    records_df = create_df(spark, make_topic_records(["{}"]), schemas.RECORDS)
    kafka_df = to_kafka(records_df).withColumns(
        {"partition": lit(0), "offset": lit(0), "timestamp": lit(START)}
    )
    assert records(from_kafka(kafka_df)) == records(records_df)
