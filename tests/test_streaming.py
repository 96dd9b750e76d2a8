"""Tests that streaming results are independent of micro-batch boundaries and crash recovery."""

import json
import time
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.compare import assert_same_rows, values
from tests.rows import (
    create_arrow_table,
    at,
    make_feed_frames,
    append_parquet_file,
    add_sequence_numbers,
    make_topic_records,
    make_tick,
)
from tickloom import schemas, settings
from tickloom.operators.analytics import trade_analytics
from tickloom.operators.bars import BAR_SPECS, price_bars, trade_bars
from tickloom.queries import streams
from tickloom.sources.growing import GrowingTable
from tickloom.sources.inputs import FRAMES, QUOTES, RECORDS, TICKS, TRADES, InputTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import runner, spells
from tickloom.streaming.alerts import RiskAlertProcessor
from tickloom.streaming.heavy_keys import HeavyHitterTracker
from tickloom.streaming.replay import Replay, playing
from tickloom.streaming.runner import QueryGroup


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job under test. `start` takes a query group, a warehouse and one append-only table per input."""

    inputs: tuple[InputTable, ...]
    start: Callable[..., object]
    result: Callable[[Warehouse], DataFrame]


def read_alerts(warehouse: Warehouse) -> DataFrame:
    for _ in range(2):
        RiskAlertProcessor(warehouse).finish()
    return RiskAlertProcessor(warehouse).table.read()


def delete_last_commits(warehouse: Warehouse) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after a write, so the micro-batch is reprocessed."""
    for commit_dir in Path(warehouse.root).glob("**/checkpoints/*/commits"):
        last_batch_id = max(
            int(entry.name) for entry in commit_dir.iterdir() if entry.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_crash_recovery(
    job: StreamingJob,
    capture_dir: Path,
    warehouse: Warehouse,
    input_dir: Path,
    runs=((0, 1), (2, 3)),
) -> None:
    """Stream the inputs in four chunks, by default in arrival order with a crash and restart after the second."""
    chunks_by_table, sources = {}, []
    for table in job.inputs:
        rows = pq.read_table(table.path(str(capture_dir)))
        rows = rows.sort_by(
            [(table.arrival, "ascending"), (rows.column_names[0], "ascending")]
        )
        boundaries = [
            round(fraction * rows.num_rows) for fraction in (0, 0.1, 0.55, 0.65, 1)
        ]
        chunks_by_table[table.name] = [
            rows[start:end]
            for start, end in zip(boundaries, boundaries[1:], strict=False)
        ]
        Path(table.path(str(input_dir))).mkdir(parents=True)
        sources.append(table.follow(warehouse.spark, str(input_dir)))
    for chunk_indices in runs:
        delete_last_commits(warehouse)
        with QueryGroup() as group:
            job.start(group, warehouse, *sources)
            for chunk_index in chunk_indices:
                for name, chunks in chunks_by_table.items():
                    append_parquet_file(
                        input_dir / f"{name}.parquet", chunks[chunk_index]
                    )
                    group.drain()


def test_producer_and_consumer_tolerate_extreme_exponents(spark, tmp_path):
    prices = ["1e-2000000000", "1e2147483647", "7"]
    append_parquet_file(
        tmp_path / "topic_records.parquet",
        create_arrow_table(
            make_topic_records({"vwap": p} for p in prices), schemas.RECORDS
        ),
    )
    assert values(
        streams.ingest_topic(spark, str(tmp_path)), "vwap", order="offset_no"
    ) == [0, 7]
    frames = make_feed_frames(
        [[{"ev": "T", "p": price}] for price in prices], spacing=1
    )
    append_parquet_file(
        tmp_path / "feed_frames.parquet", create_arrow_table(frames, schemas.FRAMES)
    )
    published = values(
        streams.publish_feed(spark, str(tmp_path)), "msg_value", order="frame_id"
    )
    assert [json.loads(value)["price"] for value in published] == [0, None, 7]


def test_heavy_hitter_tracker_does_not_double_count_after_restart(
    spark, warehouse, hostile, tmp_path
):
    job = StreamingJob(
        (RECORDS,),
        lambda group, store, source: group.add(
            HeavyHitterTracker(store).start(source.stream)
        ),
        None,
    )
    run_with_crash_recovery(job, hostile, warehouse, tmp_path / "inbox")
    assert_same_rows(
        HeavyHitterTracker(warehouse).report(),
        streams.approx_heavy_symbols(spark, str(hostile)),
    )


def test_replay_delivers_bounded_batches_in_arrival_order(spark, hostile, tmp_path):
    def collect_ordered_seqs(df):
        return [row.seq for row in df.orderBy("ingested_at", "seq").collect()]

    batches = []
    with settings.overridden(spark, {settings.REPLAY_BATCH_ROWS: 800}):
        replay = Replay(spark, TICKS, str(hostile))
    with playing(replay) as group:
        group.add(
            runner.start(
                replay.stream,
                lambda batch_df, _: batches.append(collect_ordered_seqs(batch_df)),
                str(tmp_path),
            )
        )
    assert len(batches) == 3 and max(map(len, batches)) < 1000
    assert sum(batches, []) == collect_ordered_seqs(TICKS.read(spark, str(hostile)))


class TickFeed:
    """A streaming tick source that tests write to one micro-batch at a time."""

    def __init__(self, spark, input_dir: Path):
        input_dir.mkdir()
        self.stream = spark.readStream.schema(schemas.STORED_TICKS).parquet(
            str(input_dir)
        )
        self.table = GrowingTable.of(
            self.stream, lambda: spark.read.parquet(str(input_dir))
        )
        self._folder, self._sent = input_dir, 0

    def send(self, group: QueryGroup, *rows: dict) -> None:
        append_parquet_file(
            self._folder,
            create_arrow_table(
                add_sequence_numbers(rows, first=self._sent), schemas.STORED_TICKS
            ),
        )
        self._sent += len(rows)
        group.drain()


@pytest.fixture
def feed(spark, tmp_path):
    return TickFeed(spark, tmp_path / "inbox")


def test_alert_is_emitted_on_bar_close_and_never_retracted(warehouse, feed, caplog):
    processor = RiskAlertProcessor(warehouse)
    with QueryGroup() as group:
        group.add(processor.start(feed.stream))
        feed.send(
            group,
            make_tick(0, 100),
            make_tick(20, 100),
            make_tick(21, 110),
            make_tick(50, symbol="OTHER"),
        )
        assert processor.table.read().count() == 0
        feed.send(group, make_tick(50.000001, symbol="OTHER"))
        assert values(processor.table.read(), "ts", "risk_level") == [
            (at(20), "HIGH_RISK")
        ]
        feed.send(group, make_tick(1, 500, delay=60), make_tick(2, 900))
    assert "1 rows came out of order" in caplog.text
    processor.finish()
    assert values(processor.table.read(), "ts", "risk_level") == [(at(20), "HIGH_RISK")]


def test_session_extends_across_batches_until_inactivity_gap(warehouse, feed):
    with QueryGroup() as group:
        group.add(spells.start_sessionization(feed.stream, warehouse))
        feed.send(group, make_tick(0))
        feed.send(group, make_tick(14.999999), make_tick(29.999999))
    sessions = values(
        spells.get_session_table(warehouse).read(),
        "started_at",
        "tick_count",
        order="started_at",
    )
    assert sessions == [(at(0), 2), (at(29.999999), 1)]


def test_out_of_order_tick_moves_session_start_earlier(warehouse, feed):
    with QueryGroup() as group:
        group.add(spells.start_sessionization(feed.stream, warehouse))
        feed.send(group, make_tick(10), make_tick(12))
        feed.send(group, make_tick(9))
    sessions = values(
        spells.get_session_table(warehouse).read(),
        "started_at",
        "last_seen_at",
        "tick_count",
        order="started_at",
    )
    assert sessions == [(at(9), at(12), 3)]


def test_query_failure_stops_all_queries_in_group(warehouse, feed, tmp_path):
    def raise_sink_error(batch_df, batch_id):
        raise RuntimeError("the sink is gone")

    append_parquet_file(
        tmp_path / "inbox",
        create_arrow_table(add_sequence_numbers([make_tick(0)]), schemas.STORED_TICKS),
    )
    with pytest.raises(
        StreamingQueryException, match="the sink is gone"
    ), QueryGroup() as group:
        group.add(
            runner.start(
                feed.stream,
                lambda batch_df, batch_id: None,
                warehouse.checkpoint("healthy"),
            )
        )
        group.add(
            runner.start(feed.stream, raise_sink_error, warehouse.checkpoint("failing"))
        )
        group.wait()
    assert not any(query.isActive for query in group.queries)
