"""Tests for dashboard serving: named view refresh, time-range reads, the database mirror and table maintenance."""

import math
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name

from tests.compare import (
    assert_same_rows,
    records,
    run_sql,
    run_reference_query,
    values,
)
from tests.rows import (
    create_arrow_table,
    at,
    append_parquet_file,
    add_sequence_numbers,
    make_tick,
    ticks,
)
from tickloom import schemas, settings
from tickloom.jobs import compaction
from tickloom.operators import dashboard
from tickloom.operators.analytics import PRICE_VIEW, TRADE_VIEW, VIEWS
from tickloom.operators.bars import price_bars
from tickloom.sources import files
from tickloom.sources.dated_table import DatedTable
from tickloom.sources.inputs import TICKS

DAY = 86400
ON_TIME_PREDICATE = "ingested_at <= ts + INTERVAL 1 HOUR"


def write_capture_from_sql(sql: str, source_dir: Path, output_dir: Path) -> Path:
    """Run `sql` against the source capture and write the result as the ticks of a new capture."""
    append_parquet_file(Path(TICKS.path(str(output_dir))), run_sql(sql, source_dir))
    return output_dir


def get_reference_headlines(spark, capture_dir: Path, name_column: str):
    query_names = [name for view in VIEWS for name in (view.bars.name, view.name)]
    return dashboard.union_headline_metrics(
        {
            name: spark.createDataFrame(run_reference_query(name, capture_dir))
            for name in query_names
        },
        name_column,
    )


def append_ticks(capture_dir: Path, first_seq: int, *rows: dict) -> None:
    append_parquet_file(
        Path(TICKS.path(str(capture_dir))),
        create_arrow_table(
            add_sequence_numbers(rows, first=first_seq), schemas.STORED_TICKS
        ),
    )


@pytest.mark.parametrize("renames_before_crash", [0, 1, 2, 3])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, renames_before_crash
):
    table = DatedTable(spark, str(tmp_path), schemas.STORED_TICKS, ["seq"])
    for batch_id in range(2):
        table.append(
            ticks(
                spark,
                [make_tick(day * DAY, seq=3 * batch_id + day) for day in range(3)],
            )
        )
    remaining_renames = iter(range(renames_before_crash))
    original_move = files.move_into_place

    def move_or_crash(*args):
        if next(remaining_renames, None) is None:
            raise OSError("a crash made up for the test")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(files, "move_into_place", move_or_crash)
        compaction.compact_date_partitions(table, before=date(2025, 11, 5))
    table.append(ticks(spark, [make_tick(1, seq=6)]))
    compaction.compact_date_partitions(table, before=date(2025, 11, 5))
    assert values(table.read(), "seq", order="seq") == list(range(7))
    assert values(
        compaction.get_partition_file_stats(table), "files", order="tick_date"
    ) == [1, 1, 2]

    compacted_files = set(table.read().inputFiles())
    compaction.compact_date_partitions(table, before=date(2025, 11, 5))
    assert set(table.read().inputFiles()) == compacted_files


def test_compaction_splits_large_partitions_into_one_file_per_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "SMALLEST_FILE_BYTES", min_file_bytes := 2**15)
    table = DatedTable(
        spark, str(tmp_path), "seq bigint, ts timestamp, volume bigint", ["seq"]
    )
    df = spark.range(60_000).selectExpr(
        "id AS seq", "timestamp_seconds(4 * id) AS ts", "xxhash64(id) AS volume"
    )
    with settings.overridden(spark, {"spark.sql.files.maxRecordsPerFile": 1000}):
        table.append(df)
    compaction.compact_date_partitions(table, before=date(1970, 1, 4))
    assert_same_rows(table.read().drop("tick_date"), df)

    rows_per_file = dict(table.read().groupBy(input_file_name()).count().collect())
    # Hashed volumes are incompressible, so each row takes at least eight bytes.
    assert max(rows_per_file.values()) <= 2 * min_file_bytes / 8
    assert len({Path(file).name.split("-")[1] for file in rows_per_file}) == len(
        rows_per_file
    )
    assert all(
        1 < stats["files"] <= math.ceil(stats["bytes"] / min_file_bytes)
        for stats in records(compaction.get_partition_file_stats(table))
    )
    compaction.compact_date_partitions(table, before=date(1970, 1, 4))
    assert set(table.read().inputFiles()) == set(rows_per_file)
