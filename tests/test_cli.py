"""End-to-end CLI tests, from raw feed frames to a dashboard query. All frames and records are synthetic."""

import json

import pytest

from tests.compare import values
from tests.rows import (
    START,
    create_arrow_table,
    at,
    append_parquet_file,
    add_sequence_numbers,
    make_tick,
)
from tickloom import cli, schemas
from tickloom.operators.bars import price_bars


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the shared Spark session and returns its exit code and stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: (cli.main([str(arg) for arg in args]), capsys.readouterr().out)


def test_end_to_end_from_feed_frames_to_dashboard_query(
    spark, run, warehouse, tmp_path
):
    frames_dir = tmp_path / "frames"
    warehouse_args = ("--warehouse", warehouse.root)
    topic_args = ("--topic-folder", tmp_path / "topic")
    trade = {
        "ev": "T",
        "sym": "AAA",
        "t": round(START.timestamp() * 1000),
        "p": 12.5,
        "s": 3,
    }
    frame = {
        "frame_id": 1,
        "received_at": START.isoformat(),
        "payload": json.dumps([trade, trade, {"ev": "status"}]),
    }
    frames_dir.mkdir()
    (frames_dir / "1.json").write_text(json.dumps(frame) + "\nnot a frame\n")

    exit_code, report = run(
        "relay",
        "--frames",
        frames_dir,
        "--frame-format",
        "json",
        *topic_args,
        *warehouse_args,
        "--drain"
    )
    assert (exit_code, json.loads(report)) == (
        0,
        {"received": 3, "published": 1, "messages": 1, "stored": 1, "errors": 0},
    )
    assert run(
        "publish",
        "--frames",
        frames_dir,
        "--frame-format",
        "json",
        *topic_args,
        *warehouse_args,
        "--drain"
    ) == (0, "{}\n")
    assert run("maintain", *warehouse_args, "--drain")[0] == 0
    assert (
        "12.5"
        in run(
            "period", "price_analytics", *warehouse_args, "--end", at(10).isoformat()
        )[1]
    )
    assert (
        run(
            "sql",
            "SELECT * FROM price_analytics",
            *warehouse_args,
            "--output",
            tmp_path / "panel"
        )[0]
        == 0
    )
    panel_df = spark.read.parquet(str(tmp_path / "panel"))
    assert values(panel_df, "ts", "current_price", "volume_10sec") == [(START, 12.5, 3)]


def test_late_ticks_fail_the_audit_until_the_bars_are_repaired(
    run, warehouse, tmp_path
):
    source_args = ("--ticks", tmp_path / "ticks", "--warehouse", warehouse.root)
    append_parquet_file(
        tmp_path / "ticks",
        create_arrow_table(add_sequence_numbers([make_tick(0)]), schemas.STORED_TICKS),
    )
    assert "momentum_analytics" in run("setup", *source_args)[1]
    append_parquet_file(
        tmp_path / "ticks",
        create_arrow_table(
            add_sequence_numbers([make_tick(1, delay=7200), make_tick(60)], first=1),
            schemas.STORED_TICKS,
        ),
    )
    assert (
        run(
            "refresh-bars",
            *source_args,
            "--start",
            at(60).isoformat(),
            "--end",
            "2025-11-03T15:02:00"
        )[0]
        == 0
    )
    assert run("audit", *source_args)[0] == cli.EXIT_BAD_DATA
    assert json.loads(run("repair", *source_args)[1])["price_bars"] == 1
    assert len(run("compact", "--warehouse", warehouse.root)[1].splitlines()) == 12
    assert run("audit", *source_args)[0] == 0
    assert values(warehouse.bars(price_bars).read(), "tick_count") == [2, 1]


def test_republish_and_backfill_copy_history_between_warehouses(spark, run, tmp_path):
    append_parquet_file(
        tmp_path / "ticks",
        create_arrow_table(
            add_sequence_numbers([make_tick(0, 1), make_tick(1, 0, symbol="BBB")]),
            schemas.STORED_TICKS,
        ),
    )
    source_args, target_args = (
        ("--warehouse", tmp_path / name) for name in ("first", "second")
    )
    run(
        "republish",
        *source_args,
        "--ticks",
        tmp_path / "ticks",
        "--topic-folder",
        tmp_path / "a"
    )
    run("backfill", *source_args, "--topic-folder", tmp_path / "a")
    run("republish", *source_args, "--topic-folder", tmp_path / "b")
    run("backfill", *target_args, "--topic-folder", tmp_path / "b")
    run("clean", *target_args)
    assert values(
        spark.read.parquet(str(tmp_path / "second/clean_ticks")), "symbol"
    ) == ["AAA"]
    assert values(
        spark.read.parquet(str(tmp_path / "second/failed_ticks")), "symbol"
    ) == ["BBB"]


def test_validates_settings_before_startup(run, warehouse, tmp_path, monkeypatch):
    monkeypatch.delenv("KAFKA_BOOTSTRAP_SERVERS", raising=False)
    with pytest.raises(ValueError, match="bootstrap servers"):
        run(
            "publish",
            "--frames",
            tmp_path,
            "--kafka",
            "ticks",
            "--warehouse",
            warehouse.root,
        )
    assert not any(tmp_path.iterdir())


def test_runs_predefined_query_by_name(run, hostile):
    assert "ZUVRA" in run("query", "latest_prices", "--data", hostile)[1]
