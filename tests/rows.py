"""Builders for small test inputs. All symbols, prices and messages are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom import schemas

# A Monday, 10:00 in New York.
START = datetime(2025, 11, 3, 15, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def money(amount: object) -> Decimal:
    return Decimal(str(amount)).quantize(Decimal("0.000001"))


def make_tick(
    seconds: float,
    price: object = 10,
    volume: int = 1,
    symbol: str | None = "AAA",
    **overrides: object,
) -> dict:
    """Build a tick `seconds` after `START`. Pass `delay` to set the ingestion delay in seconds (default 0)."""
    return {
        "ts": at(seconds),
        "symbol": symbol,
        "price": money(price),
        "volume": volume,
        **dict.fromkeys(
            ("open_price", "high_price", "low_price", "close_price", "vwap"), money(0)
        ),
        "accumulated_volume": 0,
        "trade_count": 1,
        "event_type": "aggregate",
        "ingested_at": at(seconds + overrides.pop("delay", 0)),
    } | overrides


def create_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def create_df(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def add_sequence_numbers(
    rows: Iterable[dict], column: str = "seq", first: int = 0
) -> list[dict]:
    return [{column: seq} | row for seq, row in enumerate(rows, first)]


def ticks(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, add_sequence_numbers(rows), schemas.STORED_TICKS)


def make_topic_records(
    values: Iterable[bytes | str | dict | None], first_offset: int = 0
) -> list[dict]:
    """Build topic records with consecutive offsets, all sent at `START`."""
    serialized = (
        json.dumps(value) if isinstance(value, dict) else value for value in values
    )
    encoded = (text.encode() if isinstance(text, str) else text for text in serialized)
    rows = (
        {"partition_no": 0, "sent_at": START, "msg_key": b"AAA", "msg_value": value}
        for value in encoded
    )
    return add_sequence_numbers(rows, "offset_no", first_offset)


def make_feed_frames(
    payloads: Iterable[list | str | None], spacing: float = 0
) -> list[dict]:
    """Build feed frames received `spacing` seconds apart."""
    serialized = (
        json.dumps(payload) if isinstance(payload, list) else payload
        for payload in payloads
    )
    return [
        {"frame_id": n, "received_at": at(n * spacing), "payload": text}
        for n, text in enumerate(serialized)
    ]


def append_parquet_file(directory: Path, table: pa.Table) -> None:
    """Add a Parquet file to a directory atomically, since a stream may be reading from it."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, directory / "_landing")
    (directory / "_landing").rename(directory / f"{uuid4().hex}.parquet")
