"""A small edge-case capture of all input tables. All data, including the corrupt messages, is synthetic.

The data is skewed: one symbol has over a third of the rows, many with the same timestamp. It also includes large
groups of duplicates, positive and negative ids, nulls in every nullable column, look-alike symbols, rows exactly on
every time boundary, and bursts of activity spanning midnight in New York and a DST transition.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.rows import create_arrow_table, append_parquet_file, money
from tickloom import settings
from tickloom.sources.inputs import (
    CORPORATE_ACTIONS,
    FRAMES,
    TICK_HISTORY,
    INPUTS,
    QUOTES,
    RECORDS,
    TICKS,
    TRADES,
    WATCHLISTS,
)

# Split small inputs into many slices, as the default settings do for large inputs.
SMALL_SLICE_SETTINGS = {settings.SLICE_ROWS: 12, settings.SLICE_SECONDS: 120}

HOT_SYMBOL = "ZUVRA"
SYMBOLS = (
    [HOT_SYMBOL] * 9
    + ["KELQO", "JOXEL", "TWIN"] * 4
    + [None, None, "", " unknown ", "zuvra", "É", "É", "L" * 300]
)
ACTIVITY_START_TIMES = [
    datetime(2025, 11, 1, 3, 57, tzinfo=UTC),
    datetime(2025, 11, 2, 5, 57, tzinfo=UTC),
    datetime(2025, 11, 3, 13, 57, tzinfo=UTC),
    datetime(2025, 11, 3, 23, 57, tzinfo=UTC),
]
BURST_TIME = ACTIVITY_START_TIMES[2] + timedelta(seconds=70)
DELAYS = [0, 0.05, 0.3, 1] * 12 + [
    10,
    15,
    30,
    900,
    3600,
    3600.000001,
    90_000,
    -2,
    -20_000,
]


class Market:
    """Seeded random generator of synthetic market data."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def ids(self, count: int) -> list[int]:
        return self.random.sample(range(-(2**61), 2**61), count)

    def sometimes(self, default: object, *edge_cases: object) -> object:
        return (
            self.random.choice(edge_cases) if self.random.random() < 0.06 else default
        )

    def event(self) -> tuple[str | None, datetime, datetime, float]:
        """Return a symbol, event time, arrival time and price. Prices of `HOT_SYMBOL` and TWIN are correlated."""
        if self.random.random() < 0.12:
            symbol, ts = HOT_SYMBOL, BURST_TIME
        else:
            offset = round(
                self.random.uniform(0, 360), self.random.choice([-1, 0, 0, 3])
            )
            symbol = self.random.choice(SYMBOLS)
            ts = self.random.choice(ACTIVITY_START_TIMES) + timedelta(seconds=offset)
        price_shift = (
            random.Random(int(ts.timestamp()) // 10).uniform(0, 0.4)
            if symbol in (HOT_SYMBOL, "TWIN")
            else 0
        )
        price = round(100 + price_shift + self.random.choice([0, 0, 0.01, 0.05]), 2)
        return symbol, ts, ts + timedelta(seconds=self.random.choice(DELAYS)), price

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return (
            rows
            + self.random.choices(rows, k=len(rows) // 20)
            + [rows[0]] * (len(rows) // 10)
        )

    def ticks(self, count: int) -> list[dict]:
        rows = []
        for symbol, ts, arrival_ts, price in (self.event() for _ in range(count)):
            bar_columns = (
                "open_price",
                "high_price",
                "low_price",
                "close_price",
                "vwap",
            )
            bar_price = self.random.choice([0, price])
            rows.append(
                {
                    "ts": ts,
                    "symbol": symbol,
                    "price": money(
                        self.sometimes(
                            price,
                            0,
                            -price,
                            price,
                            price,
                            price,
                            price * 1.1,
                            price * 10,
                        )
                    ),
                    "volume": self.sometimes(
                        self.random.choice([10, 12, 15, 100]), 0, -10, 3 * 10**12
                    ),
                    **{
                        name: money(self.sometimes(bar_price, 0, price + 1))
                        for name in bar_columns
                    },
                    "accumulated_volume": round(bar_price * 10_000),
                    "trade_count": self.sometimes(self.random.randrange(4), 2**31 - 1),
                    "event_type": self.sometimes("aggregate", "trade", None),
                    "ingested_at": arrival_ts,
                }
            )
        replayed = [
            row | {"ingested_at": row["ingested_at"] + timedelta(days=1)}
            for row in rows[:30]
        ]
        rows = self.with_copies(rows) + replayed
        return [
            row | {"seq": seq}
            for row, seq in zip(rows, self.ids(len(rows)), strict=True)
        ]

    def history(self, count: int) -> list[dict]:
        """Generate two batches of historical ticks, backdated by 12 and 30 days."""
        row_offsets = [
            (row, timedelta(days=days))
            for days in (12, 30)
            for row in self.ticks(count // 2)
        ]
        return [
            row | {name: row[name] - offset for name in ("ts", "ingested_at")}
            for row, offset in row_offsets
        ]

    def actions(self, count: int) -> list[dict]:
        rows = [
            {
                "symbol": self.random.choice(SYMBOLS),
                "effective_date": date(
                    2025, 10, self.random.choice([1, 3, 4, 20, 21, 22, 29, 30])
                ),
                "split_ratio": self.random.choice(
                    [None, *map(money, (2, 0.1, 1, 0, -2))]
                ),
                "dividend": self.random.choice([None, *map(money, (0.5, 0, -1, 5000))]),
            }
            for _ in range(count)
        ]
        return self.landed("action_id", rows)

    def landed(self, id_column: str, rows: list[dict]) -> list[dict]:
        with_nulls = [
            {
                k: v if k == "received_at" else self.sometimes(v, v, None)
                for k, v in row.items()
            }
            for row in rows
        ]
        return self.with_copies(
            [
                row | {id_column: row_id}
                for row, row_id in zip(with_nulls, self.ids(len(rows)), strict=True)
            ]
        )

    def trades(self, count: int) -> list[dict]:
        rows = [
            {
                "ts": ts,
                "symbol": symbol,
                "price": money(self.sometimes(price, 0, price + 3)),
                "trade_size": self.sometimes(
                    self.random.choice([100, 500, 1000]), 0, 2000, 50_000
                ),
                "exchange_id": self.random.randrange(3),
                "conditions": self.random.choices(
                    [1, 2, 14, None], k=self.random.randrange(4)
                ),
                "trade_id": "7",
                "received_at": arrival_ts,
            }
            for symbol, ts, arrival_ts, price in (self.event() for _ in range(count))
        ]
        return self.landed("trade_seq", rows)

    def quotes(self, count: int) -> list[dict]:
        rows = [
            {
                "ts": ts,
                "symbol": symbol,
                "bid_price": money(
                    self.sometimes(price - 0.01, 0, price + 0.01, price + 1)
                ),
                "ask_price": money(price + 0.01),
                "received_at": arrival_ts,
            }
            for symbol, ts, arrival_ts, price in (self.event() for _ in range(count))
        ]
        return self.landed("quote_seq", rows)

    def records(self, count: int) -> list[dict]:
        rows = []
        for offset in self.ids(count):
            symbol, ts, arrival_ts, price = self.event()
            ts_variants = [
                ts.isoformat(),
                ts.replace(tzinfo=None).isoformat(),
                round(ts.timestamp() * 1000),
            ]
            message = {
                "symbol": symbol,
                "timestamp": self.sometimes(
                    self.random.choice(ts_variants),
                    "soon",
                    "2025",
                    None,
                    ts.date().isoformat(),
                ),
                "price": self.sometimes(
                    price, 0, "0", "n/a", None, [], str(price), True, 10**12
                ),
                self.random.choice(["close", "close_price"]): price,
                "volume": self.sometimes(7, 12.7, "12", "12.7", True, 2**63),
                "trade_count": self.sometimes(3, False, 2**31),
            }
            value = json.dumps(message).encode()
            rows.append(
                {
                    "partition_no": self.random.randrange(3),
                    "offset_no": offset,
                    "sent_at": arrival_ts,
                    "msg_key": None if symbol is None else symbol.encode(),
                    "msg_value": self.sometimes(
                        value, value[:20], b"\xff" + value, b"[1]", b"{}", b"", None
                    ),
                }
            )
        return rows

    def message(self) -> object:
        symbol, ts, _, price = self.event()
        millis = round(ts.timestamp() * 1000)
        price = self.sometimes(price, None, "n/a")
        market_events = [
            {
                "event_type": "A",
                "symbol": symbol,
                "start_timestamp": millis,
                "close": price,
                "average_size": 4,
            },
            {
                "ev": "A",
                "sym": symbol,
                "s": millis,
                "o": 99.5,
                "c": price,
                "v": 9,
                "n": self.sometimes(2, 2**40),
            },
            {
                "ev": "T",
                "symbol": symbol,
                "t": millis,
                "p": price,
                "s": 5,
                "c": [2, 2, None],
                "i": "9",
            },
            {
                "ev": "Q",
                "sym": symbol,
                "symbol": "IGNORED",
                "t": millis,
                "bp": price,
                "as": 1,
            },
        ]
        edge_cases = [
            {"ev": "status"},
            {"ev": "HALT", "s": millis},
            {"ev": None, "sym": symbol},
            {"note": "STATUS"},
            7,
            None,
        ]
        return self.random.choice(market_events * 4 + edge_cases)

    def frames(self, count: int) -> list[dict]:
        rows = []
        for frame_id in self.ids(count):
            payload = json.dumps(
                [self.message() for _ in range(self.sometimes(3, 0, 40))]
            )
            payload = self.sometimes(payload, payload[:-1], "", "{}", None)
            rows.append(
                {
                    "frame_id": frame_id,
                    "received_at": self.event()[2],
                    "payload": payload,
                }
            )
        return rows


def write_edge_case_capture(output_dir: Path, seed: int = 1) -> Path:
    market = Market(seed)
    watchlists = [
        ("default", HOT_SYMBOL),
        ("default", HOT_SYMBOL),
        ("default", "KELQO"),
        ("default", "NEVER"),
        ("weekend", "JOXEL"),
    ]
    tables = {
        TICKS: market.ticks(2000),
        TRADES: market.trades(600),
        QUOTES: market.quotes(800),
        RECORDS: market.records(600),
        FRAMES: market.frames(250),
        WATCHLISTS: [
            {"list_name": name, "symbol": symbol}
            for name, symbol in [*watchlists, ("open", HOT_SYMBOL)]
        ],
        TICK_HISTORY: Market(seed + 1).history(1000),
        CORPORATE_ACTIONS: Market(seed + 2).actions(40),
    }
    for table, rows in tables.items():
        market.random.shuffle(rows)
        for batch in (rows[::2], rows[1::2]):
            append_parquet_file(
                Path(table.path(str(output_dir))),
                create_arrow_table(batch, table.schema),
            )
    return output_dir


def write_empty_capture(output_dir: Path) -> Path:
    for table in INPUTS:
        append_parquet_file(
            Path(table.path(str(output_dir))), create_arrow_table([], table.schema)
        )
    return output_dir
