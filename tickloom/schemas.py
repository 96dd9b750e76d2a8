"""Market data schemas, defined as DDL strings for Spark readers."""

from collections.abc import Mapping

PRICE = "decimal(18,6)"

# Tick column names and data types, in table order.
TICK_TYPES = {
    "ts": "timestamp",
    "symbol": "string",
    "price": PRICE,
    "volume": "bigint",
    "open_price": PRICE,
    "high_price": PRICE,
    "low_price": PRICE,
    "close_price": PRICE,
    "vwap": PRICE,
    "accumulated_volume": "bigint",
    "trade_count": "int",
    "event_type": "string",
}
TICK_COLUMNS = tuple(TICK_TYPES)

# Composite key of a topic record.
RECORD_ID = ("partition_no", "offset_no")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


STORED_TICKS = f"seq bigint, {to_ddl(TICK_TYPES)}, ingested_at timestamp"
SLIM_TICKS = f"seq bigint, ts timestamp, symbol string, price {PRICE}, volume bigint, trade_count int, ingested_at timestamp"
TOPIC_TICKS = (
    f"partition_no int, offset_no bigint, sent_at timestamp, {to_ddl(TICK_TYPES)}"
)
RECORDS = "partition_no int, offset_no bigint, sent_at timestamp, msg_key binary, msg_value binary"
REJECTED_RECORDS = f"{RECORDS}, reason string"
FRAMES = "frame_id bigint, received_at timestamp, payload string"
TRADES = (
    f"trade_seq bigint, ts timestamp, symbol string, price {PRICE}, trade_size bigint, exchange_id bigint, "
    "conditions array<int>, trade_id string, received_at timestamp"
)
QUOTES = (
    f"quote_seq bigint, ts timestamp, symbol string, bid_price {PRICE}, bid_size bigint, ask_price {PRICE}, "
    "ask_size bigint, bid_exchange bigint, ask_exchange bigint, received_at timestamp"
)
CORPORATE_ACTIONS = f"action_id bigint, symbol string, effective_date date, split_ratio {PRICE}, dividend {PRICE}"
WATCHLISTS = "list_name string, symbol string"
