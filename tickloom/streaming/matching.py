"""Streaming trade-to-quote matching."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.time import get_covering_periods, extend_period
from tickloom.operators.microstructure import (
    QUOTE_WINDOW,
    filter_priced_trades,
    filter_valid_quotes,
    with_recent_quotes,
)
from tickloom.operators.ticks import is_late
from tickloom.plans.frames import cached, stack
from tickloom.schemas import PRICE
from tickloom.sources.growing import GrowingTable
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import runner
from tickloom.streaming.aggregates import near

MATCHES_SCHEMA = (
    f"trade_seq bigint, ts timestamp, symbol string, price {PRICE}, quote_count bigint, lowest_bid {PRICE}, "
    f"highest_ask {PRICE}, outside_quotes boolean"
)


def get_match_table(warehouse: Warehouse) -> KeyedTable:
    """Return the match table, which has one row per trade with recent quotes."""
    return KeyedTable(
        warehouse.spark,
        f"{warehouse.root}/quote_matches",
        MATCHES_SCHEMA,
        ["trade_seq", "ts"],
        time="ts",
    )


def _drop_late_events(events: DataFrame, *columns: str) -> DataFrame:
    return events.where(~is_late("received_at")).select("symbol", "ts", *columns)


def start_matching(
    trades: GrowingTable,
    quotes: GrowingTable,
    warehouse: Warehouse,
    window: timedelta = QUOTE_WINDOW,
) -> StreamingQuery:
    """Start a query that updates the match table, regardless of whether a trade or its quotes arrive first.

    A stream-stream join would pair every trade with each of its quotes in a single task per symbol. Instead, each
    micro-batch recomputes only the trades it can affect directly from the source tables, so no join state is stored.
    """
    match_table = get_match_table(warehouse)
    trades = trades.transform(
        lambda df: _drop_late_events(filter_priced_trades(df), "trade_seq", "price")
    )
    quotes = quotes.transform(
        lambda df: _drop_late_events(
            filter_valid_quotes(df), "quote_seq", "bid_price", "ask_price"
        )
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if periods := [
            extend_period(period, window, window)
            for period in get_covering_periods(batch_df, "ts", window)
        ]:
            with (
                cached(
                    near(trades.read(periods), batch_df, window, [0, 1]).distinct()
                ) as affected_trades,
                cached(
                    near(quotes.read(periods), batch_df, window, [-1, 0, 1]).distinct()
                ) as candidate_quotes,
            ):
                match_table.upsert(
                    with_recent_quotes(affected_trades, candidate_quotes, window)
                )

    events = stack(source.stream.select("symbol", "ts") for source in (trades, quotes))
    return runner.start(events, process_batch, warehouse.checkpoint("quote_matches"))
