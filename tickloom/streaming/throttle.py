"""Stateful per-key throttling for streams."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.time import shift_timestamp
from tickloom.operators.throttle import INTERVAL, throttle
from tickloom.plans.frames import cached
from tickloom.schemas import PRICE, to_ddl
from tickloom.sources.dated_table import DatedTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import runner
from tickloom.streaming.carry import Carry
from tickloom.streaming.clock import ArrivalTimeTracker

THROTTLED_TRADE_COLUMN_TYPES = {
    "trade_seq": "bigint",
    "received_at": "timestamp",
    "ts": "timestamp",
    "symbol": "string",
    "price": PRICE,
    "trade_size": "bigint",
}


class ResumableThrottle:
    """Applies the batch throttle to successive micro-batches, persisting each key's last emit time between them."""

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        key: str,
        order: Sequence[str],
        interval: timedelta,
    ):
        if interval <= timedelta(0):
            raise ValueError("the throttle interval must be positive")
        self._clocks = Carry(spark, checkpoint, "clock_key string, passed_at timestamp")
        self._key = key
        self._order = order
        self._interval = interval
        self._arrivals = ArrivalTimeTracker("Throttle", order[0])

    def first_sightings(self, emitted_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the time of the first emitted row for each key not seen in an earlier micro-batch."""
        new_df = emitted_df.join(
            self._clocks.before(batch_id),
            col(self._key).eqNullSafe(col("clock_key")),
            "left_anti",
        )
        return new_df.groupBy(self._key).agg(
            F.min(self._order[0]).alias(self._order[0])
        )

    @contextmanager
    def passing(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the micro-batch's rows that pass the throttle. State is saved after the `with` block has written them."""
        key = col(self._key)
        arrival = col(self._order[0])
        self._arrivals.advance(batch_df)
        state_df = self._clocks.before(batch_id)
        in_cooldown = key.eqNullSafe(col("clock_key")) & (
            arrival < shift_timestamp("passed_at", self._interval)
        )
        eligible_df = batch_df.join(state_df, in_cooldown, "left_anti")
        with cached(
            throttle(eligible_df, self._order, self._key, self._interval)
        ) as emitted_df:
            yield emitted_df
            emit_times = emitted_df.select(
                key.alias("clock_key"), arrival.alias("passed_at")
            ).unionByName(state_df)
            self._clocks.save(
                batch_id,
                emit_times.groupBy("clock_key").agg(
                    F.max("passed_at").alias("passed_at")
                ),
            )


def get_throttled_trades_table(warehouse: Warehouse) -> DatedTable:
    """Return the table of trades that passed the throttle, partitioned by arrival date."""
    path = f"{warehouse.root}/throttled_trades"
    schema = to_ddl(THROTTLED_TRADE_COLUMN_TYPES)
    return DatedTable(
        warehouse.spark, path, schema, ["trade_seq"], "received_at", "received_date"
    )


def start_trade_throttle(
    trades: DataFrame, warehouse: Warehouse, interval: timedelta = INTERVAL
) -> StreamingQuery:
    """Start a query that emits at most one trade per symbol per interval, based on arrival time."""
    checkpoint = warehouse.checkpoint("throttled_trades")
    throttler = ResumableThrottle(
        warehouse.spark, checkpoint, "symbol", ["received_at", "trade_seq"], interval
    )
    append = get_throttled_trades_table(warehouse).appender()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with throttler.passing(batch_df, batch_id) as emitted_df:
            append(emitted_df)

    return runner.start(
        trades.select(*THROTTLED_TRADE_COLUMN_TYPES), process_batch, checkpoint
    )
