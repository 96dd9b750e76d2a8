"""Risk alerts that are emitted once, when their bar closes, and never updated."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.numeric import percent, ratio
from tickloom.functions.time import SECOND, bucket_start, shift_timestamp
from tickloom.operators import bars
from tickloom.operators.analytics import RISK_AVERAGE_BARS, with_risk_labels
from tickloom.operators.dashboard import ALERT_LEVELS
from tickloom.plans.frames import cached, stack, top_n_per_key
from tickloom.plans.timeline import layout_for_ticks
from tickloom.schemas import PRICE
from tickloom.sources.dated_table import DatedTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import runner
from tickloom.streaming.carry import Carry
from tickloom.streaming.clock import ArrivalTimeTracker

BAR_WIDTH = bars.risk_bars.width
ALERTS_SCHEMA = (
    "ts timestamp, symbol string, risk_level string, volatility_pct_20sec double"
)
BAR_STATE_SCHEMA = f"ts timestamp, symbol string, high {PRICE}, low {PRICE}, price_total decimal(38,6), ticks bigint, judged boolean"


class RiskAlertProcessor:
    """Emits alerts as bars close. A bar closes when a tick of any symbol arrives more than `grace` after its bucket ends.

    The state kept between micro-batches holds only the open bars and each symbol's most recent closed bars.
    """

    def __init__(self, warehouse: Warehouse, grace: timedelta = 10 * SECOND):
        path = f"{warehouse.root}/risk_alerts"
        self.table = DatedTable(
            warehouse.spark, path, ALERTS_SCHEMA, bars.BAR_KEY, date="bar_date"
        )
        self._checkpoint = warehouse.checkpoint("risk_alerts")
        self._carry = Carry(warehouse.spark, self._checkpoint, BAR_STATE_SCHEMA)
        self._grace = grace

    def start(self, ticks: DataFrame) -> StreamingQuery:
        """Start a query that appends alerts to `table` as their bars close."""
        append = self.table.appender()
        arrival_tracker = ArrivalTimeTracker("Risk alerts", "ingested_at")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            latest_arrival = arrival_tracker.advance(batch_df)
            is_closed = col("judged") | (
                self._deadline() < latest_arrival if latest_arrival else lit(False)
            )
            with cached(self._merge(self._carry.before(batch_id), batch_df)) as bars_df:
                append(_select_new_alerts(bars_df.where(is_closed)))
                history_df = top_n_per_key(
                    bars_df.where(is_closed),
                    ["symbol"],
                    [desc("ts")],
                    RISK_AVERAGE_BARS - 1,
                )
                self._carry.save(
                    batch_id,
                    stack(
                        [
                            history_df.withColumn("judged", lit(True)),
                            bars_df.where(~is_closed),
                        ]
                    ),
                )

        return runner.start(
            ticks.select("seq", "ts", "symbol", "price", "ingested_at"),
            process_batch,
            self._checkpoint,
        )

    def finish(self) -> None:
        """Flush the alerts of all bars that are still open. Call only after the stream has ended permanently."""
        self.table.merge_batch(_select_new_alerts(self._carry.latest()))

    def _deadline(self) -> Column:
        return shift_timestamp(bucket_start("ts", BAR_WIDTH), BAR_WIDTH + self._grace)

    def _merge(self, state_df: DataFrame, ticks: DataFrame) -> DataFrame:
        new_bars = bars.aggregate(
            ticks.where(col("ingested_at") <= self._deadline()),
            BAR_WIDTH,
            lambda bar: {
                "high": bar.high,
                "low": bar.low,
                "price_total": bar.price_total,
                "ticks": bar.ticks,
            },
        )
        # An out-of-order tick must not recreate a bar that was already finalized and evicted from state.
        cutoffs = (
            state_df.where("judged")
            .groupBy(col("symbol").alias("owner"))
            .agg(F.max("ts").alias("last_judged"))
        )
        is_finalized = col("symbol").eqNullSafe(col("owner")) & (
            col("ts") <= col("last_judged")
        )
        return (
            stack(
                [
                    new_bars.join(cutoffs, is_finalized, "left_anti").withColumn(
                        "judged", lit(False)
                    ),
                    state_df,
                ]
            )
            .groupBy(*bars.BAR_KEY)
            .agg(
                F.max("high").alias("high"),
                F.min("low").alias("low"),
                F.sum("price_total").alias("price_total"),
                F.sum("ticks").alias("ticks"),
                bool_or("judged").alias("judged"),
            )
        )


def _select_new_alerts(closed_bars: DataFrame) -> DataFrame:
    volatility = percent(col("high") - col("low"), ratio("price_total", "ticks"))
    labelled_df = with_risk_labels(
        closed_bars.withColumn("volatility_pct_20sec", volatility),
        layout_for_ticks(closed_bars),
    )
    return labelled_df.where(~col("judged") & col("risk_level").isin(*ALERT_LEVELS))
