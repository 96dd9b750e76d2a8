"""Per-symbol connection monitoring through incremental sessionization of tick arrivals."""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lit, when
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.time import (
    SECOND,
    bucket_start,
    to_micros,
    micros_between,
    get_time_range,
    extend_period,
)
from tickloom.plans.timeline import RunningAggregate, layout_for_period
from tickloom.sources.keyed_table import KeyedTable
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import runner
from tickloom.streaming.carry import Carry

SESSION_GAP = 15 * SECOND
SESSIONS_SCHEMA = "symbol string, started_at timestamp, last_seen_at timestamp, tick_count bigint, volume bigint"


def _merge_sessions(groups: GroupedData) -> DataFrame:
    return groups.agg(
        F.min("started_at").alias("started_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.sum("tick_count").alias("tick_count"),
        F.sum("volume").alias("volume"),
    )


def extend_sessions(
    sessions: DataFrame, ticks: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge ticks into the existing `sessions`. Inactivity of at least `gap` starts a new session.

    Spark's session window shuffles all of a symbol's ticks to one task and emits a session only after it closes.
    Here ticks are pre-aggregated into buckets of width `gap`, which are too short to contain a session break.
    """
    arrivals = ticks.select(
        "symbol",
        col("ingested_at").alias("started_at"),
        col("ingested_at").alias("last_seen_at"),
        lit(1).alias("tick_count"),
        "volume",
    )
    buckets = _merge_sessions(
        arrivals.unionByName(sessions).groupBy(
            "symbol", bucket_start("started_at", gap).alias("ts")
        )
    )
    timeline = layout_for_period(
        ticks.sparkSession, get_time_range(ticks, "ingested_at")
    )(buckets)
    with_gaps = timeline.running(
        seen_until=RunningAggregate("max", "last_seen_at")
    ).neighbours(
        lambda window: {
            "gap": micros_between(lag("seen_until").over(window), "started_at")
        },
        before=1,
    )
    is_session_start = isnull("gap") | (col("gap") >= to_micros(gap))
    sessionized_df = with_gaps.running(
        spell=RunningAggregate("max", when(is_session_start, col("ts")))
    ).rows
    return _merge_sessions(sessionized_df.groupBy("symbol", "spell")).drop("spell")


def get_session_table(warehouse: Warehouse) -> KeyedTable:
    """Return the session table, which has one row per session, including open ones."""
    path = f"{warehouse.root}/activity_spells"
    return KeyedTable(
        warehouse.spark,
        path,
        SESSIONS_SCHEMA,
        ["symbol", "started_at"],
        time="started_at",
    )


def start_sessionization(
    ticks: DataFrame, warehouse: Warehouse, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Update the session table from ticks in any order. A tick may extend a session at either end, or merge two."""
    table = get_session_table(warehouse)
    checkpoint = warehouse.checkpoint("activity_spells")
    state = Carry(warehouse.spark, checkpoint, SESSIONS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if arrival_range := get_time_range(batch_df, "ingested_at"):
            affected_range = extend_period(arrival_range, gap, gap)
            is_affected = (col("last_seen_at") > affected_range.start) & (
                col("started_at") < affected_range.end
            )
            # A retried micro-batch must see the sessions as they were before its first attempt.
            state.save(batch_id, table.read().where(is_affected))
            prev_sessions = state.before(batch_id + 1)
            table.upsert(
                extend_sessions(prev_sessions, batch_df, gap), replacing=prev_sessions
            )

    return runner.start(
        ticks.select("symbol", "ingested_at", "volume"), process_batch, checkpoint
    )
