"""Queries that run each streaming job over a replay of the captured data and return its final output."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom import schemas
from tickloom.functions.time import market_session
from tickloom.jobs import live, mirror, views
from tickloom.operators import analytics, bars, dashboard
from tickloom.operators.feed import AGGREGATE_KINDS, MESSAGE_ID
from tickloom.plans.frames import stack
from tickloom.plans.scratch import new_scratch_path
from tickloom.sources.database import DatabaseTable, database_url
from tickloom.sources.inputs import (
    FRAMES,
    QUOTES,
    RECORDS,
    SLIM_TICKS,
    TICKS,
    TRADES,
    WATCHLISTS,
)
from tickloom.sources.topics import FolderTopic
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import (
    aggregates,
    ingest,
    matching,
    publisher,
    spells,
    status,
    throttle,
)
from tickloom.streaming.alerts import RiskAlertProcessor
from tickloom.streaming.heavy_keys import HeavyHitterTracker
from tickloom.streaming.replay import Replay, playing

# Maps table-specific bar column names to common names so the tables can be unioned.
COMMON_COLUMN_NAMES = {
    "ticks_30sec": "tick_count",
    "price_updates_20sec": "tick_count",
    "tick_count_15sec": "tick_count",
    "volume_10sec": "volume",
    "volume_15sec": "volume",
    "volume_20sec": "volume",
    "volume_30sec": "volume",
    "price_stddev_20sec": "price_stddev",
}


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark, "stream"))


def publish_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer over the frames and return the records on its topic."""
    frames = Replay(spark, FRAMES, data_dir)
    scratch_dir = new_scratch_path(spark, "publisher")
    topic = FolderTopic(spark, f"{scratch_dir}/topic", publisher.TRACE_HEADERS_SCHEMA)
    with playing(frames) as group:
        group.add(
            publisher.start_publisher(frames.stream, topic, f"{scratch_dir}/checkpoint")
        )
    key, value = (col(name).cast("string") for name in ("msg_key", "msg_value"))
    return topic.read().select(*MESSAGE_ID, "sent_at", key, "event_type", value)


def publish_subscribed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the aggregates for each market session's watchlist and return the topic records."""
    frames = Replay(spark, FRAMES, data_dir)
    warehouse = _new_warehouse(spark)
    topic = FolderTopic(
        spark, f"{warehouse.root}/topic", publisher.TRACE_HEADERS_SCHEMA
    )
    status_log = status.publisher_log(warehouse)
    subscription = publisher.Subscription(
        AGGREGATE_KINDS, WATCHLISTS.read(spark, data_dir)
    )
    with playing(frames) as group:
        checkpoint = warehouse.checkpoint("publish")
        group.add(
            publisher.start_publisher(
                frames.stream,
                topic,
                checkpoint,
                subscription=subscription,
                status=status_log,
            )
        )
    status_log.finish()
    key, value = (col(name).cast("string") for name in ("msg_key", "msg_value"))
    return topic.read().select(
        *MESSAGE_ID,
        "sent_at",
        market_session("sent_at").alias("market_session"),
        key,
        value,
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed for inactivity every 15 seconds and return the health check log."""
    frames = Replay(spark, FRAMES, data_dir)
    warehouse = _new_warehouse(spark)
    health_log = status.feed_health_log(warehouse)
    with playing(frames) as group:
        group.add(
            status.start_feed_monitor(
                frames.stream, health_log, warehouse.checkpoint("feed_health")
            )
        )
    health_log.finish()
    return health_log.table.read().selectExpr(
        "report_at AS checked_at",
        "new_messages",
        "messages AS total_messages",
        "active_at AS last_message_at",
        "health",
    )


def stream_consumer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer over the topic and return its per-minute reports of records read, stored and rejected."""
    records = Replay(spark, RECORDS, data_dir)
    warehouse = _new_warehouse(spark)
    status_log = status.consumer_log(warehouse)
    with playing(records) as group:
        group.add(ingest.start_ingest(records.stream, warehouse, status=status_log))
    status_log.finish()
    return status_log.table.read().select(
        "report_at", "messages", "stored", "errors", "waiting"
    )


def ingest_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer over the topic and return the tick table."""
    warehouse = _new_warehouse(spark)
    with playing() as group:
        group.add(ingest.start_ingest(RECORDS.read_stream(spark, data_dir), warehouse))
    return warehouse.ticks.read().drop("sent_at")


def stream_ticks_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a new table in the database at `spark.tickloom.jdbc.url` and read it back."""
    table = DatabaseTable(spark, database_url(spark), f"ticks_{uuid4().hex}")
    with playing() as group:
        group.add(
            ingest.start_database_ingest(
                RECORDS.read_stream(spark, data_dir), table, _new_warehouse(spark)
            )
        )
    return table.read()


def feed_to_tick_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and consumer together over the frames and return the tick table."""
    frames = Replay(spark, FRAMES, data_dir)
    warehouse = _new_warehouse(spark)
    with playing(frames) as group:
        live.start_feed_to_ticks(
            group,
            frames.stream,
            FolderTopic(spark, f"{warehouse.root}/topic"),
            warehouse,
        )
    return warehouse.ticks.read().select("sent_at", *schemas.TICK_COLUMNS)


def maintain_bar_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the four bar tables from the tick stream and return a union of their main columns."""
    ticks = Replay(spark, SLIM_TICKS, data_dir)
    warehouse = _new_warehouse(spark)
    with playing(ticks) as group:
        live.start_bar_tables(group, ticks.table, warehouse, paced=False)
    all_bars = stack(
        warehouse.bars(spec)
        .read()
        .withColumnsRenamed(COMMON_COLUMN_NAMES)
        .withColumn("bar_table", lit(spec.name))
        for spec in bars.BAR_SPECS
    )
    metric_columns = (
        "tick_count",
        "volume",
        "current_price",
        "price_stddev",
        "unique_prices",
    )
    return all_bars.select("bar_table", *bars.BAR_KEY, *metric_columns)


def sync_dashboard_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all bars and analytics to the database at `spark.tickloom.jdbc.url` and read them back."""
    ticks = Replay(spark, SLIM_TICKS, data_dir)
    table_factory = partial(DatabaseTable, spark, database_url(spark))
    with playing(ticks) as group:
        mirror.start_mirror(
            group, ticks.table, _new_warehouse(spark), table_factory, paced=False
        )
    table_names = [
        name for view in analytics.VIEWS for name in (view.bars.name, view.name)
    ]
    return dashboard.union_headline_metrics(
        {name: table_factory(name).read() for name in table_names}, "table_name"
    )


def stream_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic's ticks, update price bars from the on-time ticks, and return the bars."""
    records = Replay(spark, RECORDS, data_dir)
    warehouse = _new_warehouse(spark)
    with playing(records) as group:
        live.start_topic_to_bars(
            group, records.stream, warehouse, [bars.price_bars], paced=False
        )
    return (
        warehouse.bars(bars.price_bars)
        .read()
        .drop("price_range_10sec", "avg_price_10sec")
    )


def stream_trade_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the trade bars backing the trade analytics SQL view and return the view's final contents."""
    ticks = Replay(spark, SLIM_TICKS, data_dir)
    warehouse = _new_warehouse(spark)
    views.attach(warehouse, [analytics.TRADE_VIEW])
    with playing(ticks) as group:
        live.start_bar_tables(
            group, ticks.table, warehouse, [bars.trade_bars], paced=False
        )
    return spark.table(analytics.TRADE_VIEW.name).drop(
        "avg_trades_per_tick", "volume_30sec", "trade_growth_30sec"
    )


def stream_throttle_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle the trade stream to one trade per symbol per second and return the retained trades."""
    trades = Replay(spark, TRADES, data_dir)
    warehouse = _new_warehouse(spark)
    with playing(trades) as group:
        group.add(throttle.start_trade_throttle(trades.stream, warehouse))
    return throttle.get_throttled_trades_table(warehouse).read().drop("received_date")


def stream_dedup_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tick stream, keeping each tick's first arrival, and return the output table."""
    ticks = Replay(spark, TICKS, data_dir)
    warehouse = _new_warehouse(spark)
    with playing(ticks) as group:
        group.add(ingest.start_deduplication(ticks.stream, warehouse))
    return ingest.unique_ticks(warehouse).read().drop("tick_date")


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the latest-price table from the tick stream and return it."""
    warehouse = _new_warehouse(spark)
    with playing() as group:
        group.add(
            aggregates.start_price_board(TICKS.read_stream(spark, data_dir), warehouse)
        )
    return aggregates.price_board(warehouse).read()


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit risk alerts as bars close and return all emitted alerts."""
    ticks = Replay(spark, SLIM_TICKS, data_dir)
    processor = RiskAlertProcessor(_new_warehouse(spark))
    with playing(ticks) as group:
        group.add(processor.start(ticks.stream))
    processor.finish()
    return processor.table.read().drop(processor.table.date)


def stream_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's ticks into periods of uninterrupted delivery and return the sessions."""
    ticks = Replay(spark, SLIM_TICKS, data_dir)
    warehouse = _new_warehouse(spark)
    with playing(ticks) as group:
        group.add(spells.start_sessionization(ticks.stream, warehouse))
    return spells.get_session_table(warehouse).read()


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trade VWAP over five-minute windows that slide every minute and return the windows."""
    trades = Replay(spark, TRADES, data_dir)
    warehouse = _new_warehouse(spark)
    with playing(trades) as group:
        group.add(aggregates.start_sliding_vwap(trades.table, warehouse))
    return aggregates.vwap_windows(warehouse).read()


def stream_trade_quote_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each streamed trade against the preceding ten seconds of quotes and return the results."""
    trades = Replay(spark, TRADES, data_dir)
    quotes = Replay(spark, QUOTES, data_dir)
    warehouse = _new_warehouse(spark)
    with playing(trades, quotes) as group:
        group.add(matching.start_matching(trades.table, quotes.table, warehouse))
    return matching.get_match_table(warehouse).read()


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count topic keys in fixed memory and return the heavy hitters (about 2% of traffic or more)."""
    tracker = HeavyHitterTracker(_new_warehouse(spark))
    with playing() as group:
        group.add(tracker.start(RECORDS.read_stream(spark, data_dir)))
    return tracker.report()
