"""Command line entry points for the jobs."""

import json
import logging
import os
import signal
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import partial
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.functions.time import HOUR, Period, in_period
from tickloom.jobs import compaction, live, loading, mirror, refresh, views
from tickloom.jobs.periods import PeriodReader
from tickloom.operators import codec, quality
from tickloom.operators.analytics import VIEWS
from tickloom.operators.bars import BAR_SPECS
from tickloom.operators.throttle import INTERVAL
from tickloom.operators.ticks import from_topic
from tickloom.queries.catalog import all_queries
from tickloom.session import build_session
from tickloom.sources.database import DatabaseTable
from tickloom.sources.files import stream_reader
from tickloom.sources.growing import GrowingTable
from tickloom.sources.inputs import read_landed_frames
from tickloom.sources.topics import FolderTopic, KafkaTopic, Topic
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming.ingest import start_database_ingest
from tickloom.streaming.publisher import SUBSCRIBE_ALL, Subscription
from tickloom.streaming.runner import QueryGroup

# Exit code for a job that completed but rejected records or found a table that failed reconciliation.
EXIT_BAD_DATA = 3

# Database credentials come from these environment variables, which keeps them off command lines.
DATABASE_CREDENTIALS = {"user": "DATABASE_USER", "password": "DATABASE_PASSWORD"}


def _get_topic(spark: SparkSession, args: Namespace) -> Topic:
    topic = (
        KafkaTopic.from_environment(spark, args.kafka)
        if args.kafka
        else FolderTopic(spark, args.topic_folder)
    )
    topic.check()
    return topic


def _ticks(
    spark: SparkSession, args: Namespace, period: Period | None = None
) -> DataFrame:
    if args.ticks:
        ticks = spark.read.schema(schemas.STORED_TICKS).parquet(args.ticks)
        return ticks.where(in_period("ts", period)) if period else ticks
    table = Warehouse(spark, args.warehouse).ticks
    return from_topic(table.scan(*period) if period else table.read())


def _get_tick_stream(spark: SparkSession, args: Namespace) -> GrowingTable:
    if args.ticks:
        return GrowingTable.of(
            stream_reader(spark, schemas.STORED_TICKS).parquet(args.ticks),
            partial(_ticks, spark, args),
        )
    return Warehouse(spark, args.warehouse).ticks.follow().transform(from_topic)


def _database(
    spark: SparkSession, args: Namespace, name: str | None = None
) -> DatabaseTable:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in DATABASE_CREDENTIALS.items()
        if env_var in os.environ
    }
    return DatabaseTable(spark, args.url, name or args.table, properties=credentials)


@contextmanager
def _managed_query_group(args: Namespace) -> Iterator[QueryGroup]:
    """Run the block's queries until drained or signaled, then stop gracefully so the job can still report."""
    with QueryGroup() as group:
        yield group
        if args.drain:
            group.drain()
            return
        stop_event = Event()
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: stop_event.set())
        group.wait(until=stop_event.is_set)


def _run_feed_job(
    start: Callable[..., Counter], spark: SparkSession, args: Namespace
) -> Counter:
    topic = _get_topic(spark, args)
    frames = read_landed_frames(spark, args.frames, args.frame_format, streaming=True)
    watchlists = (
        spark.read.schema(schemas.WATCHLISTS).parquet(args.watchlists)
        if args.watchlists
        else None
    )
    subscription = Subscription(args.kinds, watchlists)
    warehouse = Warehouse(spark, args.warehouse)
    with _managed_query_group(args) as group:
        counts = start(
            group, frames, topic, warehouse, args.interval, subscription, args.reports
        )
    return counts


def publish(spark: SparkSession, args: Namespace) -> Counter:
    """Stream landed feed frames to a topic as throttled JSON records."""
    return _run_feed_job(live.start_producer, spark, args)


def ingest(spark: SparkSession, args: Namespace) -> Counter:
    """Stream a topic into the tick table and the quarantine, and optionally straight into the bar tables."""
    records = _get_topic(spark, args).read_stream()
    warehouse = Warehouse(spark, args.warehouse)
    specs = BAR_SPECS if args.bars else ()
    with _managed_query_group(args) as group:
        counts = live.start_topic_to_bars(
            group, records, warehouse, specs, args.live, not args.drain, args.reports
        )
    return counts


def ingest_database(spark: SparkSession, args: Namespace) -> Counter:
    """Stream a topic into a table of a SQL database."""
    records = _get_topic(spark, args).read_stream()
    warehouse = Warehouse(spark, args.warehouse)
    counts = Counter()
    with _managed_query_group(args) as group:
        group.add(
            start_database_ingest(
                records, _database(spark, args), warehouse, args.live, counts
            )
        )
    return counts


def relay(spark: SparkSession, args: Namespace) -> Counter:
    """Run publish and ingest together; if one fails, both stop."""
    return _run_feed_job(live.start_feed_to_ticks, spark, args)


def maintain(spark: SparkSession, args: Namespace) -> None:
    """Keep the four bar tables current as ticks are stored."""
    with _managed_query_group(args) as group:
        live.start_bar_tables(
            group,
            _get_tick_stream(spark, args),
            Warehouse(spark, args.warehouse),
            paced=not args.drain,
        )


def sync_database(spark: SparkSession, args: Namespace) -> None:
    """Keep the four bar tables and their analytics current in a SQL database as ticks are stored."""
    ticks = _get_tick_stream(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    with _managed_query_group(args) as group:
        mirror.start_mirror(
            group,
            ticks,
            warehouse,
            partial(_database, spark, args),
            paced=not args.drain,
        )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Run live dashboards, alerts and monitors over a folder of append-only tables."""
    with _managed_query_group(args) as group:
        live.start_watchers(
            group, args.watchers, args.data, Warehouse(spark, args.warehouse)
        )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Read a topic from its start and store the records that are still missing."""
    loading.backfill(
        _get_topic(spark, args).read(), Warehouse(spark, args.warehouse), args.live
    )


def republish(spark: SparkSession, args: Namespace) -> None:
    """Write stored ticks to a topic."""
    _get_topic(spark, args).publish(codec.encode(_ticks(spark, args)), sequence="seq")


def load_database(spark: SparkSession, args: Namespace) -> Counter:
    """Append a topic's ticks to a table of a SQL database."""
    return loading.load_database(
        _get_topic(spark, args).read(), _database(spark, args), args.live
    )


def clean(spark: SparkSession, args: Namespace) -> None:
    """Split the ticks into those that pass the quality tests and those that fail."""
    loading.clean(_ticks(spark, args), args.warehouse)


def setup(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the bar tables from all ticks and show the size and freshness of every view."""
    views.set_up_dashboard(_ticks(spark, args), Warehouse(spark, args.warehouse)).show(
        truncate=False
    )


def refresh_bars(spark: SparkSession, args: Namespace) -> None:
    """Recompute a time range of the bar tables, by default from two hours ago to an hour ahead."""
    warehouse = Warehouse(spark, args.warehouse)
    now = datetime.now(UTC)
    start = args.start or now - 2 * HOUR
    end = args.end or now + HOUR
    ticks = _ticks(spark, args, Period(start, end))
    for spec in BAR_SPECS:
        refresh.refresh_range(ticks, warehouse, spec, start, end)


def repair(spark: SparkSession, args: Namespace) -> Counter:
    """Recompute bars with late ticks that missed the lookback window, and count the bars affected."""
    ticks = _ticks(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    return Counter(
        {
            spec.name: refresh.repair_late_bars(ticks, warehouse, spec).count()
            for spec in BAR_SPECS
        }
    )


def audit(spark: SparkSession, args: Namespace) -> Counter:
    """Validate the bar tables and reconcile them with the ticks."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = {spec.name: warehouse.bars(spec).read() for spec in BAR_SPECS}
    findings = quality.audit_bars(tables, _ticks(spark, args)).collect()
    for finding in findings:
        print(json.dumps(finding.asDict()))
    return Counter(errors=sum(not finding.reconciled for finding in findings))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact past tick partitions and the bar tables, finalize those days, and list obsolete folders."""
    warehouse = Warehouse(spark, args.warehouse)
    now = datetime.now(UTC)
    obsolete_folders = compaction.compact_date_partitions(
        warehouse.ticks, before=now.date()
    )
    for view in VIEWS:
        table = warehouse.bars(view.bars)
        table.compact()
        PeriodReader(warehouse, view).close_days(before=now)
        obsolete_folders += table.superseded()
    for folder in obsolete_folders:
        print(folder)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement over the bar tables and analytics views."""
    views.attach(Warehouse(spark, args.warehouse), tick_folder=args.ticks)
    _write_or_show(spark.sql(args.statement), args)


def period(spark: SparkSession, args: Namespace) -> None:
    """Read a time range of an analytics view from the stored bars, by default the last hour."""
    view = next(view for view in VIEWS if view.name == args.view)
    end = args.end or datetime.now(UTC)
    _write_or_show(
        PeriodReader(Warehouse(spark, args.warehouse), view).read(
            Period(args.start or end - HOUR, end)
        ),
        args,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a folder of captured tables."""
    _write_or_show(all_queries()[args.name](spark, args.data), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _moment(text: str) -> datetime:
    ts = datetime.fromisoformat(text)
    return ts if ts.tzinfo else ts.replace(tzinfo=UTC)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse",
        required=True,
        help="root folder of the stored tables and checkpoints",
    )


def _tick_options(parser: ArgumentParser) -> None:
    _warehouse_options(parser)
    parser.add_argument(
        "--ticks", help="a Parquet tick table to read instead of the warehouse's own"
    )


def _topic_options(parser: ArgumentParser) -> None:
    topic_group = parser.add_mutually_exclusive_group(required=True)
    topic_group.add_argument(
        "--kafka",
        metavar="TOPIC",
        help="a topic on the brokers in KAFKA_BOOTSTRAP_SERVERS",
    )
    topic_group.add_argument(
        "--topic-folder", help="a folder that stands in for a topic"
    )


def _decoding_options(parser: ArgumentParser) -> None:
    _topic_options(parser)
    parser.add_argument(
        "--live",
        action="store_true",
        help="also read the live feed's short keys and epoch times",
    )


def _feed_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--frames", required=True, help="folder in which feed frames land"
    )
    parser.add_argument(
        "--frame-format", choices=["parquet", "json"], default="parquet"
    )
    parser.add_argument(
        "--interval",
        type=_seconds,
        default=INTERVAL,
        help="seconds between records of one symbol",
    )
    parser.add_argument(
        "--kinds",
        nargs="+",
        choices=SUBSCRIBE_ALL.kinds,
        default=SUBSCRIBE_ALL.kinds,
        help="what to publish",
    )
    parser.add_argument(
        "--watchlists",
        help="Parquet table of the symbols to publish in each market session",
    )


def _report_options(parser: ArgumentParser) -> None:
    help_text = "keep status logs, also while nothing arrives"
    parser.add_argument(
        "--reports", action=BooleanOptionalAction, default=True, help=help_text
    )


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--drain",
        action="store_true",
        help="stop once the available input is processed",
    )


def _bar_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--bars",
        action="store_true",
        help="also keep the bar tables current, in place of `maintain`",
    )


def _database_options(parser: ArgumentParser) -> None:
    parser.add_argument("--url", required=True, help="JDBC address of the database")


def _table_options(parser: ArgumentParser) -> None:
    _database_options(parser)
    parser.add_argument("--table", default="stock_prices")


def _range_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start", type=_moment, help="ISO time, UTC unless it has an offset"
    )
    parser.add_argument("--end", type=_moment, help="ISO time, not included")


def _output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder to write the whole result to as Parquet"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        help="rows to print when there is no output folder",
    )


def _statement_options(parser: ArgumentParser) -> None:
    parser.add_argument("statement")


def _view_options(parser: ArgumentParser) -> None:
    parser.add_argument("view", choices=[view.name for view in VIEWS])


def _query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )


def _watcher_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "watchers",
        nargs="+",
        choices=live.WATCHERS,
        metavar="WATCHER",
        help="any of: %(choices)s",
    )


def _data_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds stock_prices.parquet and the other tables",
    )


COMMANDS = {
    publish: (
        _feed_options,
        _report_options,
        _topic_options,
        _warehouse_options,
        _stream_options,
    ),
    ingest: (
        _decoding_options,
        _bar_options,
        _report_options,
        _warehouse_options,
        _stream_options,
    ),
    ingest_database: (
        _decoding_options,
        _table_options,
        _warehouse_options,
        _stream_options,
    ),
    relay: (
        _feed_options,
        _report_options,
        _topic_options,
        _warehouse_options,
        _stream_options,
    ),
    maintain: (_tick_options, _stream_options),
    sync_database: (_tick_options, _database_options, _stream_options),
    watch: (_watcher_options, _data_options, _warehouse_options, _stream_options),
    backfill: (_decoding_options, _warehouse_options),
    republish: (_tick_options, _topic_options),
    load_database: (_decoding_options, _table_options),
    clean: (_tick_options,),
    setup: (_tick_options,),
    refresh_bars: (_tick_options, _range_options),
    repair: (_tick_options,),
    audit: (_tick_options,),
    compact: (_warehouse_options,),
    sql: (_statement_options, _tick_options, _output_options),
    period: (_view_options, _warehouse_options, _range_options, _output_options),
    query: (_query_options, _data_options, _output_options),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tickloom", description="Market tick ingestion and analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, option_groups in COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_options in option_groups:
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its counts as a line of JSON, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    counts = args.job(build_session(f"tickloom {args.job.__name__}"), args)
    if counts is None:
        return 0
    print(json.dumps(counts))
    return EXIT_BAD_DATA if counts["errors"] or counts["skipped"] else 0
