"""Append-only Parquet tables partitioned by date, such as the tick table and its quarantine table."""

import secrets
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import avg, broadcast, col, spark_partition_id
from pyspark.sql.types import StructType

from tickloom.functions.time import (
    MICROSECOND,
    MINUTE,
    Period,
    bucket_index,
    get_covering_periods,
    in_any_period,
    utc_date,
)
from tickloom.plans.frames import (
    MAX_BROADCAST_ROWS,
    cached,
    empty_dataframe,
    join_null_safe,
)
from tickloom.sources import files
from tickloom.sources.growing import GrowingTable
from tickloom.sources.restarts import BatchSink, make_idempotent_sink

# Width of the time buckets used to co-locate rows in output files.
WRITE_SPAN = 15 * MINUTE

# Below this average row count per file, avoiding small files justifies a shuffle.
MIN_FILE_ROWS = 100_000


def rebalance_by_time(df: DataFrame, time_column: str) -> DataFrame:
    """Rebalance rows by time bucket regardless of input order, splitting large buckets and coalescing small ones."""
    return (
        df.withColumn("_span", bucket_index(time_column, WRITE_SPAN))
        .hint("rebalance", "_span")
        .drop("_span")
    )


def needs_rebalance(df: DataFrame, time_column: str) -> bool:
    """Check whether a date-partitioned write without a shuffle would produce small files. Reads only `time_column`."""
    rows_per_file = df.groupBy(spark_partition_id(), utc_date(time_column)).count()
    return (rows_per_file.agg(avg("count")).collect()[0][0] or 0) < MIN_FILE_ROWS


def date_partitioned_writer(
    df: DataFrame, time_column: str, date_column: str, sort_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer partitioned by `date_column`, derived as the UTC date of `time_column`.

    Sorting lets later scans that filter on the `sort_by` columns skip most of each file.
    """
    return (
        df.withColumn(date_column, utc_date(time_column))
        .sortWithinPartitions(date_column, *sort_by)
        .write.partitionBy(date_column)
    )


def make_date_filter(period: Period) -> Callable[[str], bool]:
    """Return a predicate that checks whether an ISO-formatted UTC date overlaps `period`."""
    first_date, last_date = (
        ts.astimezone(UTC).date().isoformat()
        for ts in (period.start, period.end - MICROSECOND)
    )
    return lambda day: first_date <= day <= last_date


@dataclass(frozen=True)
class DatedTable:
    """A date-partitioned table keyed by the `identity` columns. Supports one writer at a time.

    Disable `rebalance` to write without a shuffle when `needs_rebalance` is false for the source.
    """

    spark: SparkSession
    path: str
    schema: str
    identity: Sequence[str]
    time: str = "ts"
    date: str = "tick_date"
    sort_by: Sequence[str] = ()
    rebalance: bool = True

    @property
    def dated_schema(self) -> str:
        """The read schema: the data columns plus the date partition column."""
        return f"{self.schema}, {self.date} date"

    def create(self) -> None:
        """Create the table if it does not exist."""
        files.make_folder(self.spark, self.path)

    def is_empty(self) -> bool:
        """Return True if the table has no data."""
        return not files.list_children(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows, including the date partition column."""
        if self.is_empty():
            return empty_dataframe(self.spark, self.dated_schema)
        return self.spark.read.schema(self.dated_schema).parquet(self.path)

    def read_dates(self, date_filter: Callable[[str], bool]) -> DataFrame:
        """Read the partitions whose ISO date matches `date_filter`, without listing files in other partitions."""
        partition_names = files.list_children(self.spark, self.path)
        partition_paths = [
            f"{self.path}/{name}"
            for name in partition_names
            if date_filter(name.removeprefix(f"{self.date}="))
        ]
        if not partition_paths:
            return empty_dataframe(self.spark, self.dated_schema)
        return (
            self.spark.read.schema(self.dated_schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )

    def read_stream(self) -> DataFrame:
        """Stream all existing rows, followed by newly appended rows."""
        self.create()
        return files.stream_reader(self.spark, self.dated_schema).parquet(self.path)

    def read_periods(self, periods: Sequence[Period]) -> DataFrame:
        """Read the rows within `periods`, scanning only the overlapping date partitions."""
        predicates = [make_date_filter(period) for period in periods]
        return self.read_dates(
            lambda day: any(predicate(day) for predicate in predicates)
        ).where(in_any_period(self.time, periods))

    def follow(self) -> GrowingTable:
        """Expose the table as a stream with batch access to its history."""
        return GrowingTable(self.read_stream(), self.read_periods)

    def scan(
        self, start: datetime, end: datetime, symbols: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the rows in the time range [start, end), optionally filtered to `symbols`."""
        df = self.read_periods([Period(start, end)])
        return df if symbols is None else df.where(col("symbol").isin(*symbols))

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if needed. Casts to the table schema and drops extra columns."""
        conformed_df = df.select(
            *(
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            )
        )
        output_df = (
            rebalance_by_time(conformed_df, self.time)
            if self.rebalance
            else conformed_df
        )
        writer = date_partitioned_writer(output_df, self.time, self.date, self.sort_by)
        # A random attempt ID prevents this job from committing task files left behind by a killed job.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
        )
        writer.mode("append").parquet(self.path)

    def missing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not yet in the table. `df` only needs the `identity` columns."""
        return join_null_safe(
            df, self.read().select(*self.identity), self.identity, "left_anti"
        )

    def merge(self, df: DataFrame) -> None:
        """Insert only the rows whose key is not yet in the table, making repeated loads idempotent."""
        self.append(self.missing(df))

    def merge_batch(self, batch_df: DataFrame) -> None:
        """Like `merge`, but optimized for a batch that is small relative to the table.

        Only the periods covering the batch are scanned. If its row count is within the broadcast limit, a
        semi join also filters out existing rows with non-matching timestamps before the shuffle.
        """
        if self.is_empty():
            self.append(batch_df)
            return
        with cached(batch_df):
            existing_df = self.read_periods(
                get_covering_periods(batch_df, self.time, MICROSECOND)
            )
            if batch_df.count() <= MAX_BROADCAST_ROWS:
                existing_df = existing_df.join(
                    broadcast(batch_df.select(self.time).distinct()),
                    self.time,
                    "left_semi",
                )
            self.append(
                join_null_safe(
                    batch_df,
                    existing_df.select(*self.identity),
                    self.identity,
                    "left_anti",
                )
            )

    def appender(self) -> BatchSink:
        """Return an exactly-once micro-batch sink for a single run of a streaming query.

        Unlike Spark's file sink, it writes a plain directory that batch jobs can also append to.
        """
        self.create()
        return make_idempotent_sink(self.merge_batch, self.append)
