"""Replay recorded tables through streaming jobs in arrival order."""

import math
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, spark_partition_id

from tickloom import settings
from tickloom.plans.scratch import new_scratch_path
from tickloom.sources import files
from tickloom.sources.growing import GrowingTable
from tickloom.sources.inputs import InputTable
from tickloom.streaming.runner import QueryGroup

BATCH_ROWS_PER_TASK = 2_000_000
MIN_ROWS_PER_TASK = 5000


def _write_parts(df: DataFrame, arrival_column: str, path: str) -> None:
    """Range-partition by arrival time and the first column, and write numbered parts with one file per task."""
    spark = df.sparkSession
    num_rows = max(df.count(), 1)
    max_tasks = settings.shuffle_partitions(spark)
    num_parts = math.ceil(
        num_rows
        / settings.positive_int(
            spark, settings.REPLAY_BATCH_ROWS, BATCH_ROWS_PER_TASK * max_tasks
        )
    )
    tasks_per_part = min(max_tasks, math.ceil(num_rows / num_parts / MIN_ROWS_PER_TASK))
    ranged_df = df.repartitionByRange(
        num_parts * tasks_per_part, arrival_column, df.columns[0]
    )
    with settings.overridden(spark, settings.TIMESTAMP_STATS_CONF):
        ranged_df.withColumn(
            "part", floor(spark_partition_id() / tasks_per_part)
        ).write.partitionBy("part").parquet(path)


class Replay:
    """Replays a recorded table as a `stream` of bounded-size micro-batches in arrival order.

    The source files are unordered, so the table is first split into parts by arrival time and id. The parts are
    released to the stream one at a time, and `table` provides batch reads of those released so far.
    """

    def __init__(self, spark: SparkSession, table: InputTable, data_dir: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, f"replay-{table.name}")
        _write_parts(
            table.read(spark, data_dir), table.arrival, f"{self._folder}/waiting"
        )
        part_names = files.list_children(spark, f"{self._folder}/waiting")
        self._waiting = deque(
            sorted(int(name.removeprefix("part=")) for name in part_names)
        )

        released_dir = f"{self._folder}/released"
        files.make_folder(spark, released_dir)
        self.stream = spark.readStream.schema(table.schema).parquet(f"{released_dir}/*")
        self.table = GrowingTable.of(
            self.stream,
            lambda: spark.read.schema(table.schema).parquet(
                released_dir, recursiveFileLookup=True
            ),
        )

    def release(self) -> bool:
        """Release the next part to the stream. Return False if none is pending."""
        if not self._waiting:
            return False
        part = self._waiting.popleft()
        files.move_into_place(
            self._spark,
            f"{self._folder}/waiting/part={part}",
            f"{self._folder}/released/{part}",
        )
        return True


@contextmanager
def playing(*replays: Replay) -> Iterator[QueryGroup]:
    """Yield a group to add queries to. On exit, run the replays to completion and stop the queries."""
    with QueryGroup() as group:
        yield group
        group.drain()
        while any([replay.release() for replay in replays]):
            group.drain()
