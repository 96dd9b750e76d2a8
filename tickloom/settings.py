"""Session configuration for tuning the library. These settings do not affect query results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SLICE_ROWS = "spark.tickloom.slice.rows"
SLICE_SECONDS = "spark.tickloom.slice.seconds"
REPLAY_BATCH_ROWS = "spark.tickloom.replay.batchRows"
JDBC_URL = "spark.tickloom.jdbc.url"

# Unlike the default INT96, this encoding has column statistics, so time filters skip row groups.
TIMESTAMP_STATS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def positive_int(spark: SparkSession, key: str, default: int) -> int:
    """Read a positive integer setting, falling back to `default` when it is unset."""
    value = int(spark.conf.get(key, str(default)))
    if value < 1:
        raise ValueError(f"{key} must be at least 1, not {value}")
    return value


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
