"""File and directory operations for Hadoop-compatible file systems.

Like Spark's streaming checkpoints, these operations rely on atomic renames.
"""

from collections import deque
from collections.abc import Iterable
from contextlib import closing
from typing import Self
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tickloom.settings import shuffle_partitions

BATCH_BYTES_PER_TASK = 128 * 2**20


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return sorted entry names, excluding hidden ones that Spark ignores, or an empty list if `path` is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    names = (
        (entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else ()
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move_into_place(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or directory to `path`, which must not already exist."""
    fs, target = _resolve_hadoop_path(spark, path)
    _, source = _resolve_hadoop_path(spark, draft)
    # If a concurrent writer creates the target after the check, the rename succeeds but nests the source inside it.
    if (
        fs.exists(target)
        or not fs.rename(source, target)
        or exists(spark, f"{path}/{source.getName()}")
    ):
        raise OSError(f"cannot move {draft} to {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file to `path`, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def move_children(
    spark: SparkSession, source: str, target: str, names: Iterable[str] | None = None
) -> None:
    """Move the named entries (all non-hidden ones by default) from `source` to `target`, creating it if needed."""
    make_folder(spark, target)
    for name in list_children(spark, source) if names is None else names:
        move_into_place(spark, f"{source}/{name}", f"{target}/{name}")


class HighWaterMark:
    """A persisted, monotonically increasing value, such as a job's progress. Supports one writer at a time."""

    KEPT_VALUES = 64

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._written: deque[str] = deque()

    def read(self) -> int | None:
        """Return the current value, or None if it was never set."""
        return max(map(int, list_children(self._spark, self._path)), default=None)

    def advance(self, value: int) -> None:
        """Advance to at least `value`, deleting all but the latest `KEPT_VALUES` files written by this instance."""
        if (current := self.read()) is not None and current >= value:
            return
        staging_path = f"{self._path}/_draft-{uuid4().hex}"
        path = f"{self._path}/{value}"
        write_text(self._spark, staging_path, str(value))
        move_into_place(self._spark, staging_path, path)
        self._written.append(path)
        if len(self._written) > self.KEPT_VALUES:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, self._written.popleft())
            fs.delete(hadoop_path, False)

    def sql(self) -> str:
        """Return a scalar subquery that reads the high-water mark at query time."""
        make_folder(self._spark, self._path)
        return f"(SELECT max(bigint(value)) FROM {file_relation_sql('text', self._path, ignoreMissingFiles='true')})"


def file_relation_sql(file_format: str, path: str, **options: str) -> str:
    """Build a SQL relation over a directory. Spark re-lists its files for every statement, even through a view."""
    options_sql = ", ".join(f"'{key}' = '{value}'" for key, value in options.items())
    return f"{file_format}.`{path.replace('`', '``')}`" + (
        f" WITH ({options_sql})" if options else ""
    )


def stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a file stream reader that caps the micro-batch size to bound the input per task."""
    # Files can become visible long after they were written; raise maxFileAge so they are not skipped.
    options = {
        "maxBytesPerTrigger": BATCH_BYTES_PER_TASK * shuffle_partitions(spark),
        "maxFileAge": "30d",
    }
    return spark.readStream.schema(schema).options(**options)


class WrittenFolder:
    """A Parquet directory that is written to a hidden staging path and then published atomically.

    Only the instance that wrote a directory can discard it.
    """

    def __init__(self, spark: SparkSession, writer: DataFrameWriter, parent: str):
        self._spark, self._parent = spark, parent
        self._path = f"{parent}/_draft-{uuid4().hex}"
        writer.parquet(self._path)

    @property
    def path(self) -> str:
        """The directory's current path."""
        return self._path

    def add_subfolder(self, name: str) -> None:
        """Ensure that the named subdirectory exists, even if it is empty."""
        make_folder(self._spark, f"{self._path}/{name}")

    def publish(self, name: str) -> Self:
        """Publish the directory by renaming it to `name`, which must not already exist."""
        move_into_place(self._spark, self._path, f"{self._parent}/{name}")
        self._path = f"{self._parent}/{name}"
        return self

    def discard(self) -> None:
        """Delete the directory written by this instance."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)
