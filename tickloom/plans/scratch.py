"""Checkpoints and temporary tables on shared storage that survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickloom.settings import CHECKPOINT_DIR
from tickloom.sources.files import WrittenFolder

Store = Callable[[DataFrame], DataFrame]


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory from `spark.checkpoint.dir`, falling back to the SparkContext's.

    It may be unset only in local mode, where it defaults to a temporary directory.
    """
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/tickloom/{label}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, for repeated reads or iterative algorithms."""
    spark = rows.sparkSession
    root = get_checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return rows.checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to a temporary Parquet table on shared storage and reads it back.

    Unlike checkpoints, these tables are compressed and support column pruning. They are deleted when the context
    exits, so materialize any result that is needed afterwards.
    """
    base_dir = f"{get_checkpoint_root(spark)}/tickloom"
    with ExitStack() as cleanup:

        def store(rows: DataFrame) -> DataFrame:
            name = f"{label}-{uuid4().hex}"
            table = WrittenFolder(
                spark, rows.write.option("compression", "zstd"), base_dir
            ).publish(name)
            cleanup.callback(table.discard)
            return spark.read.schema(rows.schema).parquet(f"{base_dir}/{name}")

        yield store
