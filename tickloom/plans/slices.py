"""Range partitioning of hot keys into ordered slices of roughly equal size."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from tickloom import settings
from tickloom.plans.frames import join_null_safe

SLICE = "_slice"
IS_SPLIT = "_is_cut"

MIN_SLICE_ROWS = 50_000
MAX_SLICE_ROWS = 1_000_000
MAX_SLICES = 500_000
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 20


def _rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the row count at which a key causes a straggler. Defaults to the mean partition size, clamped."""
    rows_per_partition = max(
        total_rows // settings.shuffle_partitions(spark), MIN_SLICE_ROWS
    )
    return settings.positive_int(
        spark, settings.SLICE_ROWS, min(rows_per_partition, MAX_SLICE_ROWS)
    )


def _rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    """Return the target slice size, aiming for several slices per task and at most `MAX_SLICES` in total."""
    return max(
        _rows_per_task(spark, total_rows // SLICES_PER_TASK),
        total_rows // MAX_SLICES + 1,
    )


def find_split_points(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> pa.Table | None:
    """Return sorted split points for each key larger than a slice, or None if there are no hot keys.

    Split points are sampled from the full sort key, including tie-breakers, so rows sharing a timestamp can
    also be split. They affect only load balancing, not results. There is one split point per slice, so at
    most about `MAX_SLICES` regardless of input size, which bounds the data collected to the driver here and
    broadcast by `assign_slices`.
    """
    spark = rows.sparkSession
    total_rows = rows.count()
    slice_size = _rows_per_slice(spark, total_rows)
    if total_rows <= SLICES_PER_TASK * slice_size:
        return None
    stride = min(SAMPLES_PER_SLICE, slice_size)
    split_points = (
        rows.select(*keys, struct(*order).alias("cut"))
        .sample(fraction=stride / slice_size, seed=0)
        .withColumn("rank", row_number().over(Window.partitionBy(*keys).orderBy("cut")))
        .where(col("rank") % stride == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_set("cut")).alias("_cuts"), count("*").alias("_wanted"))
        .toArrow()
    )
    max_key_rows = slice_size * (pc.max(split_points["_wanted"]).as_py() or 0)
    return split_points if max_key_rows >= _rows_per_task(spark, total_rows) else None


def has_duplicate_split_points(split_points: pa.Table) -> bool:
    """Return whether any split points coincide, meaning that duplicates of one value exceed the slice size."""
    return pc.any(
        pc.less(pc.list_value_length(split_points["_cuts"]), split_points["_wanted"])
    ).as_py()


def assign_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], split_points: pa.Table
) -> DataFrame:
    """Add each row's slice index and a flag for whether its key was split, without a shuffle.

    The slice index is the number of the key's split points that precede the row. It is found by a binary search
    unrolled into one projection per step, which keeps it within Spark's code generation.
    """
    lookup = rows.sparkSession.createDataFrame(split_points.select([*keys, "_cuts"]))
    rows = join_null_safe(rows, broadcast(lookup), keys, "left")
    rows = rows.withColumns({SLICE: lit(0), IS_SPLIT: col("_cuts").isNotNull()})
    max_split_points = pc.max(pc.list_value_length(split_points["_cuts"])).as_py()
    for bit in reversed(range(max_split_points.bit_length())):
        candidate = col(SLICE) + (1 << bit)
        is_after_split = get("_cuts", candidate - 1) < struct(*order)
        rows = rows.withColumn(
            SLICE, when(is_after_split, candidate).otherwise(col(SLICE))
        )
    return rows.drop("_cuts")
