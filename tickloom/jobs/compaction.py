"""Compact a table's past date partitions from many small files into a few compressed ones.

New files are staged next to the table's partitions, with a manifest of the files they replace. Each partition is then
swapped using two renames; the next run completes an interrupted swap. Files appended during compaction are preserved.
Nothing is deleted: replaced files stay under `_compactions` until the owner's retention policy removes them.
"""

import math
from collections import defaultdict
from datetime import date
from itertools import accumulate
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, pmod, xxhash64

from tickloom.plans.frames import empty_dataframe
from tickloom.sources import files
from tickloom.sources.dated_table import DatedTable

# A partition is fragmented if it has more than ceil(partition size / SMALLEST_FILE_BYTES) files.
SMALLEST_FILE_BYTES = 32 * 2**20

# Each file is sorted by a single task, so it gets only enough rows to reach that size after shrinking by this ratio.
MIN_COMPACTION_RATIO = 2

_COMPACTION_DIR = "_compactions"


def get_partition_file_stats(table: DatedTable) -> DataFrame:
    """Return the current number of `files` and `bytes` per date partition, without opening any files."""
    if table.is_empty():
        return empty_dataframe(
            table.spark, f"{table.date} date, files bigint, bytes bigint"
        )
    listing = table.spark.read.format("binaryFile").load(table.path)
    return listing.groupBy(table.date).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def _rewrite_partitions(table: DatedTable, sizes: dict[str, int]) -> None:
    """Publish a compaction run for the partitions in `sizes` (bytes per date), using one task per output file."""
    df = table.read_dates(sizes.__contains__)
    file_counts = [
        math.ceil(size / (MIN_COMPACTION_RATIO * SMALLEST_FILE_BYTES))
        for size in sizes.values()
    ]
    layout = list(
        zip(
            map(date.fromisoformat, sizes),
            accumulate(file_counts[:-1], initial=0),
            file_counts,
            strict=True,
        )
    )
    layout_df = broadcast(
        table.spark.createDataFrame(
            layout, f"{table.date} date, _first int, _files int"
        )
    )
    partition_id = col("_first") + pmod(xxhash64(*table.identity), col("_files")).cast(
        "int"
    )
    repartitioned_df = df.join(layout_df, table.date).repartitionById(
        sum(file_counts), partition_id
    )
    sorted_df = repartitioned_df.drop("_first", "_files").sortWithinPartitions(
        table.date, *table.sort_by, table.time
    )
    writer = sorted_df.write.partitionBy(table.date).option("compression", "zstd")
    staged_run = files.WrittenFolder(
        table.spark, writer, f"{table.path}/{_COMPACTION_DIR}"
    )

    source_files = defaultdict(list)
    for path in df.inputFiles():
        partition, file_name = path.split("/")[-2:]
        source_files[partition].append(file_name)
    for partition, file_names in source_files.items():
        staged_run.add_subfolder(partition)
        files.write_text(
            table.spark, f"{staged_run.path}/sources/{partition}", "\n".join(file_names)
        )
    staged_run.add_subfolder("replaced")
    staged_run.publish(uuid4().hex)


def _swap_partition_files(table: DatedTable, run_dir: str, partition: str) -> None:
    """Replace a partition's source files with a run's compacted files. Safe to retry after a partial swap."""
    spark = table.spark
    live = f"{table.path}/{partition}"
    staged = f"{run_dir}/{partition}"
    backup = f"{run_dir}/replaced/{partition}"
    if not files.exists(spark, backup):
        files.move_into_place(spark, live, backup)
    if files.exists(spark, live):
        files.move_children(spark, staged, live)
    else:
        files.move_into_place(spark, staged, live)
    source_files = files.read_text(spark, f"{run_dir}/sources/{partition}").split("\n")
    files.move_children(
        spark,
        backup,
        live,
        set(files.list_children(spark, backup)) - set(map(unquote, source_files)),
    )


def _finish_pending_runs(table: DatedTable) -> None:
    for run_id in files.list_children(table.spark, f"{table.path}/{_COMPACTION_DIR}"):
        run_dir = f"{table.path}/{_COMPACTION_DIR}/{run_id}"
        if not files.exists(table.spark, f"{run_dir}/done"):
            for partition in files.list_children(table.spark, f"{run_dir}/sources"):
                _swap_partition_files(table, run_dir, partition)
            files.make_folder(table.spark, f"{run_dir}/done")


def compact_date_partitions(table: DatedTable, before: date) -> list[str]:
    """Compact fragmented partitions older than `before`, and return the folders that contain only replaced files.

    Rows are unchanged, and the partitions still accept late data. A concurrent read may fail or miss a partition
    while it is being swapped, so run this off-peak.
    """
    is_fragmented = (col(table.date) < before) & (
        col("files") > ceil(col("bytes") / SMALLEST_FILE_BYTES)
    )
    _finish_pending_runs(table)
    # Output sizes are unknown until written, so a partition that shrinks a lot is compacted again into fewer files.
    while sizes := dict(
        get_partition_file_stats(table)
        .where(is_fragmented)
        .select(col(table.date).cast("string"), "bytes")
        .collect()
    ):
        _rewrite_partitions(table, sizes)
        _finish_pending_runs(table)
    return [
        f"{table.path}/{_COMPACTION_DIR}/{run_id}"
        for run_id in files.list_children(
            table.spark, f"{table.path}/{_COMPACTION_DIR}"
        )
    ]
