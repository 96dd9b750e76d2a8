"""Pairwise statistics between symbols' series via block matrix multiplication, avoiding one row per symbol pair.

Symbols are indexed and split into blocks. A tile is a pair of blocks; its tasks stream the blocks' values
one time chunk (`stretch`) at a time and keep only a fixed-size matrix of sums.
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    floor,
    lit,
    pmod,
    struct,
    when,
)

from tickloom.kernels import moments
from tickloom.plans.scratch import materialize
from tickloom.plans.timeline import RunningAggregate, Timeline

BLOCK_SYMBOLS = 512
CHUNK_ROWS = 1024
# Maximum number of entries in one time chunk of a tile. They take about as many bytes as the tile's sums.
TASK_ENTRIES = 2 * BLOCK_SYMBOLS * CHUNK_ROWS
STRIP_SUMS_SCHEMA = "task int, left bigint, right bigint, offset bigint, sums binary"


def _with_row_index(rows: DataFrame, index_col: str) -> DataFrame:
    """Add a zero-based index to distinct rows, in sorted order."""
    timeline = Timeline.of_events(
        rows.withColumn("all", lit(0)), rows.columns, keys=["all"]
    )
    return timeline.running(rank=RunningAggregate("sum", lit(1))).rows.select(
        *rows.columns, (col("rank") - 1).alias(index_col)
    )


@dataclass(frozen=True)
class SeriesMatrix:
    """A sparse matrix with one column per symbol.

    `entries` has columns `row`, `symbol` and `value`. `symbols` maps each of the `size` symbols to a zero-based
    `node` index, in sorted order. Each task processes a tile's time chunks up to about `task_entries` values.
    """

    entries: DataFrame
    symbols: DataFrame
    size: int
    width: int
    task_entries: int = TASK_ENTRIES

    @classmethod
    def of(
        cls, entries: DataFrame, min_entries: int, block_symbols: int = BLOCK_SYMBOLS
    ) -> Self:
        """Build the matrix from the symbols that have at least `min_entries` values."""
        entries = materialize(entries)
        symbols = materialize(
            entries.groupBy("symbol")
            .count()
            .where(col("count") >= min_entries)
            .select("symbol")
        )
        size = symbols.count()
        return cls(
            entries, _with_row_index(symbols, "node"), size, min(size, block_symbols)
        )

    def _shares(self, indexed: DataFrame) -> tuple[DataFrame, int]:
        """Return the `task` per tile and time chunk, with the tile's `first_task`/`last_task`, and the task count."""
        sizes = indexed.groupBy("stretch", "block").count()
        pairs = sizes.toDF("stretch", "left", "left_size").join(
            sizes.toDF("stretch", "right", "right_size"), "stretch"
        )
        load = col("left_size") + when(
            col("left") < col("right"), col("right_size")
        ).otherwise(0)
        tile = Window.partitionBy("left", "right")
        partition = floor(
            (F.sum(load).over(tile.orderBy("stretch")) - load) / self.task_entries
        ).alias("part")
        chunks = materialize(
            pairs.where(col("left") <= col("right")).select(
                "left", "right", "stretch", partition
            )
        )
        tasks = chunks.drop("stretch").distinct()
        task_bounds = {
            "first_task": F.min("task").over(tile),
            "last_task": F.max("task").over(tile),
        }
        return (
            chunks.join(_with_row_index(tasks, "task"), tasks.columns).withColumns(
                task_bounds
            ),
            tasks.count(),
        )

    def tiles(self) -> GroupedData:
        """Compute partial sums with `kernels.moments`, grouped by tile strip, for tiles on or above the diagonal.

        A block is paired only with blocks that have values in the same time chunk. Each tile is reduced in as many
        strips as it had tasks, so more symbols or a longer history increase the task count rather than the task size.
        """
        cell_index = (
            pmod("row", lit(CHUNK_ROWS)) * self.width + col("node") % self.width
        ).cast("int")
        block = floor(col("node") / self.width)
        chunk = floor(col("row") / CHUNK_ROWS)
        indexed = self.entries.join(self.symbols, "symbol").withColumns(
            {"block": block, "stretch": chunk}
        )
        panel = collect_list(
            struct(cell_index.alias("cells"), col("value").alias("values"))
        )
        assignments, num_tasks = self._shares(indexed)
        block_tasks = assignments.withColumn(
            "block", explode(array_distinct(array("left", "right")))
        )
        return (
            indexed.groupBy("block", "stretch")
            .agg(panel.alias("panel"))
            .join(block_tasks, ["block", "stretch"])
            .select(*block_tasks.drop("part").columns, "panel.cells", "panel.values")
            .repartitionById(num_tasks, col("task").cast("int"))
            .sortWithinPartitions("left", "right", "stretch", "block")
            .mapInArrow(partial(moments.multiply, self.width), STRIP_SUMS_SCHEMA)
            .repartitionById(num_tasks, "task")
            .groupBy("task")
        )
