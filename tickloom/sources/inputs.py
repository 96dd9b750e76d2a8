"""Captured market data inputs: Parquet tables in a single directory, and raw frames landed as text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.sources.files import stream_reader
from tickloom.sources.growing import GrowingTable


@dataclass(frozen=True)
class InputTable:
    """An input table with an explicit schema and an optional arrival timestamp column."""

    name: str
    schema: str
    arrival: str | None = None

    def path(self, data_dir: str) -> str:
        """Return the table path, which may be a single file or a directory."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream the table's existing files in bounded micro-batches, followed by any new files."""
        # The file stream source only accepts a single file if its path is a glob pattern.
        return stream_reader(spark, self.schema).parquet(
            f"{data_dir}/{{{self.name}}}.parquet"
        )

    def follow(self, spark: SparkSession, data_dir: str) -> GrowingTable:
        """Expose the table as a stream with batch access to its history."""
        return GrowingTable.of(
            self.read_stream(spark, data_dir), lambda: self.read(spark, data_dir)
        )


TICKS = InputTable("stock_prices", schemas.STORED_TICKS, "ingested_at")
RECORDS = InputTable("topic_records", schemas.RECORDS, "sent_at")
FRAMES = InputTable("feed_frames", schemas.FRAMES, "received_at")
TRADES = InputTable("market_trades", schemas.TRADES, "received_at")
QUOTES = InputTable("market_quotes", schemas.QUOTES, "received_at")
WATCHLISTS = InputTable("watchlists", schemas.WATCHLISTS)
TICK_HISTORY = InputTable("tick_history", schemas.STORED_TICKS, "ingested_at")
CORPORATE_ACTIONS = InputTable("corporate_actions", schemas.CORPORATE_ACTIONS)
INPUTS = (
    TICKS,
    RECORDS,
    FRAMES,
    TRADES,
    QUOTES,
    WATCHLISTS,
    TICK_HISTORY,
    CORPORATE_ACTIONS,
)

# The tick table pruned to the columns needed for bars, so replays do not copy unused columns.
SLIM_TICKS = InputTable(TICKS.name, schemas.SLIM_TICKS, TICKS.arrival)


def read_landed_frames(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    streaming: bool = False,
) -> DataFrame:
    """Read Parquet or JSON Lines frames from a feed client's landing directory, as a batch or a stream."""
    reader = (
        stream_reader(spark, schemas.FRAMES)
        if streaming
        else spark.read.schema(schemas.FRAMES)
    )
    return (
        reader.format(file_format).load(path).dropna(subset=["frame_id", "received_at"])
    )
