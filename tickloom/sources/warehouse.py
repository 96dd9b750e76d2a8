"""The standard layout of stored tables under one root folder."""

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import SparkSession

from tickloom import schemas
from tickloom.operators.bars import BAR_KEY, BarSpec
from tickloom.plans.frames import empty_dataframe
from tickloom.sources.dated_table import DatedTable
from tickloom.sources.files import HighWaterMark
from tickloom.sources.keyed_table import KeyedTable


@lru_cache(maxsize=16)
def _infer_bar_schema(spark: SparkSession, kind: BarSpec) -> str:
    return schemas.to_ddl(
        dict(kind(empty_dataframe(spark, schemas.STORED_TICKS)).dtypes)
    )


@dataclass(frozen=True)
class Warehouse:
    """Provides the tick, quarantine and bar tables, and the checkpoint locations of the jobs that populate them."""

    spark: SparkSession
    root: str

    @property
    def ticks(self) -> DatedTable:
        """Ticks decoded from the topic."""
        return DatedTable(
            self.spark, f"{self.root}/ticks", schemas.TOPIC_TICKS, schemas.RECORD_ID
        )

    @property
    def quarantine(self) -> DatedTable:
        """Topic records that could not be decoded into valid ticks."""
        path = f"{self.root}/quarantine"
        return DatedTable(
            self.spark,
            path,
            schemas.REJECTED_RECORDS,
            schemas.RECORD_ID,
            "sent_at",
            "sent_date",
        )

    def bars(self, kind: BarSpec) -> KeyedTable:
        """Return the bar table for the given spec."""
        return KeyedTable(
            self.spark,
            f"{self.root}/{kind.name}",
            _infer_bar_schema(self.spark, kind),
            BAR_KEY,
            time="ts",
        )

    def rebuilt_at(self, kind: BarSpec) -> HighWaterMark:
        """Return the high-water mark (arrival microseconds) up to which the bars include every tick, however late."""
        return HighWaterMark(self.spark, f"{self.root}/marks/{kind.name}/rebuilt_at")

    def refreshed_at(self, kind: BarSpec) -> HighWaterMark:
        """Return the high-water mark (arrival microseconds) up to which the bars have been refreshed."""
        return HighWaterMark(self.spark, f"{self.root}/marks/{kind.name}/refreshed_at")

    def checkpoint(self, job: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/checkpoints/{job}"
