"""Upserts on plain Parquet, which has no MERGE.

Every write adds one versioned, date-partitioned folder:

- `snapshot=N` holds the whole table;
- `changes=N` holds the rows of one upsert, which are merged with older rows on read;
- `compacted=N` holds a full copy of the date partitions affected by the changes up to version N.

An upsert therefore writes only its own rows, and a compaction only the changed partitions. Files are immutable, which
keeps readers safe while a stream is writing. A deleted key is kept as a tombstone row marked `deleted`, so a key's row
with the highest version is always its current one, regardless of which older folders remain.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, lit
from pyspark.sql.types import StructType

from tickloom.functions.time import Period, in_period
from tickloom.plans.frames import empty_dataframe, join_null_safe, stack, top_n_per_key
from tickloom.sources import files
from tickloom.sources.dated_table import (
    date_partitioned_writer,
    rebalance_by_time,
    make_date_filter,
)

SNAPSHOT = "snapshot"
COMPACTED = "compacted"
CHANGES = "changes"
DATE_COLUMN = "date"

# A schema-only folder that lets SQL infer the columns of a table that is still empty.
BLANK = "blank"

# Compact after every upsert whose version is a multiple of this number, to bound read amplification.
COMPACT_EVERY = 64

# Retain superseded folders for this many further compactions so that in-flight reads can finish.
KEPT_COMPACTIONS = 3


@dataclass
class _Partition:
    """The folders of one date partition: its latest full copy, if any, and the changes written since."""

    base: str | None = None
    changes: list[str] = field(default_factory=list)


class KeyedTable:
    """A table with one row per key. `time` is an optional key column to partition by.

    Writers may run concurrently, such as a repair alongside a running stream; the last to finish wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.time = time
        self.columns = StructType.fromDDL(schema).names
        self._stored_schema = f"{schema}, deleted boolean"
        self._written: dict[str, files.WrittenFolder] = {}
        self._retired: deque[list[files.WrittenFolder]] = deque()

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to a period. Partitions without changes need no merge."""
        partitions = self._partitions(self._folders())
        if period:
            partitions = {
                day: partitions[day]
                for day in filter(make_date_filter(period), partitions)
            }
        df = self._current(partitions)
        return df.where(in_period(self.time, period)) if period else df

    def read_dates(self, date_filter: Callable[[str], bool]) -> DataFrame:
        """Read the current rows of the partitions whose ISO date satisfies `date_filter`."""
        return self._current(
            {
                day: part
                for day, part in self._partitions(self._folders()).items()
                if date_filter(day)
            }
        )

    def versions(self) -> dict[str, int]:
        """Return the version of the latest write to each date partition."""
        partitions = self._partitions(self._folders())
        return {
            day: _parse_folder_number([*part.changes, part.base][0])
            for day, part in partitions.items()
        }

    def sql(self) -> str:
        """Return a SQL query for the rows current at execution time. Unlike `read`, it also scans superseded folders."""
        if not files.exists(self.spark, f"{self.path}/{BLANK}"):
            files.WrittenFolder(
                self.spark,
                empty_dataframe(self.spark, self._stored_schema).write,
                self.path,
            ).publish(BLANK)
        relation = files.file_relation_sql(
            "parquet", self.path, recursiveFileLookup="true", ignoreMissingFiles="true"
        )
        folder = (
            "substring_index(substring_index(_metadata.file_path, '/', -3), '/', 1)"
        )
        version = f"bigint(substring_index({folder}, '=', -1))"
        row_number = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {version} DESC, deleted)"
        columns = ", ".join(self.columns)
        return f"SELECT {columns} FROM (SELECT *, {row_number} AS _place FROM {relation}) WHERE _place = 1 AND NOT deleted"

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the table's contents with `df`."""
        dfs = [self._present(df)]
        if partitions := self._partitions(self._folders()):
            removed_df = join_null_safe(
                self._stored(partitions), df.select(*self.keys), self.keys, "left_anti"
            )
            dfs.append(self._deleted(removed_df))
        self._write(SNAPSHOT, stack(dfs))

    def upsert(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Atomically insert or update rows by key. Keys in `replacing` that are missing from `df` are deleted."""
        df = self._present(df)
        if not self._written and not self._folders():
            self._write(SNAPSHOT, df, number=1)
            return
        dfs = [df] if replacing is None else [df, self._deleted(replacing)]
        if self._write(CHANGES, stack(dfs)) % COMPACT_EVERY == 0:
            self.compact()

    def compact(self) -> None:
        """Merge changes into their partitions, and delete this instance's superseded folders once past retention."""
        folders = self._folders()
        changed = {
            day: part for day, part in self._partitions(folders).items() if part.changes
        }
        if not changed:
            return
        self._write(
            COMPACTED,
            self._merged(changed),
            number=_parse_folder_number(folders[0]),
            dates=list(changed),
        )
        self._retired.append(
            [
                self._written.pop(path)
                for path in self.superseded()
                if path in self._written
            ]
        )
        if len(self._retired) > KEPT_COMPACTIONS:
            for folder in self._retired.popleft():
                folder.discard()

    def superseded(self) -> list[str]:
        """List folders that new readers no longer need. Those of earlier runs are left to the owner's retention policy."""
        folders = self._folders()
        needed = {
            folder
            for part in self._partitions(folders).values()
            for folder in (part.base, *part.changes)
        }
        # The latest folder determines the next version, and the latest snapshot masks all earlier folders.
        needed.update(
            folders[:1],
            [folder for folder in folders[:-1] if folder.startswith(SNAPSHOT)][:1],
        )
        return [f"{self.path}/{folder}" for folder in folders if folder not in needed]

    def _present(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns, lit(False).alias("deleted"))

    def _deleted(self, df: DataFrame) -> DataFrame:
        return df.select(*self.keys, lit(True).alias("deleted"))

    def _stored(self, partitions: dict[str, _Partition]) -> DataFrame:
        unchanged_df = self._scan(
            {day: part for day, part in partitions.items() if not part.changes}
        )
        changed = {day: part for day, part in partitions.items() if part.changes}
        return (
            unchanged_df.unionByName(self._merged(changed)) if changed else unchanged_df
        )

    def _current(self, partitions: dict[str, _Partition]) -> DataFrame:
        return self._stored(partitions).where("deleted IS NOT TRUE").drop("deleted")

    def _folders(self) -> list[str]:
        """List the table's folder names, newest first. A compaction is newer than changes with the same version."""
        prefixes = tuple(f"{kind}=" for kind in (SNAPSHOT, COMPACTED, CHANGES))
        names = (
            name
            for name in files.list_children(self.spark, self.path)
            if name.startswith(prefixes)
        )
        return sorted(
            names,
            key=lambda name: (-_parse_folder_number(name), name.startswith(CHANGES)),
        )

    def _partitions(self, folders: Sequence[str]) -> dict[str, _Partition]:
        partitions: dict[str, _Partition] = {}
        seen_compaction = False
        for folder in folders:
            if seen_compaction and folder.startswith(CHANGES):
                continue
            for name in files.list_children(self.spark, f"{self.path}/{folder}"):
                part = partitions.setdefault(
                    name.removeprefix(f"{DATE_COLUMN}="), _Partition()
                )
                if folder.startswith(CHANGES):
                    part.changes.append(folder)
                else:
                    part.base = part.base or folder
            if folder.startswith(SNAPSHOT):
                break
            seen_compaction |= folder.startswith(COMPACTED)
        return partitions

    def _scan(self, partitions: dict[str, _Partition]) -> DataFrame:
        paths = [
            f"{self.path}/{part.base}/{DATE_COLUMN}={day}"
            for day, part in partitions.items()
            if part.base
        ]
        schema = self._stored_schema
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    def _merged(self, partitions: dict[str, _Partition]) -> DataFrame:
        paths = [
            f"{self.path}/{folder}/{DATE_COLUMN}={day}"
            for day, part in partitions.items()
            for folder in part.changes
        ]
        reader = self.spark.read.schema(
            f"{self._stored_schema}, {CHANGES} bigint, {DATE_COLUMN} string"
        )
        changes_df = reader.option("basePath", self.path).parquet(*paths)
        latest_df = top_n_per_key(
            changes_df, self.keys, [desc(CHANGES), asc("deleted")]
        )
        unchanged_df = join_null_safe(
            self._scan(partitions),
            changes_df.select(*self.keys),
            self.keys,
            "left_anti",
        )
        return unchanged_df.unionByName(latest_df.select(*self.columns, "deleted"))

    def _write(
        self,
        kind: str,
        df: DataFrame,
        number: int | None = None,
        dates: Sequence[str] = (),
    ) -> int:
        """Write a folder and return its version, by default the next one available after the rows are written."""
        if self.time:
            sort_columns = sorted(self.keys, key=lambda name: name == self.time)
            writer = date_partitioned_writer(
                rebalance_by_time(df, self.time), self.time, DATE_COLUMN, sort_columns
            )
        else:
            writer = df.withColumn(DATE_COLUMN, lit("all")).write.partitionBy(
                DATE_COLUMN
            )
        folder = files.WrittenFolder(self.spark, writer, self.path)
        # A partition that is now empty must still mask its older versions.
        for day in dates:
            folder.add_subfolder(f"{DATE_COLUMN}={day}")
        number = (
            number or max(map(_parse_folder_number, self._folders()), default=0) + 1
        )
        self._written[f"{self.path}/{kind}={number}"] = folder.publish(
            f"{kind}={number}"
        )
        return number


def _parse_folder_number(folder: str) -> int:
    return int(folder.partition("=")[2])
