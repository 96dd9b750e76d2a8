"""Append-only tables that support both streaming reads and historical batch reads."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from tickloom.functions.time import Period, in_any_period


@dataclass(frozen=True)
class GrowingTable:
    """An append-only table exposed as a `stream` and a batch `read` of the rows whose `ts` is in the given periods.

    A batch read sees at least the rows that the stream has already delivered. Jobs can therefore be stateless and
    recompute the results affected by each micro-batch, even when rows arrive out of order.
    """

    stream: DataFrame
    read: Callable[[Sequence[Period]], DataFrame]

    @classmethod
    def of(cls, stream: DataFrame, read_all: Callable[[], DataFrame]) -> Self:
        """Wrap a table without date partitions. Reads rely on the files' timestamp statistics for data skipping."""
        return cls(
            stream, lambda periods: read_all().where(in_any_period("ts", periods))
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a table with a filter or projection applied to both streaming and batch reads."""
        return type(self)(func(self.stream), lambda periods: func(self.read(periods)))
