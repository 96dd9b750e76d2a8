"""Start, monitor and stop streaming queries."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom import settings
from tickloom.functions.time import MILLISECOND

STREAM_SETTINGS = {
    # The JVM does not JIT-compile larger methods, and codegen for encoding every feed message kind would produce one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger_interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a `foreachBatch` query that runs every `trigger_interval`, or as soon as data is available if unset.

    Spark cannot prune columns through `foreachBatch`, so select only the required ones beforehand.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    if trigger_interval:
        writer = writer.trigger(
            processingTime=f"{trigger_interval // MILLISECOND} milliseconds"
        )
    with settings.overridden(stream.sparkSession, STREAM_SETTINGS):
        return writer.foreachBatch(process_batch).start()


class QueryGroup:
    """Manages queries as one job. Exiting the `with` block stops them all, including when one of them fails."""

    def __init__(self) -> None:
        self.queries: list[StreamingQuery] = []
        self._idle_calls: list[tuple[StreamingQuery, Callable[[datetime], None]]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for query in self.queries:
            query.stop()

    def add(
        self, query: StreamingQuery, on_idle: Callable[[datetime], None] | None = None
    ) -> None:
        """Register a query. Add a producer before its consumers.

        A query runs no batches while it has no input, so `wait` periodically calls `on_idle` with the current time.
        """
        self.queries.append(query)
        if on_idle:
            self._idle_calls.append((query, on_idle))

    def drain(self) -> None:
        """Block until every query has processed all available data."""
        for query in self.queries:
            query.processAllAvailable()

    def wait(
        self, until: Callable[[], bool] = lambda: False, poll_seconds: float = 1.0
    ) -> None:
        """Block until any query terminates or `until` returns True. If a query failed, raise its error."""
        timeout = poll_seconds / len(self.queries)
        while not until() and not any(
            query.awaitTermination(timeout) for query in self.queries
        ):
            for query, on_idle in self._idle_calls:
                if query.status["message"] == "Waiting for data to arrive":
                    on_idle(datetime.now(UTC))
