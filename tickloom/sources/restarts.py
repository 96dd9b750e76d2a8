"""Exactly-once appends from a stream to a table that does not track micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame

BatchSink = Callable[[DataFrame], None]


def make_idempotent_sink(merge: BatchSink, append: BatchSink) -> BatchSink:
    """Return a sink for one run of a stream that merges the first micro-batch and appends the rest.

    Only the first micro-batch after a restart can be a retry, so only that one is deduplicated against
    the stored rows.
    """
    sink = merge

    def write_batch(batch_df: DataFrame) -> None:
        nonlocal sink
        sink(batch_df)
        sink = append

    return write_batch
