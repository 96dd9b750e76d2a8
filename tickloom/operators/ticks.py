"""Shared tick semantics for the operators: validity filtering, late-arrival detection and ordering."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, unix_micros

from tickloom.functions.time import HOUR, to_micros, micros_between

# Allowed lateness: how long after its event time a tick may arrive and still update the live bars.
LOOK_BACK = HOUR

# SQL expression for a `seq` that preserves the (partition, offset) ordering of topic records.
TOPIC_SEQ = f"CAST(partition_no * {2**64} + offset_no AS DECIMAL(29, 0))"


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null symbol and a positive price. Probes and quotes are stored at price zero."""
    return ticks.where(col("symbol").isNotNull() & (col("price") > 0))


def is_late(
    arrival_col: str = "ingested_at", look_back: timedelta = LOOK_BACK
) -> Column:
    """Return whether a row arrived more than `look_back` after its event time."""
    return micros_between("ts", arrival_col) > to_micros(look_back)


def time_order(time_col: str = "ts", seq_col: str = "seq") -> Column:
    """Pack a timestamp and a 64-bit id into a single numeric sort key.

    This lets `min_by` and `max_by` use hash aggregation, whereas a struct key forces a sort-based aggregation.
    """
    return unix_micros(time_col) * lit(Decimal(2**64)) + col(seq_col).cast("long")


def tick_order(ticks: DataFrame) -> Column:
    """Return a sort key on (`ts`, `seq`): `time_order` for bigint ids, otherwise a struct, which fits wider ids."""
    return (
        time_order() if dict(ticks.dtypes)["seq"] == "bigint" else struct("ts", "seq")
    )


def from_topic(decoded: DataFrame) -> DataFrame:
    """Add the `seq` and `ingested_at` columns required by the operators to decoded topic records."""
    return decoded.withColumns({"seq": expr(TOPIC_SEQ), "ingested_at": col("sent_at")})
