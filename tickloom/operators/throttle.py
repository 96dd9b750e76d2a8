"""Per-key throttling: keep a key's first row, then each row at least one interval after the last kept row.

Dropped rows do not reset the interval, so each decision depends on the previous one. Neither taking the first row
per tumbling window nor comparing with the previous row gives the same result, hence the use of `Timeline.scan`.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from tickloom.functions.numeric import percent, sum_where
from tickloom.functions.time import MILLISECOND, SECOND, to_micros
from tickloom.kernels.recurrences import Throttle
from tickloom.plans.timeline import Timeline

INTERVAL = SECOND
CANDIDATE_INTERVALS = (250 * MILLISECOND, SECOND, 5 * SECOND)


def throttle(
    df: DataFrame,
    order: Sequence[str] = ("ts", "seq"),
    key: str = "symbol",
    interval: timedelta = INTERVAL,
) -> DataFrame:
    """Return the rows that pass the throttle. The first `order` column is the timestamp; the rest are tiebreakers."""
    timeline = Timeline.of_events(df, order, keys=[key], copies_count=False)
    return (
        timeline.scan(_passed=Throttle(order[0], to_micros(interval)))
        .rows.where("_passed")
        .drop("_passed")
    )


def throttle_loss(
    trades: DataFrame, intervals: Sequence[timedelta] = CANDIDATE_INTERVALS
) -> DataFrame:
    """Compute the trade count and volume that throttling on arrival time would keep, per symbol and interval."""
    trade_sizes = trades.select(
        "trade_seq", "symbol", "received_at", "trade_size"
    ).fillna({"trade_size": 0})
    rules = {
        f"kept_{interval // MILLISECOND}": Throttle("received_at", to_micros(interval))
        for interval in intervals
    }
    interval_stats = [
        struct(
            lit(rule.gap // to_micros(MILLISECOND)).alias("interval_ms"),
            count_if(flag_col).alias("kept_trades"),
            sum_where(col(flag_col), "trade_size").alias("kept_volume"),
        )
        for flag_col, rule in rules.items()
    ]
    flagged = (
        Timeline.of_events(
            trade_sizes, ["received_at", "trade_seq"], copies_count=False
        )
        .distinct()
        .scan(**rules)
        .rows
    )
    return (
        flagged.groupBy("symbol")
        .agg(
            count("*").alias("trades"),
            F.sum("trade_size").alias("volume"),
            array(*interval_stats).alias("outcomes"),
        )
        .select("*", inline("outcomes"))
        .select(
            "symbol", "interval_ms", "trades", "kept_trades", "volume", "kept_volume"
        )
        .withColumn(
            "lost_volume_pct", percent(col("volume") - col("kept_volume"), "volume")
        )
    )
