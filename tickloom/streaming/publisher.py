"""Streaming producer that parses feed frames and publishes throttled JSON records."""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.time import market_session
from tickloom.operators import feed
from tickloom.operators.throttle import INTERVAL
from tickloom.plans.frames import cached, stack
from tickloom.sources.topics import Topic
from tickloom.streaming import runner
from tickloom.streaming.status import StatusLog
from tickloom.streaming.throttle import ResumableThrottle

log = logging.getLogger(__name__)

# Columns that trace a record back to its source message, for topics that store headers.
TRACE_HEADERS_SCHEMA = "frame_id bigint, msg_index int, event_type string"


@dataclass(frozen=True)
class Subscription:
    """The message `kinds` to publish, optionally restricted to each market session's symbols in `watchlists`."""

    kinds: Sequence[str] = tuple(feed.VENDOR_KEYS)
    watchlists: DataFrame | None = None

    def __post_init__(self) -> None:
        if unknown_kinds := set(self.kinds) - set(feed.VENDOR_KEYS):
            raise ValueError(
                f"there are no messages of the kinds {sorted(unknown_kinds)}"
            )

    def select(self, messages: DataFrame) -> DataFrame:
        """Filter keyed messages to those that match this subscription."""
        filtered_df = messages.where(col("kind").isin(*self.kinds))
        if self.watchlists is None:
            return filtered_df
        in_watchlist = (market_session("received_at") == col("list_name")) & (
            col("msg_key") == col("symbol")
        )
        return filtered_df.join(
            self.watchlists.select("list_name", "symbol"), in_watchlist, "left_semi"
        )


SUBSCRIBE_ALL = Subscription()


def _to_counter_rows(messages: DataFrame, counter_name: str) -> DataFrame:
    received_at = col("received_at")
    return messages.select(
        received_at.alias("arrived_at"),
        received_at.alias("active_at"),
        lit(1).alias(counter_name),
    )


def start_publisher(
    frames: DataFrame,
    topic: Topic,
    checkpoint: str,
    interval: timedelta = INTERVAL,
    counts: Counter | None = None,
    subscription: Subscription = SUBSCRIBE_ALL,
    status: StatusLog | None = None,
) -> StreamingQuery:
    """Throttle the subscribed messages per symbol and publish them. Status messages and malformed frames are skipped.

    This run's `received` and `published` totals are logged after every micro-batch and accumulated in `counts`. Totals
    across all runs are recorded in `status`, a `publisher_log`.
    """
    if not frames.isStreaming or not {"frame_id", "received_at", "payload"} <= set(
        frames.columns
    ):
        raise ValueError(
            "the source must be a stream with the columns frame_id, received_at and payload"
        )
    topic.check()
    counts = Counter() if counts is None else counts
    throttler = ResumableThrottle(
        frames.sparkSession, checkpoint, "msg_key", feed.ARRIVAL_ORDER, interval
    )
    publish = topic.publisher(["sent_at", *feed.MESSAGE_ID])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), throttler.passing(
            subscription.select(batch_df), batch_id
        ) as emitted_df:
            publish(feed.to_records(emitted_df), batch_id)
            counts.update(received=batch_df.count(), published=emitted_df.count())
            if status:
                new_symbols = throttler.first_sightings(emitted_df, batch_id)
                events_by_counter = {
                    "received": batch_df,
                    "published": emitted_df,
                    "active_symbols": new_symbols,
                }
                status.record(
                    batch_id,
                    stack(
                        _to_counter_rows(df, name)
                        for name, df in events_by_counter.items()
                    ),
                )
        log.info(
            "Received %d messages, published %d",
            counts["received"],
            counts["published"],
        )

    return runner.start(
        feed.with_keys(feed.messages(frames)), process_batch, checkpoint
    )
