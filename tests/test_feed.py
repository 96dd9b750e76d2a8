"""Tests for normalizing and publishing feed messages. All frames, including the corrupt ones, are synthetic."""

import json

from tests.compare import assert_same_rows, records, run_reference_query, values
from tests.rows import START, at
from tickloom import settings
from tickloom.plans.frames import stack
from tickloom.queries import streams

START_MILLIS = round(START.timestamp() * 1000)


def test_publishes_exactly_the_messages_allowed_by_the_throttle(
    spark, hostile, fine_slices
):
    expected = run_reference_query("published_messages", hostile)
    with settings.overridden(spark, {settings.REPLAY_BATCH_ROWS: 130}):
        assert_same_rows(
            streams.publish_feed(spark, str(hostile)).select(*expected.column_names),
            expected,
        )
