"""Arrival time tracking for jobs that require input in arrival order."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, greatest, lit, unix_micros

from tickloom.functions.time import from_epoch_micros

log = logging.getLogger(__name__)


class ArrivalTimeTracker:
    """Tracks the maximum value of `arrival_column` seen in this run and warns about out-of-order rows."""

    def __init__(self, job: str, arrival_column: str):
        self._job, self._arrival = job, arrival_column
        self._now: int | None = None

    def advance(self, batch_df: DataFrame) -> datetime | None:
        """Update the latest arrival time from a micro-batch and return it, or None if no rows have been seen yet."""
        arrival = unix_micros(self._arrival)
        prev_max = lit(self._now).cast("long")
        self._now, late_count = batch_df.agg(
            greatest(F.max(arrival), prev_max), count_if(arrival < prev_max)
        ).first()
        if late_count:
            log.warning(
                "%s: %d rows came out of order, too late to change what was decided",
                self._job,
                late_count,
            )
        return None if self._now is None else from_epoch_micros(self._now)
