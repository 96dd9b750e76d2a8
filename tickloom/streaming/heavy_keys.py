"""Heavy-hitter detection on a topic's keys, using a fixed number of counters."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators import sketches
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import runner
from tickloom.streaming.carry import Carry


class HeavyHitterTracker:
    """Maintains a frequency sketch of a topic's keys, stored alongside the checkpoint."""

    def __init__(self, warehouse: Warehouse, num_counters: int = sketches.KEY_COUNTERS):
        self._checkpoint = warehouse.checkpoint("heavy_keys")
        self._counters = num_counters
        self._summary = Carry(
            warehouse.spark, self._checkpoint, sketches.KEY_SUMMARY_SCHEMA
        )

    def start(self, records: DataFrame) -> StreamingQuery:
        """Start a query that adds each micro-batch to the sketch. Records may arrive in any order."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            prev_summary = self._summary.before(batch_id)
            self._summary.save(
                batch_id,
                sketches.add_to_key_summary(prev_summary, batch_df, self._counters),
            )

        return runner.start(records.select("msg_key"), process_batch, self._checkpoint)

    def report(self, min_share: float = 0.02) -> DataFrame:
        """Return every key that may account for at least `min_share` of the records counted so far."""
        return sketches.find_heavy_hitters(
            self._summary.latest(), min_share, self._counters
        )
