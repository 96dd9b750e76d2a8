"""Structured Streaming jobs.

Each `start_...` function takes a stream, a sink and a checkpoint location, and resumes from that checkpoint
without data loss or duplicates. Lateness is determined by each row's arrival time, never by a watermark, so
results do not depend on micro-batch boundaries. Jobs whose output cannot be retracted (throttles and
alerts) also require batches in arrival order, and log a warning on out-of-order input.
"""
