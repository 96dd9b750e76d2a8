"""Adapters that wrap kernels for Spark's `applyInArrow`."""

from collections.abc import Callable

import pyarrow as pa


def _cast_timestamps_to_utc(table: pa.Table) -> pa.Table:
    """Cast timezone-aware columns to UTC. Spark passes input in the session time zone but requires UTC output."""
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        field.with_type(utc_type) if getattr(field.type, "tz", None) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def make_group_udf(
    kernel: Callable[..., pa.Table], *kernel_args: object
) -> Callable[[pa.Table], pa.Table]:
    """Return a grouped map UDF that calls `kernel(*kernel_args, table)` on each group."""

    def apply_kernel(table: pa.Table) -> pa.Table:
        return _cast_timestamps_to_utc(kernel(*kernel_args, table))

    return apply_kernel


def make_cogroup_udf(
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Return a cogrouped map UDF that calls `kernel(left, right)` on each cogroup."""

    def apply_kernel(left: pa.Table, right: pa.Table) -> pa.Table:
        return _cast_timestamps_to_utc(kernel(left, right))

    return apply_kernel
