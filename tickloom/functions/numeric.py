"""Safe arithmetic. Sums and differences stay exact; only the final division is floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

# Doubles within this tolerance are treated as equal in comparisons that determine a label.
TOLERANCE = 1e-9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null when the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null when `total` is zero."""
    return ratio(part, total) * 100


def pct_change(
    value: Column | str, base: Column | str, default: float | None = None
) -> Column:
    """Return the percentage change from `base` to `value`, or `default` if `base` is null or not positive."""
    value, base = as_column(value), as_column(base)
    return when(base > 0, percent(value - base, base)).otherwise(default)


def positive_or(value: Column | str, fallback: Column | str) -> Column:
    """Return `value` if it is positive, otherwise `fallback`. Feeds send zero for a missing price."""
    return when(as_column(value) > 0, as_column(value)).otherwise(as_column(fallback))


def clip(value: Column | str, low: float, high: float) -> Column:
    """Clamp a value to the given bounds, preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows that match the condition, returning 0 if none match."""
    return F.sum(when(condition, as_column(value)).otherwise(0))


def exceeds_with_tolerance(left: Column, right: Column) -> Column:
    """Check whether `left` exceeds `right` by more than the floating-point tolerance."""
    return left - right > TOLERANCE
