"""SQL expression builders for safe arithmetic and time bucketing, shared by DataFrames and named SQL views."""

from collections.abc import Mapping
from datetime import timedelta

from tickloom.functions.time import to_micros


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for the quotient as a double, or null when the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"


def percent(part: str, total: str) -> str:
    """Return SQL for `part` as a percentage of `total`, or null when `total` is zero."""
    return f"{ratio(part, total)} * 100"


def pct_change(value: str, base: str) -> str:
    """Return SQL for the percentage change from column `base` to `value`, or 0 if `base` is null or not positive."""
    return f"if({base} > 0, {percent(f'{value} - {base}', base)}, 0)"


def offset_in_bucket(ts: str, width: timedelta) -> str:
    """Return SQL for the offset of `ts` within its epoch-aligned bucket, in microseconds."""
    return f"pmod(unix_micros({ts}), {to_micros(width)})"


def bucket_start(ts: str, width: timedelta) -> str:
    """Return SQL for the start of the epoch-aligned bucket containing `ts`."""
    return f"timestamp_micros(unix_micros({ts}) - {offset_in_bucket(ts, width)})"


def label(conditions: Mapping[str, str], otherwise: str) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return f"CASE {cases} ELSE '{otherwise}' END"


def passthrough_formulas(*names: str) -> dict[str, str]:
    """Return formulas that pass the given columns through unchanged."""
    return {name: name for name in names}


def to_select_exprs(formulas: Mapping[str, str]) -> list[str]:
    """Return SELECT expressions that alias each formula with its key."""
    return [f"{formula} AS {name}" for name, formula in formulas.items()]
