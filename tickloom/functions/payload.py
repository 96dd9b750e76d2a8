"""Parse and serialize loosely typed JSON using Spark's variant type.

Unlike a fixed schema, a variant distinguishes between a missing key, a JSON null, a number and a numeric
string. The parsing helpers take a single variant value, which is SQL null when the key is missing.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    left,
    lit,
    overlay,
    regexp_extract,
    schema_of_variant,
    struct,
    timestamp_millis,
    to_json,
    try_variant_get,
    unix_millis,
    when,
)

from tickloom.schemas import PRICE

# Supported timestamp range in epoch milliseconds: the start of year 1 to the end of year 9999.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

# ISO-8601 pattern with three capture groups: date, optional time of day, optional time zone.
ISO_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}(?::\d{2}(?::\d{2}(?:\.\d+)?)?)?))?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?\z"
)
FULL_NAIVE_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?\z"
)
INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
NUMBER_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"

NAIVE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
UTC_TIMESTAMP_FORMAT = NAIVE_TIMESTAMP_FORMAT + "XXX"


def get_field(document: Column, key: str) -> Column:
    """Extract a top-level field as a variant."""
    return try_variant_get(document, f"$.{key}", "variant")


def get_fields(document: Column, keys: Iterable[str]) -> Column:
    """Extract top-level fields into a struct in one pass, returning null if the document is not an object."""
    return try_variant_get(
        document, "$", f"struct<{', '.join(f'`{key}`: variant' for key in keys)}>"
    )


def convert(value: Column, data_type: str) -> Column:
    """Cast a variant to a Spark type, returning null if it is missing, JSON null or cannot be cast."""
    return try_variant_get(value, "$", data_type)


def price(value: Column) -> Column:
    """Cast a variant to a price, returning null if it is non-numeric or too large.

    Check the magnitude as a double first, because Spark's decimal cast hangs or throws on strings with a huge exponent.
    """
    magnitude = F.abs(convert(value, "double"))
    return when(magnitude.between(1e-7, 1e13), convert(value, PRICE)).when(
        magnitude < 1e-7, lit(0).cast(PRICE)
    )


def null_if_boolean(value: Column, converted: Column) -> Column:
    """Return `converted`, or null if `value` is a boolean, which would otherwise be cast to 1 or 0."""
    return when(schema_of_variant(value) != "BOOLEAN", converted)


def text(value: Column) -> Column:
    """Cast a scalar variant to a string, returning null for arrays and objects."""
    string_value = convert(value, "string")
    could_be_container = left(string_value, lit(1)).isin("[", "{")
    return when(
        ~could_be_container | (schema_of_variant(value) == "STRING"), string_value
    )


def text_or_default(value: Column, default: str) -> Column:
    """Like `text`, but return `default` for a missing key. An explicit JSON null stays null."""
    return when(value.isNull(), default).otherwise(text(value))


def is_blank(value: Column) -> Column:
    """Check whether a value is missing, null, false, the number zero, or an empty string, array or object."""
    is_blank_literal = to_json(value).isin(
        "null", "false", "0", "0.0", "-0.0", '""', "[]", "{}"
    )
    return when(convert(value, "double") != 0, False).otherwise(
        value.isNull() | is_blank_literal
    )


def is_nonzero_number(value: Column, text_pattern: str) -> Column:
    """Check whether a value is a non-zero number, given as a JSON number or a string matching the pattern."""
    is_numeric = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return (convert(value, "double") != 0) & (
        is_numeric | convert(value, "string").rlike(text_pattern)
    )


def parse_epoch_millis(value: Column, min_millis: int = MIN_EPOCH_MILLIS) -> Column:
    """Parse epoch milliseconds as a timestamp, returning null for out-of-range values."""
    millis = convert(value, "bigint")
    return timestamp_millis(when(millis.between(min_millis, MAX_EPOCH_MILLIS), millis))


def valid_timestamp_or_null(ts: Column) -> Column:
    """Null out timestamps outside the years 1 to 9999, the range supported by databases and Python."""
    return when(unix_millis(ts).between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), ts)


def parse_iso_timestamp(ts_string: Column, default_zone: str = "UTC") -> Column:
    """Parse an ISO-8601 string as a timestamp, returning null for any other input.

    Spark's cast is much more lenient (it accepts a bare year) and parses naive timestamps in the session time zone,
    so the string is validated and normalized first. The common format, which omits only the zone, takes a fast path.
    """
    date, time, zone = (
        regexp_extract(ts_string, ISO_TIMESTAMP_PATTERN, group) for group in (1, 2, 3)
    )
    padded_time = overlay(lit("00:00:00"), time, 1)
    zone_suffix = when(zone == "", f" {default_zone}").otherwise(zone)
    return (
        when(
            ts_string.rlike(FULL_NAIVE_TIMESTAMP_PATTERN),
            concat(ts_string, lit(f" {default_zone}")),
        )
        .when(
            ts_string.rlike(ISO_TIMESTAMP_PATTERN),
            concat(date, lit("T"), padded_time, zone_suffix),
        )
        .try_cast("timestamp")
    )


def to_json_object(
    values: Mapping[str, Column], time_format: str = UTC_TIMESTAMP_FORMAT
) -> Column:
    """Serialize columns to a JSON object, keeping nulls and writing timestamps in UTC with microsecond precision."""
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": time_format,
    }
    return to_json(
        struct(*(value.alias(key) for key, value in values.items())), options
    )
