"""Helpers for dates and time-zone-naive timestamps (TIMESTAMP_NTZ).

All functions are independent of the session time zone. Spark's pattern-based functions use that zone
and shift timestamps that fall in a DST gap, so parsing and formatting use casts instead.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    expr,
    format_string,
    lit,
    regexp_replace,
    replace,
    substring,
)

from fleetfuel.functions.text import first_match, trimmed

DOTTED_DATE = r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}"
CLOCK_TIME = r"[0-9]{2}:[0-9]{2}(?::[0-9]{2})?"
YEAR_MONTH = r"[0-9]{4}-(?:0[1-9]|1[0-2])"

_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_WITH_SECONDS = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
# Matches a supported timestamp up to the seconds. Fractional seconds and a Z suffix are validated but not captured.
_PARSEABLE_TIMESTAMP = (
    rf"^(?:{_ISO_DATE}T{_TIME_WITH_SECONDS}(?=(?:\.[0-9]{{1,6}})?Z?\z)"
    rf"|{_ISO_DATE}(?: {_TIME_WITH_SECONDS})?\z"
    rf"|{DOTTED_DATE}(?<!0000)(?: {CLOCK_TIME})?\z)"
)


def moment(value: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def parse_time(text: Column | str) -> Column:
    """Parse an ISO or dd.MM.yyyy timestamp. UTC offsets, unsupported formats and invalid dates yield null."""
    matched = first_match(trimmed(text), _PARSEABLE_TIMESTAMP)
    return regexp_replace(matched, r"^(..)\.(..)\.(....)", "$3-$2-$1").try_cast(
        "timestamp_ntz"
    )


def format_timestamp(ts: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return substring(ts.cast("string"), 1, 19)


def year_month(ts: Column) -> Column:
    """Format a timestamp or date as yyyy-MM."""
    return substring(ts.cast("date").cast("string"), 1, 7)


def to_ordinal_seconds(ts: Column) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01, for use in keys and time differences."""
    return (ts - moment(datetime.min)).cast("bigint")


def from_ordinal_seconds(seconds: Column) -> Column:
    """Convert the result of ``to_ordinal_seconds`` back to a timestamp."""
    return moment(datetime.min) + seconds.cast("interval second")


def to_epoch_seconds(ts: Column, time_zone: str) -> Column:
    """Convert a local timestamp in ``time_zone`` to Unix epoch seconds."""
    utc_ts = convert_timezone(lit(time_zone), lit("UTC"), ts)
    return (utc_ts - moment(datetime(1970, 1, 1))).cast("bigint")


def format_with_offset(ts: Column, time_zone: str) -> Column:
    """Format a local timestamp as ISO 8601 with the zone's UTC offset, e.g. 2026-05-08T08:05:06+03:00."""
    offset_minutes = (
        (to_epoch_seconds(ts, "UTC") - to_epoch_seconds(ts, time_zone)) / 60
    ).cast("int")
    offset = format_string(
        "%+03d:%02d", (offset_minutes / 60).cast("int"), F.abs(offset_minutes % 60)
    )
    return concat(replace(format_timestamp(ts), lit(" "), lit("T")), offset)


def month_of(value: datetime) -> str:
    """Format a datetime as yyyy-MM."""
    return f"{value:%Y-%m}"


def start_of_month(value: datetime) -> datetime:
    """Truncate a datetime to midnight on the first day of its month."""
    return datetime(value.year, value.month, 1)
