"""Parsers for the five numeric string formats found in the source data.

Each parser rounds once, half away from zero, directly to the requested type, and returns
null for text that cannot be parsed or that overflows the type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, regexp_replace, replace

from fleetfuel.functions.text import NO_BREAK_SPACE, first_match, trimmed, without

LITERS_TYPE = "decimal(12,3)"
PRICE_TYPE = "decimal(12,4)"
MONEY_TYPE = "decimal(14,2)"
DISTANCE_TYPE = "decimal(14,2)"
LIMIT_TYPE = "decimal(12,2)"
LEVEL_TYPE = "decimal(6,2)"

_PLAIN_DECIMAL = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
# Matches spaces, commas when the last separator is a period, and periods when the last separator is a comma.
_THOUSANDS_SEPARATORS = rf"(?s)[ {NO_BREAK_SPACE}]|,(?=.*\.[^,]*+\z)|\.(?=.*,[^.]*+\z)"


def _replace_decimal_commas(text: Column | str) -> Column:
    return replace(text, lit(","), lit("."))


def _normalize_separators(text: Column | str) -> Column:
    return _replace_decimal_commas(regexp_replace(text, _THOUSANDS_SEPARATORS, ""))


def _parse_plain_decimal(text: Column, data_type: str) -> Column:
    return first_match(text, _PLAIN_DECIMAL).try_cast(data_type)


def zero_if_null(number: Column | str, data_type: str) -> Column:
    """Replace null with 0 without widening the column's type."""
    return coalesce(number, expr(f"CAST(0 AS {data_type})"))


def feed_number(text: Column | str, data_type: str) -> Column:
    """Parse a number from a provider feed or export. Whichever of ',' and '.' comes last is the decimal separator."""
    return _parse_plain_decimal(_normalize_separators(trimmed(text)), data_type)


def upload_number(text: Column | str, data_type: str) -> Column:
    """Parse a number from a manual upload. Like ``feed_number``, but ignores units and currency symbols."""
    return _parse_plain_decimal(
        regexp_replace(_normalize_separators(text), "[^0-9.-]", ""), data_type
    )


def archive_number(text: Column | str, data_type: str) -> Column:
    """Parse a pump archive number. Both ',' and '.' are decimal separators; only plain spaces may group digits."""
    return _parse_plain_decimal(
        _replace_decimal_commas(without(trimmed(text), " ")), data_type
    )


def limit_number(text: Column | str, data_type: str) -> Column:
    """Parse a user-entered limit. Like ``archive_number``, but no-break spaces may also group digits."""
    return _parse_plain_decimal(
        _replace_decimal_commas(without(trimmed(text), " " + NO_BREAK_SPACE)), data_type
    )


def percent_number(text: Column | str, data_type: str) -> Column:
    """Parse a sensor reading by extracting the first number anywhere in the text."""
    return first_match(
        _replace_decimal_commas(text), r"-?[0-9]+(?:\.[0-9]+)?"
    ).try_cast(data_type)
