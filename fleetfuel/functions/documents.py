"""Parse small schemaless JSON values, such as edits and report cells, into variants that preserve number formatting.

Spark's parser normalizes numbers, so the card number 9900123.0 would lose its '.0' and 1.50 its last
digit. ``parse_json`` therefore first wraps each number in a string prefixed with a marker, a
Unicode noncharacter. The accessors below strip the marker.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    to_json,
    try_variant_get,
    when,
)

from fleetfuel.functions.arrays import evaluate_once

JSON_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
JSON_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"

_NUMBER_MARKER = "\ufdd0"
_NEXT_NUMBER = rf'\G((?:[^"0-9-]+|{JSON_STRING})*+)({JSON_NUMBER})(?!\s*:)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def parse_json(text: Column | str) -> Column:
    """Parse the text into a variant, or return null if it is not exactly one JSON value."""
    marked_json = regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
    # Spark ignores trailing content after the first value. Wrap it in an array ending in a sentinel to detect that.
    wrapped = from_json(
        concat(lit("["), marked_json, lit(f',"{_NUMBER_MARKER}"]')),
        "array<variant>",
        _STRICT_JSON_OPTIONS,
    )
    return evaluate_once(
        wrapped,
        lambda items: when(
            get(items, 1).cast("string") == _NUMBER_MARKER, get(items, 0)
        ),
    )


def get_json_string(value: Column, path: str = "$") -> Column:
    """Return a string's text, a number as written, or any other value as JSON; null if missing or null."""
    return replace(try_variant_get(value, path, "string"), lit(_NUMBER_MARKER))


def get_json_array(value: Column, path: str = "$") -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return try_variant_get(value, path, "array<variant>")


def get_json_map(value: Column, path: str = "$") -> Column:
    """Return a JSON object as a map, or null for any other type."""
    return try_variant_get(value, path, "map<string,variant>")


def is_number(value: Column) -> Column:
    """Return whether the value was written as a JSON number rather than as a string of digits."""
    return value.cast("string").startswith(_NUMBER_MARKER)


def serialize_json(value: Column) -> Column:
    """Serialize a parsed value, or a map of them, back to JSON with the original number formatting."""
    return regexp_replace(to_json(value), f'"{_NUMBER_MARKER}([^"]*)"', "$1")
