"""Parsers for telematics report cells. Each cell is JSON text: a scalar, an object or an array of these."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    exists,
    flatten,
    get_json_object,
    is_variant_null,
    lit,
    make_dt_interval,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
)

from fleetfuel.functions.arrays import evaluate_once, find_first, string_array_literal
from fleetfuel.functions.documents import (
    JSON_NUMBER,
    JSON_STRING,
    serialize_json,
    get_json_array,
    get_json_map,
    parse_json,
    get_json_string,
)
from fleetfuel.functions.text import fold_case, first_match, or_empty, trimmed
from fleetfuel.functions.times import CLOCK_TIME, DOTTED_DATE, parse_time

# Keys of an object cell, in priority order. "v" and "y" hold raw values, such as an epoch timestamp.
DISPLAY_KEYS = ("t", "text", "name", "n")
VALUE_KEYS = (*DISPLAY_KEYS, "v", "y")

# Nearly all cells are a number, a string without escapes, or an object with such a string in "t" plus a time or
# coordinates. These take a regex fast path that skips the JSON parser.
_UNESCAPED_CHAR = r'[^"\\\x00-\x1f]'
_SIMPLE_OBJECT = rf'\{{"t": ?"({_UNESCAPED_CHAR}+)"(?:, ?"[vxy]": ?{JSON_NUMBER})*+\}}'
_SIMPLE_CELL = rf'^(?:"({_UNESCAPED_CHAR}*)"|({JSON_NUMBER})|{_SIMPLE_OBJECT})\z'


def _extract_simple_text(cell: Column) -> Column:
    """Return the text of a cell that matches the fast-path pattern, or null for any other cell."""
    return when(cell.rlike(_SIMPLE_CELL), regexp_replace(cell, _SIMPLE_CELL, "$1$2$3"))


def _parse_cell(cell: Column, extract_text: Callable[[Column], Column]) -> Column:
    return coalesce(
        _extract_simple_text(cell), evaluate_once(parse_json(cell), extract_text)
    )


def _leaves(value: Column, cell: Column) -> Column:
    """Flatten a cell's nested arrays to any depth, returning its scalars and objects in order."""
    max_depth = regexp_count(cell, lit(r"\["))

    def expand_item(item: Column) -> Column:
        children = get_json_array(item)
        return when(size(children) > 0, children).otherwise(
            array(when(children.isNull(), item))
        )

    return aggregate(
        array_repeat(lit(0), max_depth),
        array(value),
        lambda acc, _: flatten(transform(acc, expand_item)),
    )


def _extract_leaf_text(leaf: Column, keys: Sequence[str], fallback: Column) -> Column:
    def select_text(fields: Column) -> Column:
        texts = transform(
            string_array_literal(keys), lambda key: get_json_string(fields[key])
        )
        preferred_text = coalesce(find_first(texts, lambda text: text != ""), fallback)
        return when(fields.isNull(), get_json_string(leaf)).otherwise(preferred_text)

    return evaluate_once(get_json_map(leaf), select_text)


def cell_value(cell: Column) -> Column:
    """Return a cell's untrimmed value, or null for a missing, null or malformed cell."""
    is_array = cell.rlike(r"^\s*\[")

    def concat_leaf_texts(value: Column) -> Column:
        texts = transform(
            _leaves(value, cell),
            lambda leaf: _extract_leaf_text(
                leaf, VALUE_KEYS, when(is_array, serialize_json(leaf)).otherwise(cell)
            ),
        )
        return when(
            value.isNotNull() & ~is_variant_null(value), array_join(texts, " | ", "")
        )

    return _parse_cell(cell, concat_leaf_texts)


def display_text(cell: Column) -> Column:
    """Return a cell's trimmed display text, or '' if it has none."""

    def concat_leaf_texts(value: Column) -> Column:
        texts = transform(
            _leaves(value, cell),
            lambda leaf: trimmed(_extract_leaf_text(leaf, DISPLAY_KEYS, lit(""))),
        )
        return array_join(array_remove(texts, ""), " ")

    return or_empty(trimmed(_parse_cell(cell, concat_leaf_texts)))


def _strings(cell: Column) -> Column:
    """Return the string values at any depth of a cell, excluding object keys."""
    tokens = regexp_extract_all(
        serialize_json(parse_json(cell)), lit(f"{JSON_STRING}:?"), 0
    )
    value_tokens = F.filter(tokens, lambda token: ~token.endswith(":"))
    parsed = transform(value_tokens, lambda token: get_json_object(token, "$"))
    simple_text = when(cell.contains('"'), _extract_simple_text(cell))
    return evaluate_once(
        simple_text, lambda text: when(text.isNull(), parsed).otherwise(array(text))
    )


def find_matching_zone(cell: Column, zones: Sequence[str]) -> Column:
    """Return the first zone whose name is a case-insensitive substring of one of the cell's strings."""

    def contains_zone(zone: str, strings: Column) -> Column:
        folded_zone = fold_case(lit(zone))
        return exists(
            strings,
            lambda text: text.contains(zone) | fold_case(text).contains(folded_zone),
        )

    return evaluate_once(
        _strings(cell),
        lambda strings: coalesce(
            *(when(contains_zone(zone, strings), zone) for zone in zones)
        ),
    )


def extract_date(text: Column | str) -> Column:
    """Return the first dd.MM.yyyy date delimited by word boundaries, or null."""
    return first_match(
        text, rf"(?<![\p{{L}}\p{{N}}_]){DOTTED_DATE}(?![\p{{L}}\p{{N}}_])"
    )


def parse_report_time(
    time_text: Column, shift_hours: int, day: Column | None = None
) -> Column:
    """Parse a report timestamp and add ``shift_hours``. Time-only values take their date from ``day`` (dd.MM.yyyy)."""
    if day is not None:
        time_text = when(
            time_text.rlike(rf"^{CLOCK_TIME}\z"), concat(day, lit(" "), time_text)
        ).otherwise(time_text)
    timestamp_text = first_match(time_text, rf"^{DOTTED_DATE} {CLOCK_TIME}\z")
    return parse_time(timestamp_text) + make_dt_interval(hours=lit(shift_hours))


def _extract_label_part(label: Column | str, group_index: int) -> Column:
    return or_empty(
        trimmed(
            regexp_extract(label, r"(?Us)^\s*+([^_]*+(?=_)|\S*+).?(.*)", group_index)
        )
    )


def extract_label_plate(label: Column | str) -> Column:
    """Return the plate from a unit label: the text before the first '_', or else before the first whitespace."""
    return _extract_label_part(label, 1)


def extract_label_vehicle_type(label: Column | str) -> Column:
    """Return the text after the plate in a unit label, or '' if the label is only a plate."""
    return _extract_label_part(label, 2)
