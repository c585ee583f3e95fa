"""Helpers for array column expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, expr, get, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating it only once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def find_first(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element that matches the predicate, or null."""
    return get(F.filter(items, lambda item: predicate(item)), 0)


def find_position(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the 1-based position of the first element that matches the predicate, or 0."""
    return array_position(transform(items, lambda item: predicate(item)), True).cast(
        "int"
    )


def element_at_position(items: Column, position: Column) -> Column:
    """Return the element at a 1-based position, or null if the position is 0 or out of bounds."""
    return get(items, (position - 1).cast("int"))


def _array_literal(values: Iterable[str]) -> str:
    quoted = (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
    return f"CAST(array({', '.join(quoted)}) AS array<string>)"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal in one JVM call instead of several per element."""
    return expr(_array_literal(values))


def nested_string_array_literal(lists: Iterable[Iterable[str]]) -> Column:
    """Build an ``array<array<string>>`` literal in one JVM call."""
    return expr(
        f"CAST(array({', '.join(map(_array_literal, lists))}) AS array<array<string>>)"
    )
