"""Helpers for reading a data folder without Spark and comparing query results with expected rows."""

import re
from collections import Counter
from configparser import ConfigParser
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.values import JsonNumber, load_json

NOW = datetime(2026, 5, 28, 18, 0)
TABLE_NAMES = """fuel_events vehicle_limits alert_log alert_state import_runs driver_roster admin_edits turpak_sales
    api_responses inbox_files tank_reports tracker_units alert_receipts""".split()
JSON_COLUMNS = ("payload", "sale_json")


class Sample:
    def __init__(self, folder):
        self.folder = str(folder)
        self.tables = {
            name: pq.read_table(Path(folder) / f"{name}.parquet")
            for name in TABLE_NAMES
        }
        self.rows = cache(lambda name: self.tables[name].to_pylist())

    def sql(self, statement, **overrides):
        """Run DuckDB SQL over the sample tables. ``overrides`` maps table names to replacement rows."""
        with duckdb.connect() as connection:
            for name, table in self.tables.items():
                connection.register(
                    name,
                    (
                        pa.Table.from_pylist(overrides[name], table.schema)
                        if name in overrides
                        else table
                    ),
                )
            result = connection.sql(statement)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value


def _differ_only_by_rounding(left_row, right_row):
    """Return whether two rows match, allowing for float sums on opposite sides of a rounding boundary."""
    return all(
        a == b or (type(a) is type(b) is float and abs(a - b) < 1.5e-9)
        for a, b in zip(left_row, right_row)
    )


def _normalize_json(value):
    """Normalize parsed JSON for comparison, ignoring key order and spacing but preserving number type and format."""
    if isinstance(value, dict):
        return frozenset(
            (key, _normalize_json(member)) for key, member in value.items()
        )
    if isinstance(value, list):
        return tuple(map(_normalize_json, value))
    return isinstance(value, JsonNumber), value


def assert_same_rows(actual: pa.Table, expected: list[dict]):
    """Assert that the rows match in any order, comparing only the columns of ``actual``.

    Missing columns are caught by ``assert_schema_and_unique_key``.
    """

    def count_normalized_rows(rows):
        normalizers = {
            name: _normalize_json if name in JSON_COLUMNS else _normalize_value
            for name in actual.column_names
        }
        return Counter(
            tuple(normalize(row[name]) for name, normalize in normalizers.items())
            for row in rows
        )

    def parse_json_columns(row):
        return row | {
            name: load_json(row[name])
            for name in JSON_COLUMNS
            if row.get(name) is not None
        }

    actual_counts = count_normalized_rows(map(parse_json_columns, actual.to_pylist()))
    expected_counts = count_normalized_rows(expected)
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    while unexpected and (
        approx_match := next(
            (row for row in missing if _differ_only_by_rounding(unexpected[-1], row)),
            None,
        )
    ):
        unexpected.pop()
        missing.remove(approx_match)
    assert not unexpected and not missing, (
        f"{actual.column_names}\n{len(unexpected)} unexpected: {sorted(unexpected, key=str)[:3]}"
        f"\n{len(missing)} missing: {sorted(missing, key=str)[:3]}"
    )


def assert_schema_and_unique_key(query_name, schema, result: pa.Table):
    """Assert that column names, types and order match ``result_shapes.ini`` and that the declared key is unique."""
    specs = ConfigParser()
    specs.read(Path(__file__).with_name("result_shapes.ini"))
    columns = [f"{field.name} {field.dataType.simpleString()}" for field in schema]
    assert columns == re.split(r",\s", specs[query_name]["columns"])
    assert (
        result.group_by(specs[query_name]["key"].split(", ")).aggregate([]).num_rows
        == result.num_rows
    )


@contextmanager
def unreadable(warehouse, table, month="*"):
    """Temporarily corrupt the table's existing Parquet files for ``month`` so that any job reading them fails."""
    original_contents = {
        file: file.read_bytes()
        for file in Path(warehouse.root, table.name).glob(f"*/*={month}/*.parquet")
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)
