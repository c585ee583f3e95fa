"""Parse telematics report tables, which have two-level rows and positional, polymorphic cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    lit,
    size,
    struct,
    transform,
    when,
)

from fleetfuel.functions.arrays import element_at_position
from fleetfuel.functions.cells import (
    cell_value,
    extract_date,
    display_text,
    find_matching_zone,
)
from fleetfuel.functions.reuse import ColumnSteps, built_once, derive_columns
from fleetfuel.scaling.placement import (
    repartition_if_few_files,
    filter_without_pushdown,
)
from fleetfuel.settings import DEFAULTS, Settings

# Column headers used in the report tables.
GROUPING_HEADER = "Grouping"
TIME_HEADER = "Время"
LOCATION_HEADER = "Положение"
FIRM_HEADER = "Фирма"
DEPARTMENT_HEADER = "Дирекция"
LEVEL_HEADERS = ("Уровень топлива перед заправкой, %", "Нач. значение произв. датчика")


def cell_under(header: str, cells: Column | str = "cells") -> Column:
    """Return the row's cell in the first column named ``header``, or null if the header or cell is missing."""
    return element_at_position(cells, array_position("headers", header))


def has_headers(*headers: str) -> Column:
    """Check whether a table has all of the given headers."""
    return expr(
        " AND ".join(f"array_contains(headers, '{header}')" for header in headers)
    )


@built_once
def _build_row_groups() -> Column:
    def to_row_group(top_row: Column) -> Column:
        is_parent = coalesce(
            (top_row["d"] > 0) & (size(top_row["subrows"]) > 0), lit(False)
        )
        members = when(is_parent, top_row["subrows"]["c"]).otherwise(
            array(top_row["c"])
        )
        grouping_cell = cell_under(GROUPING_HEADER, top_row["c"])
        return struct(
            is_parent.alias("is_child"),
            grouping_cell.alias("parent_cell"),
            members.alias("members"),
        )

    return transform("top_rows", to_row_group)


def add_row_groups(tables: DataFrame) -> DataFrame:
    """Add ``row_groups``: each top-level row's Grouping cell and leaf rows (its children, or the row itself)."""
    return tables.withColumn("row_groups", _build_row_groups())


@built_once
def _parent_parsing_steps() -> ColumnSteps:
    return [
        {"parent_grouping": cell_value(col("parent_cell"))},
        {"parent_date": extract_date("parent_grouping")},
    ]


def explode_leaf_rows(tables: DataFrame, **per_row_arrays: str) -> DataFrame:
    """Explode ``row_groups`` into one row per leaf row, numbered from 1 within each table.

    ``per_row_arrays`` maps additional output columns to array columns that have one element per leaf row.
    An empty table produces a single row with a null ``row_no``.
    """
    leaf_rows_sql = """flatten(transform(row_groups, top -> transform(
        top.members, cells -> struct(top.is_child AS is_child, top.parent_cell AS parent_cell, cells AS cells))))"""
    array_columns = ["row", *per_row_arrays.values()]
    passthrough_columns = [
        column
        for column in tables.columns
        if column not in ("top_rows", "row_groups", *array_columns)
    ]
    exploded = tables.withColumn("row", expr(leaf_rows_sql)).selectExpr(
        *passthrough_columns,
        f"posexplode_outer(arrays_zip({', '.join(array_columns)})) AS (position, item)",
    )
    item_exprs = (
        f"item.{source} AS {column}" for column, source in per_row_arrays.items()
    )
    return derive_columns(
        exploded.selectExpr(
            *passthrough_columns, "position + 1 AS row_no", "item.row.*", *item_exprs
        ),
        _parent_parsing_steps(),
    )


def expand_rows(reports: DataFrame) -> DataFrame:
    """Return the leaf rows of all tables, each with the Grouping text and date of its top-level row."""
    tables = add_row_groups(
        repartition_if_few_files(reports, "report_id", "table_index")
    )
    return explode_leaf_rows(tables).filter("row_no IS NOT NULL")


def extract_cell_texts(rows: DataFrame) -> DataFrame:
    """Return one row per leaf row and header, with the cell's value and display text."""
    exploded = rows.selectExpr(
        "report_id",
        "table_index",
        "row_no",
        "cells",
        "posexplode(headers) AS (index, header_text)",
    )
    cell = expr("get(cells, index)")
    return exploded.withColumns(
        {
            "column_no": expr("index + 1"),
            "cell_value": cell_value(cell),
            "display_text": display_text(cell),
        }
    )


def filter_rows_in_zone(rows: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep leaf rows whose location names one of the fleet's filling zones. Matches on text, not coordinates."""
    location_cell = cell_under(LOCATION_HEADER)
    with_zone = rows.filter(has_headers(LOCATION_HEADER)).withColumn(
        "filling_source", find_matching_zone(location_cell, settings.filling_zones)
    )
    return filter_without_pushdown(with_zone, "filling_source IS NOT NULL").withColumn(
        "place", cell_value(location_cell)
    )
