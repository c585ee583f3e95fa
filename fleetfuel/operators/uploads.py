"""Parse Shell sales from user-uploaded tables with no fixed schema."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    coalesce,
    col,
    exists,
    expr,
    get,
    lit,
    reverse,
    size,
    struct,
    transform,
)

from fleetfuel.functions.arrays import (
    element_at_position,
    evaluate_once,
    find_position,
    string_array_literal,
    nested_string_array_literal,
)
from fleetfuel.functions.identifiers import clean_plate, digest, identifier
from fleetfuel.functions.labels import upload_fuel_class
from fleetfuel.functions.numbers import zero_if_null, upload_number
from fleetfuel.functions.reuse import ColumnSteps, built_once, derive_columns
from fleetfuel.functions.text import folded_text, trim_to_null, trimmed
from fleetfuel.functions.times import moment, parse_time, year_month
from fleetfuel.operators.events import NUMBER_FIELDS, SHELL_LAYOUT, TEXT_FIELDS
from fleetfuel.scaling.placement import filter_without_pushdown
from fleetfuel.sources.field_names import SHELL_UPLOAD_ROLES
from fleetfuel.sources.inbox import extract_record_rows

UPLOAD_ORDER = ("file_id", "row_no")
REQUIRED_ROLES = ("plate", "liters")
# Fields hashed to form an uploaded event's key.
HASHED_FIELDS = (
    "source",
    "plate",
    "event_dt",
    "liters",
    "amount_try",
    "fuel_type_norm",
    "station_code",
    "station_name",
    "card_no",
    "receipt_no",
)


def _find_header_match(headers: Column, aliases: Column) -> Column:
    """Find a role's column: the rightmost exact match of its best alias, else the leftmost header containing any alias."""
    matched_alias = get(array_intersect(aliases, headers), 0)
    exact_position = (
        size(headers) + 1 - array_position(reverse(headers), matched_alias).cast("int")
    )
    partial_position = find_position(
        headers, lambda header: exists(aliases, lambda alias: header.contains(alias))
    )
    return struct(
        matched_alias.isNotNull().alias("exact"),
        coalesce(exact_position, partial_position).alias("column_no"),
    )


@built_once
def _role_matching_steps() -> ColumnSteps:
    role_aliases = nested_string_array_literal(SHELL_UPLOAD_ROLES.values())
    matches = evaluate_once(
        transform("header", folded_text),
        lambda headers: transform(
            role_aliases, lambda aliases: _find_header_match(headers, aliases)
        ),
    )
    missing_required_sql = " OR ".join(
        f"matches[{list(SHELL_UPLOAD_ROLES).index(role)}].column_no = 0"
        for role in REQUIRED_ROLES
    )
    error = expr(
        f"coalesce(error, if(record_count > 0 AND ({missing_required_sql}), 'missing_columns', NULL))"
    )
    return [{"matches": matches}, {"error": error}]


def match_column_roles(tables: DataFrame) -> DataFrame:
    """Add ``matches``, which holds the column position for each upload role, or 0 if unmatched.

    A file that has records but lacks a plate or litres column gets the ``error`` 'missing_columns'.
    """
    return derive_columns(tables, _role_matching_steps())


def describe_role_matches(tables: DataFrame) -> DataFrame:
    """Return one row per readable file and role, with the matched header and match type."""
    role_matches = (
        filter_without_pushdown(
            match_column_roles(tables), "error IS NULL OR error = 'missing_columns'"
        )
        .withColumn("role_name", string_array_literal(SHELL_UPLOAD_ROLES))
        .selectExpr(
            "file_id",
            "header",
            "inline(arrays_zip(role_name, matches)) AS (role_name, match)",
        )
    )
    match_kind_sql = "CASE WHEN match.exact THEN 'exact' WHEN match.column_no > 0 THEN 'contains' ELSE 'none' END"
    return role_matches.select(
        "file_id",
        "role_name",
        expr(match_kind_sql).alias("match_kind"),
        expr("nullif(match.column_no, 0) AS column_no"),
        trimmed(element_at_position(col("header"), col("match.column_no"))).alias(
            "header_text"
        ),
    )


@built_once
def _cleaning_steps() -> ColumnSteps:
    numeric_types = {
        column: data_type
        for column, data_type in NUMBER_FIELDS.items()
        if column in SHELL_UPLOAD_ROLES
    }
    cleaned = {column: expr("string(NULL)") for column in TEXT_FIELDS}
    cleaned |= {
        column: upload_number(column, data_type)
        for column, data_type in numeric_types.items()
    }
    cleaned |= {
        column: trim_to_null(column) for column in ("fuel_type_raw", "station_name")
    }
    cleaned |= {
        column: identifier(column)
        for column in ("station_code", "card_no", "receipt_no")
    }
    cleaned |= {
        "source": lit(SHELL_LAYOUT.source),
        "plate": clean_plate("plate"),
        "event_dt": coalesce(parse_time("event_dt"), "uploaded_at"),
        "fuel_type_norm": upload_fuel_class("fuel_type_raw"),
        "discount_try": lit(0).cast(NUMBER_FIELDS["discount_try"]),
    }
    event_key = digest(*(expr(f"string({column})") for column in HASHED_FIELDS))
    derived = {
        column: zero_if_null(column, data_type)
        for column, data_type in numeric_types.items()
    }
    derived |= {
        "event_key": event_key,
        "external_id": event_key,
        "year_month": year_month(col("event_dt")),
        "reject_reason": expr(
            "CASE WHEN plate = '' THEN 'no_plate' WHEN coalesce(liters, 0) <= 0 THEN 'no_liters' END"
        ),
    }
    return [cleaned, derived]


def parse_upload_events(matched_tables: DataFrame, as_of: datetime) -> DataFrame:
    """Parse each record of the files with ``matches`` into an event with a ``reject_reason`` column.

    Parsing is lenient: numbers may include units, and a missing or unparseable timestamp defaults to ``as_of``.
    """
    records = extract_record_rows(
        matched_tables, list(SHELL_UPLOAD_ROLES), col("matches.column_no")
    )
    return derive_columns(
        records,
        [{"uploaded_at": moment(as_of.replace(microsecond=0))}, *_cleaning_steps()],
    )
