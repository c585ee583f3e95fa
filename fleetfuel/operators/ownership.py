"""Resolve each vehicle's firm and department from the telematics unit list and the reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    expr,
    flatten,
    lit,
    min_by,
    transform,
)

from fleetfuel.functions.arrays import find_first
from fleetfuel.functions.cells import cell_value, extract_label_plate, parse_report_time
from fleetfuel.functions.identifiers import normalize_plate_loose
from fleetfuel.functions.reuse import ColumnSteps, built_once, derive_columns
from fleetfuel.functions.text import first_non_empty, metadata_text, or_empty, trimmed
from fleetfuel.scaling.placement import (
    repartition_if_few_files,
    filter_without_pushdown,
)
from fleetfuel.settings import DEFAULTS, Settings
from fleetfuel.sources.reports import (
    DEPARTMENT_HEADER,
    FIRM_HEADER,
    GROUPING_HEADER,
    TIME_HEADER,
    cell_under,
    has_headers,
)

NO_OWNER = "-----"

# A unit's property blocks in lookup order, and the properties that the fleet uses.
PROPERTY_BLOCKS = ("pflds", "profile", "flds", "aflds")
PLATE_PROPERTY = "registration_plate"
FIRM_PROPERTY = "brand"
DEPARTMENT_PROPERTY = "vehicle_type"

_OWNERSHIP_HEADERS = (GROUPING_HEADER, TIME_HEADER, FIRM_HEADER, DEPARTMENT_HEADER)


@built_once
def _property_parse_steps() -> ColumnSteps:
    entries = flatten(array_compact(array(*PROPERTY_BLOCKS)))

    def get_property(name: str) -> Column:
        return metadata_text(
            find_first(entries, lambda entry: trimmed(entry["n"]) == name)["v"]
        )

    label = metadata_text("nm")
    plate = metadata_text(
        first_non_empty(get_property(PLATE_PROPERTY), extract_label_plate(label), label)
    )
    return [
        {
            "gos_number": plate,
            "firm": get_property(FIRM_PROPERTY),
            "department": get_property(DEPARTMENT_PROPERTY),
        }
    ]


def unit_properties(units: DataFrame) -> DataFrame:
    """Return one row per ``gos_number``, with the firm and department of its latest telematics unit."""
    return (
        filter_without_pushdown(
            derive_columns(units, _property_parse_steps()), "gos_number != ''"
        )
        .groupBy("gos_number")
        .agg(
            expr("max(struct(unit_id, firm, department)) AS unit"),
            F.min("unit_id").alias("first_unit_id"),
        )
        .select(
            "gos_number",
            "unit.unit_id",
            "first_unit_id",
            "unit.firm",
            "unit.department",
        )
    )


def _match_type_sql(**columns: str) -> str:
    """Build a CASE expression that returns the first match type whose column is not null."""
    cases = " ".join(
        f"WHEN {column} IS NOT NULL THEN '{match_type}'"
        for match_type, column in columns.items()
    )
    return f"CASE {cases} ELSE 'none' END AS match_kind"


def match_units(vehicles: DataFrame, properties: DataFrame) -> DataFrame:
    """Add ``unit_id``, ``firm`` and ``department`` by exact ``gos_number``, falling back to the oldest loose match."""
    units = properties.selectExpr(
        "gos_number", "first_unit_id", "struct(unit_id, firm, department) AS exact"
    )
    loose_lookup = units.groupBy(
        normalize_plate_loose("gos_number").alias("loose_plate")
    ).agg(min_by("exact", "first_unit_id").alias("loose"))
    return (
        vehicles.join(units.drop("first_unit_id"), "gos_number", "left")
        .withColumn("loose_plate", normalize_plate_loose("gos_number"))
        .join(loose_lookup, "loose_plate", "left")
        .withColumn("unit", coalesce("exact", "loose"))
        .selectExpr(
            *vehicles.columns,
            _match_type_sql(exact="exact", loose="loose"),
            "unit.*",
        )
    )


@built_once
def _owner_parse_steps(shift_hours: int) -> ColumnSteps:
    cells = array(*map(cell_under, _OWNERSHIP_HEADERS))
    return [
        {"texts": transform(cells, lambda cell: or_empty(trimmed(cell_value(cell))))},
        {
            "gos_number": extract_label_plate(expr("texts[0]")),
            "event_datetime": parse_report_time(expr("texts[1]"), shift_hours),
            "owner": expr(
                "struct(table_index, position, texts[2] AS firm, texts[3] AS department)"
            ),
        },
    ]


def parse_ownership_rows(
    reports: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse ownership tables, keeping the last owner per report, vehicle and timestamp. The timestamp may be null."""
    tables = repartition_if_few_files(
        reports.filter(has_headers(*_OWNERSHIP_HEADERS)), "report_id", "table_index"
    )
    rows = tables.selectExpr(
        "report_id",
        "table_index",
        "headers",
        "posexplode(top_rows.c) AS (position, cells)",
    )
    parsed = derive_columns(rows, _owner_parse_steps(settings.report_shift_hours))
    return (
        filter_without_pushdown(parsed, "owner.firm != '' OR owner.department != ''")
        .groupBy("report_id", "gos_number", "event_datetime")
        .agg(F.max("owner").alias("owner"))
    )


def match_report_owners(refills: DataFrame, owners: DataFrame) -> DataFrame:
    """Add ``firm`` and ``department`` from the report's last match on vehicle and time, falling back to vehicle only."""
    vehicle_window = Window.partitionBy("report_id", "gos_number")
    same_time_window = vehicle_window.orderBy("event_datetime").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    return (
        refills.unionByName(owners, allowMissingColumns=True)
        .withColumn("by_time", F.max("owner").over(same_time_window))
        .withColumn("by_plate", F.max("owner").over(vehicle_window))
        .filter("owner IS NULL")
        .selectExpr(
            *refills.columns,
            _match_type_sql(time="by_time", plate="by_plate"),
            "coalesce(by_time, by_plate).firm AS firm",
            "coalesce(by_time, by_plate).department AS department",
        )
    )


def resolve_owners(
    refills: DataFrame,
    reports: DataFrame,
    units: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add ``firm`` and ``department``, each from the first valid value in the unit list, the report or the refill row.

    Units are matched once per vehicle, not once per refill. ``refills`` is read twice.
    """
    unit_owners = match_units(
        refills.select("gos_number").distinct(), unit_properties(units)
    ).selectExpr("gos_number", "firm AS unit_firm", "department AS unit_department")
    joined = match_report_owners(refills, parse_ownership_rows(reports, settings)).join(
        unit_owners, "gos_number", "left"
    )

    def resolve_column(column: str) -> Column:
        candidates = (
            metadata_text(source_column)
            for source_column in (f"unit_{column}", column, f"own_{column}")
        )
        return first_non_empty(*candidates, lit(NO_OWNER)).alias(column)

    return joined.select(
        *refills.columns, resolve_column("firm"), resolve_column("department")
    )
