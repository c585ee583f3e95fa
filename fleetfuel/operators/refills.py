"""Extract refills at company pumps from tank sensor reports by selecting the refill table and parsing its rows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    asc_nulls_last,
    coalesce,
    col,
    count_distinct,
    desc,
    desc_nulls_first,
    expr,
    row_number,
    transform,
    when,
)

from fleetfuel.functions.arrays import string_array_literal
from fleetfuel.functions.cells import (
    cell_value,
    extract_date,
    display_text,
    extract_label_plate,
    extract_label_vehicle_type,
    parse_report_time,
    find_matching_zone,
)
from fleetfuel.functions.identifiers import clean_plate
from fleetfuel.functions.labels import (
    CRITICAL_LEVEL,
    LOW_LEVEL,
    UNKNOWN_LEVEL,
    risk_band,
)
from fleetfuel.functions.numbers import LEVEL_TYPE, percent_number
from fleetfuel.functions.reuse import ColumnSteps, built_once, derive_columns
from fleetfuel.functions.text import first_non_empty
from fleetfuel.functions.times import format_timestamp, to_ordinal_seconds, year_month
from fleetfuel.scaling.ordering import first_per_key, join_asof_neighbours
from fleetfuel.scaling.placement import (
    repartition_if_few_files,
    filter_without_pushdown,
)
from fleetfuel.settings import DEFAULTS, Settings
from fleetfuel.sources.reports import (
    DEPARTMENT_HEADER,
    FIRM_HEADER,
    GROUPING_HEADER,
    LEVEL_HEADERS,
    LOCATION_HEADER,
    TIME_HEADER,
    cell_under,
    has_headers,
    add_row_groups,
    explode_leaf_rows,
)

REFILL_KEY = ["event_datetime", "gos_number"]
TANK_LEVEL = "fuel_level_before_filling_pct"

_SECONDS_PER_DAY = 24 * 3600


@built_once
def _match_filling_zones(filling_zones: tuple[str, ...]) -> Column:
    """Return an array with the filling zone matching each leaf row's location, or null where none matches."""
    leaf_rows = expr("flatten(row_groups.members)")
    return transform(
        leaf_rows,
        lambda cells: find_matching_zone(
            cell_under(LOCATION_HEADER, cells), filling_zones
        ),
    )


def select_refill_tables(
    reports: DataFrame, settings: Settings = DEFAULTS, table_index: int | None = None
) -> DataFrame:
    """Return one row per report, with the table that has the refill headers and the most rows in a filling zone.

    ``status`` is 'no_table' if no table has those headers, and 'no_zone' if none has a row in a filling zone.
    ``table_index`` overrides the selection. Tables are scored on their nested arrays, so only the best
    table of each report is ever exploded.
    """
    is_candidate = expr("size(top_rows) > 0") & has_headers(
        GROUPING_HEADER, TIME_HEADER, LOCATION_HEADER
    )
    is_candidate &= arrays_overlap("headers", string_array_literal(LEVEL_HEADERS))
    if table_index is not None:
        is_candidate &= col("table_index") == table_index
    tables = repartition_if_few_files(reports, "report_id", "table_index").withColumn(
        "top_rows", when(is_candidate, col("top_rows"))
    )
    with_zones = add_row_groups(tables).withColumn(
        "zones", _match_filling_zones(settings.filling_zones)
    )
    scored = with_zones.selectExpr(
        "*",
        "if(zones IS NULL, -1, size(array_compact(zones))) AS hits",
        "coalesce(nullif(table_label, ''), nullif(table_name, ''), 'table_' || table_index) AS source_report_name",
    )
    best_table_columns = (
        expr(
            f"max_by(if(hits > 0, {column}, NULL), (hits, -bigint(table_index))) AS {column}"
        )
        for column in (
            "table_index",
            "source_report_name",
            "headers",
            "row_groups",
            "zones",
        )
    )
    best_tables = scored.groupBy("report_id").agg(
        expr("max_by(report_date, (hits, -bigint(table_index))) AS report_date"),
        expr("int(count_if(hits >= 0)) AS candidates"),
        expr("bigint(greatest(max(hits), 0)) AS hits"),
        *best_table_columns,
    )
    status = "CASE WHEN candidates = 0 THEN 'no_table' WHEN hits = 0 THEN 'no_zone' ELSE 'ok' END"
    return best_tables.withColumn("status", expr(status))


@built_once
def _parse_steps(shift_hours: int) -> ColumnSteps:
    """Build the column steps that parse the cells of leaf rows in a filling zone."""
    in_zone = col("filling_source").isNotNull()
    cells = array(
        *map(
            cell_under,
            (GROUPING_HEADER, FIRM_HEADER, DEPARTMENT_HEADER, *LEVEL_HEADERS),
        )
    )
    grouping, firm, department, *levels = (
        col("texts")[index] for index in range(3 + len(LEVEL_HEADERS))
    )
    day = coalesce("parent_date", extract_date(grouping))
    return [
        {
            "texts": when(in_zone, transform(cells, cell_value)),
            "shown_time": when(in_zone, display_text(cell_under(TIME_HEADER))),
        },
        {
            "gos_number": extract_label_plate(grouping),
            "vehicle_type": extract_label_vehicle_type(grouping),
            "event_datetime": parse_report_time(col("shown_time"), shift_hours, day),
            TANK_LEVEL: percent_number(first_non_empty(*levels), LEVEL_TYPE),
            "own_firm": firm,
            "own_department": department,
        },
        {"risk_zone": risk_band(col(TANK_LEVEL))},
    ]


def read_refill_rows(
    selected_tables: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse every leaf row of the selected tables, and emit one row for each report without a usable table.

    ``reject_reason`` is null for a valid refill. Otherwise it is the report's status, 'outside_zone',
    'no_plate' or 'no_time'.
    """
    leaf_rows = explode_leaf_rows(selected_tables, filling_source="zones")
    return derive_columns(
        leaf_rows, _parse_steps(settings.report_shift_hours)
    ).selectExpr(
        "report_id",
        "report_date",
        "table_index AS source_table_index",
        "source_report_name",
        "row_no AS source_row_number",
        "headers",
        "cells",
        "filling_source",
        "gos_number",
        "vehicle_type",
        "event_datetime",
        TANK_LEVEL,
        "risk_zone",
        "own_firm",
        "own_department",
        """CASE WHEN status != 'ok' THEN status
                WHEN filling_source IS NULL THEN 'outside_zone'
                WHEN gos_number = '' THEN 'no_plate'
                WHEN event_datetime IS NULL THEN 'no_time' END AS reject_reason""",
    )


def filter_valid_refills(parsed_rows: DataFrame) -> DataFrame:
    """Filter the output of ``read_refill_rows`` to valid refills."""
    return filter_without_pushdown(parsed_rows, "reject_reason IS NULL").drop(
        "headers", "cells", "reject_reason"
    )


def filter_parse_errors(parsed_rows: DataFrame) -> DataFrame:
    """Return reports without a usable table, and rows in a filling zone with a missing plate or timestamp."""
    return filter_without_pushdown(
        parsed_rows, "reject_reason != 'outside_zone'"
    ).selectExpr(
        "report_id",
        "report_date",
        "coalesce(source_row_number, 0) AS source_row_number",
        "reject_reason AS reason",
        "cells",
    )


def read_refills(
    reports: DataFrame, settings: Settings = DEFAULTS, table_index: int | None = None
) -> DataFrame:
    """Extract valid refills from the reports without deduplicating them."""
    return filter_valid_refills(
        read_refill_rows(select_refill_tables(reports, settings, table_index), settings)
    )


def latest_reading_order() -> list[Column]:
    """Return the sort order for duplicate readings: latest report, then highest tank level (nulls first), then last row."""
    return [desc("report_id"), desc_nulls_first(TANK_LEVEL), desc("source_row_number")]


def deduplicate_readings(refills: DataFrame) -> DataFrame:
    """Keep the latest reading per vehicle and timestamp."""
    return first_per_key(refills, REFILL_KEY, latest_reading_order())


def add_calendar_columns(refills: DataFrame) -> DataFrame:
    """Add the local ``event_date``, ``event_time`` and ``year_month`` of each refill."""
    time = col("event_datetime")
    return refills.withColumns(
        {
            "event_date": time.cast("date"),
            "event_time": format_timestamp(time).substr(12, 8),
            "year_month": year_month(time),
        }
    )


def rank_by_tank_level(refills: DataFrame) -> DataFrame:
    """Rank each report's refills by tank level as ``rank_no``. They come from one input row, so they fit in one task."""
    rank_window = Window.partitionBy("report_id").orderBy(
        asc_nulls_last(TANK_LEVEL), "source_row_number"
    )
    return refills.withColumn("rank_no", row_number().over(rank_window))


def _risk_band_counts(is_refill: str = "true") -> list[Column]:
    bands = {"critical": CRITICAL_LEVEL, "low": LOW_LEVEL, "no_data": UNKNOWN_LEVEL}
    return [
        expr(f"count_if({is_refill}) AS refills"),
        *(
            expr(f"count_if({is_refill} AND risk_zone = '{band}') AS {name}")
            for name, band in bands.items()
        ),
    ]


def aggregate_risk_by_report(parsed_rows: DataFrame) -> DataFrame:
    """Count refills in total and per at-risk band for each report in ``read_refill_rows`` output with a usable table."""
    return (
        parsed_rows.filter("source_row_number IS NOT NULL")
        .groupBy("report_id")
        .agg(*_risk_band_counts("reject_reason IS NULL"))
    )


def aggregate_risk_by_owner(mart: DataFrame) -> DataFrame:
    """Return refill, vehicle and at-risk band counts and the mean tank level per month, firm and department."""
    refill_count, *band_counts = _risk_band_counts()
    return mart.groupBy("year_month", "firm", "department").agg(
        refill_count,
        count_distinct("gos_number").alias("machines"),
        *band_counts,
        expr(
            f"try_divide(double(sum({TANK_LEVEL})), count({TANK_LEVEL})) AS mean_level_pct"
        ),
    )


def match_nearest_sales(
    refills: DataFrame, archive: DataFrame, tolerance: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Match each distinct refill to the vehicle's nearest pump sale within the tolerance; ties go to the earlier sale.

    The as-of join is partitioned by vehicle and day, and sales near midnight are replicated to both days.
    Sales are deduplicated to one per second, which keeps partitions small even for the busiest vehicle.
    """
    tolerance_seconds = int(tolerance.total_seconds())
    sales = archive.select(
        clean_plate("plate").alias("plate"), "ingest_seq", "event_dt", "liters"
    )
    candidate_sales = (
        filter_without_pushdown(sales, "plate != '' AND liters > 0")
        .withColumn("tick", to_ordinal_seconds(col("event_dt")))
        .selectExpr(
            "*",
            f"explode(sequence((tick - {tolerance_seconds}) div {_SECONDS_PER_DAY}, (tick + {tolerance_seconds}) div {_SECONDS_PER_DAY})) AS day",
        )
        .groupBy("tick", "plate", "day")
        .agg(expr("min(struct(ingest_seq, event_dt, liters, tick)) AS mark"))
    )
    distinct_refills = (
        refills.select(*REFILL_KEY)
        .distinct()
        .withColumns(
            {
                "plate": clean_plate("gos_number"),
                "tick": to_ordinal_seconds(col("event_datetime")),
            }
        )
        .withColumn("day", expr(f"tick div {_SECONDS_PER_DAY}"))
    )
    return (
        join_asof_neighbours(distinct_refills, candidate_sales, ["plate", "day"])
        .withColumn(
            "sale",
            expr(
                "if(before IS NULL OR after.tick - tick < tick - before.tick, after, before)"
            ),
        )
        .withColumn(
            "sale",
            expr(f"if(abs(sale.tick - tick) <= {tolerance_seconds}, sale, NULL)"),
        )
        .selectExpr(
            "gos_number",
            "event_datetime",
            "sale.ingest_seq AS sale_seq",
            "sale.event_dt AS sale_dt",
            "sale.tick - tick AS gap_seconds",
            "sale.liters",
        )
    )
