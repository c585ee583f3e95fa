"""Queries that parse pre-refill tank levels from telematics reports, load the data mart and compute statistics."""

from pyspark.sql import DataFrame, SparkSession

from fleetfuel.jobs.tanks import export_ranking, load_tank_mart
from fleetfuel.operators import ownership, refills
from fleetfuel.operators.archive import build_archive
from fleetfuel.operators.audits import report_calendar
from fleetfuel.operators.refills import TANK_LEVEL
from fleetfuel.plans.folder import resolve_export_folder, read, trial
from fleetfuel.scratch import materialize
from fleetfuel.sources.reports import (
    extract_cell_texts,
    expand_rows,
    filter_rows_in_zone,
)
from fleetfuel.tables import TANK_REPORTS, TRACKER_UNITS, TURPAK_SALES

_ROW_KEY = ("report_id", "table_index", "row_no")


def derive_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month, month boundaries and epoch request interval for each report date."""
    return report_calendar(read(spark, data_dir, TANK_REPORTS))


def expand_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all report tables into data rows, each with its parent's grouping label and date."""
    rows_df = expand_rows(read(spark, data_dir, TANK_REPORTS))
    return rows_df.select(
        *_ROW_KEY, "is_child", "parent_grouping", "parent_date", "cells"
    )


def report_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header, value and display text of each cell in the flattened report rows."""
    cells_df = extract_cell_texts(expand_rows(read(spark, data_dir, TANK_REPORTS)))
    return cells_df.select(
        *_ROW_KEY, "column_no", "header_text", "cell_value", "display_text"
    )


def geofence_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened report rows whose location name matches the fleet's fueling geofence."""
    return filter_rows_in_zone(expand_rows(read(spark, data_dir, TANK_REPORTS))).select(
        *_ROW_KEY, "filling_source", "place"
    )


def select_report_table(
    spark: SparkSession, data_dir: str, table_index: int | None = None
) -> DataFrame:
    """Return each report's table of in-house pump refills, or a status explaining why none was selected."""
    selected_df = refills.select_refill_tables(
        read(spark, data_dir, TANK_REPORTS), table_index=table_index
    )
    return selected_df.select(
        "report_id", "status", "candidates", "table_index", "source_report_name", "hits"
    )


def parse_tank_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plate, vehicle type, local time, tank level and risk zone of each reported refill."""
    lineage_cols = (
        "report_id",
        "source_row_number",
        "source_table_index",
        "source_report_name",
    )
    refills_df = refills.read_refills(read(spark, data_dir, TANK_REPORTS))
    return refills_df.select(
        *lineage_cols,
        "gos_number",
        "vehicle_type",
        "event_datetime",
        TANK_LEVEL,
        "risk_zone"
    )


def rejected_refills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports with no usable table (as row 0) and rows in the geofence missing a plate or timestamp."""
    rows_df = refills.read_refill_rows(
        refills.select_refill_tables(read(spark, data_dir, TANK_REPORTS))
    )
    return refills.filter_parse_errors(rows_df)


def risk_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count refills per usable report, in total and by critical, low or unknown pre-refill tank level."""
    return refills.aggregate_risk_by_report(
        refills.read_refill_rows(
            refills.select_refill_tables(read(spark, data_dir, TANK_REPORTS))
        )
    )


def pivot_unit_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot telematics unit properties to one row per vehicle, with firm and department."""
    return ownership.unit_properties(read(spark, data_dir, TRACKER_UNITS))


def unit_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each refueled vehicle to its telematics unit on the exact or normalized plate."""
    vehicles_df = (
        refills.read_refills(read(spark, data_dir, TANK_REPORTS))
        .groupBy("gos_number")
        .count()
    )
    matched_df = ownership.match_units(
        vehicles_df, ownership.unit_properties(read(spark, data_dir, TRACKER_UNITS))
    )
    return matched_df.selectExpr(
        "gos_number", "match_kind", "unit_id", "firm", "department", "count AS refills"
    )


def report_metadata_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each refill with the firm and department from the ownership tables in the same report."""
    reports_df = read(spark, data_dir, TANK_REPORTS)
    refills_df = refills.read_refills(reports_df).select(
        "report_id", "source_row_number", "gos_number", "event_datetime"
    )
    return ownership.match_report_owners(
        refills_df, ownership.parse_ownership_rows(reports_df)
    )


def tank_mart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all reports into an empty tank-level mart and return one row per vehicle and timestamp."""
    with trial(spark, data_dir) as tx:
        load_result = load_tank_mart(
            tx,
            read(spark, data_dir, TANK_REPORTS),
            read(spark, data_dir, TRACKER_UNITS),
        )
    return load_result.mart.drop("loaded_at", "year_month")


def export_tank_ranking(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export CSV files for dispatchers and return each report's refills ranked by ascending tank level."""
    input_dfs = read(spark, data_dir, TANK_REPORTS), read(
        spark, data_dir, TRACKER_UNITS
    )
    with trial(spark, data_dir) as tx:
        ranking_df = export_ranking(
            tx, *input_dfs, folder=resolve_export_folder(spark, folder)
        )
    vehicle_cols = ("gos_number", "vehicle_type", "firm", "department")
    reading_cols = ("event_datetime", TANK_LEVEL, "risk_zone")
    return ranking_df.select(
        "report_id",
        "rank_no",
        "source_row_number",
        *vehicle_cols,
        *reading_cols,
        "source_report_name"
    )


def tank_risk_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate low-fuel risk by month, firm and department."""
    reports_df = read(spark, data_dir, TANK_REPORTS)
    readings_df = materialize(
        refills.deduplicate_readings(refills.read_refills(reports_df)), "refills"
    )
    mart_df = ownership.resolve_owners(
        readings_df, reports_df, read(spark, data_dir, TRACKER_UNITS)
    )
    return refills.aggregate_risk_by_owner(refills.add_calendar_columns(mart_df))


def refill_sale_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sensor-detected refill to the vehicle's nearest archived pump sale within 30 minutes, if any."""
    refills_df = refills.read_refills(read(spark, data_dir, TANK_REPORTS))
    return refills.match_nearest_sales(
        refills_df, build_archive(read(spark, data_dir, TURPAK_SALES))
    )
