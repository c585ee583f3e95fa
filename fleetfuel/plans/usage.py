"""Fuel usage against limits by vehicle, directorate and fleet, plus management reports."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetfuel.functions.times import month_of
from fleetfuel.jobs import reports
from fleetfuel.jobs.edits import merge_comment_edits
from fleetfuel.jobs.publishing import publish
from fleetfuel.operators import dashboard, statements
from fleetfuel.operators.events import filter_events
from fleetfuel.operators.roster import join_nearest_roster
from fleetfuel.operators.usage import build_monthly_summary, compute_monthly_totals
from fleetfuel.plans.folder import (
    SNAPSHOT_TIME,
    resolve_export_folder,
    decimals_to_doubles,
    read,
    trial,
)
from fleetfuel.tables import (
    ADMIN_EDITS,
    ALERT_STATE,
    DRIVER_ROSTER,
    FUEL_EVENTS,
    IMPORT_RUNS,
    MONTHLY_USAGE,
    TANK_REPORTS,
    TRACKER_UNITS,
    VEHICLE_LIMITS,
    project,
)

_CURRENT_MONTH = month_of(SNAPSHOT_TIME)


def _load_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_monthly_summary(
        read(spark, data_dir, FUEL_EVENTS), read(spark, data_dir, VEHICLE_LIMITS)
    )


def monthly_vehicle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's monthly litres by source and its status against its combined or separate limits."""
    return project(
        _load_monthly_summary(spark, data_dir),
        decimals_to_doubles(MONTHLY_USAGE.schema),
    )


def fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide KPIs per month."""
    return project(
        dashboard.fleet_metrics(_load_monthly_summary(spark, data_dir)),
        reports.DASHBOARD_FLEET.schema,
    )


def top_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight vehicles by consumption per month, excluding unlimited vehicles."""
    return project(
        dashboard.largest_consumers(_load_monthly_summary(spark, data_dir)),
        reports.DASHBOARD_TOP.schema,
    )


def directorate_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage and overruns by month and directorate, using each vehicle's nearest roster entry."""
    return project(
        dashboard.usage_by_directorate(
            _load_monthly_summary(spark, data_dir), read(spark, data_dir, DRIVER_ROSTER)
        ),
        """year_month string, directorate string, vehicles bigint, total_liters double, total_amount_try double,
        near_limit bigint, exceeded bigint, overrun_liters double, top_plate string""",
    )


def nearest_roster_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vehicle-month to the roster entry dated nearest to its last fuel event."""
    vehicle_months = compute_monthly_totals(read(spark, data_dir, FUEL_EVENTS)).select(
        "year_month", "plate", "last_event_dt"
    )
    return join_nearest_roster(vehicle_months, read(spark, data_dir, DRIVER_ROSTER))


def limits_overview(
    spark: SparkSession, data_dir: str, month: str = _CURRENT_MONTH
) -> DataFrame:
    """Return the limits, monthly usage and assigned user of every known vehicle, including idle ones."""
    tables = (
        read(spark, data_dir, table)
        for table in (FUEL_EVENTS, VEHICLE_LIMITS, DRIVER_ROSTER)
    )
    return project(
        dashboard.limit_list(*tables, month),
        """plate string, limit_mode string, unlimited boolean, combined_limit_liters double,
        turpak_limit_liters double, cards_limit_liters double, turpak_liters double, shell_liters double,
        petrol_liters double, cards_liters double, total_liters double, combined_usage_pct double,
        turpak_usage_pct double, cards_usage_pct double, status string, worst_bucket string, user_name string,
        grade string, directorate string, roster_date date""",
    )


def management_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge comment edits, publish all dashboard datasets and return the vehicle list."""
    with trial(
        spark,
        data_dir,
        FUEL_EVENTS,
        VEHICLE_LIMITS,
        DRIVER_ROSTER,
        ALERT_STATE,
        IMPORT_RUNS,
    ) as tx:
        merge_comment_edits(tx, read(spark, data_dir, ADMIN_EDITS))
        vehicles = reports.publish_dashboard(tx)
    return project(
        vehicles,
        """year_month string, plate string, line_no bigint, tx_count bigint, sources string, turpak_liters double,
        shell_liters double, petrol_liters double, total_liters double, display_usage_pct double, status string,
        mode_label string, user_name string, grade string, directorate string, vehicle_model string,
        roster_date date, comment_text string""",
    )


def search_registry(
    spark: SparkSession,
    data_dir: str,
    text: str = " LOJİSTİK ",
    status: str | None = "EXCEEDED",
    mode: str | None = "combined",
    month: str = _CURRENT_MONTH,
) -> DataFrame:
    """Search for ``text`` in vehicles with the given ``status``, all alerts, and limits with the given ``mode``."""
    tables = (
        read(spark, data_dir, table)
        for table in (FUEL_EVENTS, VEHICLE_LIMITS, ALERT_STATE, DRIVER_ROSTER)
    )
    matches = dashboard.search_lists(*tables, text, month, status, mode)
    return matches.select(
        "list_name",
        "year_month",
        "plate",
        "limit_bucket",
        "status",
        "user_name",
        "directorate",
    )


def latest_source_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each provider's latest import run."""
    return project(
        dashboard.source_health(read(spark, data_dir, IMPORT_RUNS)),
        "source string, status string, rows_loaded int, last_sync timestamp_ntz, detail string",
    )


def export_monthly_report(
    spark: SparkSession,
    data_dir: str,
    months: Collection[str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write each month's Summary, Details and Alerts datasets and return their control totals."""
    with trial(spark, data_dir, FUEL_EVENTS, VEHICLE_LIMITS, ALERT_STATE) as tx:
        report = reports.publish_report(
            tx, months=months, folder=resolve_export_folder(spark, folder)
        )
    return project(
        report.control_totals(),
        """year_month string, dataset string, row_count bigint, vehicles bigint, liters double,
        last_event_dt timestamp_ntz""",
    )


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    month: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Publish the monthly reports and daily tank lists to fixed paths and return their catalogue entries."""
    inputs = read(spark, data_dir, TANK_REPORTS), read(spark, data_dir, TRACKER_UNITS)
    with trial(spark, data_dir, FUEL_EVENTS, VEHICLE_LIMITS, ALERT_STATE) as tx:
        return publish(
            tx,
            resolve_export_folder(spark, folder).location,
            *inputs,
            month=month,
            day=day
        )


def recent_events(
    spark: SparkSession,
    data_dir: str,
    months: Collection[str] | None = None,
    plate: str | None = None,
    limit: int = 500,
) -> DataFrame:
    """Return the passenger fleet's latest fuel events per month, optionally filtered by ``months`` or ``plate``."""
    events = filter_events(read(spark, data_dir, FUEL_EVENTS), months, plate)
    return project(
        statements.get_latest_events(events, limit), reports.REPORT_DETAILS.schema
    )


def vehicle_detail(
    spark: SparkSession,
    data_dir: str,
    months: Collection[str] | None = None,
    plate: str | None = None,
) -> DataFrame:
    """Return monthly statement lines per vehicle, newest first, optionally filtered by ``months`` or ``plate``."""
    events = filter_events(read(spark, data_dir, FUEL_EVENTS), months, plate)
    return project(
        statements.build_statement_lines(events),
        """ingest_seq bigint, year_month string, plate string, line_no bigint, event_dt timestamp_ntz,
        source_label string, station_name string, liters decimal(12,3), amount_try decimal(14,2), card_no string,
        fuel_type_raw string, receipt_no string""",
    )


def vehicle_detail_totals(
    spark: SparkSession,
    data_dir: str,
    months: Collection[str] | None = None,
    plate: str | None = None,
) -> DataFrame:
    """Return monthly statement totals per vehicle, optionally filtered by ``months`` or ``plate``."""
    events = filter_events(read(spark, data_dir, FUEL_EVENTS), months, plate)
    return project(
        statements.compute_statement_totals(events),
        """year_month string, plate string, operations bigint, total_liters double, total_amount_try double,
        shell_liters double, petrol_liters double""",
    )
