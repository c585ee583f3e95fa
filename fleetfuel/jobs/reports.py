"""Build the datasets for the monthly report and the management dashboard."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc

from fleetfuel.jobs.export_folder import ExportFolder
from fleetfuel.jobs.loading import replace_changed
from fleetfuel.operators.alerts import next_alert_state
from fleetfuel.operators.comments import attach_comments
from fleetfuel.operators.dashboard import (
    alert_list,
    fleet_metrics,
    largest_consumers,
    source_health,
    vehicle_list,
)
from fleetfuel.operators.events import distinct_months, filter_by_months
from fleetfuel.operators.statements import get_latest_events
from fleetfuel.operators.usage import build_monthly_summary, usage_display_order
from fleetfuel.scaling.ordering import add_row_numbers
from fleetfuel.scratch import materialize
from fleetfuel.session import run_concurrently
from fleetfuel.settings import DEFAULTS, Settings
from fleetfuel.tables import (
    ALERT_STATE,
    DRIVER_ROSTER,
    FUEL_EVENTS,
    IMPORT_RUNS,
    MONTHLY_USAGE,
    VEHICLE_COMMENTS,
    VEHICLE_LIMITS,
    Table,
)
from fleetfuel.warehouse import Snapshot, Transaction, WriteResult

MAX_DETAIL_ROWS = 5000

Writer = Callable[[Transaction, Table, DataFrame, Collection[str] | None], WriteResult]

_ALERT_FIELDS = """year_month string, plate string, limit_bucket string, first_threshold_pct int,
    max_threshold_pct int, usage_pct double, remaining_liters double, status string, limit_liters double,
    consumed_liters double, total_amount_try double, limit_mode string, sources string, last_event_dt timestamp_ntz,
    first_triggered_at timestamp_ntz, last_seen_at timestamp_ntz"""
_PERSON_FIELDS = "user_name string, grade string, directorate string"

REPORT_SUMMARY = replace(MONTHLY_USAGE, name="report_summary")
REPORT_DETAILS = Table(
    "report_details",
    """year_month string, rank_no int, ingest_seq bigint, source string, event_dt timestamp_ntz, plate string,
    fuel_type_raw string, fuel_type_norm string, liters decimal(12,3), amount_try decimal(14,2),
    station_name string, group_name string""",
    "year_month",
)
REPORT_ALERTS = Table("report_alerts", _ALERT_FIELDS, "year_month")
REPORT_TABLES = (REPORT_SUMMARY, REPORT_DETAILS, REPORT_ALERTS)

DASHBOARD_VEHICLES = Table(
    "dashboard_vehicles",
    f"""{MONTHLY_USAGE.schema}, line_no bigint, mode_label string, {_PERSON_FIELDS}, vehicle_model string,
    roster_date date, comment_text string""",
    "year_month",
)
DASHBOARD_ALERTS = Table(
    "dashboard_alerts",
    f"{_ALERT_FIELDS}, limit_bucket_label string, {_PERSON_FIELDS}",
    "year_month",
)
DASHBOARD_FLEET = Table(
    "dashboard_fleet",
    """year_month string, vehicles bigint, total_liters double, turpak_liters double, shell_liters double,
    petrol_liters double, near_limit bigint, critical bigint, exceeded bigint, limit_liters double,
    utilization_pct bigint""",
    "year_month",
)
DASHBOARD_TOP = Table(
    "dashboard_top",
    "year_month string, rank_no int, plate string, total_liters double, status string, share_pct double",
    "year_month",
)
DASHBOARD_SOURCES = Table(
    "dashboard_sources",
    "source string, status string, rows_loaded bigint, last_sync timestamp_ntz, detail string",
)


@dataclass(frozen=True)
class MonthlyReport:
    """The three datasets written for the monthly report."""

    summary: DataFrame
    details: DataFrame
    alerts: DataFrame

    def control_totals(self) -> DataFrame:
        """Return each dataset's row count, vehicle count, litres and latest event time per month with a summary."""

        def select_metrics(
            df: DataFrame, dataset: str, liters_col: str, time_col: str
        ) -> DataFrame:
            metric_exprs = (
                f"CAST({liters_col} AS decimal(18,3)) AS liters",
                f"{time_col} AS time",
            )
            return df.selectExpr(
                "year_month",
                f"'{dataset}' AS dataset",
                "nullif(plate, '') AS plate",
                *metric_exprs,
            )

        totals = (
            select_metrics(self.summary, "Summary", "total_liters", "last_event_dt")
            .union(select_metrics(self.details, "Details", "liters", "event_dt"))
            .union(
                select_metrics(
                    self.alerts, "Alerts", "consumed_liters", "last_event_dt"
                )
            )
            .groupBy("year_month", "dataset")
            .agg(
                count("*").alias("row_count"),
                count_distinct("plate").alias("vehicles"),
                F.sum("liters").alias("liters"),
                F.max("time").alias("last_event_dt"),
            )
        )
        months = self.summary.select("year_month").distinct()
        expected = months.selectExpr(
            "year_month", "explode(array('Summary', 'Details', 'Alerts')) AS dataset"
        )
        return expected.join(totals, ["year_month", "dataset"], "left").fillna(0)


def build_stored_summary(
    snapshot: Snapshot,
    settings: Settings = DEFAULTS,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Build the monthly summary from the stored events and limits."""
    return build_monthly_summary(
        filter_by_months(snapshot.read(FUEL_EVENTS), months),
        snapshot.read(VEHICLE_LIMITS),
        settings,
    )


def write_summary(
    tx: Transaction,
    summary: DataFrame,
    months: Collection[str] | None,
    write: Writer = Transaction.replace,
) -> DataFrame:
    """Overwrite the vehicle summary for ``months`` (None for all). Each month is sorted when read in filename order."""
    return write(
        tx,
        REPORT_SUMMARY,
        summary.orderBy("year_month", *usage_display_order()),
        months,
    ).read()


def write_details(
    tx: Transaction,
    events: DataFrame,
    settings: Settings,
    months: Collection[str] | None,
    write: Writer = Transaction.replace,
) -> DataFrame:
    """Overwrite the report details for ``months`` (None for all) with the latest events, one sorted file per month."""
    latest_events = get_latest_events(
        filter_by_months(events, months), MAX_DETAIL_ROWS, settings
    )
    partitioned_events = latest_events.repartition("year_month").sortWithinPartitions(
        "year_month", "rank_no"
    )
    return write(tx, REPORT_DETAILS, partitioned_events, months).read()


def write_alerts(
    tx: Transaction,
    active_alerts: DataFrame,
    months: Collection[str] | None,
    write: Writer = Transaction.replace,
) -> DataFrame:
    """Overwrite the report alerts for ``months`` (None for all) with ``active_alerts``, highest usage first."""
    sorted_alerts = active_alerts.orderBy(
        "year_month", desc("usage_pct"), "plate", "limit_bucket"
    )
    return write(tx, REPORT_ALERTS, sorted_alerts, months).read()


def publish_report(
    tx: Transaction,
    settings: Settings = DEFAULTS,
    months: Collection[str] | None = None,
    folder: ExportFolder | None = None,
) -> MonthlyReport:
    """Rebuild the report for ``months`` (all by default) from the stored events, without modifying other tables.

    The report is written to fixed paths in ``folder`` if given. Otherwise it is written to the warehouse, where
    unchanged monthly partitions keep their files.
    """
    summary = materialize(build_stored_summary(tx, settings, months), "summary")
    active_alerts = next_alert_state(
        summary, filter_by_months(tx.read(ALERT_STATE), months), tx.as_of, settings
    )
    write = folder.write if folder else replace_changed
    if folder and months is None:
        months = distinct_months(summary)
    datasets = run_concurrently(
        tx.spark,
        lambda: write_summary(tx, summary, months, write),
        lambda: write_details(tx, tx.read(FUEL_EVENTS), settings, months, write),
        lambda: write_alerts(tx, active_alerts, months, write),
    )
    return MonthlyReport(*datasets)


def publish_dashboard(
    tx: Transaction,
    settings: Settings = DEFAULTS,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Overwrite the dashboard datasets for ``months`` (all by default) and return the vehicle list.

    The events are read once. Alerts, fleet metrics and top consumers are all derived from the same vehicle
    list, so they are consistent with it. Only the dashboard tables are modified.
    """
    roster = tx.read(DRIVER_ROSTER)
    vehicle_usage = vehicle_list(
        filter_by_months(tx.read(FUEL_EVENTS), months),
        tx.read(VEHICLE_LIMITS),
        roster,
        settings,
    )
    vehicles = add_row_numbers(
        vehicle_usage, ["year_month"], usage_display_order(), "line_no"
    )
    alert_state = filter_by_months(tx.read(ALERT_STATE), months)
    active_alerts = next_alert_state(
        vehicles.select(MONTHLY_USAGE.columns), alert_state, tx.as_of, settings
    )
    vehicles_result, *_ = run_concurrently(
        tx.spark,
        lambda: tx.replace(
            DASHBOARD_VEHICLES,
            attach_comments(vehicles, tx.read(VEHICLE_COMMENTS)),
            months,
        ),
        lambda: tx.replace(DASHBOARD_ALERTS, alert_list(active_alerts, roster), months),
        lambda: tx.replace(DASHBOARD_FLEET, fleet_metrics(vehicles), months),
        lambda: tx.replace(DASHBOARD_TOP, largest_consumers(vehicles), months),
        lambda: tx.replace(DASHBOARD_SOURCES, source_health(tx.read(IMPORT_RUNS))),
    )
    return vehicles_result.read()
