"""Names, schemas and partitioning of all input and output tables. Timestamps are in the fleet's local time."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession


def _parse_schema_fields(schema: str) -> list[tuple[str, str]]:
    """Parse a DDL schema into (name, type) pairs. Only commas between columns may be followed by whitespace."""
    return re.findall(r"(`[^`]+`|\w+) (\S+?)(?:,\s|\s*$)", schema)


def project(rows: DataFrame, schema: str) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    return rows.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in _parse_schema_fields(schema)
        )
    )


@dataclass(frozen=True)
class Table:
    """A dataset with an explicit schema, optionally partitioned by one calendar column."""

    name: str
    schema: str
    partition: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, compare=False)

    @property
    def columns(self) -> list[str]:
        return [name.strip("`") for name, _ in _parse_schema_fields(self.schema)]

    def with_notes(self, extra_columns: str) -> "Table":
        """Return a copy with extra columns, such as row lineage. They are read as null from files that lack them."""
        return replace(self, schema=f"{self.schema}, {extra_columns}")

    def empty(self, spark: SparkSession) -> DataFrame:
        nulls = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in _parse_schema_fields(self.schema)
        )
        return spark.sql(f"SELECT {nulls} LIMIT 0")


# Source tables from providers, users and the telematics system.

API_RESPONSES = Table(
    "api_responses",
    """response_id bigint, feed string, fetched_at timestamp_ntz, window_start timestamp_ntz,
    window_end timestamp_ntz, http_status int, body string""",
)
INBOX_FILES = Table(
    "inbox_files",
    "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, content binary",
)
ADMIN_EDITS = Table(
    "admin_edits",
    "edit_id bigint, edited_at timestamp_ntz, kind string, plate string, body string",
)
TURPAK_SALES = Table(
    "turpak_sales",
    """ingest_seq bigint, load_date date, sale_id string, sale_begin string, sale_end string, product_id string,
    product_name string, license_plate_nr string, pump_nr string, unit_price string, volume string, total string,
    id_unit_code string, engine_hour string, odo_meter string, fleet_code string, station_code string,
    group_code string, group_name string""",
)
TANK_REPORTS = Table(
    "tank_reports",
    """report_id bigint, table_index int, report_date date, table_name string, table_label string,
    headers array<string>, top_rows array<struct<d:int,c:array<string>,subrows:array<struct<c:array<string>>>>>""",
)
TRACKER_UNITS = Table(
    "tracker_units",
    """unit_id bigint, nm string, pflds array<struct<n:string,v:string>>, profile array<struct<n:string,v:string>>,
    flds array<struct<n:string,v:string>>, aflds array<struct<n:string,v:string>>""",
)
ALERT_RECEIPTS = Table(
    "alert_receipts",
    """receipt_id bigint, year_month string, plate string, limit_bucket string, threshold_pct int,
    delivered_at timestamp_ntz""",
)

# Tables maintained by the jobs.

EVENT_FIELDS = """event_key string, source string, external_id string, event_dt timestamp_ntz, year_month string,
    plate string, fuel_type_raw string, fuel_type_norm string, liters decimal(12,3), unit_price_try decimal(12,4),
    amount_try decimal(14,2), discount_try decimal(14,2), station_code string, station_name string,
    station_city string, receipt_no string, card_no string, card_type string, group_name string,
    odometer decimal(14,2), sale_type string, department_code string"""

FUEL_EVENTS = Table(
    "fuel_events",
    f"ingest_seq bigint, {EVENT_FIELDS}, created_at timestamp_ntz",
    "year_month",
)
RECEIVED_EVENTS = Table(
    "received_events",
    f"{EVENT_FIELDS}, response_id bigint, sale_no int, fetched_at timestamp_ntz",
)
REMOVED_EVENTS = Table(
    "removed_events", "ingest_seq bigint, event_key string, removed_at timestamp_ntz"
)
PUMP_ARCHIVE = Table(
    "pump_archive",
    f"ingest_seq bigint, {EVENT_FIELDS}, raw_payload string, loaded_at timestamp_ntz",
    "year_month",
)
VEHICLE_LIMITS = Table(
    "vehicle_limits",
    """limit_id bigint, plate string, monthly_limit_liters decimal(12,2), limit_mode string, unlimited boolean,
    combined_limit_liters decimal(12,2), turpak_limit_liters decimal(12,2), cards_limit_liters decimal(12,2),
    group_name string, note string, updated_at timestamp_ntz""",
)
ALERT_OUTBOX = Table(
    "alert_outbox",
    """year_month string, plate string, limit_bucket string, threshold_pct int, usage_pct double,
    remaining_liters double, limit_liters double, status string, message string, queued_at timestamp_ntz""",
    "year_month",
)
ALERT_LOG = Table(
    "alert_log",
    """log_id bigint, year_month string, plate string, limit_bucket string, threshold_pct int, usage_pct double,
    remaining_liters double, status string, sent_at timestamp_ntz""",
    "year_month",
)
ALERT_STATE = Table(
    "alert_state",
    """state_id bigint, year_month string, plate string, limit_bucket string, first_threshold_pct int,
    max_threshold_pct int, usage_pct double, remaining_liters double, status string, limit_liters double,
    consumed_liters double, total_amount_try double, limit_mode string, unlimited boolean, sources string,
    last_event_dt timestamp_ntz, first_triggered_at timestamp_ntz, last_seen_at timestamp_ntz""",
    "year_month",
)
IMPORT_RUNS = Table(
    "import_runs",
    """run_id bigint, source string, started_at timestamp_ntz, finished_at timestamp_ntz, status string,
    rows_loaded bigint, detail string""",
)
RESPONSE_RUNS = Table(
    "response_runs",
    """response_id bigint, source string, status string, received bigint, invalid bigint, duplicates bigint,
    rows_loaded bigint, liters_loaded double, started_at timestamp_ntz, finished_at timestamp_ntz, detail string,
    feed string, window_start timestamp_ntz, window_end timestamp_ntz, http_status int, provider_code string,
    provider_message string, fallback_file string""",
)
CYCLE_RUNS = Table(
    "cycle_runs",
    """cycle_at timestamp_ntz, source string, reload_from timestamp_ntz, responses bigint, failed bigint,
    rows_loaded bigint, liters_loaded double, stored_rows bigint, new_alerts bigint""",
)
APPLIED_EDITS = Table("applied_edits", "edit_id bigint")
FINISHED_UPLOADS = Table(
    "finished_uploads",
    """file_key string, file_id bigint, file_name string, status string, imported_rows bigint, skipped_rows bigint,
    duplicates bigint, deduped_rows bigint, error string""",
)
SALE_QUARANTINE = Table(
    "sale_quarantine",
    "response_id bigint, sale_no int, feed string, reason string, failure string, raw_text string",
)
TABLE_FINDINGS = Table(
    "table_findings",
    "table_name string, row_id bigint, rule string, plate string, first_row_id bigint",
)
TABLE_CHECKS = Table(
    "table_checks",
    "table_name string, rule string, rows_checked bigint, rows_at_fault bigint, checked_at timestamp_ntz",
)
DRIVER_ROSTER = Table(
    "driver_roster",
    """plate string, vehicle_model string, grade string, user_name string, job_position string, directorate string,
    roster_date date, driver_file_name string, driver_sheet_name string, row_no int""",
)
VEHICLE_COMMENTS = Table(
    "vehicle_comments",
    "plate string, year_month string, comment_text string, created_at timestamp_ntz, updated_at timestamp_ntz",
)
TANK_MART = Table(
    "tank_mart",
    """event_datetime timestamp_ntz, gos_number string, event_date date, event_time string, vehicle_type string,
    firm string, department string, filling_source string, fuel_level_before_filling_pct decimal(6,2),
    risk_zone string, source_report_name string, source_table_index int, source_row_number int, report_id bigint,
    loaded_at timestamp_ntz, year_month string""",
    "year_month",
)
MONTHLY_USAGE = Table(
    "monthly_usage",
    """year_month string, plate string, tx_count bigint, sources string, last_event_dt timestamp_ntz,
    turpak_liters decimal(18,3), shell_liters decimal(18,3), petrol_liters decimal(18,3), cards_liters decimal(18,3),
    total_liters decimal(18,3), total_amount_try decimal(18,2), limit_mode string, unlimited boolean,
    combined_limit_liters decimal(12,2), combined_remaining_liters decimal(18,2), combined_usage_pct decimal(18,2),
    turpak_limit_liters decimal(12,2), turpak_remaining_liters decimal(18,2), turpak_usage_pct decimal(18,2),
    cards_limit_liters decimal(12,2), cards_remaining_liters decimal(18,2), cards_usage_pct decimal(18,2),
    display_usage_pct decimal(18,2), display_remaining_liters decimal(18,2), status string, worst_bucket string""",
    "year_month",
)
# Each usage stream's running totals as of its last commit. These are already included in the usage table.
COUNTED_TOTALS = Table(
    "counted_totals",
    """stream_id string, year_month string, plate string, tx_count bigint, turpak_liters decimal(18,3),
    shell_liters decimal(18,3), petrol_liters decimal(18,3), cards_liters decimal(18,3), total_liters decimal(18,3),
    total_amount_try decimal(18,2)""",
    "year_month",
)
COMPUTED_FROM = Table("computed_from", "subject string, inputs string")
