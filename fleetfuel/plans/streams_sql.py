"""DuckDB reference queries for testing streaming output after all input has been processed."""

from fleetfuel.plans.archive_sql import TURPAK_ARCHIVE_LOAD
from fleetfuel.plans.maintenance_sql import DEDUPE_NATURAL_KEY
from fleetfuel.plans.usage_sql import MONTHLY_VEHICLE_SUMMARY

STREAM_MONTHLY_USAGE = f"""
SELECT year_month, plate, tx_count, last_event_dt, turpak_liters, cards_liters, total_liters, total_amount_try,
       display_usage_pct, display_remaining_liters, status, worst_bucket
FROM ({MONTHLY_VEHICLE_SUMMARY})"""

STREAM_SHELL_DEDUPE = f"SELECT * EXCLUDE (copies) FROM ({DEDUPE_NATURAL_KEY}) WHERE contains(lower(source), 'shell')"

STREAM_ARCHIVE_UPSERT = f"""
SELECT ingest_seq, external_id, event_dt, year_month, plate, group_name, liters, amount_try
FROM ({TURPAK_ARCHIVE_LOAD})"""
