"""DuckDB reference queries for testing integrity checks and repairs on stored tables."""

from fleetfuel.plans.cleaning_sql import (
    canonicalize_text,
    clean_plate,
    identifier,
    to_lowercase,
    upload_class,
)

IN_SCOPE = "(source != 'turpak' OR upper(replace(trim(coalesce(group_name, ''), ' '), ' ', '_')) = '#TSM_BINEK_ARAC')"
_SALE_COLUMNS = (
    "ingest_seq, source, event_key, event_dt, plate, liters, amount_try, station_name"
)

DEDUPE_NATURAL_KEY = f"""
SELECT {_SALE_COLUMNS}, count(*) OVER sale AS copies
FROM fuel_events
WINDOW sale AS (
    PARTITION BY CASE WHEN NOT contains(lower(source), 'shell') THEN ingest_seq END,
                 plate, date_trunc('second', event_dt), round(liters, 2), amount_try,
                 {to_lowercase("trim(coalesce(fuel_type_raw, ''), ' ')")})
QUALIFY row_number() OVER (
    sale ORDER BY trim(coalesce(station_name, ''), ' ') = '', source != 'shell_excel', ingest_seq) = 1"""

DEDUPLICATED_EVENTS = f"""
SELECT *, count(*) OVER sale AS copies
FROM fuel_events
WINDOW sale AS (
    PARTITION BY CASE WHEN source != 'shell_excel' THEN ingest_seq END,
                 {clean_plate("plate")}, date_trunc('second', event_dt), liters, amount_try,
                 coalesce(nullif(fuel_type_norm, ''), {upload_class("fuel_type_raw")}, ''),
                 {canonicalize_text("station_name")}, {identifier("station_code")}, {identifier("card_no")},
                 {identifier("receipt_no")})
QUALIFY ingest_seq = min(ingest_seq) OVER sale"""

DEDUPE_FINGERPRINT = (
    f"SELECT {_SALE_COLUMNS}, card_no, copies FROM ({DEDUPLICATED_EVENTS})"
)

ZERO_TURPAK_AMOUNTS = """
SELECT ingest_seq, source, year_month, liters, unit_price_try, amount_try, discount_try, false AS changed
FROM fuel_events WHERE source != 'turpak'
UNION ALL
SELECT ingest_seq, source, year_month, liters, 0::DECIMAL(12,4), 0::DECIMAL(14,2), 0::DECIMAL(14,2),
       unit_price_try != 0 OR amount_try != 0 OR discount_try != 0
FROM fuel_events WHERE source = 'turpak'"""

REPAIR_PLATES = f"""
WITH all_rows AS (
    SELECT 'fuel_events' AS table_name, ingest_seq AS row_id, plate, [ingest_seq::VARCHAR] AS rest FROM fuel_events
    UNION ALL SELECT 'vehicle_limits', limit_id, plate, [''] FROM vehicle_limits
    UNION ALL SELECT 'alert_state', state_id, plate, [year_month, limit_bucket] FROM alert_state
    UNION ALL SELECT 'alert_log', log_id, plate, [year_month, limit_bucket, threshold_pct::VARCHAR] FROM alert_log),
cleaned AS (SELECT *, {clean_plate("plate")} AS new_plate FROM all_rows),
checked AS (SELECT *, count(*) OVER (PARTITION BY table_name, new_plate, rest) > 1 AS collides FROM cleaned)
SELECT table_name, row_id, plate AS old_plate, new_plate, collides, NOT bool_or(collides) OVER () AS applied
FROM checked WHERE new_plate != plate"""

RESET_MONTH_ALERTS = """
SELECT 'alert_log' AS table_name, log_id AS row_id, year_month, plate, limit_bucket, threshold_pct, status
FROM alert_log WHERE year_month != '2026-05'
UNION ALL
SELECT 'alert_state', state_id, year_month, plate, limit_bucket, max_threshold_pct, status
FROM alert_state WHERE year_month != '2026-05'"""

CHECK_STORED_TABLES = f"""
WITH keyed AS (
    SELECT 'fuel_events' AS table_name, ingest_seq AS row_id, plate, [event_key] AS unique_key FROM fuel_events
    UNION ALL SELECT 'vehicle_limits', limit_id, plate, [plate] FROM vehicle_limits
    UNION ALL SELECT 'alert_state', state_id, plate, [year_month, plate, limit_bucket] FROM alert_state
    UNION ALL SELECT 'alert_log', log_id, plate, [year_month, plate, limit_bucket, threshold_pct::VARCHAR]
              FROM alert_log),
tested AS (
    SELECT ingest_seq, plate, unnest(['wrong_month', 'invalid_sale', 'unknown_source', 'out_of_scope']) AS rule,
           unnest([year_month != strftime(event_dt, '%Y-%m'), {clean_plate("plate")} = '' OR liters <= 0,
                   source NOT IN ('turpak', 'shell_excel', 'petrol'), NOT {IN_SCOPE}]) AS is_broken
    FROM fuel_events)
SELECT table_name, row_id, 'repeated_key' AS rule, plate,
       min(row_id) OVER (PARTITION BY table_name, unique_key) AS first_row_id
FROM keyed QUALIFY row_id > first_row_id
UNION ALL SELECT 'fuel_events', ingest_seq, rule, plate, NULL FROM tested WHERE is_broken
UNION ALL SELECT 'vehicle_limits', limit_id, 'unknown_mode', plate, NULL FROM vehicle_limits
          WHERE {to_lowercase("limit_mode")} NOT IN ('combined', 'separate')"""
