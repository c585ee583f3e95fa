"""DuckDB reference queries for testing the pump archive and its derived views."""

from fleetfuel.plans.cleaning_sql import (
    SALE_TIME_TEXT,
    archive_class,
    parse_archive_number,
    clean_plate,
    parse_timestamp,
    safe_text,
)
from fleetfuel.plans.maintenance_sql import IN_SCOPE

_SALE_COLUMNS = """external_id, event_dt, year_month, plate, fuel_type_raw, fuel_type_norm, liters, unit_price_try, amount_try,
    station_code, card_no, group_name, odometer, department_code"""

TURPAK_ARCHIVE_LOAD = f"""
WITH keyed AS (
    SELECT *,
           'turpak_full:' || coalesce(nullif(sale_id, ''), 'hash:' || sha256(to_json([
               coalesce({SALE_TIME_TEXT}, load_date::VARCHAR), coalesce(license_plate_nr, ''),
               coalesce(group_name, ''), coalesce(volume, ''), coalesce(total, ''), coalesce(station_code, ''),
               coalesce(id_unit_code, '')])::VARCHAR)) AS event_key,
           coalesce({parse_timestamp(SALE_TIME_TEXT)}, load_date::TIMESTAMP) AS event_dt
    FROM turpak_sales)
SELECT ingest_seq, event_key, {safe_text("sale_id")} AS external_id, event_dt,
       strftime(event_dt, '%Y-%m') AS year_month, {safe_text("license_plate_nr")} AS plate,
       {safe_text("product_name")} AS fuel_type_raw, {archive_class("product_name")} AS fuel_type_norm,
       {parse_archive_number("volume", "DECIMAL(12,3)")} AS liters,
       {parse_archive_number("unit_price", "DECIMAL(12,4)")} AS unit_price_try,
       coalesce({parse_archive_number("total", "DECIMAL(14,2)")},
                try_cast({parse_archive_number("volume", "DECIMAL(19,10)")}
                         * {parse_archive_number("unit_price", "DECIMAL(18,10)")} AS DECIMAL(14,2))) AS amount_try,
       {safe_text("station_code")} AS station_code, {safe_text("id_unit_code")} AS card_no,
       {safe_text("group_name")} AS group_name, {parse_archive_number("odo_meter", "DECIMAL(14,2)")} AS odometer,
       {safe_text("fleet_code")} AS department_code
FROM keyed QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY event_key)"""

TURPAK_ARCHIVE_BACKFILL = f"""
WITH days AS (SELECT unnest(generate_series(DATE '2025-12-01', DATE '2026-05-27', INTERVAL 1 DAY))::DATE AS load_date)
SELECT load_date,
       CASE WHEN ingest_seq IS NULL THEN '' ELSE coalesce({safe_text("s.group_name")}, 'Без группы') END AS group_name,
       count(ingest_seq) AS operations,
       round(coalesce(sum({parse_archive_number("volume", "DECIMAL(18,4)")}), 0), 3)::DOUBLE AS liters
FROM days LEFT JOIN turpak_sales AS s USING (load_date) GROUP BY 1, 2"""

THREE_SOURCE_VIEW = f"""
SELECT 'turpak_full' AS source, ingest_seq, {_SALE_COLUMNS} FROM ({TURPAK_ARCHIVE_LOAD})
UNION ALL
SELECT source, ingest_seq, {_SALE_COLUMNS} FROM fuel_events WHERE source IN ('shell_excel', 'petrol')"""

ANALYST_PERIOD_TOTALS = f"""
SELECT coalesce(source, 'all') AS source, name AS group_name, count(*) AS operations,
       count(DISTINCT nullif({clean_plate("plate")}, '')) AS vehicles,
       round(coalesce(sum(liters), 0), 2)::DOUBLE AS liters,
       round(coalesce(sum(amount_try), 0), 2)::DOUBLE AS amount_try
FROM (SELECT *, coalesce(nullif(group_name, ''), 'Без группы') AS name FROM ({THREE_SOURCE_VIEW}))
WHERE event_dt >= TIMESTAMP '2026-01-01' AND event_dt < TIMESTAMP '2026-05-28 18:00:00'
GROUP BY GROUPING SETS ((name, source), (name))"""

GROUP_TOTALS = f"""
WITH totals AS (
    SELECT year_month, coalesce(group_name, 'Без группы') AS group_name, count(*) AS operations,
           round(coalesce(sum(liters), 0), 2)::DOUBLE AS liters
    FROM ({TURPAK_ARCHIVE_LOAD}) GROUP BY 1, 2)
SELECT year_month, group_name,
       (row_number() OVER (PARTITION BY year_month ORDER BY liters DESC, group_name))::INTEGER AS rank_no,
       operations, liters
FROM totals"""

DAILY_CONSUMPTION = f"""
WITH days AS (
    SELECT source, event_dt::DATE AS event_date, count(*) AS operations,
           count(DISTINCT nullif({clean_plate("plate")}, '')) AS vehicles,
           coalesce(sum(liters), 0) AS quantity, coalesce(sum(amount_try), 0) AS amount
    FROM ({THREE_SOURCE_VIEW}) GROUP BY 1, 2)
SELECT source, event_date, operations, vehicles, quantity::DOUBLE AS liters, amount::DOUBLE AS amount_try,
       (sum(quantity) OVER (PARTITION BY source, strftime(event_date, '%Y-%m') ORDER BY event_date))::DOUBLE
           AS month_to_date_liters
FROM days"""

ARCHIVE_COMPLETENESS = f"""
WITH archived AS ({TURPAK_ARCHIVE_LOAD}),
pumped AS (SELECT * REPLACE ({safe_text("external_id")} AS external_id) FROM fuel_events WHERE source = 'turpak'),
in_archive AS (
    SELECT year_month, count(*) AS sales, sum(liters) AS liters,
           count(external_id) FILTER (NOT EXISTS (FROM pumped WHERE pumped.external_id = a.external_id)) AS unmatched
    FROM archived AS a WHERE group_name = '#TSM BINEK ARAC' GROUP BY 1),
in_store AS (
    SELECT year_month, count(*) AS sales, sum(liters) AS liters,
           count(external_id) FILTER (NOT EXISTS (FROM archived WHERE archived.external_id = p.external_id))
               AS unmatched
    FROM pumped AS p WHERE {IN_SCOPE} GROUP BY 1)
SELECT year_month,
       coalesce(a.sales, 0) AS archive_rows, round(coalesce(a.liters, 0), 2)::DOUBLE AS archive_liters,
       coalesce(s.sales, 0) AS stored_rows, round(coalesce(s.liters, 0), 2)::DOUBLE AS stored_liters,
       coalesce(s.unmatched, 0) AS missing_in_archive, coalesce(a.unmatched, 0) AS missing_in_store
FROM in_archive AS a FULL JOIN in_store AS s USING (year_month)"""

EXACT_ACTIVE_FLEET = f"""
SELECT coalesce(v.year_month, 'all') AS year_month, coalesce(v.source, 'all') AS source,
       count(*) AS operations, count(DISTINCT clean) AS vehicles
FROM (SELECT *, {clean_plate("plate")} AS clean FROM ({THREE_SOURCE_VIEW})) AS v
WHERE clean != '' GROUP BY CUBE (v.year_month, v.source)"""
