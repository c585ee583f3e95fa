"""DuckDB reference queries for testing usage, roster joins and management reports."""

from fleetfuel.plans.cleaning_sql import (
    clean_plate,
    fold_text,
    identifier,
    to_lowercase,
    safe_text,
)
from fleetfuel.plans.maintenance_sql import DEDUPLICATED_EVENTS, IN_SCOPE

BUCKET_LABEL = """CASE limit_bucket WHEN 'combined' THEN 'Общий' WHEN 'turpak' THEN 'Turpak'
                                    WHEN 'cards' THEN 'Карты Shell и Petrol' ELSE limit_bucket END"""


def percent(used: str, limit: str, steps_per_percent: int = 100) -> str:
    """Build SQL for percent used, rounded half away from zero. Uses integers, as DuckDB divides decimals as doubles."""
    numerator = f"(({used}) * 1000)::HUGEINT * {10 * steps_per_percent}"
    denominator = f"(({limit}) * 100)::HUGEINT"
    steps = f"sign({used}) * sign({limit}) * ((2 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator})))"
    return (
        f"(CASE WHEN {limit} = 0 THEN 0 ELSE {steps} END)::DOUBLE / {steps_per_percent}"
    )


def _status_sql(usage: str) -> str:
    return f"""CASE WHEN {usage} >= 100 THEN 'EXCEEDED' WHEN {usage} >= 90 THEN 'CRITICAL'
                    WHEN {usage} >= 80 THEN 'WARNING' ELSE 'OK' END"""


def _exact_sum(value: str) -> str:
    return f"sum(({value})::DECIMAL(28,3))"


def counted_events_sql(events: str = "fuel_events") -> str:
    return f"""SELECT * FROM (SELECT * REPLACE ({clean_plate("plate")} AS plate) FROM {events} WHERE {IN_SCOPE})
               WHERE plate != ''"""


def join_limits_sql(rows: str) -> str:
    return f"""
    SELECT r.*,
           coalesce(nullif({to_lowercase("l.limit_mode")}, ''), 'combined') AS limit_mode,
           coalesce(l.unlimited, false) AS unlimited,
           coalesce(l.combined_limit_liters, 300) AS combined_limit,
           coalesce(l.turpak_limit_liters, 300) AS turpak_limit,
           coalesce(l.cards_limit_liters, 300) AS cards_limit
    FROM ({rows}) AS r
    LEFT JOIN (SELECT *, {clean_plate("plate")} AS clean FROM vehicle_limits
               QUALIFY limit_id = max(limit_id) OVER (PARTITION BY clean)) AS l ON l.clean = r.plate"""


def _monthly_summary_sql(events: str) -> str:
    totals_sql = f"""
    SELECT year_month, plate, count(*) AS tx_count, string_agg(DISTINCT source, ', ' ORDER BY source) AS sources,
           max(event_dt) AS last_event_dt,
           coalesce(sum(liters) FILTER (source = 'turpak'), 0) AS turpak,
           coalesce(sum(liters) FILTER (source = 'shell_excel'), 0) AS shell,
           coalesce(sum(liters) FILTER (source = 'petrol'), 0) AS petrol,
           shell + petrol AS cards, sum(liters) AS total, sum(amount_try) AS amount
    FROM ({counted_events_sql(events)}) GROUP BY year_month, plate"""
    bucket_columns = ",\n".join(
        f"""{bucket}_limit::DOUBLE AS {bucket}_limit_liters,
            round({bucket}_limit - {used}, 2)::DOUBLE AS {bucket}_remaining_liters,
            {percent(used, f"{bucket}_limit")} AS {bucket}_usage_pct"""
        for bucket, used in (
            ("combined", "total"),
            ("turpak", "turpak"),
            ("cards", "cards"),
        )
    )
    return f"""
    WITH figures AS (
        SELECT year_month, plate, tx_count, sources, last_event_dt, turpak::DOUBLE AS turpak_liters,
               shell::DOUBLE AS shell_liters, petrol::DOUBLE AS petrol_liters, cards::DOUBLE AS cards_liters,
               total::DOUBLE AS total_liters, amount::DOUBLE AS total_amount_try, limit_mode, unlimited, {bucket_columns}
        FROM ({join_limits_sql(totals_sql)})),
    shown AS (
        SELECT *,
               CASE WHEN unlimited THEN 0 WHEN limit_mode != 'separate' THEN combined_usage_pct
                    ELSE greatest(turpak_usage_pct, cards_usage_pct) END AS display_usage_pct,
               CASE WHEN unlimited THEN NULL WHEN limit_mode != 'separate' THEN combined_remaining_liters
                    ELSE least(turpak_remaining_liters, cards_remaining_liters) END AS display_remaining_liters
        FROM figures)
    SELECT *,
           CASE WHEN unlimited THEN 'UNLIMITED' ELSE {_status_sql("display_usage_pct")} END AS status,
           CASE WHEN display_usage_pct < 80 THEN NULL WHEN limit_mode != 'separate' THEN 'combined'
                WHEN {_status_sql("turpak_usage_pct")} = status THEN 'turpak' ELSE 'cards' END AS worst_bucket
    FROM shown"""


def join_nearest_roster_sql(rows: str, key: str) -> str:
    """Build SQL that joins each row to all roster entries for its plate and keeps the nearest by date."""
    return f"""
    SELECT r.*, d.* EXCLUDE (plate, row_no)
    FROM ({rows}) AS r LEFT JOIN driver_roster AS d ON d.plate = r.plate
    QUALIFY row_number() OVER (
        PARTITION BY {key}
        ORDER BY abs(d.roster_date - r.last_event_dt::DATE) NULLS LAST,
                 d.roster_date > r.last_event_dt::DATE,
                 d.roster_date DESC NULLS LAST, d.driver_file_name DESC, d.driver_sheet_name DESC,
                 CASE WHEN r.last_event_dt IS NULL THEN -d.row_no ELSE d.row_no END) = 1"""


def _latest_events_sql(limit: int) -> str:
    return f"""
    SELECT year_month,
           (row_number() OVER (PARTITION BY year_month ORDER BY event_dt DESC, ingest_seq DESC))::INTEGER AS rank_no,
           ingest_seq, source, event_dt, {clean_plate("plate")} AS plate, fuel_type_raw, fuel_type_norm, liters,
           amount_try, station_name, group_name
    FROM fuel_events WHERE {IN_SCOPE} QUALIFY rank_no <= {limit}"""


def _contains_search_text(*fields: str) -> str:
    searchable_text = " || ' ' || ".join(
        f"coalesce({field}, '')"
        for field in ("plate", "user_name", "grade", "directorate", *fields)
    )
    return f"contains({to_lowercase(searchable_text)}, 'lojistik')"


MONTHLY_VEHICLE_SUMMARY = _monthly_summary_sql("fuel_events")

ACTIVE_BUCKETS = f"""
SELECT *,
       CASE limit_bucket WHEN 'turpak' THEN turpak_usage_pct WHEN 'cards' THEN cards_usage_pct
                         ELSE combined_usage_pct END AS usage_pct,
       CASE limit_bucket WHEN 'turpak' THEN turpak_remaining_liters WHEN 'cards' THEN cards_remaining_liters
                         ELSE combined_remaining_liters END AS remaining_liters,
       CASE limit_bucket WHEN 'turpak' THEN turpak_liters WHEN 'cards' THEN cards_liters
                         ELSE total_liters END AS consumed_liters,
       CASE limit_bucket WHEN 'turpak' THEN turpak_limit_liters WHEN 'cards' THEN cards_limit_liters
                         ELSE combined_limit_liters END AS limit_liters
FROM (SELECT *, unnest(CASE WHEN limit_mode = 'separate' THEN ['turpak', 'cards'] ELSE ['combined'] END) AS limit_bucket
      FROM ({MONTHLY_VEHICLE_SUMMARY}) WHERE NOT unlimited)"""

FLEET_KPIS = f"""
SELECT year_month, count(*) AS vehicles,
       {_exact_sum("s.total_liters")}::DOUBLE AS total_liters,
       {_exact_sum("s.turpak_liters")}::DOUBLE AS turpak_liters,
       {_exact_sum("s.shell_liters")}::DOUBLE AS shell_liters,
       {_exact_sum("s.petrol_liters")}::DOUBLE AS petrol_liters,
       count(*) FILTER (display_usage_pct >= 80) AS near_limit,
       count(*) FILTER (display_usage_pct >= 90) AS critical,
       count(*) FILTER (display_usage_pct >= 100) AS exceeded,
       {_exact_sum("combined_limit_liters")}::DOUBLE AS limit_liters,
       ({percent(_exact_sum("s.total_liters"), _exact_sum("combined_limit_liters"), 1)})::BIGINT AS utilization_pct
FROM ({MONTHLY_VEHICLE_SUMMARY}) AS s GROUP BY year_month"""

TOP_CONSUMERS = f"""
SELECT year_month,
       (row_number() OVER (same_month ORDER BY total_liters DESC, display_usage_pct DESC, plate))::INTEGER AS rank_no,
       plate, total_liters, status,
       greatest(3, 100 * total_liters / greatest(1, max(total_liters) OVER same_month)) AS share_pct
FROM ({MONTHLY_VEHICLE_SUMMARY}) WHERE NOT unlimited
WINDOW same_month AS (PARTITION BY year_month)
QUALIFY rank_no <= 8"""

NEAREST_ROSTER_JOIN = join_nearest_roster_sql(
    f"SELECT year_month, plate, max(event_dt) AS last_event_dt FROM ({counted_events_sql()}) GROUP BY ALL",
    "r.year_month, r.plate",
)

DIRECTORATE_USAGE = f"""
SELECT year_month, coalesce({safe_text("s.directorate")}, '—') AS directorate, count(*) AS vehicles,
       {_exact_sum("s.total_liters")}::DOUBLE AS total_liters,
       {_exact_sum("s.total_amount_try")}::DOUBLE AS total_amount_try,
       count(*) FILTER (display_usage_pct >= 80) AS near_limit,
       count(*) FILTER (display_usage_pct >= 100) AS exceeded,
       {_exact_sum("CASE WHEN display_remaining_liters < 0 THEN -display_remaining_liters ELSE 0 END")}::DOUBLE
           AS overrun_liters,
       first(plate ORDER BY s.total_liters DESC, plate) AS top_plate
FROM ({join_nearest_roster_sql(MONTHLY_VEHICLE_SUMMARY, "r.year_month, r.plate")}) AS s GROUP BY 1, 2"""

_KNOWN_PLATES = f"""
SELECT {clean_plate("plate")} AS plate FROM fuel_events
UNION SELECT {clean_plate("plate")} FROM vehicle_limits
EXCEPT SELECT ''"""

_LIMITS_AND_USAGE = f"""
SELECT k.plate, k.limit_mode, k.unlimited,
       coalesce(nullif(combined_limit, 0), 300)::DOUBLE AS combined_limit_liters,
       coalesce(nullif(turpak_limit, 0), 300)::DOUBLE AS turpak_limit_liters,
       coalesce(nullif(cards_limit, 0), 300)::DOUBLE AS cards_limit_liters,
       coalesce(s.turpak_liters, 0) AS turpak_liters, coalesce(s.shell_liters, 0) AS shell_liters,
       coalesce(s.petrol_liters, 0) AS petrol_liters, coalesce(s.cards_liters, 0) AS cards_liters,
       coalesce(s.total_liters, 0) AS total_liters, coalesce(s.combined_usage_pct, 0) AS combined_usage_pct,
       coalesce(s.turpak_usage_pct, 0) AS turpak_usage_pct, coalesce(s.cards_usage_pct, 0) AS cards_usage_pct,
       coalesce(s.status, 'OK') AS status, s.worst_bucket, s.last_event_dt
FROM ({join_limits_sql(_KNOWN_PLATES)}) AS k
LEFT JOIN ({MONTHLY_VEHICLE_SUMMARY}) AS s ON s.plate = k.plate AND s.year_month = '2026-05'"""

LIMITS_OVERVIEW = f"""
SELECT plate, limit_mode, unlimited, combined_limit_liters, turpak_limit_liters, cards_limit_liters, turpak_liters,
       shell_liters, petrol_liters, cards_liters, total_liters, combined_usage_pct, turpak_usage_pct, cards_usage_pct,
       status, worst_bucket, user_name, grade, directorate, roster_date
FROM ({join_nearest_roster_sql(_LIMITS_AND_USAGE, "r.plate")})"""

DASHBOARD_VEHICLES = f"""
SELECT year_month, plate,
       row_number() OVER (PARTITION BY year_month ORDER BY display_usage_pct DESC, total_liters DESC, plate) AS line_no,
       tx_count, sources, turpak_liters, shell_liters, petrol_liters, total_liters, display_usage_pct, status,
       CASE WHEN unlimited THEN 'Безлимит' WHEN limit_mode = 'separate' THEN 'Раздельный' ELSE 'Общий' END
           AS mode_label,
       user_name, grade, directorate, vehicle_model, roster_date
FROM ({join_nearest_roster_sql(_monthly_summary_sql(f"({DEDUPLICATED_EVENTS})"), "r.year_month, r.plate")})"""

LABELLED_ALERTS = join_nearest_roster_sql(
    f"SELECT *, {BUCKET_LABEL} AS limit_bucket_label FROM alert_state", "r.state_id"
)

SEARCH_REGISTRY = f"""
SELECT 'vehicles' AS list_name, year_month, plate, '' AS limit_bucket, status, user_name, directorate
FROM ({DASHBOARD_VEHICLES})
WHERE status = 'EXCEEDED' AND {_contains_search_text("vehicle_model", "sources", "status", "mode_label")}
UNION ALL
SELECT 'alerts', year_month, plate, limit_bucket, status, user_name, directorate
FROM ({LABELLED_ALERTS}) WHERE {_contains_search_text("limit_bucket_label", "status")}
UNION ALL
SELECT 'limits', '2026-05', plate, '', status, user_name, directorate
FROM ({LIMITS_OVERVIEW}) WHERE limit_mode = 'combined' AND NOT unlimited AND {_contains_search_text()}"""

LATEST_SOURCE_RUNS = """
SELECT s.source, coalesce(r.status, 'no_data') AS status, coalesce(r.rows_loaded, 0) AS rows_loaded,
       coalesce(r.finished_at, r.started_at) AS last_sync,
       CASE WHEN r.run_id IS NULL THEN 'Нет запусков' ELSE coalesce(r.detail, '') END AS detail
FROM (VALUES ('turpak'), ('petrol'), ('shell_excel')) AS s(source)
LEFT JOIN import_runs AS r ON r.source = s.source
QUALIFY row_number() OVER (PARTITION BY s.source ORDER BY r.started_at DESC, r.run_id DESC) = 1"""

RECENT_EVENTS = _latest_events_sql(500)

EXPORT_MONTHLY_REPORT = f"""
WITH summary AS ({MONTHLY_VEHICLE_SUMMARY}),
lines AS (
    SELECT year_month, 'Summary' AS dataset, plate, total_liters AS quantity, last_event_dt AS seen FROM summary
    UNION ALL SELECT year_month, 'Details', plate, liters, event_dt FROM ({_latest_events_sql(5000)})
    UNION ALL SELECT year_month, 'Alerts', plate, consumed_liters, last_event_dt FROM ({ACTIVE_BUCKETS})
              WHERE usage_pct >= 80)
SELECT year_month, dataset, count(plate) AS row_count, count(DISTINCT nullif(plate, '')) AS vehicles,
       coalesce({_exact_sum("quantity")}, 0)::DOUBLE AS liters, max(seen) AS last_event_dt
FROM (SELECT DISTINCT year_month, unnest(['Summary', 'Details', 'Alerts']) AS dataset FROM summary)
LEFT JOIN lines USING (year_month, dataset)
GROUP BY year_month, dataset"""

VEHICLE_DETAIL = f"""
WITH entries AS (SELECT * REPLACE ({clean_plate("plate")} AS plate) FROM ({DEDUPLICATED_EVENTS}))
SELECT ingest_seq, year_month, plate,
       row_number() OVER (PARTITION BY year_month, plate ORDER BY event_dt DESC, ingest_seq DESC) AS line_no,
       event_dt,
       CASE WHEN contains({fold_text("source")}, 'shell') THEN 'Shell'
            WHEN regexp_matches({fold_text("source")}, 'petrol|po') THEN 'Petrol'
            WHEN contains({fold_text("source")}, 'turpak') THEN 'Turpak'
            ELSE coalesce({safe_text("source")}, '—') END AS source_label,
       {safe_text("station_name")} AS station_name, liters, amount_try, {identifier("card_no")} AS card_no,
       {safe_text("fuel_type_raw")} AS fuel_type_raw, {safe_text("receipt_no")} AS receipt_no
FROM entries WHERE plate != ''"""

VEHICLE_DETAIL_TOTALS = f"""
SELECT year_month, plate, count(*) AS operations, sum(liters)::DOUBLE AS total_liters,
       sum(amount_try)::DOUBLE AS total_amount_try,
       coalesce(sum(liters) FILTER (source_label = 'Shell'), 0)::DOUBLE AS shell_liters,
       coalesce(sum(liters) FILTER (source_label = 'Petrol'), 0)::DOUBLE AS petrol_liters
FROM ({VEHICLE_DETAIL}) GROUP BY year_month, plate"""
