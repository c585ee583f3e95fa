"""DuckDB SQL reference implementations of the alert queries, used in tests."""

from fleetfuel.plans.usage_sql import (
    ACTIVE_BUCKETS,
    BUCKET_LABEL,
    LABELLED_ALERTS,
    counted_events_sql,
    percent,
    join_limits_sql,
)

_ALERT_KEY_COLUMNS = "year_month, plate, limit_bucket, threshold_pct"
_NOW = "TIMESTAMP '2026-05-28 18:00:00'"

ALERT_CANDIDATES = f"""
SELECT {_ALERT_KEY_COLUMNS}, {BUCKET_LABEL} AS limit_bucket_label, usage_pct, remaining_liters, status, last_event_dt,
       consumed_liters, limit_liters
FROM (SELECT *, unnest([80, 90, 100]) AS threshold_pct FROM ({ACTIVE_BUCKETS}))
WHERE usage_pct >= threshold_pct"""

ALERT_DISPATCH = f"""
SELECT {_ALERT_KEY_COLUMNS}, usage_pct, remaining_liters, status,
       concat_ws(chr(10), '⛽ Лимит топлива: ' || plate, 'Контур лимита: ' || limit_bucket_label,
                 'Месяц: ' || year_month, 'Порог: ' || threshold_pct || '%',
                 printf('Текущий расход: %.2f%%', usage_pct), printf('Остаток: %.2f л', remaining_liters),
                 'Статус: ' || status) AS message
FROM ({ALERT_CANDIDATES}) ANTI JOIN alert_log USING ({_ALERT_KEY_COLUMNS})"""

ALERT_DELIVERY = f"""
SELECT *, CASE WHEN sent_at IS NULL THEN 'pending' ELSE 'delivered' END AS delivery
FROM ({ALERT_DISPATCH})
LEFT JOIN (SELECT {_ALERT_KEY_COLUMNS}, min(delivered_at) AS sent_at FROM alert_receipts GROUP BY ALL) USING ({_ALERT_KEY_COLUMNS})"""

REFRESH_ALERT_STATE = f"""
SELECT year_month, plate, limit_bucket,
       coalesce(earlier.first_threshold_pct, 80) AS first_threshold_pct,
       greatest(earlier.max_threshold_pct,
                CASE WHEN b.usage_pct >= 100 THEN 100 WHEN b.usage_pct >= 90 THEN 90 ELSE 80 END) AS max_threshold_pct,
       b.usage_pct, b.remaining_liters, b.status, b.limit_liters, b.consumed_liters, b.total_amount_try,
       b.limit_mode, b.unlimited, b.sources, b.last_event_dt,
       coalesce(earlier.first_triggered_at, {_NOW}) AS first_triggered_at, {_NOW} AS last_seen_at
FROM ({ACTIVE_BUCKETS}) AS b LEFT JOIN alert_state AS earlier USING (year_month, plate, limit_bucket)
WHERE b.usage_pct >= 80"""

ACTIVE_ALERTS = f"""
SELECT year_month,
       (row_number() OVER (
           PARTITION BY year_month
           ORDER BY max_threshold_pct DESC, usage_pct DESC, consumed_liters DESC, plate, limit_bucket
       ))::INTEGER AS rank_no,
       plate, limit_bucket, limit_bucket_label, max_threshold_pct, usage_pct, remaining_liters, consumed_liters,
       status, user_name, grade, directorate
FROM ({LABELLED_ALERTS}) QUALIFY rank_no <= 50"""

ALERT_HISTORY_REPLAY = f"""
WITH bucketed AS (
    SELECT *,
           CASE WHEN limit_mode != 'separate' THEN 'combined' WHEN source = 'turpak' THEN 'turpak'
                WHEN source IN ('shell_excel', 'petrol') THEN 'cards' END AS limit_bucket,
           CASE limit_bucket WHEN 'turpak' THEN turpak_limit WHEN 'cards' THEN cards_limit
                             ELSE combined_limit END AS allowed
    FROM ({join_limits_sql(counted_events_sql())}) WHERE NOT unlimited),
running AS (
    SELECT *, sum(liters) OVER (PARTITION BY year_month, plate, limit_bucket ORDER BY event_dt, ingest_seq) AS used
    FROM bucketed WHERE limit_bucket IS NOT NULL),
steps AS (SELECT *, {percent("used", "allowed")} AS usage_pct, unnest([80, 90, 100]) AS threshold_pct FROM running),
crossings AS (
    SELECT * FROM steps WHERE usage_pct >= threshold_pct
    QUALIFY row_number() OVER (PARTITION BY {_ALERT_KEY_COLUMNS} ORDER BY event_dt, ingest_seq) = 1)
SELECT {_ALERT_KEY_COLUMNS}, ingest_seq, event_dt AS crossed_at, used::DOUBLE AS consumed_liters, crossings.usage_pct, sent_at
FROM crossings LEFT JOIN alert_log USING ({_ALERT_KEY_COLUMNS})"""
