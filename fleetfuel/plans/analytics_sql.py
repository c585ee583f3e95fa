"""DuckDB SQL reference implementations of the analytical queries that have exact results, used in tests."""

from fleetfuel.plans.cleaning_sql import clean_plate, fold_text, main_class, safe_text
from fleetfuel.plans.maintenance_sql import DEDUPE_NATURAL_KEY
from fleetfuel.plans.usage_sql import counted_events_sql

FUEL_ECONOMY = f"""
WITH fills AS (
    SELECT {clean_plate("plate")} AS vehicle, event_dt, ingest_seq, liters, odometer
    FROM fuel_events SEMI JOIN ({DEDUPE_NATURAL_KEY}) USING (ingest_seq) WHERE vehicle != '' AND liters > 0),
numbered AS (
    SELECT *, count(*) FILTER (odometer > 0) OVER (
        PARTITION BY vehicle ORDER BY event_dt, ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS leg
    FROM fills),
legs AS (
    SELECT vehicle, max(event_dt) AS ended, sum(liters) AS used,
           max(odometer) - lag(max(odometer)) OVER (PARTITION BY vehicle ORDER BY leg) AS distance
    FROM numbered GROUP BY vehicle, leg HAVING max(odometer) > 0)
SELECT strftime(ended, '%Y-%m') AS year_month, vehicle AS plate,
       count(*) FILTER (distance > 0) AS legs, count(*) FILTER (distance <= 0) AS bad_legs,
       coalesce(sum(distance) FILTER (distance > 0), 0)::DOUBLE AS distance_km,
       coalesce(sum(used) FILTER (distance > 0), 0)::DOUBLE AS liters,
       100 * liters / nullif(distance_km, 0) AS liters_per_100km
FROM legs WHERE distance IS NOT NULL GROUP BY 1, 2"""

DRIVER_ASSIGNMENTS = f"""
WITH entries AS (
    SELECT plate, roster_date, {safe_text("user_name")} AS driver
    FROM driver_roster WHERE roster_date IS NOT NULL AND driver IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY plate, roster_date ORDER BY driver_file_name DESC, driver_sheet_name DESC, row_no) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY plate ORDER BY roster_date)
              - row_number() OVER (PARTITION BY plate, driver ORDER BY roster_date) AS run
    FROM entries),
periods AS (
    SELECT plate, driver, run, min(roster_date) AS first_roster_date, max(roster_date) AS last_roster_date,
           row_number() OVER (PARTITION BY plate ORDER BY min(roster_date)) AS number
    FROM runs GROUP BY plate, driver, run),
charged AS (
    SELECT plate, driver, run, count(*) AS events, sum(liters) AS litres, sum(amount_try) AS money
    FROM (SELECT * FROM ({counted_events_sql()}) LEFT JOIN runs USING (plate)
          QUALIFY row_number() OVER (
              PARTITION BY ingest_seq ORDER BY abs(roster_date - event_dt::DATE), roster_date) = 1)
    GROUP BY plate, driver, run)
SELECT plate, coalesce(number, 0)::INTEGER AS period_no, driver, first_roster_date, last_roster_date,
       coalesce(events, 0) AS operations, coalesce(litres, 0)::DOUBLE AS liters,
       coalesce(money, 0)::DOUBLE AS amount_try
FROM periods FULL JOIN charged USING (plate, driver, run)"""

STATION_PRICE_COMPARISON = f"""
WITH sales AS (
    SELECT event_dt, source, {fold_text("station_name")} AS station, {main_class("fuel_type_raw")} AS fuel_class,
           liters AS litres, amount_try AS money
    FROM fuel_events SEMI JOIN ({DEDUPE_NATURAL_KEY}) USING (ingest_seq)
    WHERE source IN ('shell_excel', 'petrol') AND liters > 0 AND amount_try > 0 AND fuel_class != 'other'),
priced AS (
    SELECT *, (sum(money) OVER same_day)::DOUBLE / (sum(litres) OVER same_day)::DOUBLE AS price
    FROM sales WINDOW same_day AS (PARTITION BY event_dt::DATE, fuel_class))
SELECT strftime(event_dt, '%Y-%m') AS year_month, source, station, fuel_class, count(*) AS operations,
       sum(litres)::DOUBLE AS liters, sum(money)::DOUBLE AS amount_try, sum(litres * price) AS expected_try,
       100 * amount_try / expected_try AS price_index
FROM priced GROUP BY 1, 2, 3, 4"""
