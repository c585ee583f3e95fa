"""DuckDB reference query for testing the report calendar. Uses Istanbul's UTC+3 offset, fixed since 2016."""

DERIVE_CALENDAR = """
SELECT report_date, count(DISTINCT report_id) AS reports, strftime(report_date, '%Y-%m') AS year_month,
       date_trunc('month', report_date)::DATE AS month_start, last_day(report_date) + 1 AS next_month_start,
       epoch(report_date)::BIGINT - 3 * 3600 AS epoch_from, epoch_from + 86399 AS epoch_to
FROM tank_reports GROUP BY report_date"""
