"""DuckDB reference query for testing the legacy limits migration."""

BACKFILL_LEGACY_LIMITS = """
SELECT limit_id, plate, limit_mode, unlimited, monthly_limit_liters,
       coalesce(l.combined_limit_liters, monthly_limit_liters) AS combined_limit_liters,
       turpak_limit_liters, cards_limit_liters, group_name, note,
       l.combined_limit_liters IS NULL AND monthly_limit_liters IS NOT NULL AS backfilled
FROM vehicle_limits AS l"""
