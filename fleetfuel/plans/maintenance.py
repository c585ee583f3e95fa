"""Integrity checks and repairs for stored tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from fleetfuel.functions.times import month_of
from fleetfuel.jobs import maintenance
from fleetfuel.operators.duplicates import fingerprint_rule, natural_key_rule
from fleetfuel.operators.integrity import UNIQUE_KEYS
from fleetfuel.operators.plate_repair import PLATE_TABLES
from fleetfuel.plans.folder import SNAPSHOT_TIME, trial
from fleetfuel.tables import ALERT_LOG, ALERT_STATE, FUEL_EVENTS

SALE_COLUMNS = (
    "ingest_seq",
    "source",
    "event_key",
    "event_dt",
    "plate",
    "liters",
    "amount_try",
    "station_name",
)


def dedupe_natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Shell sales by natural key, keeping the most complete record.

    Return all remaining events with their pre-deduplication row counts in ``copies``.
    """
    with trial(spark, data_dir, FUEL_EVENTS) as tx:
        return maintenance.remove_duplicates(tx, natural_key_rule()).rows.select(
            *SALE_COLUMNS, "copies"
        )


def dedupe_fingerprint(
    spark: SparkSession, data_dir: str, months: Collection[str] | None = None
) -> DataFrame:
    """Deduplicate Shell sales by normalized fingerprint, keeping the first ingested record.

    Return the remaining events with their pre-deduplication row counts in ``copies``.
    """
    with trial(spark, data_dir, FUEL_EVENTS) as tx:
        dedupe_result = maintenance.remove_duplicates(tx, fingerprint_rule(), months)
    return dedupe_result.rows.select(*SALE_COLUMNS, "card_no", "copies")


def zero_turpak_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero the monetary columns of in-house pump events and return all events' amounts with a ``changed`` flag."""
    with trial(spark, data_dir, FUEL_EVENTS) as tx:
        events_df = maintenance.clear_pump_money(tx).rows
    return events_df.select(
        "ingest_seq",
        "source",
        "year_month",
        "liters",
        "unit_price_try",
        "amount_try",
        "discount_try",
        "changed",
    )


def repair_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize stored plates unless any keys would collide. Return the proposed changes with an ``applied`` flag."""
    with trial(spark, data_dir, *PLATE_TABLES) as tx:
        repair_result = maintenance.repair_stored_plates(tx)
    return repair_result.changes.selectExpr(
        "* EXCEPT (year_month)", f"{repair_result.applied} AS applied"
    )


def reset_month_alerts(
    spark: SparkSession, data_dir: str, month: str = month_of(SNAPSHOT_TIME)
) -> DataFrame:
    """Delete the alerts for ``month`` and return the remaining alert log and alert state rows."""
    with trial(spark, data_dir, ALERT_LOG, ALERT_STATE) as tx:
        maintenance.reset_alerts(tx, month)
    key_cols = ("year_month", "plate", "limit_bucket")
    log_df = tx.read(ALERT_LOG).selectExpr(
        "'alert_log' AS table_name",
        "log_id AS row_id",
        *key_cols,
        "threshold_pct",
        "status",
    )
    return log_df.union(
        tx.read(ALERT_STATE).selectExpr(
            "'alert_state'", "state_id", *key_cols, "max_threshold_pct", "status"
        )
    )


def check_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the unique keys and integrity constraints that the loads rely on, and return all violations."""
    with trial(spark, data_dir, *UNIQUE_KEYS) as tx:
        return maintenance.check_tables(tx).findings
