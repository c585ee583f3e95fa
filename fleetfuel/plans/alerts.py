"""Threshold alert queries: candidates, dispatch and delivery, active state and history."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetfuel.jobs.alerts import (
    deliver_alerts,
    dispatch_alerts,
    follow_limit_edits,
    refresh_alerts,
)
from fleetfuel.jobs.reports import build_stored_summary
from fleetfuel.operators.alerts import due_alerts, threshold_crossings, with_sent_at
from fleetfuel.operators.dashboard import alert_list
from fleetfuel.operators.usage import build_monthly_summary
from fleetfuel.plans.folder import SNAPSHOT_TIME, read, trial
from fleetfuel.tables import (
    ADMIN_EDITS,
    ALERT_LOG,
    ALERT_RECEIPTS,
    ALERT_STATE,
    DRIVER_ROSTER,
    FUEL_EVENTS,
    VEHICLE_LIMITS,
    project,
)

_ALERT_KEY_SCHEMA = (
    "year_month string, plate string, limit_bucket string, threshold_pct int"
)


def alert_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every threshold that a vehicle has reached in one of its active limit buckets."""
    summary = build_monthly_summary(
        read(spark, data_dir, FUEL_EVENTS), read(spark, data_dir, VEHICLE_LIMITS)
    )
    return project(
        due_alerts(summary),
        f"""{_ALERT_KEY_SCHEMA}, limit_bucket_label string, usage_pct double, remaining_liters double, status string,
        last_event_dt timestamp_ntz, consumed_liters double, limit_liters double""",
    )


def alert_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue and log unsent alerts, and return them with their messages."""
    with trial(spark, data_dir, FUEL_EVENTS, VEHICLE_LIMITS, ALERT_LOG) as tx:
        return dispatch_alerts(tx, build_stored_summary(tx)).drop(
            "limit_liters", "queued_at"
        )


def alert_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue unsent alerts, log only those with a delivery receipt, and return each as delivered or pending."""
    with trial(spark, data_dir, FUEL_EVENTS, VEHICLE_LIMITS, ALERT_LOG) as tx:
        deliveries = deliver_alerts(
            tx, build_stored_summary(tx), read(spark, data_dir, ALERT_RECEIPTS)
        )
    return project(
        deliveries,
        f"""{_ALERT_KEY_SCHEMA}, usage_pct double, remaining_liters double, status string, message string, delivery string,
        sent_at timestamp_ntz""",
    )


def limit_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue alerts, then apply the limit edits and deliver. Return each alert as delivered, pending or withdrawn."""
    edits = read(spark, data_dir, ADMIN_EDITS)
    receipts = read(spark, data_dir, ALERT_RECEIPTS)
    with trial(
        spark, data_dir, FUEL_EVENTS, VEHICLE_LIMITS, ALERT_LOG, ALERT_STATE
    ) as tx:
        dispatch_alerts(
            tx, build_stored_summary(tx), receipts=ALERT_RECEIPTS.empty(spark)
        )
        outcomes = follow_limit_edits(tx, edits, receipts)
    return project(
        outcomes,
        f"""{_ALERT_KEY_SCHEMA}, outcome string, queued_usage_pct double, usage_pct double, remaining_liters double,
        status string, message string, sent_at timestamp_ntz""",
    )


def refresh_alert_state(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Refresh the alert state for ``months`` (all by default) and return the full updated state."""
    with trial(
        spark, data_dir, FUEL_EVENTS, VEHICLE_LIMITS, ALERT_STATE, as_of=as_of
    ) as tx:
        refresh_alerts(tx, build_stored_summary(tx, months=months), months=months)
    return tx.read(ALERT_STATE).drop("state_id")


def active_alerts(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return each month's most severe stored alerts, with bucket label and user."""
    return project(
        alert_list(
            read(spark, data_dir, ALERT_STATE),
            read(spark, data_dir, DRIVER_ROSTER),
            limit,
        ),
        """year_month string, rank_no int, plate string, limit_bucket string, limit_bucket_label string,
        max_threshold_pct int, usage_pct double, remaining_liters double, consumed_liters double, status string,
        user_name string, grade string, directorate string""",
    )


def alert_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refuelling that crossed each threshold, and when the alert was sent, if ever."""
    crossings = threshold_crossings(
        read(spark, data_dir, FUEL_EVENTS), read(spark, data_dir, VEHICLE_LIMITS)
    )
    return project(
        with_sent_at(crossings, read(spark, data_dir, ALERT_LOG)),
        f"""{_ALERT_KEY_SCHEMA}, ingest_seq bigint, crossed_at timestamp_ntz, consumed_liters double, usage_pct double,
        sent_at timestamp_ntz""",
    )
