"""Deduplicated alert dispatch and maintenance of the active alert state."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from fleetfuel.functions.times import moment
from fleetfuel.jobs.edits import apply_limit_edits
from fleetfuel.jobs.loading import generate_ids
from fleetfuel.operators.alerts import (
    ALERT_KEY,
    STATE_KEY,
    alert_message,
    due_alerts,
    next_alert_state,
    exclude_known_alerts,
    with_sent_at,
)
from fleetfuel.operators.events import distinct_months, filter_by_months
from fleetfuel.operators.usage import VEHICLE_MONTH_KEY, build_monthly_summary
from fleetfuel.scratch import materialize
from fleetfuel.session import run_concurrently
from fleetfuel.settings import DEFAULTS, Settings
from fleetfuel.tables import (
    ALERT_LOG,
    ALERT_OUTBOX,
    ALERT_STATE,
    FUEL_EVENTS,
    MONTHLY_USAGE,
    project,
)
from fleetfuel.warehouse import Snapshot, Transaction


def _get_unevaluated_alerts(
    stored: DataFrame, current: DataFrame, join_key: list[str], judged: DataFrame
) -> DataFrame:
    """Return ``stored`` alerts that have no match in ``current`` and whose vehicle-month is not in ``judged``."""
    return stored.join(judged, VEHICLE_MONTH_KEY, "left_anti").join(
        current, join_key, "left_anti"
    )


def _refresh_outbox(
    tx: Transaction,
    unsent: DataFrame,
    months: Collection[str],
    judged: DataFrame | None,
) -> None:
    """Update pending messages in ``months`` from ``unsent``, and withdraw the rest (within ``judged``, if given)."""
    outbox = filter_by_months(tx.read(ALERT_OUTBOX), months)
    pending = get_pending_alerts(tx, months)
    sent = outbox.join(
        filter_by_months(tx.read(ALERT_LOG), months), ALERT_KEY, "left_semi"
    )
    retained = sent.unionByName(
        unsent.drop("queued_at").join(
            pending.select(*ALERT_KEY, "queued_at"), ALERT_KEY
        )
    )
    if judged is not None:
        retained = retained.unionByName(
            _get_unevaluated_alerts(pending, unsent, ALERT_KEY, judged)
        )
    tx.replace(ALERT_OUTBOX, retained, months)


def queue_alerts(
    tx: Transaction,
    due_df: DataFrame,
    months: Collection[str] | None,
    receipts: DataFrame | None = None,
    judged: DataFrame | None = None,
) -> DataFrame:
    """Sync the outbox for ``months`` with the unsent alerts in ``due_df`` and return the newly queued ones.

    New messages are queued with their ``queued_at``, and pending ones are updated with current values. Messages that
    are no longer due are withdrawn: they are not logged even if a receipt arrives, and can fire when due again. If
    ``due_df`` covers only some vehicle-months, ``judged`` lists those whose messages may be withdrawn.

    ``receipts`` are delivery confirmations from the outbox consumer. An alert stays pending and unlogged until a run
    finds its receipt. If ``receipts`` is None, delivery is treated as disabled and all alerts are logged immediately.
    """
    unsent = exclude_known_alerts(
        due_df, filter_by_months(tx.read(ALERT_LOG), months)
    ).withColumn("message", alert_message())
    unsent = project(unsent, ALERT_OUTBOX.schema)
    if pending_months := get_pending_months(tx, months):
        unsent = materialize(unsent, "unsent-alerts")
        _refresh_outbox(tx, unsent, pending_months, judged)
        queued = tx.append(
            ALERT_OUTBOX,
            exclude_known_alerts(
                unsent, filter_by_months(tx.read(ALERT_OUTBOX), pending_months)
            ),
        ).read()
        pending = filter_by_months(tx.read(ALERT_OUTBOX), months).join(
            unsent, ALERT_KEY, "left_semi"
        )
    else:
        pending = queued = tx.append(ALERT_OUTBOX, unsent).read()
    if receipts is None:
        sent = pending.withColumnRenamed("queued_at", "sent_at")
    else:
        confirmed = receipts.withColumnRenamed("delivered_at", "sent_at")
        sent = with_sent_at(pending, confirmed).filter("sent_at IS NOT NULL")
    tx.append(ALERT_LOG, sent.withColumn("log_id", generate_ids(tx, ALERT_LOG)))
    return queued


def get_pending_alerts(
    snapshot: Snapshot, months: Collection[str] | None = None
) -> DataFrame:
    """Return outbox messages that are not logged as sent and still await delivery."""
    return exclude_known_alerts(
        filter_by_months(snapshot.read(ALERT_OUTBOX), months),
        filter_by_months(snapshot.read(ALERT_LOG), months),
    )


def get_pending_months(
    snapshot: Snapshot, months: Collection[str] | None = None
) -> list[str]:
    """Return the months with pending alerts, optionally restricted to ``months``."""
    return (
        distinct_months(get_pending_alerts(snapshot, months))
        if snapshot.has(ALERT_OUTBOX)
        else []
    )


def dispatch_alerts(
    tx: Transaction,
    summary: DataFrame,
    settings: Settings = DEFAULTS,
    months: Collection[str] | None = None,
    receipts: DataFrame | None = None,
    judged: DataFrame | None = None,
) -> DataFrame:
    """Queue the alerts due in ``months`` (default: all) via ``queue_alerts`` and return the newly queued ones."""
    due_df = due_alerts(filter_by_months(summary, months), settings).withColumn(
        "queued_at", moment(tx.as_of)
    )
    return queue_alerts(tx, due_df, months, receipts, judged)


def deliver_alerts(
    tx: Transaction,
    summary: DataFrame,
    receipts: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Dispatch with delivery enabled. Return previously unlogged due alerts, marked 'delivered' or 'pending'."""
    previous_log = tx.read(ALERT_LOG)
    dispatch_alerts(tx, summary, settings, receipts=receipts)
    dispatched = with_sent_at(
        exclude_known_alerts(tx.read(ALERT_OUTBOX), previous_log), tx.read(ALERT_LOG)
    )
    return dispatched.withColumn(
        "delivery", expr("if(sent_at IS NULL, 'pending', 'delivered')")
    )


def store_alert_state(
    tx: Transaction, active_alerts: DataFrame, months: Collection[str] | None
) -> DataFrame:
    """Assign IDs to new alerts, overwrite the alert state for ``months`` (None for all) and return it."""
    alerts_with_ids = active_alerts.withColumn(
        "state_id", coalesce("state_id", generate_ids(tx, ALERT_STATE))
    )
    return tx.replace(ALERT_STATE, alerts_with_ids, months).read()


def refresh_alerts(
    tx: Transaction,
    summary: DataFrame,
    settings: Settings = DEFAULTS,
    months: Collection[str] | None = None,
    judged: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the alert state for ``months`` (default: all) with the currently active alerts and return it.

    If ``summary`` covers only some vehicle-months, ``judged`` lists those whose stored alerts may be cleared.
    """
    state = filter_by_months(tx.read(ALERT_STATE), months)
    active_alerts = project(
        next_alert_state(filter_by_months(summary, months), state, tx.as_of, settings),
        ALERT_STATE.schema,
    )
    if judged is not None:
        active_alerts = active_alerts.unionByName(
            _get_unevaluated_alerts(state, active_alerts, STATE_KEY, judged)
        )
    return store_alert_state(tx, active_alerts, months)


def follow_limit_edits(
    tx: Transaction,
    edits: DataFrame,
    receipts: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply new limit edits and propagate them to monthly usage, the outbox, the alert log and the alert state.

    Return each alert that was pending or is now due and unsent, with its ``queued_usage_pct`` and ``outcome``:
    'delivered' or 'pending' with current usage values, or 'withdrawn' with null values.
    """
    queued = get_pending_alerts(tx).selectExpr(
        *ALERT_KEY, "usage_pct AS queued_usage_pct"
    )
    limits = apply_limit_edits(tx, edits).rows
    summary = tx.replace(
        MONTHLY_USAGE, build_monthly_summary(tx.read(FUEL_EVENTS), limits, settings)
    ).read()
    dispatched, _ = run_concurrently(
        tx.spark,
        partial(deliver_alerts, tx, summary, receipts, settings),
        partial(refresh_alerts, tx, summary, settings),
    )
    return queued.join(dispatched, ALERT_KEY, "full").withColumn(
        "outcome", expr("coalesce(delivery, 'withdrawn')")
    )
