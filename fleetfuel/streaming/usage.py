"""Streaming jobs that update monthly usage and alerts as events arrive.

Spark's state store holds running totals of all events a stream has received, one row per month and vehicle, and emits
the rows changed by each micro-batch. The delta since the last commit is added to the usage table, so previously stored
totals are preserved and replaying a micro-batch is idempotent. Limits are re-evaluated only for the affected vehicles,
and months are never closed to late data.

Stored events are read only if another job has modified a month since its usage was written. That month's totals are
then recomputed to reflect deleted and imported rows.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from fleetfuel.jobs.alerts import dispatch_alerts, refresh_alerts
from fleetfuel.jobs.freshness import (
    note_inputs,
    get_recorded_fingerprints,
    compute_usage_fingerprints,
)
from fleetfuel.jobs.keys import KeyIndex
from fleetfuel.operators.events import EVENT_ROW_KEY, distinct_months, filter_by_months
from fleetfuel.operators.usage import (
    VEHICLE_MONTH_KEY,
    merge_monthly_totals,
    compute_monthly_totals,
    evaluate_limits,
)
from fleetfuel.scratch import materialize
from fleetfuel.session import run_concurrently
from fleetfuel.settings import DEFAULTS, Settings
from fleetfuel.streaming.deliveries import SinkConfig, replay_table, get_stream_id
from fleetfuel.tables import (
    COUNTED_TOTALS,
    FUEL_EVENTS,
    MONTHLY_USAGE,
    VEHICLE_LIMITS,
    project,
)
from fleetfuel.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class _UsageUpdate:
    """The ``usage`` rows changed by a micro-batch and the ``months`` they belong to."""

    usage: DataFrame
    months: list[str]


def _upsert_rows(
    existing: DataFrame, updates: DataFrame, key_columns: list[str]
) -> DataFrame:
    return existing.join(updates, key_columns, "left_anti").unionByName(
        updates.select(existing.columns)
    )


def _compute_limit_usage(
    tx: Transaction, totals: DataFrame, settings: Settings
) -> DataFrame:
    return materialize(
        evaluate_limits(totals, tx.read(VEHICLE_LIMITS), settings),
        "changed-usage",
        tx.spark,
    )


def _overwrite_usage(
    tx: Transaction, running: DataFrame, settings: Settings
) -> _UsageUpdate:
    """Overwrite the affected vehicles' usage with their running totals."""
    updates = _compute_limit_usage(tx, running, settings)
    months = distinct_months(updates)
    tx.replace(
        MONTHLY_USAGE,
        _upsert_rows(
            filter_by_months(tx.read(MONTHLY_USAGE), months), updates, VEHICLE_MONTH_KEY
        ),
        months,
    )
    return _UsageUpdate(updates, months)


def _append_new_events(
    tx: Transaction, events: DataFrame, months: list[str]
) -> DataFrame:
    """Append new rows to the event table and return the skipped duplicates."""
    existing_keys = KeyIndex(tx, FUEL_EVENTS).among(events, months)
    new_events = events.dropDuplicates(EVENT_ROW_KEY).join(
        existing_keys, EVENT_ROW_KEY, "left_anti"
    )
    return project(events, FUEL_EVENTS.schema).exceptAll(
        tx.append(FUEL_EVENTS, new_events).read()
    )


def _increment_usage(
    tx: Transaction, batch: DataFrame, settings: Settings
) -> _UsageUpdate:
    """Store a micro-batch's events and add the delta in its running totals to usage, excluding duplicates."""
    batch = materialize(
        batch.withColumn("stream_id", lit(get_stream_id(tx.spark))),
        "delivery",
        tx.spark,
    )
    running = batch.filter("event IS NULL")
    months = distinct_months(batch)
    fingerprints = get_recorded_fingerprints(tx)
    stale_months = [
        month
        for month, current in compute_usage_fingerprints(tx, months, settings).items()
        if fingerprints.get(month) != current
    ]
    usage = filter_by_months(
        tx.read(MONTHLY_USAGE), set(months).difference(stale_months)
    )
    to_add = [running, usage.join(running, VEHICLE_MONTH_KEY, "left_semi")]
    if stale_months:
        to_add.append(
            compute_monthly_totals(
                filter_by_months(tx.read(FUEL_EVENTS), stale_months), settings
            )
        )

    committed = filter_by_months(tx.read(COUNTED_TOTALS), months)
    stream_key = ["stream_id", *VEHICLE_MONTH_KEY]
    duplicate_totals = compute_monthly_totals(
        _append_new_events(
            tx, batch.filter("event IS NOT NULL").select("event.*"), months
        ),
        settings,
    )
    changed_totals = running.join(committed, [*stream_key, "tx_count"], "left_anti")
    to_subtract = [
        committed.join(running, stream_key, "left_semi"),
        duplicate_totals.join(changed_totals, VEHICLE_MONTH_KEY, "left_semi"),
    ]

    updates = _compute_limit_usage(
        tx, merge_monthly_totals(to_add, to_subtract), settings
    )
    run_concurrently(
        tx.spark,
        partial(
            tx.replace,
            MONTHLY_USAGE,
            _upsert_rows(usage, updates, VEHICLE_MONTH_KEY),
            months,
        ),
        partial(
            tx.replace,
            COUNTED_TOTALS,
            _upsert_rows(committed, running, stream_key),
            months,
        ),
        partial(
            note_inputs,
            tx,
            fingerprints | compute_usage_fingerprints(tx, months, settings),
        ),
        partial(KeyIndex, tx, FUEL_EVENTS),
    )
    return _UsageUpdate(updates, months)


def _build_usage_stream(
    events: DataFrame, settings: Settings, whole_table: bool
) -> tuple[DataFrame, Callable[[Transaction, DataFrame], _UsageUpdate]]:
    """Return the streaming aggregate, unioned with any events to be stored, and its micro-batch handler."""
    running = compute_monthly_totals(events, settings)
    if whole_table:
        return running, partial(_overwrite_usage, settings=settings)
    event_structs = events.selectExpr("year_month", "struct(*) AS event")
    return running.unionByName(event_structs, allowMissingColumns=True), partial(
        _increment_usage, settings=settings
    )


def track_usage(
    events: DataFrame,
    sink: SinkConfig,
    settings: Settings = DEFAULTS,
    whole_table: bool = False,
) -> StreamingQuery:
    """Maintain each vehicle's month-to-date litres and limit status in the usage table.

    Events are appended to the event table, and rows already stored are counted only once. Set ``whole_table`` if the
    source is the full, deduplicated event table: events are then only aggregated, and stored totals are not added.
    """
    return sink.start(*_build_usage_stream(events, settings, whole_table))


def raise_alerts(
    events: DataFrame,
    sink: SinkConfig,
    settings: Settings = DEFAULTS,
    whole_table: bool = False,
) -> StreamingQuery:
    """Track usage, queue and log alerts as they trigger, and refresh the alert state of affected vehicles.

    Refunds are ignored, so usage increases monotonically and the same alerts fire regardless of event order. With
    ``whole_table``, totals start from zero, so they are not used to resolve existing alerts.
    """
    stream, update_usage = _build_usage_stream(
        events.filter("liters > 0"), settings, whole_table
    )

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        update = update_usage(tx, batch)
        resolution_scope = update.usage.limit(0) if whole_table else update.usage
        run_concurrently(
            tx.spark,
            partial(
                dispatch_alerts,
                tx,
                update.usage,
                settings,
                update.months,
                judged=resolution_scope,
            ),
            partial(
                refresh_alerts,
                tx,
                update.usage,
                settings,
                update.months,
                judged=resolution_scope,
            ),
        )

    return sink.start(stream, process_batch)


def replay_alerts(
    path: str,
    warehouse: Warehouse,
    clock: Callable[[], datetime],
    num_batches: int,
    settings: Settings = DEFAULTS,
) -> None:
    """Replay an event table through the alert stream. Alerts that no longer apply are resolved only at the end."""
    job = partial(raise_alerts, settings=settings, whole_table=True)
    replay_table(FUEL_EVENTS, path, job, warehouse, clock, num_batches)
    with warehouse.transaction(clock()) as tx:
        usage = tx.read(MONTHLY_USAGE)
        refresh_alerts(tx, usage, settings, distinct_months(usage))
