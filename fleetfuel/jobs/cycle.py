"""The load cycle, which turns landed responses into events, usage, alerts and the report.

Cycles are incremental. Processed responses are not decoded again, events are deduplicated before they are
written, and a month partition is rewritten only if one of its rows is deleted or updated.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull

from fleetfuel.functions.times import moment, month_of
from fleetfuel.jobs.alerts import (
    dispatch_alerts,
    get_pending_months,
    queue_alerts,
    refresh_alerts,
    store_alert_state,
)
from fleetfuel.jobs.feeds import decode_new_responses, record_loads, record_responses
from fleetfuel.jobs.files import read_newest_exports
from fleetfuel.jobs.freshness import (
    compute_fingerprint,
    folders_by_month,
    note_inputs,
    get_recorded_fingerprints,
    compute_usage_fingerprints,
)
from fleetfuel.jobs.loading import new_events, record_runs
from fleetfuel.jobs.reports import (
    REPORT_TABLES,
    write_alerts,
    write_details,
    write_summary,
)
from fleetfuel.operators import schedule
from fleetfuel.operators.alerts import ALERT_KEY, due_alerts, next_alert_state
from fleetfuel.operators.audits import export_outcomes, with_scheduled_run_status
from fleetfuel.operators.events import (
    EVENT_ROW_KEY,
    RESPONSE_ORDER,
    distinct_months,
    filter_by_months,
    filter_valid_events,
    zero_pump_amounts,
)
from fleetfuel.operators.usage import build_monthly_summary
from fleetfuel.scaling.ordering import first_per_key
from fleetfuel.scratch import materialize
from fleetfuel.session import run_concurrently
from fleetfuel.settings import DEFAULTS, Settings
from fleetfuel.sources.responses import LOADED_FEEDS
from fleetfuel.tables import (
    ALERT_LOG,
    ALERT_OUTBOX,
    ALERT_STATE,
    CYCLE_RUNS,
    FUEL_EVENTS,
    MONTHLY_USAGE,
    RECEIVED_EVENTS,
    REMOVED_EVENTS,
    VEHICLE_LIMITS,
    project,
)
from fleetfuel.warehouse import Transaction

# If none of these tables has changed, a cycle with no new events would rewrite them with identical data.
_CYCLE_OUTPUT_TABLES = (
    FUEL_EVENTS,
    VEHICLE_LIMITS,
    MONTHLY_USAGE,
    ALERT_OUTBOX,
    ALERT_LOG,
    ALERT_STATE,
    *REPORT_TABLES,
)


@dataclass(frozen=True)
class CycleResult:
    """A cycle's ``usage`` for the processed months, newly queued ``alerts``, and load outcomes for ``exports``."""

    usage: DataFrame
    alerts: DataFrame
    exports: DataFrame | None


def _filter_unseen_events(tx: Transaction, batch: DataFrame) -> DataFrame:
    """Return the batch's events whose keys are neither already stored nor previously removed as duplicates."""
    return materialize(
        new_events(tx, batch, ("born_at", *RESPONSE_ORDER), [REMOVED_EVENTS]),
        "new-events",
    )


class _EventMerge:
    """Merge new events, each tagged with its load cycle in ``born_at``, with the stored events.

    The Shell duplicates to remove are identified and materialized on construction. The event table is written by
    ``store``, which can run concurrently with steps that read ``events``.

    Attributes:
        months: The months in scope, or None for all.
        moves: A changelog with an insert for every stored or new row and a delete for every duplicate.
        events: The merged events for those months, deduplicated and with pump amounts zeroed.
        added: The new rows that were not removed in the cycle that loaded them.
    """

    def __init__(
        self,
        tx: Transaction,
        new: DataFrame,
        cycles: Sequence[datetime],
        all_months: bool,
        extra_months: Collection[str] = (),
    ):
        self._tx = tx
        self._stored = tx.read(FUEL_EVENTS)
        self._new = new
        self.months = (
            None
            if all_months
            else {*map(month_of, cycles), *distinct_months(new), *extra_months}
        )
        self._removed = materialize(
            schedule.find_removed_duplicates(self._rows(self.months), cycles[0]),
            "removed-events",
        )

        self.moves = schedule.build_event_changelog(self._rows(None), self._removed)
        self.events = self._kept(self.months)
        self.added = self._new.join(
            self._removed.filter("removed_at = born_at"), EVENT_ROW_KEY, "left_anti"
        )

    def held_after(self, cycle: Column, months: Collection[str]) -> DataFrame:
        """Return the rows in ``months`` that were loaded and not yet removed as of the end of ``cycle``."""
        loaded = filter_by_months(self._rows(None), months).filter(
            isnull("born_at") | (col("born_at") <= cycle)
        )
        return schedule.exclude_removed_events(
            loaded,
            filter_by_months(self._removed, months).filter(col("removed_at") <= cycle),
        )

    def store(self) -> None:
        """Append new rows, rewrite changed partitions, and record removed keys to prevent re-ingestion."""
        zeroed_months = (
            zero_pump_amounts(filter_by_months(self._stored, self.months))
            .filter("changed")
            .select("year_month")
        )
        changed_months = distinct_months(
            zeroed_months.union(
                self._removed.filter("born_at IS NULL").select("year_month")
            )
        )
        self._tx.replace(FUEL_EVENTS, self._kept(changed_months), changed_months)
        self._tx.append(REMOVED_EVENTS, self._removed)

    def _rows(self, stored_months: Collection[str] | None) -> DataFrame:
        return filter_by_months(self._stored, stored_months).unionByName(
            self._new, allowMissingColumns=True
        )

    def _kept(self, stored_months: Collection[str] | None) -> DataFrame:
        return zero_pump_amounts(
            schedule.exclude_removed_events(self._rows(stored_months), self._removed)
        )


def _store_usage(
    tx: Transaction,
    events: DataFrame,
    months: Collection[str] | None,
    settings: Settings,
) -> DataFrame:
    usage = build_monthly_summary(events, tx.read(VEHICLE_LIMITS), settings)
    return tx.replace(MONTHLY_USAGE, usage, months).read()


def _get_usage_fingerprints(
    tx: Transaction, merge: _EventMerge, settings: Settings
) -> dict[str, str]:
    """Return input fingerprints for the stored usage, so a stream can resume from it without reading events."""
    return compute_usage_fingerprints(
        tx, merge.months or folders_by_month(tx, MONTHLY_USAGE), settings
    )


def run_cycle(
    tx: Transaction,
    responses: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    feeds: Collection[str] = LOADED_FEEDS,
    fallback_files: DataFrame | None = None,
    exports: DataFrame | None = None,
    receipts: DataFrame | None = None,
    report: bool = True,
    all_months: bool = False,
    alert_months: Collection[str] | None = None,
) -> CycleResult:
    """Load the enabled ``feeds``, clean and deduplicate events, compute usage, raise alerts and write the ``report``.

    ``fallback_files`` replace failed Shell responses. ``exports``, as returned by ``select_latest_exports``, replace
    disabled feeds. Unless ``all_months`` is set, downstream steps process only the current month and months with new
    events or pending alerts. ``alert_months`` can further restrict the alerts and report. If there are no new events
    and no table has changed since the last equivalent cycle, only the runs are recorded.
    All writes are committed atomically, so an interrupted cycle is safe to retry.
    """
    routed = (
        decode_new_responses(tx, responses, feeds, fallback_files) if feeds else None
    )
    disabled_feeds = [feed for feed in LOADED_FEEDS if feed not in feeds]
    export_records = (
        None if exports is None else read_newest_exports(exports, disabled_feeds)
    )
    event_dfs = [RECEIVED_EVENTS.empty(tx.spark)]
    if routed:
        event_dfs.append(routed.events)
    if export_records is not None:
        lineage_exprs = (
            "NULL AS response_id",
            "row_no AS sale_no",
            "NULL AS fetched_at",
        )
        event_dfs.append(
            filter_valid_events(export_records).selectExpr("*", *lineage_exprs)
        )
    batch = reduce(
        DataFrame.union, (project(df, RECEIVED_EVENTS.schema) for df in event_dfs)
    )
    new_events = _filter_unseen_events(
        tx, batch.withColumn("born_at", moment(tx.as_of))
    )

    def compute_cycle_fingerprint(include_all_months: bool) -> str:
        options = (
            settings,
            month_of(tx.as_of),
            report,
            include_all_months,
            alert_months and sorted(alert_months),
        )
        return compute_fingerprint(
            *options, receipts is None, *map(tx.contents, _CYCLE_OUTPUT_TABLES)
        )

    def record_outcomes(added: DataFrame) -> DataFrame | None:
        if routed:
            record_loads(tx, routed.polls, added, feeds)
        if export_records is None:
            return None
        outcomes = materialize(
            export_outcomes(export_records, added, disabled_feeds), "export-runs"
        )
        record_runs(tx, outcomes)
        return outcomes

    fingerprints = get_recorded_fingerprints(tx)
    pending_months = [] if receipts is None else get_pending_months(tx)
    is_up_to_date = fingerprints.get("cycle") in (
        compute_cycle_fingerprint(True),
        compute_cycle_fingerprint(all_months),
    )
    if is_up_to_date and not pending_months and new_events.isEmpty():
        return CycleResult(
            MONTHLY_USAGE.empty(tx.spark),
            ALERT_OUTBOX.empty(tx.spark),
            record_outcomes(new_events),
        )
    merge = _EventMerge(tx, new_events, [tx.as_of], all_months, pending_months)
    months = merge.months if alert_months is None else alert_months

    def refresh_alert_state(summary: DataFrame) -> None:
        active_alerts = refresh_alerts(tx, summary, settings, months)
        if report:
            write_alerts(tx, active_alerts, months)

    def update_usage_and_alerts() -> tuple[DataFrame, DataFrame]:
        usage = _store_usage(tx, merge.events, merge.months, settings)
        summary = filter_by_months(tx.read(MONTHLY_USAGE), months)
        steps = [
            partial(dispatch_alerts, tx, summary, settings, months, receipts),
            partial(refresh_alert_state, summary),
        ]
        if report:
            steps.append(partial(write_summary, tx, summary, months))
        return usage, run_concurrently(tx.spark, *steps)[0]

    detail_steps = (
        [partial(write_details, tx, merge.events, settings, months)] if report else []
    )
    usage_and_alerts, outcomes, *_ = run_concurrently(
        tx.spark,
        update_usage_and_alerts,
        partial(record_outcomes, merge.added),
        merge.store,
        *detail_steps,
    )
    note_inputs(
        tx,
        fingerprints
        | _get_usage_fingerprints(tx, merge, settings)
        | {"cycle": compute_cycle_fingerprint(all_months)},
    )
    return CycleResult(*usage_and_alerts, outcomes)


def run_due_cycles(
    tx: Transaction,
    responses: DataFrame,
    settings: Settings = DEFAULTS,
    due_at: datetime | None = None,
    all_months: bool = False,
) -> DataFrame:
    """Run all scheduled cycles up to ``due_at`` that have unprocessed responses, and return their runs per source.

    Each response is assigned to the latest cycle before its fetch time. The whole backlog is processed in one pass,
    with the same result as running the cycles chronologically, each raising alerts for its own month. Deduplication
    covers the months of the cycles and their events, or every month if ``all_months`` is set.
    """
    cycle_at = schedule.get_cycle_time(col("fetched_at"), settings)
    routed = decode_new_responses(
        tx,
        responses if due_at is None else responses.filter(cycle_at <= moment(due_at)),
        LOADED_FEEDS,
    )
    polls = materialize(routed.polls.withColumn("cycle_at", cycle_at), "polls")
    cycles = sorted(
        row.cycle_at for row in polls.select("cycle_at").distinct().collect()
    )
    if not cycles:
        return CYCLE_RUNS.empty(tx.spark)
    merge = _EventMerge(
        tx,
        _filter_unseen_events(tx, routed.events.withColumn("born_at", cycle_at)),
        cycles,
        all_months,
    )
    months = set(map(month_of, cycles))
    limits = tx.read(VEHICLE_LIMITS)
    usage = materialize(
        schedule.compute_usage_by_cycle(merge.moves, limits, cycles, settings),
        "usage-by-cycle",
    )

    def refresh_alert_state() -> None:
        last_cycle = schedule.last_cycle_of_month(cycles)
        summary = build_monthly_summary(
            merge.held_after(last_cycle, months), limits, settings
        )
        history = schedule.compute_active_alert_history(
            usage, filter_by_months(tx.read(ALERT_STATE), months), settings
        )
        active_alerts = next_alert_state(summary, history, tx.as_of, settings)
        store_alert_state(
            tx, active_alerts.withColumn("last_seen_at", last_cycle), months
        )

    def queue_alerts_and_record_runs() -> DataFrame:
        due_df = first_per_key(due_alerts(usage, settings), ALERT_KEY, ["cycle_at"])
        queued = queue_alerts(
            tx, due_df.withColumnRenamed("cycle_at", "queued_at"), months
        )
        alert_counts = queued.groupBy(col("queued_at").alias("cycle_at")).agg(
            expr("count(*) AS new_alerts")
        )
        outcomes = schedule.summarize_cycles(merge.moves, polls, cycles, settings).join(
            alert_counts, "cycle_at", "left"
        )
        runs = tx.append(CYCLE_RUNS, outcomes.fillna(0, "new_alerts")).read()
        record_runs(tx, with_scheduled_run_status(runs).orderBy("cycle_at"))
        return runs

    def store_events_and_usage() -> None:
        merge.store()
        _store_usage(
            tx,
            filter_by_months(tx.read(FUEL_EVENTS), merge.months),
            merge.months,
            settings,
        )

    record_polls = partial(record_responses, tx, polls, merge.added)
    runs, *_ = run_concurrently(
        tx.spark,
        queue_alerts_and_record_runs,
        refresh_alert_state,
        record_polls,
        store_events_and_usage,
    )
    note_inputs(
        tx, get_recorded_fingerprints(tx) | _get_usage_fingerprints(tx, merge, settings)
    )
    return runs
