"""Queries that ingest provider API responses and audit the loads."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fleetfuel.functions.times import month_of, start_of_month
from fleetfuel.jobs import feeds
from fleetfuel.jobs.cycle import run_cycle, run_due_cycles
from fleetfuel.operators.audits import select_events_to_reload
from fleetfuel.operators.events import filter_valid_events
from fleetfuel.operators.failover import RoutingResult, route_polls
from fleetfuel.operators.feeds import parse_feed_events
from fleetfuel.operators.reconciliation import find_discrepancies
from fleetfuel.plans.folder import SNAPSHOT_TIME, read, trial
from fleetfuel.sources.inbox import select_latest_exports
from fleetfuel.sources.responses import PETROL, SHELL_SALES, TURPAK, XML_FEEDS
from fleetfuel.tables import (
    ALERT_LOG,
    ALERT_STATE,
    API_RESPONSES,
    EVENT_FIELDS,
    FUEL_EVENTS,
    INBOX_FILES,
    RESPONSE_RUNS,
    VEHICLE_LIMITS,
    project,
)


def sync_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run a full sync cycle for all months and return each vehicle's monthly usage and new alert count."""
    with trial(
        spark,
        data_dir,
        FUEL_EVENTS,
        VEHICLE_LIMITS,
        ALERT_LOG,
        ALERT_STATE,
        as_of=as_of,
    ) as tx:
        cycle = run_cycle(tx, read(spark, data_dir, API_RESPONSES), all_months=True)
    alert_counts_df = (
        cycle.alerts.groupBy("year_month", "plate")
        .count()
        .withColumnRenamed("count", "new_alerts")
    )
    return project(
        cycle.usage.join(alert_counts_df, ["year_month", "plate"], "left").fillna(
            {"new_alerts": 0}
        ),
        """year_month string, plate string, tx_count bigint, last_event_dt timestamp_ntz, turpak_liters double,
        shell_liters double, petrol_liters double, total_liters double, total_amount_try double,
        display_usage_pct double, status string, worst_bucket string, new_alerts bigint""",
    )


def scheduled_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all due twice-daily cycles on the landed responses and return the results per cycle and source."""
    with trial(
        spark, data_dir, FUEL_EVENTS, VEHICLE_LIMITS, ALERT_LOG, ALERT_STATE
    ) as tx:
        return run_due_cycles(tx, read(spark, data_dir, API_RESPONSES), all_months=True)


def export_fed_sync(
    spark: SparkSession, data_dir: str, paths: Mapping[str, str] | None = None
) -> DataFrame:
    """Sync from the latest exports (or ``paths``) with all feeds disabled and return the result per source."""
    exports = select_latest_exports(read(spark, data_dir, INBOX_FILES), paths)
    with trial(
        spark, data_dir, FUEL_EVENTS, VEHICLE_LIMITS, ALERT_LOG, ALERT_STATE
    ) as tx:
        empty_df = API_RESPONSES.empty(spark)
        alert_months = [month_of(tx.as_of)]
        cycle = run_cycle(
            tx,
            empty_df,
            feeds=(),
            exports=exports,
            all_months=True,
            alert_months=alert_months,
        )
    agg_exprs = (
        count("*").alias("stored_rows"),
        F.sum("liters").alias("stored_liters"),
    )
    stored_totals_df = tx.read(FUEL_EVENTS).groupBy("source").agg(*agg_exprs)
    return project(
        cycle.exports.join(stored_totals_df, "source", "left").fillna(
            0, ["stored_rows", "stored_liters"]
        ),
        """source string, status string, file_id bigint, file_name string, valid_rows bigint, rows_loaded bigint,
        liters_loaded double, stored_rows bigint, stored_liters double""",
    )


def _sync_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    with trial(spark, data_dir, FUEL_EVENTS) as tx:
        inserted_df = feeds.sync_feeds(tx, read(spark, data_dir, API_RESPONSES), [feed])
    return project(inserted_df, f"{EVENT_FIELDS}, response_id bigint")


def shell_api_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Shell card sales and return the inserted events with their response IDs."""
    return _sync_feed(spark, data_dir, SHELL_SALES)


def petrol_api_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Petrol card sales and return the inserted events with their response IDs."""
    return _sync_feed(spark, data_dir, PETROL)


def turpak_api_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load in-house pump sales (volume only, no monetary amounts) and return the inserted events."""
    return _sync_feed(spark, data_dir, TURPAK)


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine failed responses and invalid sales, and return them with their rejection reasons."""
    with trial(spark, data_dir) as tx:
        quarantined_df = feeds.quarantine_rejects(
            tx, read(spark, data_dir, API_RESPONSES)
        )
    return quarantined_df.select("response_id", "sale_no", "feed", "reason")


def import_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all responses, record them in the run ledger and return load metrics per response."""
    with trial(spark, data_dir, FUEL_EVENTS) as tx:
        runs_df = feeds.load_unseen_responses(tx, read(spark, data_dir, API_RESPONSES))
    metric_cols = ("received", "invalid", "duplicates", "rows_loaded", "liters_loaded")
    return runs_df.select("response_id", "source", "status", *metric_cols)


def source_run_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync with Shell exports as a fallback and return each poll's status and diagnostics from the run ledger."""
    with trial(spark, data_dir) as tx:
        feeds.sync_feeds(
            tx,
            read(spark, data_dir, API_RESPONSES),
            fallback_files=read(spark, data_dir, INBOX_FILES),
        )
    return project(
        tx.read(RESPONSE_RUNS),
        """response_id bigint, feed string, status string, window_start timestamp_ntz, window_end timestamp_ntz,
        http_status int, received bigint, provider_code string, provider_message string, fallback_file string,
        detail string""",
    )


def _build_routing(spark: SparkSession, data_dir: str, fallback: bool) -> RoutingResult:
    sales_df = feeds.decode_and_materialize(read(spark, data_dir, API_RESPONSES))
    return route_polls(
        sales_df, read(spark, data_dir, INBOX_FILES) if fallback else None
    )


def source_failover(
    spark: SparkSession, data_dir: str, fallback: bool = True
) -> DataFrame:
    """Return the route selected for each poll: API response, Shell export or none."""
    polls_df = _build_routing(spark, data_dir, fallback).polls
    return polls_df.select(
        "response_id", "feed", "route", "status", "file_id", "valid_rows"
    )


def consolidate_sources(
    spark: SparkSession, data_dir: str, fallback: bool = True
) -> DataFrame:
    """Return the union of valid events from the routed responses and exports, before deduplication."""
    return _build_routing(spark, data_dir, fallback).events.drop("fetched_at")


def incremental_slice(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the valid landed sales within their source's reload window."""
    batch_df = filter_valid_events(
        parse_feed_events(read(spark, data_dir, API_RESPONSES))
    )
    reload_df = select_events_to_reload(
        batch_df, read(spark, data_dir, FUEL_EVENTS), as_of
    )
    return reload_df.select(
        "response_id",
        "sale_no",
        "source",
        "reload_from",
        "event_key",
        "event_dt",
        "plate",
        "liters",
    )


def petrol_day_slices(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill month-to-date Petrol sales and return daily load totals, including days with no new events."""
    with trial(spark, data_dir, FUEL_EVENTS, as_of=as_of) as tx:
        slices_df = feeds.catch_up_petrol(
            tx, read(spark, data_dir, API_RESPONSES), start_of_month(as_of), as_of
        )
    return project(
        slices_df,
        """slice_no int, slice_start timestamp_ntz, slice_end timestamp_ntz, new_events bigint, vehicles bigint,
        liters double, amount_try double""",
    )


def _run_feed_check(
    spark: SparkSession, data_dir: str, as_of: datetime, days: int | None
) -> feeds.FeedCheckResult:
    responses_df = read(spark, data_dir, API_RESPONSES)
    events_df = read(spark, data_dir, FUEL_EVENTS)
    return feeds.check_shell_feeds(responses_df, events_df, as_of, days)


def reconcile_feeds(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    days: int | None = None,
) -> DataFrame:
    """Return totals for both Shell feeds and the stored events, month to date or for the last ``days`` days."""
    return project(
        _run_feed_check(spark, data_dir, as_of, days).totals,
        """feed string, raw_rows bigint, valid_rows bigint, liters double, first_event timestamp_ntz,
        last_event timestamp_ntz, with_external_id bigint""",
    )


def newest_feed_events(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    days: int | None = None,
) -> DataFrame:
    """Return the 15 latest events from each Shell feed to help detect feed lag."""
    latest_df = _run_feed_check(spark, data_dir, as_of, days).newest
    return latest_df.select(
        "feed",
        "rank_no",
        "event_key",
        "event_dt",
        "plate",
        "liters",
        "amount_try",
        "external_id",
    )


def shell_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale-level discrepancies between the two Shell feeds and the stored events."""
    sales_df = parse_feed_events(read(spark, data_dir, API_RESPONSES), XML_FEEDS)
    return project(
        find_discrepancies(sales_df, read(spark, data_dir, FUEL_EVENTS)),
        """plate string, event_dt timestamp_ntz, liters decimal(12,2), amount_try decimal(14,2), fuel_name string,
        in_sales_feed boolean, in_online_feed boolean, in_store boolean""",
    )
