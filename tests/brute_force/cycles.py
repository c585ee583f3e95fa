"""Reference implementation of load cycles, run sequentially on lists of rows."""

from datetime import timedelta
from decimal import Decimal
from functools import cache
from itertools import count

from fleetfuel.plans import alerts_sql, maintenance_sql
from tests.brute_force import feeds, files
from tests.support import NOW


def _get_cycle_start(time):
    hour = time.replace(minute=0, second=0, microsecond=0)
    return hour if hour.hour in (7, 18) else _get_cycle_start(hour - timedelta(hours=1))


def _ingest_seq_counter(sample):
    return count(
        max((row["ingest_seq"] for row in sample.rows("fuel_events")), default=0) + 1
    )


def _merge_events(sample, existing, new, ids):
    """Return the merged, deduplicated event table and the new rows inserted into it."""
    new = [row | {"ingest_seq": next(ids)} for row in new]
    events = [
        row | {"amount_try": Decimal(0)} if row["source"] == "turpak" else row
        for row in existing + new
    ]
    retained_ids = {
        row["ingest_seq"]
        for row in sample.sql(maintenance_sql.DEDUPE_NATURAL_KEY, fuel_events=events)
    }
    return (
        [row for row in rows if row["ingest_seq"] in retained_ids]
        for rows in (events, new)
    )


def _counts(source, events, inserted):
    stored, loaded = (
        [row["liters"] for row in rows if row["source"] == source]
        for rows in (events, inserted)
    )
    return {
        "source": source,
        "rows_loaded": len(loaded),
        "liters_loaded": float(sum(loaded)),
        "stored_rows": len(stored),
        "stored_liters": float(sum(stored)),
    }


@cache
def schedule(sample):
    """Return the run records for all cycles and the final alert state."""
    events, log, state = map(sample.rows, ("fuel_events", "alert_log", "alert_state"))
    seen_keys = set()
    ids = _ingest_seq_counter(sample)
    runs = []
    responses = [
        response
        for response in feeds.responses(sample)
        if response["feed"] in feeds.SOURCE_BY_FEED
    ]
    for cycle in sorted(
        {_get_cycle_start(response["fetched_at"]) for response in responses}
    ):
        month, cycle_responses = f"{cycle:%Y-%m}", [
            r for r in responses if _get_cycle_start(r["fetched_at"]) == cycle
        ]
        month_sources = {row["source"] for row in events if row["year_month"] == month}
        new = feeds.get_new_events(
            sample,
            [
                row
                for response in cycle_responses
                for row in feeds.filter_valid(response["events"])
            ],
        )
        new = [row for row in new if row["event_key"] not in seen_keys]
        seen_keys.update(row["event_key"] for row in new)
        events, inserted = _merge_events(sample, events, new, ids)

        month_events = [row for row in events if row["year_month"] == month]
        sent = sample.sql(
            alerts_sql.ALERT_DISPATCH, fuel_events=month_events, alert_log=log
        )
        refresh_sql = alerts_sql.REFRESH_ALERT_STATE.replace(str(NOW), str(cycle))
        active = sample.sql(refresh_sql, fuel_events=month_events, alert_state=state)
        log, state = (
            log + sent,
            [row for row in state if row["year_month"] != month] + active,
        )
        for feed, source in feeds.SOURCE_BY_FEED.items():
            failures = [
                bool(response["failure"])
                for response in cycle_responses
                if response["feed"] == feed
            ]
            start = (
                cycle - timedelta(days=2)
                if source in month_sources
                else cycle.replace(day=1, hour=0)
            )
            poll_stats = {
                "cycle_at": cycle,
                "reload_from": start,
                "responses": len(failures),
                "failed": sum(failures),
            }
            runs.append(
                poll_stats
                | _counts(source, events, inserted)
                | {"new_alerts": len(sent)}
            )
    return runs, state


def scheduled_sync(sample):
    return schedule(sample)[0]


def export_fed_sync(sample):
    sources = {"shell_export": "shell_excel", "petrol_export": "petrol"}
    latest_exports = {
        sources[table["folder"]]: table for table in files.scan_newest_export(sample)
    }
    valid = [
        row
        for row in files.export_events(sample)
        if row["file_id"] == latest_exports[row["source"]]["file_id"]
    ]
    new = feeds.get_new_events(sample, valid, "file_id", "row_no")
    events, inserted = _merge_events(
        sample, sample.rows("fuel_events"), new, _ingest_seq_counter(sample)
    )
    runs = []
    for source in feeds.SOURCE_BY_FEED.values():
        table = latest_exports.get(source, {"file_id": None, "file_name": None})
        status = (
            "skipped"
            if source not in latest_exports
            else "error" if table["error"] else "ok"
        )
        read_stats = {
            "status": status,
            "valid_rows": sum(row["source"] == source for row in valid),
        }
        runs.append(table | read_stats | _counts(source, events, inserted))
    return runs


def poll_details(sample):
    names = {file["file_id"]: file["file_name"] for file in sample.rows("inbox_files")}
    return [
        dict(
            poll,
            **feeds.parse_provider_status(poll),
            received=len(poll["sales"]),
            fallback_file=names.get(poll["file_id"]),
        )
        for poll in files.source_failover(sample)
    ]
