"""Tests for limit usage calculations and the alert lifecycle across multiple runs."""

from datetime import timedelta

import pytest

from fleetfuel.jobs.alerts import (
    deliver_alerts,
    dispatch_alerts,
    follow_limit_edits,
    get_pending_alerts,
    refresh_alerts,
)
from fleetfuel.jobs.maintenance import reset_alerts
from fleetfuel.jobs.reports import build_stored_summary
from fleetfuel.operators.alerts import due_alerts
from fleetfuel.operators.dashboard import fleet_metrics, search_lists, source_health
from fleetfuel.operators.events import filter_events
from fleetfuel.operators.roster import join_nearest_roster
from fleetfuel.operators.usage import build_monthly_summary
from fleetfuel.settings import Settings
from fleetfuel.tables import (
    ADMIN_EDITS,
    ALERT_LOG,
    ALERT_OUTBOX,
    ALERT_RECEIPTS,
    ALERT_STATE,
    DRIVER_ROSTER,
    FUEL_EVENTS,
    IMPORT_RUNS,
    VEHICLE_LIMITS,
)
from tests.builders import (
    make_edit,
    make_event,
    make_df,
    limit,
    make_roster_entry,
    values,
)
from tests.support import NOW


@pytest.fixture(scope="module")
def fleet(spark):
    liters_by_plate = {
        "A": (100, 100, "39.97"),
        "B": ("239.99", 0, 0),
        "C": (0, 270, 0),
        "D": (0, 0, 300),
        "E": (81, 100, 78),
        "F": (85, 210, 0),
        "G": (900, 0, 0),
        "H": (50, 0, 0),
    }
    events = [
        make_event(plate, amount, source=source)
        for plate, amounts in liters_by_plate.items()
        for source, amount in zip(("turpak", "shell_excel", "petrol"), amounts)
    ]
    separate_limits = {
        "mode": "separate",
        "turpak_limit_liters": 100,
        "cards_limit_liters": 200,
    }
    limits = [
        limit("C", 300),
        limit("E", **separate_limits),
        limit("F", **separate_limits),
        limit("G", unlimited=True),
        limit("H", 0),
    ]
    return make_df(spark, FUEL_EVENTS, *events), make_df(spark, VEHICLE_LIMITS, *limits)


def test_status_is_based_on_rounded_usage_of_active_buckets(fleet):
    columns = (
        "plate",
        "double(display_usage_pct)",
        "double(display_remaining_liters)",
        "status",
        "worst_bucket",
    )
    assert values(build_monthly_summary(*fleet), *columns) == [
        ("A", 79.99, 60.03, "OK", None),
        ("B", 80.0, 60.01, "WARNING", "combined"),
        ("C", 90.0, 30.0, "CRITICAL", "combined"),
        ("D", 100.0, 0.0, "EXCEEDED", "combined"),
        ("E", 89.0, 19.0, "WARNING", "turpak"),
        ("F", 105.0, -10.0, "EXCEEDED", "cards"),
        ("G", 0.0, None, "UNLIMITED", None),
        ("H", 0.0, -50.0, "OK", None),
    ]


def test_fleet_status_counts_are_cumulative(fleet):
    metrics_df = fleet_metrics(build_monthly_summary(*fleet))
    assert values(
        metrics_df, "double(total_liters)", "near_limit", "critical", "exceeded"
    ) == [(2553.96, 5, 3, 2)]


def test_thresholds_and_default_limit_are_configurable(fleet):
    assert due_alerts(build_monthly_summary(*fleet)).count() == 12
    custom_settings = Settings(default_limit_liters=200, alert_thresholds=(150, 105))
    alerts_df = due_alerts(
        build_monthly_summary(*fleet, custom_settings), custom_settings
    )
    assert values(alerts_df, "plate", "threshold_pct") == [
        ("A", 105),
        ("B", 105),
        ("D", 105),
        ("D", 150),
        ("F", 105),
    ]


def test_alert_is_sent_once_even_if_state_is_cleared_and_recreated(warehouse, stock):
    runs = [
        (275, 300, [80, 90], [(80, 90, 0, "CRITICAL")]),
        (310, 300, [100], [(80, 100, 0, "EXCEEDED")]),
        (310, 380, [], [(80, 100, 0, "WARNING")]),
        (310, 500, [], []),
        (410, 500, [], [(80, 80, 4, "WARNING")]),
    ]
    for minute, (
        liters,
        limit_liters,
        expected_thresholds,
        expected_state,
    ) in enumerate(runs):
        stock(FUEL_EVENTS, make_event(liters=liters))
        stock(VEHICLE_LIMITS, limit(combined=limit_liters))
        with warehouse.transaction(NOW + timedelta(minutes=minute)) as tx:
            queued_df = dispatch_alerts(tx, build_stored_summary(tx))
            refresh_alerts(tx, build_stored_summary(tx))
        assert values(queued_df, "threshold_pct") == expected_thresholds
        state_columns = (
            "first_threshold_pct",
            "max_threshold_pct",
            "minute(first_triggered_at)",
            "status",
        )
        assert values(warehouse.read(ALERT_STATE), *state_columns) == expected_state
    assert values(warehouse.read(ALERT_LOG), "count(*)", "count(DISTINCT log_id)") == [
        (3, 3)
    ]


def test_undelivered_alert_is_not_logged_or_queued_twice(warehouse, stock, run):
    stock(FUEL_EVENTS, make_event(liters=275))
    summary_df = build_stored_summary(warehouse.snapshot())

    def run_delivery(*confirmations):
        alert = {
            "year_month": "2026-05",
            "plate": "01AA001",
            "limit_bucket": "combined",
        }
        receipts = (
            alert | {"threshold_pct": threshold, "delivered_at": f"2026-05-{day}"}
            for threshold, day in confirmations
        )
        alerts_df = run(
            deliver_alerts,
            summary_df,
            make_df(warehouse.spark, ALERT_RECEIPTS, *receipts),
        )
        return values(alerts_df, "threshold_pct", "delivery")

    assert run_delivery() == [(80, "pending"), (90, "pending")]
    assert warehouse.read(ALERT_LOG).isEmpty()
    assert run_delivery((80, 29), (80, 28), (100, 28)) == [
        (80, "delivered"),
        (90, "pending"),
    ]
    assert run_delivery((80, 27)) == [(90, "pending")]
    assert values(warehouse.read(ALERT_LOG), "threshold_pct", "day(sent_at)") == [
        (80, 28)
    ]
    assert values(warehouse.read(ALERT_OUTBOX), "threshold_pct") == [80, 90]


def test_limit_edits_update_pending_alerts_and_withdrawn_alerts_can_fire_again(
    spark, warehouse, stock, run
):
    stock(FUEL_EVENTS, make_event(liters=275))
    run(
        dispatch_alerts,
        build_stored_summary(warehouse.snapshot()),
        receipts=ALERT_RECEIPTS.empty(spark),
    )
    alert = {
        "year_month": "2026-05",
        "plate": "01AA001",
        "limit_bucket": "combined",
        "delivered_at": NOW,
    }
    receipts_df = make_df(spark, ALERT_RECEIPTS, alert | {"threshold_pct": 90})
    small_increase, large_increase, decrease = (
        make_edit("limit", "01AA001", {"combined_limit_liters": liters})
        for liters in (330, 1000, 290)
    )

    def apply_edits(*edits):
        outcomes_df = run(
            follow_limit_edits, make_df(spark, ADMIN_EDITS, *edits), receipts_df
        )
        return values(
            outcomes_df, "threshold_pct", "outcome", "queued_usage_pct", "usage_pct"
        )

    assert apply_edits(small_increase) == [
        (80, "pending", 91.67, 83.33),
        (90, "withdrawn", 91.67, None),
    ]
    assert values(
        get_pending_alerts(warehouse.snapshot()), "message LIKE '%83.33%'"
    ) == [True]
    assert apply_edits(large_increase) == [(80, "withdrawn", 83.33, None)]
    assert run(
        deliver_alerts, build_stored_summary(warehouse.snapshot()), receipts_df
    ).isEmpty()
    assert warehouse.read(ALERT_LOG).isEmpty() and warehouse.read(ALERT_STATE).isEmpty()

    assert apply_edits(decrease) == [
        (80, "pending", None, 94.83),
        (90, "delivered", None, 94.83),
    ]
    assert apply_edits(small_increase, large_increase) == [
        (80, "pending", 94.83, 94.83)
    ]
    assert values(warehouse.read(ALERT_LOG), "threshold_pct", "usage_pct") == [
        (90, 94.83)
    ]


def test_reset_and_refresh_affect_only_selected_month(warehouse, stock, run):
    stock(
        FUEL_EVENTS,
        *(
            make_event(liters=250, time=f"2026-{month}-01")
            for month in ("03", "04", "05")
        ),
    )
    summary_df = build_stored_summary(warehouse.snapshot())
    run(dispatch_alerts, summary_df)
    run(refresh_alerts, summary_df)

    assert run(reset_alerts, "2026-05") == {"alert_log": 1, "alert_state": 1}
    run(refresh_alerts, summary_df.limit(0), months=["2026-04"])
    assert values(warehouse.read(ALERT_STATE), "year_month") == ["2026-03"]
    assert values(warehouse.read(ALERT_LOG), "year_month") == ["2026-03", "2026-04"]
    assert values(run(dispatch_alerts, summary_df), "year_month") == ["2026-05"]


def test_nearest_roster_join_can_match_future_entry(spark):
    roster_df = make_df(
        spark,
        DRIVER_ROSTER,
        make_roster_entry("A", "2026-05-01", "early"),
        make_roster_entry("A", "2026-05-11", "late"),
    )
    times = ("2026-04-01", "2026-05-06 23:59:59", "2026-05-07", None)
    state_df = make_df(
        spark,
        ALERT_STATE,
        *(
            {"state_id": n, "plate": "A", "last_event_dt": time}
            for n, time in enumerate(times)
        ),
    )
    assert values(
        join_nearest_roster(state_df, roster_df), "state_id", "user_name"
    ) == list(enumerate(["early", "early", "late", "late"]))


def test_unlimited_flag_overrides_stored_mode_in_search(spark):
    limits_df = make_df(spark, VEHICLE_LIMITS, limit("A"), limit("B", unlimited=True))
    roster_df = make_df(
        spark,
        DRIVER_ROSTER,
        *(make_roster_entry(plate, None, "İş %", directorate="Depo") for plate in "AB"),
    )

    def search(text, mode=None):
        tables = (
            FUEL_EVENTS.empty(spark),
            limits_df,
            ALERT_STATE.empty(spark),
            roster_df,
        )
        return values(search_lists(*tables, text, "2026-05", mode=mode), "plate")

    assert search(" iŞ %  D", "combined") == ["A"]
    assert search("", "unlimited") == ["B"]
    assert search("i%") == []


def test_event_filter_matches_on_normalized_plate(spark):
    events_df = make_df(
        spark,
        FUEL_EVENTS,
        make_event("6-ab-1", 1),
        make_event("06AB1", 2, "2026-04-01"),
        make_event("06AB2", 3),
    )
    assert values(filter_events(events_df, ["2026-05"], "006 Ab 1"), "int(liters)") == [
        1
    ]


def test_source_without_runs_has_no_data_status(spark):
    assert (
        values(
            source_health(IMPORT_RUNS.empty(spark)),
            "status",
            "rows_loaded",
            "last_sync",
        )
        == [("no_data", 0, None)] * 3
    )
