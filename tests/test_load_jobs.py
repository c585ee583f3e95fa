"""Test the output, failure recovery and idempotency of the load jobs."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from fleetfuel.jobs import archive, cycle, edits, feeds, reports
from fleetfuel.operators.failover import route_polls
from fleetfuel.plans.folder import adopt_tables, read
from fleetfuel.sources.inbox import select_latest_exports
from fleetfuel.tables import (
    ADMIN_EDITS,
    ALERT_LOG,
    ALERT_RECEIPTS,
    ALERT_STATE,
    API_RESPONSES,
    CYCLE_RUNS,
    FUEL_EVENTS,
    IMPORT_RUNS,
    INBOX_FILES,
    PUMP_ARCHIVE,
    RESPONSE_RUNS,
    SALE_QUARANTINE,
    TURPAK_SALES,
    VEHICLE_LIMITS,
)
from tests.brute_force.cycles import schedule
from tests.brute_force.values import load_json
from tests.builders import (
    make_edit,
    make_event,
    make_df,
    make_inbox_file,
    limit,
    petrol_response,
    make_pump_sale,
    make_response,
    make_shell_response,
    make_turpak_response,
    values,
    make_workbook,
    make_xml_sale,
)
from tests.support import NOW, assert_same_rows

LATER = NOW + timedelta(hours=1)
SHELL_EXPORT = make_workbook(
    {
        "items": [
            ["Date", "Номерной знак", "Общий литр (л)"],
            ["27.05.2026 09:00", "1aa001", 40],
            ["Total"],
        ]
    }
)


def test_failed_cycle_can_be_retried_without_data_loss_or_duplicates(
    spark, warehouse, stock, run, monkeypatch
):
    stock(
        FUEL_EVENTS,
        make_event(liters=200, source="turpak", amount_try=99),
        make_event(time="2026-05-27 09:00:00"),
        make_event(liters=999, time="2026-01-01", source="turpak", amount_try=99),
    )
    responses = make_df(
        spark,
        API_RESPONSES,
        make_shell_response(make_xml_sale(DEALER_NAME="North")),
        make_turpak_response({"id": 1}),
    )
    shell_only = {"feeds": ["shell_sales"]}

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(cycle, "write_alerts", raise_connection_error)
        run(cycle.run_cycle, responses, **shell_only)
    assert warehouse.read(ALERT_LOG).isEmpty()

    assert values(
        run(cycle.run_cycle, responses, **shell_only).alerts,
        "year_month",
        "threshold_pct",
    ) == [("2026-05", 80)]
    assert run(cycle.run_cycle, responses, report=False, **shell_only).alerts.isEmpty()
    assert values(
        warehouse.read(FUEL_EVENTS), "int(liters)", "int(amount_try)", "station_name"
    ) == [
        (40, 0, "North"),
        (200, 0, None),
        (999, 99, None),
    ]
    assert values(warehouse.read(IMPORT_RUNS), "rows_loaded", "source", "status") == [
        (0, "shell_excel", "skipped"),
        (1, "shell_excel", "ok"),
    ]
    output_tables = (
        ALERT_LOG,
        ALERT_STATE,
        reports.REPORT_SUMMARY,
        reports.REPORT_ALERTS,
        reports.REPORT_DETAILS,
    )
    assert [warehouse.read(table).count() for table in output_tables] == [1, 1, 1, 1, 2]


def test_source_failures_are_isolated_and_shell_falls_back_to_export(
    spark, warehouse, run
):
    responses = make_df(
        spark,
        API_RESPONSES,
        make_shell_response(status=500),
        make_response("petrol", "<html>"),
    )
    exports = make_df(
        spark, INBOX_FILES, make_inbox_file("shell_export", "export.xlsx", SHELL_EXPORT)
    )
    assert values(
        run(feeds.sync_feeds, responses, fallback_files=exports), "plate"
    ) == ["01AA001"]
    assert values(warehouse.read(IMPORT_RUNS), "source", "status", "rows_loaded") == [
        ("petrol", "error", 0),
        ("shell_excel", "ok", 1),
        ("turpak", "skipped", 0),
    ]
    without_fallback = route_polls(
        feeds.decode_and_materialize(responses, ["shell_sales"]), files=None
    )
    assert values(without_fallback.polls, "route", "file_id") == [("none", None)]

    fault = make_shell_response(
        "<s:Fault><faultstring>made-up outage</faultstring></s:Fault>"
    )
    run(
        feeds.sync_feeds,
        make_df(spark, API_RESPONSES, fault),
        ["shell_sales"],
        exports,
        as_of=LATER,
    )
    [rerun] = warehouse.read(IMPORT_RUNS).filter("hour(started_at) = 19").collect()
    assert (rerun.status, rerun.rows_loaded) == ("ok", 0)
    assert all(
        part in rerun.detail for part in ("2026-05-26", "made-up outage", "export.xlsx")
    )


def test_cycle_writes_incrementally_and_rerun_skips_processed_responses(
    spark, warehouse, run
):
    def list_event_files():
        return set(Path(warehouse.root, FUEL_EVENTS.name).rglob("*.parquet"))

    with warehouse.transaction(NOW) as tx:
        tx.append(
            FUEL_EVENTS,
            make_df(
                spark,
                FUEL_EVENTS,
                make_event(time="2026-05-27 09:00:00", station_name="North"),
            ),
        )
    initial_folders = set(warehouse.snapshot().folders(FUEL_EVENTS))
    response = make_shell_response(make_xml_sale(), make_xml_sale(VOLUME="7"))
    run(
        cycle.run_cycle,
        make_df(spark, API_RESPONSES, response),
        feeds=["shell_sales"],
        report=False,
        all_months=True,
    )
    assert initial_folders < set(warehouse.snapshot().folders(FUEL_EVENTS))

    files_before_rerun = list_event_files()
    # This body would add a sale if the already processed response were decoded again.
    tampered = make_df(
        spark,
        API_RESPONSES,
        response | {"body": make_shell_response(make_xml_sale(VOLUME="9"))["body"]},
    )
    run(
        cycle.run_cycle,
        tampered,
        feeds=["shell_sales"],
        report=False,
        all_months=True,
        as_of=LATER,
    )
    assert list_event_files() == files_before_rerun
    assert values(warehouse.read(FUEL_EVENTS), "int(liters)") == [7, 40]
    assert values(warehouse.read(IMPORT_RUNS), "started_at", "rows_loaded") == [
        (NOW, 1),
        (LATER, 0),
    ]


def test_cycle_without_new_data_writes_only_run_logs_until_table_changes(
    spark, warehouse, stock, run
):
    responses = make_df(
        spark, API_RESPONSES, make_turpak_response({"id": 1, "volume": 250})
    )

    def run_and_get_written_tables():
        before = set(Path(warehouse.root).glob("*/batch=*"))
        run(cycle.run_cycle, responses, feeds=["turpak"])
        return {
            folder.parent.name
            for folder in set(Path(warehouse.root).glob("*/batch=*")) - before
        }

    assert reports.REPORT_SUMMARY.name in run_and_get_written_tables()
    assert run_and_get_written_tables() == {IMPORT_RUNS.name, RESPONSE_RUNS.name}
    stock(VEHICLE_LIMITS, limit(combined=270))
    assert reports.REPORT_SUMMARY.name in run_and_get_written_tables()
    assert values(warehouse.read(ALERT_LOG), "threshold_pct") == [80, 90]


def test_late_receipt_is_logged_in_next_months_cycle(spark, warehouse, stock, run):
    stock(FUEL_EVENTS, make_event(liters=250))
    alert = {
        "year_month": "2026-05",
        "plate": "01AA001",
        "limit_bucket": "combined",
        "threshold_pct": 80,
    }
    for as_of, receipt_rows in (
        (NOW, []),
        (datetime(2026, 6, 1), [alert | {"delivered_at": LATER}]),
    ):
        receipts = make_df(spark, ALERT_RECEIPTS, *receipt_rows)
        run(
            cycle.run_cycle,
            API_RESPONSES.empty(spark),
            feeds=(),
            receipts=receipts,
            report=False,
            as_of=as_of,
        )
    assert values(warehouse.read(ALERT_LOG), "sent_at") == [LATER]


def test_disabled_feed_loads_latest_export_alongside_enabled_feed(
    spark, warehouse, run
):
    inbox_files = [
        make_inbox_file("shell_export", "export.xlsx", SHELL_EXPORT),
        make_inbox_file(
            "petrol_export",
            "older.csv",
            "PlakaNo,Litre,Alim_Tarihi\nA,1,2026-05-01",
            "2026-05-01",
        ),
        make_inbox_file("petrol_export", "broken.json", "{"),
    ]
    responses = make_df(
        spark, API_RESPONSES, make_turpak_response({"id": 1, "volume": 210})
    )
    options = {
        "feeds": ["turpak"],
        "exports": select_latest_exports(make_df(spark, INBOX_FILES, *inbox_files)),
        "report": False,
    }
    assert values(
        run(cycle.run_cycle, responses, **options).alerts, "threshold_pct"
    ) == [80]
    assert values(
        warehouse.read(IMPORT_RUNS),
        "source",
        "status",
        "rows_loaded",
        "split(detail, '; ')[1]",
    ) == [
        ("petrol", "error", 0, "broken.json: damaged"),
        ("shell_excel", "ok", 1, "export.xlsx: valid=1"),
        ("turpak", "ok", 1, "responses=1, failed=0, received=1"),
    ]
    assert values(
        run(cycle.run_cycle, responses, **options).exports, "rows_loaded"
    ) == [0, 0]


def test_due_cycles_resume_from_stored_tables_and_match_sequential_runs(
    spark, sample, warehouse, run
):
    with warehouse.transaction(NOW) as tx:
        adopt_tables(
            tx, sample.folder, FUEL_EVENTS, VEHICLE_LIMITS, ALERT_LOG, ALERT_STATE
        )
    responses = read(spark, sample.folder, API_RESPONSES)
    results = [
        run(cycle.run_due_cycles, responses, due_at=due, all_months=True)
        for due in (datetime(2026, 5, 20), None)
    ]
    assert not any(runs.isEmpty() for runs in results)
    assert run(cycle.run_due_cycles, responses).isEmpty()

    runs, state = schedule(sample)
    assert_same_rows(warehouse.read(CYCLE_RUNS).toArrow(), runs)
    assert_same_rows(warehouse.read(ALERT_STATE).drop("state_id").toArrow(), state)
    assert warehouse.read(IMPORT_RUNS).count() == len(runs)


def test_redelivered_edits_are_ignored(spark, run):
    old_edits = [make_edit("comment", plate, {"comment": "old"}) for plate in "AB"]
    old_edits.append(make_edit("limit", "A", {"combined_limit_liters": 100}))
    new_edits = [
        make_edit("comment", "A", {"comment": "new"}),
        make_edit("comment", "B", {"comment": ""}),
    ]
    new_edits.append(make_edit("limit", "A", {"combined_limit_liters": 500}))
    for batch in (old_edits, new_edits, old_edits):
        limits = run(edits.apply_limit_edits, make_df(spark, ADMIN_EDITS, *batch))
        merged = run(edits.merge_comment_edits, make_df(spark, ADMIN_EDITS, *batch))
    assert values(merged.comments, "plate", "comment_text") == [("A", "new")]
    assert (values(limits.rows, "combined_limit_liters"), limits.counts["applied"]) == (
        [500],
        0,
    )


def test_response_logging_and_quarantine_are_idempotent(spark, warehouse, run):
    responses = make_df(
        spark,
        API_RESPONSES,
        make_turpak_response({"id": 1}, {"id": 1}, {"volume": -3}),
        make_response("petrol", "down"),
    )
    for as_of in (NOW, LATER):
        run(feeds.load_unseen_responses, responses, as_of=as_of)
        run(feeds.quarantine_rejects, responses, as_of=as_of)
    assert values(
        warehouse.read(RESPONSE_RUNS),
        "status",
        "invalid",
        "duplicates",
        "rows_loaded",
        "started_at",
    ) == [
        ("error", 0, 0, 0, NOW),
        ("ok", 1, 1, 1, NOW),
    ]
    raw_value_expr = "coalesce(get_json_object(raw_text, '$.volume'), raw_text)"
    assert values(warehouse.read(SALE_QUARANTINE), "reason", raw_value_expr) == [
        ("failed_response", "down"),
        ("no_liters", "-3"),
    ]


def test_catch_up_period_can_be_rerun_without_duplicates(spark, warehouse, run):
    sales = ", ".join(
        f'{{"plate": "A", "quantity": 1, "date": "2026-05-0{day}"}}'
        for day in (1, 3, 4)
    )
    responses = make_df(spark, API_RESPONSES, petrol_response(f"[{sales}]"))
    start = datetime(2026, 5, 1)
    assert values(
        run(feeds.catch_up_petrol, responses, start, datetime(2026, 5, 3)),
        "slice_no",
        "new_events",
    ) == [(1, 1), (2, 1)]
    assert values(
        run(feeds.catch_up_petrol, responses, start, NOW).filter("new_events > 0"),
        "slice_no",
    ) == [4]
    assert warehouse.read(FUEL_EVENTS).count() == 3


def test_limit_edits_are_counted_and_set_updated_at_only_on_edited_rows(
    spark, stock, run
):
    stock(VEHICLE_LIMITS, limit("A", 100, limit_id=1), limit("b", 100, limit_id=2))
    changes = [
        make_edit("limit", "a", {"note": "x"}),
        make_edit("limit", "b", {}),
        make_edit("limit", "b", {}),
        make_edit("limit", "", {}),
    ]
    result = run(edits.apply_limit_edits, make_df(spark, ADMIN_EDITS, *changes))
    assert result.counts == {"applied": 3, "vehicles": 2}
    assert values(result.rows, "plate", "least(limit_id, 3)", "updated_at") == [
        ("A", 1, NOW),
        ("B", 3, NOW),
        ("b", 2, datetime(2026, 1, 1)),
    ]


def test_later_comment_edits_merge_into_existing_table(spark, run):
    def merge_comments(day, *comments):
        changes = (
            make_edit("comment", plate, {"comment": text}, f"2026-05-{day}")
            for plate, text in comments
        )
        return run(edits.merge_comment_edits, make_df(spark, ADMIN_EDITS, *changes))

    merge_comments(10, *((plate, "first") for plate in "ABCD"))
    merged = merge_comments(
        20, ("B", "updated"), ("C", ""), ("D", ""), ("D", "anew"), ("", "no plate")
    )
    assert values(
        merged.comments, "plate", "comment_text", "day(created_at)", "day(updated_at)"
    ) == [
        ("A", "first", 10, 10),
        ("B", "updated", 10, 20),
        ("D", "anew", 20, 20),
    ]
    assert values(merged.rejected, "reject_reason") == ["no_plate"]


def test_archive_upsert_moves_corrected_sale_and_rewrites_only_affected_partitions(
    spark, warehouse, run
):
    initial_sales = [
        make_pump_sale("moves", "2026-04-30"),
        make_pump_sale("stays", "2026-04-01"),
        make_pump_sale("far", "2026-01-01"),
    ]
    run(archive.load_archive, make_df(spark, TURPAK_SALES, *initial_sales))
    january_folders = [
        folder
        for folder in warehouse.snapshot().folders(PUMP_ARCHIVE)
        if folder.endswith("2026-01")
    ]
    run(
        archive.load_archive,
        make_df(
            spark, TURPAK_SALES, make_pump_sale("moves", "2026-05-01"), initial_sales[1]
        ),
        as_of=LATER,
    )
    sale_begin_expr = "get_json_object(raw_payload, '$.sale_begin')"
    assert values(
        warehouse.read(PUMP_ARCHIVE), "external_id", sale_begin_expr, "loaded_at"
    ) == [
        ("far", "2026-01-01", NOW),
        ("moves", "2026-05-01", LATER),
        ("stays", "2026-04-01", NOW),
    ]
    folders = warehouse.snapshot().folders(PUMP_ARCHIVE)
    assert set(january_folders) < set(folders)
    run(archive.load_archive, make_df(spark, TURPAK_SALES, *initial_sales), as_of=LATER)
    assert warehouse.snapshot().folders(PUMP_ARCHIVE) == folders


def test_archive_uses_optional_response_fields_when_present(spark, warehouse, run):
    minimal_sale = {"id": 1, "stationCode": "40"}
    detailed_sale = {
        "saleId": 2,
        "stationCode": "40",
        "station": " North ",
        "fisNo": "F-7",
        "discountAmount": 0,
    }
    run(
        archive.archive_responses,
        make_df(
            spark, API_RESPONSES, make_turpak_response(minimal_sale, detailed_sale)
        ),
    )
    assert values(
        warehouse.read(PUMP_ARCHIVE),
        "event_key",
        "station_name",
        "receipt_no",
        "discount_try",
    ) == [
        ("turpak_full:1", "40", "1", None),
        ("turpak_full:2", "North", "F-7", 0),
    ]


def test_backfill_defaults_to_yesterday_and_dry_run_only_extracts(
    spark, warehouse, run
):
    sales = make_df(
        spark,
        TURPAK_SALES,
        make_pump_sale("1", volume="1,5", day="2026-05-27"),
        make_pump_sale("2", day="2026-05-26"),
    )
    run(archive.backfill_archive, sales, dry_run=True)
    assert warehouse.read(PUMP_ARCHIVE).isEmpty()
    run(archive.backfill_archive, sales)
    assert values(warehouse.read(PUMP_ARCHIVE), "external_id") == ["1"]

    [folder] = warehouse.snapshot().folders(archive.PUMP_EXTRACTS)
    [record] = [load_json(file.read_text()) for file in Path(folder).glob("*.json")]
    assert folder.endswith("load_date=2026-05-27")
    assert (record["liters"], record["raw"]["volume"]) == ("1.500", "1,5")


@pytest.mark.parametrize(
    "period",
    [
        (date(2026, 5, 2), None),
        (None, date(2026, 5, 2)),
        (date(2026, 5, 2), date(2026, 5, 1)),
    ],
)
def test_open_ended_or_reversed_period_is_rejected(period):
    with pytest.raises(ValueError, match="period"):
        archive.list_days_in_period(NOW.date(), *period)
