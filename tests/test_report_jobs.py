"""Tests for the jobs that write report datasets and export files."""

import csv
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from fleetfuel.jobs import reports, tanks
from fleetfuel.operators.refills import select_refill_tables, read_refills
from fleetfuel.settings import DEFAULTS
from fleetfuel.tables import (
    ALERT_STATE,
    DRIVER_ROSTER,
    FUEL_EVENTS,
    TANK_MART,
    TANK_REPORTS,
    TRACKER_UNITS,
)
from tests.builders import (
    GEOFENCE_NAME,
    make_event,
    make_df,
    make_refill_row,
    make_report_table,
    make_roster_entry,
    make_tracker_unit,
    values,
)
from tests.support import NOW


def list_current_files(warehouse, table, partition):
    [folder] = [
        folder
        for folder in warehouse.snapshot().folders(table)
        if folder.endswith(partition)
    ]
    return sorted(Path(folder).glob("part-*"))


def list_files_on_disk(warehouse, table, partition):
    return sorted(Path(warehouse.root, table.name).glob(f"*/*={partition}/part-*"))


def test_report_is_sorted_and_rerun_overwrites_only_selected_month(
    warehouse, stock, run
):
    def read_plates(table, month):
        return [
            plate
            for file in list_current_files(warehouse, table, month)
            for plate in pq.read_table(file)["plate"].to_pylist()
        ]

    april_events = [
        make_event("A", 250, "2026-04-03"),
        make_event("B", 10, "2026-04-02"),
        make_event("C", 290, "2026-04-01"),
    ]
    stock(FUEL_EVENTS, *april_events, make_event("D", 290))
    run(reports.publish_report)

    stock(FUEL_EVENTS, make_event("E", 10))
    may_report = run(reports.publish_report, months=["2026-05"])
    assert read_plates(reports.REPORT_SUMMARY, "2026-05") == ["E"]
    assert read_plates(reports.REPORT_SUMMARY, "2026-04") == ["C", "A", "B"]
    assert read_plates(reports.REPORT_DETAILS, "2026-04") == ["A", "B", "C"]
    assert read_plates(reports.REPORT_ALERTS, "2026-04") == ["C", "A"]
    assert (
        values(warehouse.read(reports.REPORT_ALERTS), "year_month") == ["2026-04"] * 2
    )
    assert may_report.alerts.columns == reports.REPORT_ALERTS.columns
    assert values(may_report.control_totals(), "dataset", "row_count") == [
        ("Alerts", 0),
        ("Details", 1),
        ("Summary", 1),
    ]


def test_report_rerun_writes_only_changed_months(warehouse, stock, run):
    april_event = make_event("A", 290, "2026-04-03")
    datasets = (reports.REPORT_SUMMARY, reports.REPORT_DETAILS)
    stock(
        FUEL_EVENTS, make_event("A", 5, "2026-03-03"), april_event, make_event("B", 10)
    )
    run(reports.publish_report)
    files_before = [
        list_files_on_disk(warehouse, table, "2026-04") for table in datasets
    ]

    stock(
        FUEL_EVENTS, make_event("C", 7, "2026-02-03"), april_event, make_event("B", 20)
    )
    rerun_report = run(reports.publish_report)
    assert (
        all(files_before)
        and [list_files_on_disk(warehouse, table, "2026-04") for table in datasets]
        == files_before
    )
    assert values(rerun_report.summary, "year_month", "total_liters") == [
        ("2026-02", 7),
        ("2026-04", 290),
        ("2026-05", 20),
    ]


def test_export_rerun_leaves_one_file_set_per_day(spark, warehouse, run):
    rows = [make_refill_row("A_CRANE", level=None), make_refill_row("B", level="19,99")]
    units_df = TRACKER_UNITS.empty(spark)
    report_df = make_df(spark, TANK_REPORTS, make_report_table(1, rows))
    for job, table in (
        (tanks.export_ranking, tanks.TANK_RANKING),
        (tanks.load_tank_mart, tanks.TANK_EXTRACTS),
    ):
        run(job, report_df, units_df)
        files_before = list_current_files(warehouse, table, "2026-05-10")
        run(job, report_df, units_df, as_of=NOW + timedelta(hours=1))
        assert (
            list_files_on_disk(warehouse, table, "2026-05-10")
            == list_current_files(warehouse, table, "2026-05-10")
            == files_before
        )


def test_dashboard_datasets_use_same_deduplicated_rows(warehouse, stock, run):
    stock(FUEL_EVENTS, make_event("A", 250), make_event("a", 250))
    stock(DRIVER_ROSTER, make_roster_entry("A", "2026-01-01", "someone"))
    run(reports.publish_dashboard)
    for table in (
        reports.DASHBOARD_VEHICLES,
        reports.DASHBOARD_FLEET,
        reports.DASHBOARD_TOP,
    ):
        assert values(warehouse.read(table), "total_liters") == [250]
    alerts_df = warehouse.read(reports.DASHBOARD_ALERTS)
    assert values(alerts_df, "consumed_liters", "limit_bucket_label", "user_name") == [
        (250, "Общий", "someone")
    ]
    assert warehouse.read(reports.DASHBOARD_SOURCES).count() == 3
    assert (
        warehouse.read(FUEL_EVENTS).count(),
        warehouse.read(ALERT_STATE).count(),
    ) == (2, 0)


def test_reloading_report_day_adds_no_mart_rows(spark, warehouse, run):
    report_tables = [
        make_report_table(1, [make_refill_row(level="10"), make_refill_row(label="")]),
        make_report_table(
            2, [make_refill_row(time="11.05.2026 05:00")], day="2026-05-11"
        ),
        make_report_table(3, []),
    ]
    units_df = TRACKER_UNITS.empty(spark)
    later = NOW + timedelta(hours=1)
    load_result = run(
        tanks.load_tank_mart, make_df(spark, TANK_REPORTS, *report_tables), units_df
    )
    assert values(load_result.problems, "report_id", "reason") == [
        (1, "no_plate"),
        (3, "no_table"),
    ]

    reload_df = make_df(
        spark,
        TANK_REPORTS,
        *report_tables,
        make_report_table(4, [make_refill_row(level="5")]),
    )
    run(
        tanks.load_tank_mart, reload_df, units_df, days=[date(2026, 5, 10)], as_of=later
    )
    assert values(warehouse.read(TANK_MART), "report_id", "loaded_at") == [
        (2, NOW),
        (4, later),
    ]
    extracts_df = warehouse.read(tanks.TANK_EXTRACTS)
    assert values(
        extracts_df, "report_id", "cells[3]", "int(fuel_level_before_filling_pct)"
    ) == [
        (1, '"10"', 10),
        (1, '"50"', 50),
        (2, '"50"', 50),
        (3, None, None),
        (4, '"5"', 5),
    ]


def test_ranking_is_daily_semicolon_csv_overwritten_on_rerun(spark, warehouse, run):
    rows = [make_refill_row("A_CRANE", level=None), make_refill_row("B", level="19,99")]
    units_df = make_df(spark, TRACKER_UNITS, make_tracker_unit("B", brand='Yol; "İş"'))
    reports_df = make_df(
        spark,
        TANK_REPORTS,
        make_report_table(1, rows, table_name="fills"),
        make_report_table(2, rows, day="2026-05-11"),
    )
    run(tanks.export_ranking, reports_df, units_df)
    run(
        tanks.export_ranking,
        make_df(spark, TANK_REPORTS, make_report_table(3, [], day="2026-05-11")),
        units_df,
    )

    assert len(warehouse.snapshot().folders(tanks.TANK_RANKING)) == 1
    [file] = list_current_files(warehouse, tanks.TANK_RANKING, "2026-05-10")
    zone_and_time = [
        GEOFENCE_NAME,
        "2026-05-10",
        "08:00:00",
        "2026-05-10T08:00:00+03:00",
    ]
    assert list(csv.reader(file.read_text("utf-8").splitlines(), delimiter=";")) == [
        list(tanks.RANKING_HEADERS.values()),
        [
            "1",
            "B",
            "",
            'Yol; "İş"',
            "-----",
            *zone_and_time,
            "19.99",
            "критично",
            "fills",
        ],
        [
            "2",
            "A",
            "CRANE",
            "-----",
            "-----",
            *zone_and_time,
            "",
            "нет данных",
            "fills",
        ],
    ]


def test_table_index_zone_and_time_shift_are_configurable(spark):
    tables = [
        make_report_table(1, [make_refill_row(), make_refill_row()]),
        make_report_table(1, [make_refill_row(place="ЗЕЛЕНАЯ 1")], index=1),
    ]
    report_df = make_df(spark, TANK_REPORTS, *tables)
    assert values(select_refill_tables(report_df, table_index=1), "status") == [
        "no_zone"
    ]
    custom_settings = replace(
        DEFAULTS, filling_zones=(GEOFENCE_NAME, "Зелёная"), report_shift_hours=0
    )
    assert values(
        read_refills(report_df, custom_settings, table_index=1),
        "filling_source",
        "hour(event_datetime)",
    ) == [("Зелёная", 5)]
