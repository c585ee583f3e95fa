"""Test datasets published to fixed paths, reading them by path alone as a downstream consumer would."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from fleetfuel.jobs.publishing import publish
from fleetfuel.jobs.reports import REPORT_ALERTS
from fleetfuel.tables import FUEL_EVENTS, TANK_REPORTS, TRACKER_UNITS
from fleetfuel.warehouse import Warehouse
from tests.builders import (
    make_event,
    make_df,
    make_refill_row,
    make_report_table,
    values,
)
from tests.support import NOW


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "for readers"


@pytest.fixture
def published(cluster_like, warehouse, folder):
    def run_publish(*reports, **period):
        inputs = make_df(cluster_like, TANK_REPORTS, *reports), TRACKER_UNITS.empty(
            cluster_like
        )
        with Warehouse(cluster_like, warehouse.root).transaction(NOW) as tx:
            return values(
                publish(tx, str(folder), *inputs, **period),
                "period",
                "dataset",
                "row_count",
                "latest",
            )

    return run_publish


def read_tank_plates(path):
    return [
        line.split(";")[1]
        for file in sorted(path.glob("[!.]*"))
        for line in file.read_text().splitlines()[1:]
    ]


def test_republish_overwrites_target_period_and_preserves_others(
    stock, folder, published
):
    may_events = [make_event(f"P{i:02}", 250 + i) for i in range(20)]
    stock(
        FUEL_EVENTS,
        make_event("A", time="2026-04-01"),
        make_event("ODD", year_month="../05"),
        *may_events,
    )
    tank_reports = [
        make_report_table(1, [make_refill_row("B"), make_refill_row("C")]),
        make_report_table(2, [make_refill_row("D")], day="2026-05-11"),
    ]
    assert published(*tank_reports) == [
        ("2026-04", "Alerts", 0, False),
        *(("2026-04", dataset, 1, False) for dataset in ("Details", "Summary")),
        *(
            ("2026-05", dataset, 20, True)
            for dataset in ("Alerts", "Details", "Summary")
        ),
        ("2026-05-10", "Tanks", 2, False),
        ("2026-05-11", "Tanks", 1, True),
    ]
    summary_path = folder / "fuel_report_2026-05" / "Summary"
    assert len(list(summary_path.glob("part-*"))) > 1
    assert pq.read_table(summary_path)["plate"].to_pylist() == [
        row["plate"] for row in reversed(may_events)
    ]
    assert (
        pq.read_table(folder / "fuel_report_2026-04" / "Alerts").column_names
        == REPORT_ALERTS.columns
    )
    mtimes = {file: file.stat().st_mtime_ns for file in folder.rglob("part-*")}

    stock(FUEL_EVENTS, make_event("E"))
    assert [entry[2] for entry in published(*tank_reports, month="2026-05")] == [
        0,
        1,
        1,
    ]
    assert pq.read_table(summary_path)["plate"].to_pylist() == ["E"]
    assert published(
        make_report_table(3, [make_refill_row("F")]), day=date(2026, 5, 10)
    ) == [("2026-05-10", "Tanks", 1, False)]
    assert read_tank_plates(folder / "fuel_tank_dashboard_2026-05-10.csv") == ["F"]

    assert set(folder.rglob("part-*")) == mtimes.keys()
    changed = {
        file.relative_to(folder).parts[0]
        for file, mtime in mtimes.items()
        if file.stat().st_mtime_ns != mtime
    }
    assert changed == {
        "catalogue",
        "fuel_report_2026-05",
        "fuel_tank_dashboard_2026-05-10.csv",
    }
    assert pq.read_table(folder / "catalogue").num_rows == 8


def test_day_republished_without_refills_is_removed_from_catalogue(folder, published):
    assert published() == []
    published(
        make_report_table(1, [make_refill_row()]),
        make_report_table(2, [make_refill_row()], day="2026-05-11"),
    )
    assert published(make_report_table(3, [], day="2026-05-11")) == []
    assert read_tank_plates(folder / "fuel_tank_dashboard_2026-05-11.csv") == []
    assert [
        (row["period"], row["latest"])
        for row in pq.read_table(folder / "catalogue").to_pylist()
    ] == [("2026-05-10", True)]
