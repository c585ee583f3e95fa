import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fleetfuel.cli import main
from fleetfuel.jobs.archive import load_archive
from fleetfuel.plans.folder import adopt_tables
from fleetfuel.tables import (
    ALERT_LOG,
    API_RESPONSES,
    FUEL_EVENTS,
    TURPAK_SALES,
    VEHICLE_LIMITS,
)
from tests.builders import (
    as_arrow,
    make_df,
    make_pump_sale,
    make_turpak_response,
    values,
)


def test_sync_alerts_use_imported_limits_and_settings(
    spark, sample, warehouse, tmp_path
):
    (tmp_path / "limits.csv").write_text(
        'plate,monthly_limit_liters\n80 od 003,"150,0"\n'
    )
    (tmp_path / "settings.json").write_text(
        json.dumps({"default_limit_liters": 10**6, "alert_thresholds": [200]})
    )
    commands = [
        f"adopt {warehouse.root} {sample.folder}/fuel_events.parquet fuel_events",
        f"import {warehouse.root} {tmp_path}/limits.csv limits",
        f"--as-of 2026-05-28 --settings {tmp_path}/settings.json "
        f"sync {warehouse.root} {sample.folder}/api_responses.parquet --feeds turpak --no-report",
    ]
    assert [main(command.split(), spark) for command in commands] == [0, 0, 0]
    assert values(warehouse.read(VEHICLE_LIMITS), "plate", "combined_limit_liters") == [
        ("80OD003", 150)
    ]
    assert values(warehouse.read(ALERT_LOG), "plate", "threshold_pct") == [
        ("80OD003", 200)
    ]


def test_rejected_import_returns_nonzero_exit_code(spark, warehouse, tmp_path):
    (tmp_path / "roster.xlsx").write_text("not a workbook")
    assert (
        main(["import", warehouse.root, str(tmp_path / "roster.xlsx"), "roster"], spark)
        == 1
    )


def test_query_writes_result_to_output_folder(spark, sample, tmp_path):
    assert (
        main(
            [
                "query",
                sample.folder,
                "latest_source_runs",
                "--output",
                str(tmp_path / "result"),
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3


def test_malformed_month_raises_usage_error():
    with pytest.raises(SystemExit):
        main(["reset-alerts", "anywhere", "2026-13"])


def test_totals_reflect_latest_archive_load_without_committing(
    spark, warehouse, run, capsys
):
    def query_totals():
        assert (
            main(
                [
                    "totals",
                    warehouse.root,
                    "2026-05-01",
                    "2026-06-01",
                    "--group",
                    "Cranes",
                ],
                spark,
            )
            == 0
        )
        return re.findall(
            r"\| *all\| *Cranes\| *(\d+)\|.*?\| *([\d.]+)\|", capsys.readouterr().out
        )

    run(
        load_archive,
        make_df(
            spark,
            TURPAK_SALES,
            make_pump_sale("1", group_name="Cranes"),
            make_pump_sale("2"),
        ),
    )
    assert query_totals() == [("1", "40.00")]
    run(
        load_archive,
        make_df(
            spark, TURPAK_SALES, make_pump_sale("2", volume="5", group_name="Cranes")
        ),
    )
    commits_before = set(Path(warehouse.root, "_commits").iterdir())
    assert query_totals() == [("2", "45.00")]
    assert set(Path(warehouse.root, "_commits").iterdir()) == commits_before

    assert main(["superseded", warehouse.root], spark) == 0
    [folder] = capsys.readouterr().out.splitlines()
    assert "pump_archive/batch=v1-" in folder


def test_edit_check_and_publish_run_on_same_warehouse(
    spark, sample, warehouse, run, tmp_path, capsys
):
    run(adopt_tables, sample.folder, FUEL_EVENTS, VEHICLE_LIMITS)
    input_path = f"{sample.folder}/{{}}.parquet".format
    commands = [
        [
            "edit",
            warehouse.root,
            input_path("admin_edits"),
            "--receipts",
            input_path("alert_receipts"),
        ],
        ["check", warehouse.root],
        [
            "publish",
            warehouse.root,
            str(tmp_path),
            input_path("tank_reports"),
            input_path("tracker_units"),
            "--month=2026-04",
        ],
    ]
    assert [main(command, spark) for command in commands] == [0, 0, 0]
    assert re.search(
        "(?s)delivered.*out_of_scope.*fuel_report_2026-04/Summary",
        capsys.readouterr().out,
    )
    assert [folder.name for folder in tmp_path.glob("fuel_*")] == [
        "fuel_report_2026-04"
    ]


def test_stream_reports_late_sales_dropped_by_watermark(
    spark, warehouse, tmp_path, capsys
):
    (tmp_path / "landed").mkdir()
    command = [
        "stream",
        warehouse.root,
        str(tmp_path / "landed"),
        str(tmp_path / "progress"),
        "ingest",
    ]
    for day in ("2026-05-27", "2026-05-01"):
        batch = as_arrow(API_RESPONSES, [make_turpak_response({"saleBegin": day})])
        pq.write_table(batch, tmp_path / "landed" / f"{day}.parquet")
        assert main([*command, "--watermark", "2 days"], spark) == 0
    assert "dropped 1 late sales" in capsys.readouterr().out
