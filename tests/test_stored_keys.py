"""Tests that appends and upserts scale with new data: history is not shuffled, and is pruned by month if possible."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from fleetfuel.jobs import loading
from fleetfuel.jobs.archive import load_archive
from fleetfuel.jobs.keys import KeyIndex
from fleetfuel.jobs.maintenance import remove_duplicates
from fleetfuel.jobs.tanks import load_tank_mart
from fleetfuel.operators.duplicates import natural_key_rule
from fleetfuel.tables import (
    FUEL_EVENTS,
    PUMP_ARCHIVE,
    TANK_MART,
    TANK_REPORTS,
    TRACKER_UNITS,
    TURPAK_SALES,
)
from fleetfuel.warehouse import Warehouse
from tests.builders import (
    make_event,
    make_df,
    make_pump_sale,
    make_refill_row,
    make_report_table,
    values,
)
from tests.support import NOW, unreadable


def append(tx, *keys, time="2026-05-10"):
    batch_df = make_df(
        tx.spark, FUEL_EVENTS, *(make_event(time=time, event_key=key) for key in keys)
    )
    appended_df = loading.append_new_events(
        tx, batch_df.withColumn("file_id", col("ingest_seq")), ["file_id"]
    )
    return values(appended_df, "event_key")


def test_stored_keys_are_not_shuffled_when_broadcast_is_disabled(
    cluster_like, warehouse, stock, run, capsys
):
    stock(FUEL_EVENTS, make_event(event_key="adopted"))
    run(append, "appended")
    with Warehouse(cluster_like, warehouse.root).transaction(NOW) as tx:
        batch_df = make_df(
            cluster_like,
            FUEL_EVENTS,
            *(make_event(event_key=key) for key in ("adopted", "appended", "new")),
        )
        existing_keys_df = KeyIndex(tx, FUEL_EVENTS).among(batch_df)
    existing_keys_df.explain()
    stored_plan, batch_plan = re.split(r"\n +\+- (?=Sort \[)", capsys.readouterr().out)
    assert (
        "Bucketed: true" in stored_plan
        and "Exchange" not in stored_plan
        and "Exchange" in batch_plan
    )
    assert values(existing_keys_df, "event_key") == ["adopted", "appended"]


def test_key_lookup_skips_older_parquet_pages_even_with_late_sale(
    cluster_like, warehouse, monkeypatch
):
    def make_sales(ids_df):
        month_expr = "date_format(add_months('2020-01-01', int(id DIV 20000)), 'yyyy-MM') AS year_month"
        return ids_df.selectExpr(
            "'turpak:' || (1000000 + id) AS event_key", "id AS ingest_seq", month_expr
        )

    monkeypatch.setattr("fleetfuel.jobs.keys._READ_WHOLE_BYTES", 0)
    cluster_like.conf.set("spark.sql.shuffle.partitions", "2")
    cluster_like.conf.set("spark.sql.adaptive.enabled", "false")
    history_path = f"{warehouse.root}-history"
    make_sales(
        cluster_like.range(10**6).selectExpr("id * 7919 % 1000000 AS id")
    ).write.parquet(history_path)
    batch_df = make_sales(
        cluster_like.range(999_990, 1_000_010).union(cluster_like.range(5, 6))
    )
    with Warehouse(cluster_like, warehouse.root).transaction(NOW) as tx:
        tx.adopt(FUEL_EVENTS, history_path)
        existing_keys_df = KeyIndex(tx, FUEL_EVENTS).among(batch_df)
    assert sorted(row.ingest_seq for row in existing_keys_df.collect()) == [
        5,
        *range(999_990, 10**6),
    ]
    scan = existing_keys_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        scan.bucketedScan() and scan.metrics().apply("numOutputRows").value() < 150_000
    )


@pytest.mark.parametrize("most_spans", [2, 128])
def test_key_range_filters_find_keys_of_any_format_or_month(
    run, monkeypatch, most_spans
):
    monkeypatch.setattr("fleetfuel.jobs.keys._READ_WHOLE_BYTES", 0)
    monkeypatch.setattr("fleetfuel.jobs.keys._MOST_SPANS", most_spans)
    stored_keys = [
        "",
        ":",
        "turpak:9",
        "turpak:10",
        "petrol:ş",
        "petrol:😀",
        "petrol:\uffff",
        "shell:" + "f" * 80,
        "00af",
    ]
    run(append, *stored_keys, time="2025-01-01")
    assert run(append, *stored_keys, "turpak:11") == ["turpak:11"]
    assert run(append) == []


def test_append_continues_sequence_without_reading_indexed_events(warehouse, run):
    run(append, "a", "b", time="2025-01-01")
    run(append)
    with unreadable(warehouse, FUEL_EVENTS):
        assert run(append, "b", "c") == ["c"]
    assert [
        key for _, key in values(warehouse.read(FUEL_EVENTS), "ingest_seq", "event_key")
    ] == ["a", "b", "c"]


def test_key_index_stays_consistent_after_rollback_delete_and_adopt(
    warehouse, stock, run
):
    stock(
        FUEL_EVENTS,
        make_event(event_key="first"),
        make_event(event_key="copy"),
        make_event(event_key="old", time="2025-01-01"),
    )
    with pytest.raises(ConnectionError), warehouse.transaction(NOW) as tx:
        assert (append(tx, "copy", "lost"), append(tx, "lost")) == (["lost"], [])
        raise ConnectionError
    run(remove_duplicates, natural_key_rule(), ["2026-05"])
    assert run(append, "first", "copy", "lost", "old") == ["copy", "lost"]
    stock(FUEL_EVENTS, make_event(event_key="other"))
    assert run(append, "first", "other") == ["first"]


def test_new_application_reuses_bucket_files_without_rewriting(spark, warehouse, run):
    run(append, "a")
    run(append)
    files_before = set(Path(warehouse.root, "fuel_events_keys").rglob("*.parquet"))
    for table in spark.sql("SHOW TABLES LIKE 'fleetfuel_keys_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    assert run(append, "a") == []
    assert (
        files_before
        and set(Path(warehouse.root, "fuel_events_keys").rglob("*.parquet"))
        == files_before
    )


def test_tank_upsert_reads_only_affected_partitions(spark, warehouse, run):
    def load_report(report_id, *times):
        reports_df = make_df(
            spark,
            TANK_REPORTS,
            make_report_table(
                report_id, [make_refill_row(time=time) for time in times]
            ),
        )
        run(load_tank_mart, reports_df, TRACKER_UNITS.empty(spark))

    load_report(1, "10.01.2026 05:00", "10.05.2026 05:00")
    with unreadable(warehouse, TANK_MART, "2026-01"):
        load_report(2, "10.05.2026 05:00", "11.05.2026 05:00")
    assert values(warehouse.read(TANK_MART), "year_month", "report_id") == [
        ("2026-01", 1),
        *[("2026-05", 2)] * 2,
    ]


def test_archive_upsert_reads_only_partitions_with_matching_keys(
    cluster_like, warehouse
):
    def load_sales(*sales):
        with Warehouse(cluster_like, warehouse.root).transaction(NOW) as tx:
            load_archive(tx, make_df(cluster_like, TURPAK_SALES, *sales))

    load_sales(
        make_pump_sale("far", "2026-01-01"), make_pump_sale("moves", "2026-04-30")
    )
    load_sales()
    with unreadable(warehouse, PUMP_ARCHIVE, "2026-01"):
        load_sales(make_pump_sale("moves", "2026-05-01"))
    archived = values(warehouse.read(PUMP_ARCHIVE), "external_id", "year_month")
    assert archived == [("far", "2026-01"), ("moves", "2026-05")]
