"""Tests for streaming jobs with out-of-order input and crashes between commit and checkpoint."""

import random
from contextlib import contextmanager
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetfuel.jobs.cycle import run_cycle
from fleetfuel.jobs.maintenance import remove_duplicates
from fleetfuel.operators.duplicates import natural_key_rule
from fleetfuel.plans.alerts_sql import REFRESH_ALERT_STATE
from fleetfuel.plans.folder import adopt_tables, decimals_to_doubles
from fleetfuel.plans.usage_sql import MONTHLY_VEHICLE_SUMMARY
from fleetfuel.streaming import loads, usage
from fleetfuel.streaming.deliveries import SinkConfig, read_parquet_stream
from fleetfuel.tables import (
    ALERT_LOG,
    ALERT_OUTBOX,
    ALERT_STATE,
    API_RESPONSES,
    FUEL_EVENTS,
    MONTHLY_USAGE,
    PUMP_ARCHIVE,
    TURPAK_SALES,
    VEHICLE_LIMITS,
    project,
)
from fleetfuel.warehouse import Warehouse
from tests.builders import (
    as_arrow,
    make_event,
    make_df,
    limit,
    make_pump_sale,
    make_response,
    make_turpak_response,
    values,
)
from tests.support import NOW, assert_same_rows, unreadable


class CrashingWarehouse(Warehouse):
    """Warehouse that fails right after committing, so Spark replays the same micro-batch."""

    @contextmanager
    def transaction(self, as_of):
        with super().transaction(as_of) as tx:
            yield tx
        raise ConnectionError


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a runner that crashes the stream on a first input file and restarts it after writing a second."""

    def run_stream(job, table, first_batch, second_batch):
        landing_dir = tmp_path / "landed"
        landing_dir.mkdir()

        def consume(target_warehouse):
            sink = SinkConfig(
                target_warehouse, str(tmp_path / "checkpoint"), clock=lambda: NOW
            )
            job(
                read_parquet_stream(spark, table, str(landing_dir)), sink
            ).awaitTermination()

        pq.write_table(as_arrow(table, first_batch), landing_dir / "first.parquet")
        with pytest.raises(StreamingQueryException, match="ConnectionError"):
            consume(CrashingWarehouse(spark, warehouse.root))
        pq.write_table(as_arrow(table, second_batch), landing_dir / "second.parquet")
        consume(warehouse)

    return run_stream


@pytest.fixture
def resume(spark, warehouse, tmp_path):
    """Return a runner that writes one more input file and resumes a job from the same checkpoint."""
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()

    def run_stream(job, table, *rows, as_of=NOW):
        pq.write_table(
            as_arrow(table, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        query = job(
            read_parquet_stream(spark, table, str(landing_dir)),
            SinkConfig(warehouse, str(tmp_path / "progress"), lambda: as_of),
        )
        query.awaitTermination()
        return query

    return run_stream


def test_sales_are_stored_exactly_once_regardless_of_lateness(warehouse, deliver):
    first_batch = [make_turpak_response({"id": 1}), make_response("turpak", None, 503)]
    second_batch = [
        make_turpak_response(
            {"id": 1, "volume": 99}, {"id": 2, "saleBegin": "2019-01-01"}
        )
    ]
    deliver(loads.ingest_responses, API_RESPONSES, first_batch, second_batch)
    assert values(
        warehouse.read(FUEL_EVENTS), "event_key", "year_month", "int(liters)"
    ) == [
        ("turpak:1", "2026-05", 40),
        ("turpak:2", "2019-01", 40),
    ]


def test_higher_ranked_late_duplicate_replaces_only_shell_row(
    warehouse, stock, deliver
):
    stock(
        FUEL_EVENTS,
        make_event(ingest_seq=1, source="petrol"),
        make_event(ingest_seq=2, source="petrol"),
    )
    deliver(
        loads.keep_best_shell_copies,
        FUEL_EVENTS,
        [make_event(ingest_seq=3)],
        [make_event(ingest_seq=4, station_name="North")],
    )
    assert values(warehouse.read(FUEL_EVENTS), "ingest_seq") == [1, 2, 4]


def test_late_stale_record_does_not_overwrite_correction(warehouse, deliver):
    original = make_pump_sale("1", "2026-04-30")
    correction = make_pump_sale("1", "2026-05-01")
    deliver(loads.archive_pump_sales, TURPAK_SALES, [correction], [original])
    assert values(warehouse.read(PUMP_ARCHIVE), "year_month") == ["2026-05"]


def test_retried_micro_batch_does_not_duplicate_usage_or_alerts(warehouse, deliver):
    deliver(
        usage.raise_alerts,
        FUEL_EVENTS,
        [make_event(liters=240)],
        [make_event(liters=30), make_event(liters=5, time="2025-01-01")],
    )
    assert values(warehouse.read(MONTHLY_USAGE), "year_month", "int(total_liters)") == [
        ("2025-01", 5),
        ("2026-05", 270),
    ]
    for table in (ALERT_OUTBOX, ALERT_LOG):
        assert values(warehouse.read(table), "threshold_pct", "usage_pct") == [
            (80, 80.0),
            (90, 90.0),
        ]
    assert values(
        warehouse.read(ALERT_STATE), "first_threshold_pct", "max_threshold_pct"
    ) == [(80, 90)]


def test_stream_continues_from_stored_usage_and_alerts(warehouse, stock, run, deliver):
    stock(FUEL_EVENTS, make_event(liters=280), make_event("OTHER", 250))
    earlier = NOW - timedelta(days=3)
    run(
        run_cycle,
        API_RESPONSES.empty(warehouse.spark),
        feeds=(),
        report=False,
        as_of=earlier,
    )
    new_event = make_event(liters=30)
    deliver(usage.raise_alerts, FUEL_EVENTS, [new_event], [new_event])
    assert values(warehouse.read(MONTHLY_USAGE), "int(total_liters)", "status") == [
        (250, "WARNING"),
        (310, "EXCEEDED"),
    ]
    assert values(
        warehouse.read(ALERT_LOG).filter("day(sent_at) = 28"), "threshold_pct"
    ) == [100]
    state = values(
        warehouse.read(ALERT_STATE), "max_threshold_pct", "first_triggered_at"
    )
    assert state == [(80, earlier), (100, earlier)]


@pytest.mark.parametrize(("deliveries", "files"), [(1, 1), (2, 5), (3, 1)])
def test_replay_matches_batch_alert_state(
    sample, warehouse, tmp_path, deliveries, files
):
    rows = sample.tables["fuel_events"]
    shuffled_indices = random.Random(1).sample(range(rows.num_rows), rows.num_rows)
    (tmp_path / "events").mkdir()
    for file_index in range(files):
        pq.write_table(
            rows.take(shuffled_indices[file_index::files]),
            tmp_path / "events" / f"{file_index}.parquet",
        )
    with warehouse.transaction(NOW) as tx:
        adopt_tables(tx, sample.folder, VEHICLE_LIMITS, ALERT_LOG, ALERT_STATE)
    usage.replay_alerts(str(tmp_path / "events"), warehouse, lambda: NOW, deliveries)
    sales = [row for row in sample.rows("fuel_events") if row["liters"] > 0]
    expected = sample.sql(REFRESH_ALERT_STATE, fuel_events=sales)
    assert_same_rows(warehouse.read(ALERT_STATE).drop("state_id").toArrow(), expected)


def test_running_totals_use_state_store_without_reading_stored_events(
    warehouse, run, resume
):
    run(
        run_cycle,
        make_df(warehouse.spark, API_RESPONSES, make_turpak_response({"volume": 280})),
        report=False,
    )
    resume(usage.track_usage, FUEL_EVENTS, make_event("OTHER", 1, "2026-04-01"))
    with unreadable(warehouse, FUEL_EVENTS, "2026-05"):
        for liters, expected_total in ((30, 310), (5, 315)):
            query = resume(usage.track_usage, FUEL_EVENTS, make_event(liters=liters))
            assert values(warehouse.read(MONTHLY_USAGE), "total_liters") == [
                1,
                expected_total,
            ]
    [state] = query.lastProgress.stateOperators
    assert (state.operatorName, state.numRowsTotal, state.numRowsUpdated) == (
        "stateStoreSave",
        2,
        1,
    )


def test_totals_stay_correct_after_other_jobs_delete_or_aggregate_rows(
    warehouse, stock, run, resume
):
    def ingest_and_get_totals(*events):
        resume(usage.track_usage, FUEL_EVENTS, *events)
        return values(
            warehouse.read(MONTHLY_USAGE), "plate", "tx_count", "total_liters"
        )

    stock(FUEL_EVENTS, make_event("A", 100))
    assert ingest_and_get_totals(make_event("A", 100)) == [("A", 2, 200)]
    run(remove_duplicates, natural_key_rule())
    assert ingest_and_get_totals(make_event("B", 1)) == [("A", 1, 100), ("B", 1, 1)]
    run(run_cycle, API_RESPONSES.empty(warehouse.spark), feeds=(), report=False)
    assert ingest_and_get_totals(make_event("A", 7)) == [("A", 2, 107), ("B", 1, 1)]


def test_overlapping_micro_batches_match_batch_summary(
    sample, warehouse, stock, run, resume
):
    rows = random.Random(2).sample(sample.rows("fuel_events"), 400)
    stock(FUEL_EVENTS, *rows[:100])
    run(adopt_tables, sample.folder, VEHICLE_LIMITS)
    for batch in (rows[50:250] + rows[200:220], rows[230:]):
        resume(usage.track_usage, FUEL_EVENTS, *batch)
    actual_df = project(
        warehouse.read(MONTHLY_USAGE), decimals_to_doubles(MONTHLY_USAGE.schema)
    )
    assert_same_rows(
        actual_df.toArrow(), sample.sql(MONTHLY_VEHICLE_SUMMARY, fuel_events=rows)
    )
    assert warehouse.read(FUEL_EVENTS).count() == len(rows)


def test_only_vehicles_in_micro_batch_are_reevaluated(warehouse, stock, resume):
    later = NOW + timedelta(hours=1)
    resume(
        usage.raise_alerts,
        FUEL_EVENTS,
        make_event("A", 250),
        make_event("B", 250),
        make_event("C", 250),
    )
    stock(VEHICLE_LIMITS, limit("A", 1000), limit("B", 1000))
    resume(
        usage.raise_alerts,
        FUEL_EVENTS,
        make_event("B", 1),
        make_event("C", 1),
        as_of=later,
    )
    assert values(warehouse.read(MONTHLY_USAGE), "plate", "status") == [
        ("A", "WARNING"),
        ("B", "OK"),
        ("C", "WARNING"),
    ]
    assert values(warehouse.read(ALERT_STATE), "plate", "last_seen_at") == [
        ("A", NOW),
        ("C", later),
    ]


def test_shell_deduplication_reads_only_event_month_partition(warehouse, resume):
    resume(
        loads.keep_best_shell_copies,
        FUEL_EVENTS,
        make_event(ingest_seq=1, time="2026-01-01"),
        make_event(ingest_seq=2),
    )
    with unreadable(warehouse, FUEL_EVENTS, "2026-01"):
        resume(
            loads.keep_best_shell_copies,
            FUEL_EVENTS,
            make_event(ingest_seq=3, station_name="X", year_month="2026-01"),
        )
    assert values(warehouse.read(FUEL_EVENTS), "ingest_seq") == [1, 3]


def test_watermark_persists_across_restart_and_late_sales_are_reported(
    warehouse, resume
):
    job = partial(loads.ingest_responses, watermark="2 days")
    first_query = resume(
        job,
        API_RESPONSES,
        make_turpak_response({"id": 1}, {"id": 2, "saleBegin": "2099-01-01"}),
    )
    late_sale = {"id": 3, "saleBegin": "2026-05-25"}
    on_time_sale = {"id": 4, "saleBegin": "2026-05-26T08:00:00"}
    second_query = resume(
        job,
        API_RESPONSES,
        make_turpak_response(
            {"id": 1}, {"id": 1, "volume": 99}, late_sale, on_time_sale
        ),
    )
    assert [
        dropped
        for query in (first_query, second_query)
        for _, dropped in loads.monitor_late_sales(query)
    ] == [1]
    assert (
        second_query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        == 1
    )
    assert values(warehouse.read(FUEL_EVENTS), "external_id", "liters") == [
        ("1", 40),
        ("2", 40),
        ("4", 40),
    ]
