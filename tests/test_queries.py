"""Test every named query against a SQL or brute-force reference, using the smallest sample plus edge-case rows."""

import random
from bisect import bisect_left, bisect_right
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from fleetfuel.catalog import QUERIES
from fleetfuel.plans.alerts_sql import ALERT_CANDIDATES, ALERT_DISPATCH
from fleetfuel.plans.archive_sql import EXACT_ACTIVE_FLEET
from tests.brute_force.cycles import poll_details
from tests.expectations import EXPECTED_ROWS
from tests.support import Sample, assert_same_rows, assert_schema_and_unique_key

WITHOUT_EXACT_RESULT = {
    "active_fleet_estimate",
    "fill_size_quantiles",
    "month_end_forecast",
    "source_run_details",
    "stream_threshold_alerts",
    "unusual_fill_scores",
}


def shaped_result(name, spark, folder):
    result_df = QUERIES[name](spark, folder)
    arrow_table = result_df.toArrow()
    assert_schema_and_unique_key(name, result_df.schema, arrow_table)
    return arrow_table


def collect_validated_rows(name, spark, folder):
    return [Row(**row) for row in shaped_result(name, spark, folder).to_pylist()]


@pytest.fixture(scope="module")
def large_sample(data_root):
    """Return a sample with enough vehicles and refuellings to force the sketches to approximate."""
    return Sample(data_root / "sf0.1")


@pytest.fixture(params=["sample", "large_sample"])
def either_sample(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, sample):
    """Run the selected queries concurrently, since query planning dominates runtime on small data."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_exact_result"
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(shaped_result, name, spark, sample.folder) for name in names
    }
    pool.shutdown(cancel_futures=True)


def test_all_queries_are_covered():
    assert set(QUERIES) == set(EXPECTED_ROWS) | WITHOUT_EXACT_RESULT


@pytest.mark.parametrize("name", [name for name in QUERIES if name in EXPECTED_ROWS])
def test_exact_result(results, sample, name):
    expected = EXPECTED_ROWS[name](sample)
    assert expected, "the sample must give the query something to do"
    assert_same_rows(results[name].result(), expected)


def test_fleet_estimate_is_within_tolerance_of_exact_count(spark, either_sample):
    sample = either_sample
    exact = {
        (row["year_month"], row["source"]): row
        for row in sample.sql(EXACT_ACTIVE_FLEET)
    }
    estimates = collect_validated_rows("active_fleet_estimate", spark, sample.folder)
    assert len(estimates) == len(exact)
    for row in estimates:
        assert row.operations == exact[row.year_month, row.source]["operations"]
        assert row.vehicles == pytest.approx(
            exact[row.year_month, row.source]["vehicles"], rel=0.05, abs=2
        )


def test_fill_size_quantiles_are_observed_values_within_rank_tolerance(
    spark, either_sample
):
    sample = either_sample
    groups = sample.sql(
        "SELECT year_month, source, list(liters ORDER BY liters) AS sizes FROM fuel_events GROUP BY ALL"
    )
    exact = {(group["year_month"], group["source"]): group["sizes"] for group in groups}
    estimates = collect_validated_rows("fill_size_quantiles", spark, sample.folder)
    assert len(estimates) == len(exact)
    for row in estimates:
        sizes = exact[row.year_month, row.source]
        tolerance = 0.002 * len(sizes) + 1
        assert row.fills == len(sizes)
        for quantile, size in (
            (0.5, row.p50_liters),
            (0.9, row.p90_liters),
            (0.99, row.p99_liters),
        ):
            assert size in sizes
            assert (
                bisect_left(sizes, size) + 1 - tolerance
                <= quantile * len(sizes)
                <= bisect_right(sizes, size) + tolerance
            )


def test_forecast_has_expected_schema(spark, sample):
    assert collect_validated_rows("month_end_forecast", spark, sample.folder)


def test_poll_detail_includes_window_failure_message_and_fallback(spark, sample):
    expected = {poll["response_id"]: poll for poll in poll_details(sample)}
    actual = shaped_result("source_run_details", spark, sample.folder)
    assert_same_rows(actual.drop_columns("detail"), expected.values())
    detail_fields = (
        "window_start",
        "window_end",
        "failure",
        "provider_message",
        "fallback_file",
    )
    assert all(
        any(poll[field] for poll in expected.values()) for field in detail_fields
    )
    for row in actual.to_pylist():
        assert all(
            str(expected[row["response_id"]][field] or "") in row["detail"]
            for field in detail_fields
        )


def test_streaming_alerts_match_batch_alerts(spark, sample):
    def index_by_key(rows):
        return {
            (
                row["year_month"],
                row["plate"],
                row["limit_bucket"],
                row["threshold_pct"],
            ): row
            for row in rows
        }

    sales = [row for row in sample.rows("fuel_events") if row["liters"] > 0]
    batch_candidates = index_by_key(sample.sql(ALERT_CANDIDATES, fuel_events=sales))
    stream_alerts = collect_validated_rows(
        "stream_threshold_alerts", spark, sample.folder
    )
    assert len(stream_alerts) == len(index_by_key(stream_alerts))
    assert (
        index_by_key(stream_alerts).keys()
        == index_by_key(sample.sql(ALERT_DISPATCH, fuel_events=sales)).keys()
    )
    for key, alert in index_by_key(stream_alerts).items():
        assert alert.limit_liters == batch_candidates[key]["limit_liters"]
        assert (
            alert.threshold_pct <= alert.usage_pct <= batch_candidates[key]["usage_pct"]
        )


@pytest.mark.parametrize("query", ["sync_cycle", "stream_archive_upsert"])
def test_result_is_unchanged_when_lookups_are_pruned_by_key_range(
    spark, sample, monkeypatch, query
):
    monkeypatch.setattr("fleetfuel.jobs.keys._READ_WHOLE_BYTES", 0)
    assert_same_rows(
        shaped_result(query, spark, sample.folder), EXPECTED_ROWS[query](sample)
    )


@pytest.mark.parametrize(
    "query",
    [
        "vehicle_detail",
        "alert_history_replay",
        "source_failover",
        "card_sharing_groups",
    ],
)
def test_result_is_unchanged_when_groups_span_many_partitions(
    cluster_like, sample, query
):
    assert_same_rows(
        QUERIES[query](cluster_like, sample.folder).toArrow(),
        EXPECTED_ROWS[query](sample),
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [("stream_shell_dedupe", "fuel_events"), ("stream_archive_upsert", "turpak_sales")],
)
def test_streaming_result_is_independent_of_input_order(
    spark, sample, tmp_path, query, table
):
    rows = sample.tables[table]
    shuffled = rows.take(random.Random(1).sample(range(rows.num_rows), rows.num_rows))
    (tmp_path / f"{table}.parquet").mkdir()
    for start in range(0, rows.num_rows, 150):
        pq.write_table(
            shuffled.slice(start, 150),
            tmp_path / f"{table}.parquet" / f"{start}.parquet",
        )
    assert_same_rows(
        QUERIES[query](spark, str(tmp_path)).toArrow(), EXPECTED_ROWS[query](sample)
    )
