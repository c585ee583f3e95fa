"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from fleetfuel.catalog import QUERIES
from fleetfuel.jobs.reports import build_stored_summary
from fleetfuel.operators.habits import (
    PROFILE_FEATURES,
    fit_vehicle_profiles,
    score_fills,
)
from fleetfuel.sources.responses import LOADED_FEEDS
from fleetfuel.tables import FUEL_EVENTS
from tests.builders import make_event, make_df
from tests.support import NOW


@pytest.fixture
def plan_of(spark, sample, capsys):
    def explain(query):
        (
            QUERIES[query](spark, sample.folder) if isinstance(query, str) else query
        ).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    ["search_registry", "refill_sale_match", "archive_completeness"],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partitions(plan_of, query):
    assert not re.search(
        "EvalPython|MapInArrow|CartesianProduct|NestedLoopJoin|SinglePartition",
        plan_of(query),
    )


def test_summary_prunes_columns_and_aggregates_before_shuffle(plan_of):
    plan = plan_of("fleet_kpis")
    assert (
        "struct<source:string,year_month:string,plate:string,liters:decimal(12,3),group_name:string>"
        in plan
    )
    assert "partial_sum(liters" in plan


def test_deduplicates_before_shuffle(plan_of):
    assert "row_number(), 1, Partial" in plan_of("three_source_view")


def test_filter_on_parsed_values_does_not_repeat_parsing(plan_of):
    plan = plan_of("incremental_slice")
    assert not [
        line
        for line in plan.splitlines()
        if line.startswith("Condition") and re.search("regexp|from_json", line)
    ]
    assert len(re.findall(r"^\(\d+\) MapInArrow", plan, re.MULTILINE)) == len(
        LOADED_FEEDS
    )


def test_search_plan_has_one_scan_per_table(plan_of):
    scanned_tables = re.findall(
        r"^Location: .*/(\w+)\.parquet", plan_of("search_registry"), re.MULTILINE
    )
    assert sorted(scanned_tables) == ["alert_state", "driver_roster", "fuel_events"]


def test_monthly_summary_uses_partition_pruning(spark, warehouse, plan_of):
    with warehouse.transaction(NOW) as tx:
        tx.append(
            FUEL_EVENTS,
            make_df(spark, FUEL_EVENTS, make_event(), make_event(time="2026-01-01")),
        )
    assert re.search(
        r"PartitionFilters: .*year_month#\d+ = 2026-05",
        plan_of(build_stored_summary(tx, months=["2026-05"])),
    )


def test_profile_lookup_uses_skew_join_for_pool_vehicle(cluster_like, plan_of):
    for option in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        cluster_like.conf.set(f"spark.sql.adaptive.{option}", "4k")
    fills = cluster_like.range(20_000, numPartitions=8).selectExpr(
        "id AS ingest_seq",
        "if(id % 5 = 0, string(id % 499), 'POOL') AS plate",
        "30 + id % 17 AS liters",
        *(
            f"string(id % 3) AS {column}"
            for column in ("event_dt", "source", *PROFILE_FEATURES)
        ),
    )
    scores = score_fills(fills, fit_vehicle_profiles(fills))
    assert scores.toArrow().num_rows == 20_000
    assert "skew=true" in plan_of(scores)
