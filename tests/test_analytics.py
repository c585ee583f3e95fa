"""Test the analytics against worked examples, brute-force references and held-out data."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow as pa
import pytest

from fleetfuel.operators.assignments import attribute_usage_to_periods, driver_periods
from fleetfuel.operators.card_groups import connected_components
from fleetfuel.operators.forecast import forecast_errors, forecast_month
from fleetfuel.operators.habits import (
    extract_fill_features,
    fit_vehicle_profiles,
    score_fills,
)
from fleetfuel.operators.prices import station_prices
from fleetfuel.plans.analytics import month_end_forecast, unusual_fill_scores
from fleetfuel.plans.folder import read
from fleetfuel.tables import DRIVER_ROSTER, FUEL_EVENTS
from tests.brute_force.cards import find_reachable
from tests.builders import make_event, make_df, make_roster_entry, values

CUTOFF = datetime(2026, 4, 16)


@pytest.mark.parametrize("edges_per_task", [100, 10**6])
def test_connected_components_match_brute_force_on_chain_star_and_random_edges(
    cluster_like, edges_per_task
):
    rng = random.Random(1)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(300)] + [
        ("hub", f"spoke{n}") for n in range(300)
    ]
    edges += [
        (f"any{rng.randrange(200)}", f"any{rng.randrange(200)}") for _ in range(120)
    ] + [("alone", "alone")]
    adjacency = defaultdict(set)
    components = defaultdict(set)
    for node, neighbor in edges:
        adjacency[node].add(neighbor)
        adjacency[neighbor].add(node)

    edges_df = cluster_like.createDataFrame(
        pa.table(list(zip(*edges)), ["node", "other"])
    )
    labels = values(connected_components(edges_df, edges_per_task), "node", "component")
    for node, component in labels:
        components[component].add(node)
    assert len(labels) == len(adjacency)
    assert set(map(frozenset, components.values())) == {
        frozenset(find_reachable(adjacency, node)) for node in adjacency
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_doubling_baseline_on_held_out_month(spark, data_root, scale):
    forecast = month_end_forecast(spark, str(data_root / scale))
    errors = forecast_errors(forecast).first()
    assert errors.vehicles >= 200
    assert errors.error_ratio <= 0.9
    assert forecast.filter(
        "NOT predicted_liters BETWEEN liters_so_far AND 1e12"
    ).isEmpty()


def test_forecast_ignores_events_after_cutoff(spark, sample):
    events = read(spark, sample.folder, FUEL_EVENTS)
    past_events = events.filter(f"event_dt < TIMESTAMP_NTZ '{CUTOFF}'")
    with_future, without_future = (
        values(forecast_month(df, CUTOFF), "plate", "predicted_liters")
        for df in (events, past_events)
    )
    assert with_future == without_future


def test_forecast_extrapolates_run_rate_without_history(spark):
    forecast = forecast_month(
        make_df(spark, FUEL_EVENTS, make_event(liters=45, time="2026-04-15 23:59:59")),
        CUTOFF,
    )
    assert values(forecast, "predicted_liters") == [90.0]


def test_flags_only_injected_anomalies_for_review(spark):
    rng = random.Random(2)

    def make_fill(vehicle_id, fill_index, **overrides):
        time = datetime(2026, 1, 1, 8) + timedelta(
            days=3 * fill_index, minutes=rng.randrange(200)
        )
        station = f"road {fill_index}" if vehicle_id == 0 else f"home {vehicle_id}"
        defaults = {
            "liters": round(rng.gauss(40, 4), 2),
            "time": time,
            "card_no": f"card{vehicle_id}",
            "station_name": station,
        }
        return make_event(f"CAR{vehicle_id}", **defaults | overrides)

    anomalies = [
        make_fill(1, 50, liters=400),
        make_fill(2, 50, station_name="far away", time="2026-06-01 03:00:00"),
        make_fill(3, 50, card_no="card4"),
    ]
    new_vehicle_fill = make_event("NEW", card_no=None)
    history = [
        make_fill(vehicle_id, fill_index)
        for vehicle_id in range(10)
        for fill_index in range(40)
    ]
    fills = extract_fill_features(
        make_df(spark, FUEL_EVENTS, *history, *anomalies, new_vehicle_fill)
    )
    scores = score_fills(fills, fit_vehicle_profiles(fills))
    assert values(scores.filter("needs_review"), "ingest_seq") == [
        row["ingest_seq"] for row in anomalies
    ]
    assert values(scores.filter("liters = 400"), "main_reason") == ["size"]
    assert values(scores.filter("needs_review AND plate = 'CAR3'"), "main_reason") == [
        "card"
    ]
    assert values(
        scores.filter("plate IN ('CAR0', 'NEW')"),
        "max(station_score)",
        "max(card_score)",
    ) == [(0, 0)]


def test_each_distinct_fill_gets_one_finite_score(spark, sample):
    scores = unusual_fill_scores(spark, sample.folder)
    fill_count = extract_fill_features(read(spark, sample.folder, FUEL_EVENTS)).count()
    assert values(
        scores,
        "count(*)",
        "count(DISTINCT ingest_seq)",
        "count_if(score BETWEEN 0 AND 1e6)",
    ) == [(fill_count,) * 3]


def test_attributes_fills_by_nearest_roster_date_and_starts_new_period_for_returning_driver(
    spark,
):
    entries = [("01", "Ada"), ("05", " Ada "), ("09", "Bo"), ("12", " "), ("20", "Ada")]
    roster = make_df(
        spark,
        DRIVER_ROSTER,
        *(make_roster_entry("A", f"2026-05-{day}", name) for day, name in entries),
    )
    fills = {
        "2025-01-01": 1,
        "2026-05-07 23:59:59": 2,
        "2026-05-08": 4,
        "2026-05-14": 8,
    }
    events = make_df(
        spark,
        FUEL_EVENTS,
        make_event("B", 16),
        *(make_event("a", liters, time) for time, liters in fills.items()),
    )
    assert values(
        attribute_usage_to_periods(driver_periods(roster), events),
        "plate",
        "period_no",
        "driver",
        "liters",
    ) == [
        ("A", 1, "Ada", 3),
        ("A", 2, "Bo", 12),
        ("A", 3, "Ada", 0),
        ("B", 0, None, 16),
    ]


def test_market_price_increase_does_not_inflate_station_price_index(spark):
    sales = [
        ("01", "Cheap", 90),
        ("01", "DEAR", 110),
        ("02", "dear.", 200),
        ("03", "Late", 400),
    ]
    events = (
        make_event(
            station,
            10,
            f"2026-05-{day}",
            station_name=station,
            amount_try=amount,
            fuel_type_raw="Motorin",
        )
        for day, station, amount in sales
    )
    prices = station_prices(make_df(spark, FUEL_EVENTS, *events))
    assert values(prices, "station", "round(price_index, 1)") == [
        ("cheap", 90),
        ("dear", 103.3),
        ("late", 100),
    ]
