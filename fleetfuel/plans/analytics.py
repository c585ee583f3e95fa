"""Analytical queries over the stored events, beyond basic totals."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetfuel.operators.assignments import attribute_usage_to_periods, driver_periods
from fleetfuel.operators.card_groups import find_shared_card_groups
from fleetfuel.operators.economy import monthly_fuel_economy
from fleetfuel.operators.forecast import forecast_errors, forecast_month
from fleetfuel.operators.habits import (
    extract_fill_features,
    fit_vehicle_profiles,
    score_fills,
)
from fleetfuel.operators.prices import station_prices
from fleetfuel.operators.sketches import compute_fill_size_percentiles
from fleetfuel.plans.folder import read
from fleetfuel.scratch import materialize
from fleetfuel.tables import DRIVER_ROSTER, FUEL_EVENTS, project

log = logging.getLogger(__name__)


def card_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of vehicles that share fuel cards, whose limits therefore cannot be evaluated independently."""
    return find_shared_card_groups(read(spark, data_dir, FUEL_EVENTS))


def fill_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and upper percentiles of refuelling size per month and source."""
    return compute_fill_size_percentiles(read(spark, data_dir, FUEL_EVENTS))


def fuel_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's monthly distance and litres per 100 km, to distinguish high mileage from poor economy."""
    return monthly_fuel_economy(read(spark, data_dir, FUEL_EVENTS))


def driver_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's driver assignment periods, with the refuelling totals attributed to each."""
    periods = driver_periods(read(spark, data_dir, DRIVER_ROSTER))
    return project(
        attribute_usage_to_periods(periods, read(spark, data_dir, FUEL_EVENTS)),
        """plate string, period_no int, driver string, first_roster_date date, last_roster_date date,
        operations bigint, liters double, amount_try double""",
    )


def station_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's prices per month and fuel class with the fleet average for that fuel on the same days."""
    return project(
        station_prices(read(spark, data_dir, FUEL_EVENTS)),
        """year_month string, source string, station string, fuel_class string, operations bigint, liters double,
        amount_try double, expected_try double, price_index double""",
    )


def month_end_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 4, 16)
) -> DataFrame:
    """Return each vehicle's month-end litres as forecast at ``cutoff``, alongside its actual usage."""
    forecast = forecast_month(read(spark, data_dir, FUEL_EVENTS), cutoff)
    log.info("forecast at %s: %s", cutoff, forecast_errors(forecast).first().asDict())
    return forecast


def unusual_fill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each refuelling's anomaly score against its vehicle's profile, with the reason and a review flag."""
    features = materialize(
        extract_fill_features(read(spark, data_dir, FUEL_EVENTS)), "fills"
    )
    return score_fills(features, fit_vehicle_profiles(features))
