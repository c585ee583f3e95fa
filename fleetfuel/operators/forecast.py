"""Forecast each vehicle's full-month liters from a mid-month cutoff.

Half a month contains only a few refuelings, so a vehicle's month-to-date consumption rate is noisy. The model
starts from its baseline rate over all known months and fits the residual for the rest of the month on the whole
fleet's complete months. Only the regression's normal equations are collected to the driver.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_list, count_if, expr

from fleetfuel.functions.times import start_of_month
from fleetfuel.operators.usage import filter_counted_events
from fleetfuel.scratch import materialize
from fleetfuel.settings import DEFAULTS, Settings

# Features that adjust the baseline rate: this month's deviation from it, and shrinkage toward the fleet average.
# The shrinkage grows logarithmically, so it barely affects a pool vehicle with thousands of refuelings.
_FEATURES = ("pace - usual_pace", "1", "ln(1 + abs(usual_pace))")
# Cap each month's rate at this multiple of the vehicle's median, so a single spike does not inflate the baseline.
_MAX_BASELINE_FACTOR = 2


def _aggregate_vehicle_months(
    events: DataFrame, cutoff: datetime, settings: Settings
) -> DataFrame:
    """Aggregate per vehicle and month through the cutoff month, splitting each month at the cutoff's day offset."""
    elapsed_days = (cutoff - start_of_month(cutoff)).total_seconds() / 86400
    dated_events = filter_counted_events(events, settings).selectExpr(
        "plate",
        "liters",
        "trunc(date(event_dt), 'month') AS month",
        f"bigint(event_dt - CAST(month AS timestamp_ntz)) / 86400 < {elapsed_days} AS early",
    )
    return (
        dated_events.filter(col("month") <= cutoff.date())
        .groupBy("plate", "month")
        .agg(
            count_if("early").alias("early_fills"),
            expr("double(sum(if(early, liters, 0))) AS liters_so_far"),
            expr("double(sum(liters)) AS actual_liters"),
        )
        .selectExpr(
            "*",
            f"month < DATE '{start_of_month(cutoff).date()}' AS complete",
            "double(day(last_day(month))) AS days",
            f"double({elapsed_days}) AS elapsed_days",
            "days - elapsed_days AS days_left",
            "liters_so_far / elapsed_days AS pace",
        )
    )


def _with_baseline_rate(vehicle_months: DataFrame) -> DataFrame:
    """Add baseline liters per day, computed from the month's elapsed days and the vehicle's other complete months.

    A month's remaining liters are the prediction target, so they are excluded from its features to avoid leakage.
    """
    complete_month = expr(
        "if(complete, struct(actual_liters / days AS pace, days, month), NULL)"
    )
    capped_liters = (
        f"period.days * least(period.pace, {_MAX_BASELINE_FACTOR} * median_pace)"
    )
    return (
        vehicle_months.withColumn(
            "history", collect_list(complete_month).over(Window.partitionBy("plate"))
        )
        .filter("early_fills > 0")
        .selectExpr(
            "* EXCEPT (history)",
            """sort_array(array_append(
                filter(history, other -> other.month != month), struct(pace, elapsed_days AS days, month)
            )) AS periods""",
            "(periods[(size(periods) - 1) div 2].pace + periods[size(periods) div 2].pace) / 2 AS median_pace",
        )
        .selectExpr(
            "* EXCEPT (periods, median_pace)",
            f"""aggregate(periods, 0d, (liters, period) -> liters + {capped_liters})
                / aggregate(periods, 0d, (total, period) -> total + period.days) AS usual_pace""",
        )
    )


def _fit_ridge_weights(examples: DataFrame) -> list[float]:
    """Fit the feature weights by ridge regression, down-weighting months far from the baseline rate."""
    residual = "((actual_liters - liters_so_far) / days_left - usual_pace)"
    sample_weight = f"1 / (1 + abs(usual_pace) + pow({residual}, 2))"
    agg_exprs = (
        f"coalesce(sum(({row}) * ({column}) * {sample_weight}), 0)"
        for row in _FEATURES
        for column in (*_FEATURES, residual)
    )
    normal_equations = np.reshape(
        examples.filter("days_left > 0").selectExpr(*agg_exprs).first(),
        (len(_FEATURES), -1),
    )
    weights = np.linalg.solve(
        normal_equations[:, :-1] + np.eye(len(_FEATURES)), normal_equations[:, -1]
    )
    # Round off floating-point noise, which varies with the order in which partial sums are merged.
    return np.round(weights, 6).tolist()


def forecast_month(
    events: DataFrame, cutoff: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast full-month liters for each vehicle that refueled between the start of the month and the cutoff.

    ``predicted_liters`` uses only events before the cutoff. ``actual_liters`` also includes any later
    events in the month, so that forecasts can be backtested.
    """
    if cutoff == start_of_month(cutoff):
        raise ValueError("a forecast needs some part of the month to have passed")
    examples = materialize(
        _with_baseline_rate(_aggregate_vehicle_months(events, cutoff, settings)),
        "forecast-examples",
    )
    weights = _fit_ridge_weights(examples.filter("complete"))
    correction = " + ".join(
        f"double({weight}) * ({feature})" for feature, weight in zip(_FEATURES, weights)
    )
    return examples.filter("NOT complete").selectExpr(
        "plate",
        "liters_so_far",
        "actual_liters",
        f"liters_so_far + days_left * greatest(usual_pace + {correction}, 0) AS predicted_liters",
    )


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compare a mid-month forecast's mean absolute error with that of naively doubling the month-to-date liters."""
    return forecast.selectExpr(
        "count(*) AS vehicles",
        "avg(abs(predicted_liters - actual_liters)) AS model_error",
        "avg(abs(2 * liters_so_far - actual_liters)) AS doubling_error",
        "try_divide(model_error, doubling_error) AS error_ratio",
    )
