"""Driver-to-vehicle assignment periods and the fuel usage in each.

Rosters and events are both pre-aggregated to one row per plate and day, so a plate's window partition is bounded by
the number of days, even for a heavily used pool vehicle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from fleetfuel.functions.text import trim_to_null
from fleetfuel.operators.usage import filter_counted_events
from fleetfuel.scaling.ordering import join_asof_neighbours
from fleetfuel.settings import DEFAULTS, Settings

_PERIOD_KEY = ["plate", "period_no"]


def driver_periods(roster: DataFrame) -> DataFrame:
    """Group a plate's consecutive roster dates with the same ``driver`` into periods, numbered from 1 as ``period_no``.

    Entries without a date or a name are ignored. Ties on a date are broken by last file name, last sheet name and
    then first row. A driver who is reassigned to a vehicle starts a new period.
    """
    valid_entries = roster.withColumn("driver", trim_to_null("user_name")).dropna(
        subset=["roster_date", "driver"]
    )
    effective_driver = expr(
        "max_by(driver, struct(driver_file_name, driver_sheet_name, -bigint(row_no))) AS driver"
    )
    window_sql = "OVER (PARTITION BY plate ORDER BY roster_date)"
    return (
        valid_entries.groupBy("plate", "roster_date")
        .agg(effective_driver)
        .withColumn("changes_hands", expr(f"NOT driver <=> lag(driver) {window_sql}"))
        .withColumn("period_no", expr(f"int(count_if(changes_hands) {window_sql})"))
        .groupBy(*_PERIOD_KEY, "driver")
        .agg(
            F.min("roster_date").alias("first_roster_date"),
            F.max("roster_date").alias("last_roster_date"),
        )
    )


def attribute_usage_to_periods(
    periods: DataFrame, events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the ``operations``, ``liters`` and ``amount_try`` of counted events to the output of ``driver_periods``.

    Each event is attributed to the period with the nearest roster date, at any distance; ties go to the earlier period.
    Events of a plate without periods are aggregated into an extra row with ``period_no`` 0.
    """
    daily_usage = (
        filter_counted_events(events, settings)
        .groupBy("plate", expr("unix_date(date(event_dt)) AS tick"))
        .agg(
            count("*").alias("operations"),
            F.sum("liters").alias("liters"),
            F.sum("amount_try").alias("amount_try"),
        )
    )
    period_struct_sql = "struct(period_no, tick AS first_day, unix_date(last_roster_date) AS last_day) AS mark"
    period_starts = periods.selectExpr(
        "plate", "unix_date(first_roster_date) AS tick", period_struct_sql
    )
    nearest_period_sql = "if(before IS NULL OR after.first_day - tick < tick - before.last_day, after, before)"
    metric_columns = ["operations", "liters", "amount_try"]
    period_usage = (
        join_asof_neighbours(daily_usage, period_starts, ["plate"])
        .groupBy(
            "plate", expr(f"coalesce({nearest_period_sql}.period_no, 0) AS period_no")
        )
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
    )
    return periods.join(period_usage, _PERIOD_KEY, "full").fillna(0, metric_columns)
