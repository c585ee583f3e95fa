"""User-facing views of individual refuellings: monthly vehicle statements and the fleet's latest events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, floor

from fleetfuel.functions.identifiers import clean_plate, has_plate, identifier
from fleetfuel.functions.labels import brand_label
from fleetfuel.functions.text import trim_to_null
from fleetfuel.functions.times import to_ordinal_seconds
from fleetfuel.operators.duplicates import fingerprint_rule, deduplicate_events
from fleetfuel.operators.usage import is_in_scope
from fleetfuel.scaling.ordering import add_row_numbers, top_per_group
from fleetfuel.settings import DEFAULTS, Settings

_LISTED_COLUMNS = (
    "year_month",
    "ingest_seq",
    "source",
    "event_dt",
    "plate",
    "fuel_type_raw",
    "fuel_type_norm",
    "liters",
    "amount_try",
    "station_name",
    "group_name",
)


def _newest_first_order() -> list[Column]:
    return [desc("event_dt"), desc("ingest_seq")]


def _get_statement_events(events: DataFrame) -> DataFrame:
    """Return the refuellings of all vehicle groups, with plates normalized and Shell rows deduplicated."""
    vehicle_events = events.filter(has_plate("plate")).withColumn(
        "plate", clean_plate("plate")
    )
    return deduplicate_events(vehicle_events, fingerprint_rule())


def build_statement_lines(events: DataFrame) -> DataFrame:
    """Format each vehicle's monthly refuellings for display and number them newest first in ``line_no``."""
    text_columns = ("station_name", "fuel_type_raw", "receipt_no")
    lines = _get_statement_events(events).select(
        "ingest_seq",
        "year_month",
        "plate",
        "event_dt",
        "source",
        "liters",
        "amount_try",
        "card_no",
        *text_columns,
    )
    display_columns = {column: trim_to_null(column) for column in text_columns}
    display_columns |= {
        "source_label": brand_label("source"),
        "card_no": identifier("card_no"),
    }
    return add_row_numbers(
        lines, ["plate", "year_month"], _newest_first_order(), "line_no"
    ).withColumns(display_columns)


def compute_statement_totals(events: DataFrame) -> DataFrame:
    """Aggregate transaction count, litres, spend and litres per card brand for each vehicle's monthly statement."""
    agg_exprs = [
        "count(*) AS operations",
        "sum(liters) AS total_liters",
        "sum(amount_try) AS total_amount_try",
        "sum(if(brand = 'Shell', liters, 0)) AS shell_liters",
        "sum(if(brand = 'Petrol', liters, 0)) AS petrol_liters",
    ]
    lines = _get_statement_events(events).withColumn("brand", brand_label("source"))
    return lines.groupBy("year_month", "plate").agg(*map(expr, agg_exprs))


def get_latest_events(
    events: DataFrame, limit: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest ``limit`` passenger fleet events per month, ranked in ``rank_no``.

    Hourly event counts give each month a cutoff hour that retains enough events. Only events from
    that hour onwards are sorted, which avoids sorting the whole table.
    """
    passenger_events = events.filter(is_in_scope(settings)).select(*_LISTED_COLUMNS)
    hour = floor(to_ordinal_seconds(col("event_dt")) / 3600)
    later_hours_window = (
        Window.partitionBy("year_month")
        .orderBy(desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cutoff_hours = (
        passenger_events.groupBy("year_month", hour.alias("hour"))
        .count()
        .withColumn("later", F.sum("count").over(later_hours_window))
        .filter(f"coalesce(later, 0) < {limit}")
        .groupBy("year_month")
        .agg(F.min("hour").alias("first_hour"))
    )
    # One row per calendar month, so the broadcast size is independent of the event count.
    recent = passenger_events.join(broadcast(cutoff_hours), "year_month").filter(
        hour >= col("first_hour")
    )
    ranked = top_per_group(
        recent.drop("first_hour"), ["year_month"], _newest_first_order(), limit
    )
    return ranked.withColumn("plate", clean_plate("plate"))
