"""Compare each station's prices with the fleet average for the same fuel on the same days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from fleetfuel.functions.labels import feed_fuel_class
from fleetfuel.functions.text import folded_text
from fleetfuel.functions.times import year_month
from fleetfuel.operators.duplicates import natural_key_rule, deduplicate_events
from fleetfuel.scratch import materialize

_TOTAL_COLUMNS = ("operations", "liters", "amount_try")


def _daily_purchases(events: DataFrame) -> DataFrame:
    """Aggregate deduplicated paid card sales by day, source, raw station name and fuel class, excluding 'other'."""
    sales = deduplicate_events(events, natural_key_rule())
    return (
        sales.filter(
            "source IN ('shell_excel', 'petrol') AND liters > 0 AND amount_try > 0"
        )
        .withColumn("fuel_class", feed_fuel_class("fuel_type_raw"))
        .filter("fuel_class != 'other'")
        .groupBy(expr("date(event_dt) AS day"), "source", "station_name", "fuel_class")
        .agg(
            count("*").alias("operations"),
            F.sum("liters").alias("liters"),
            F.sum("amount_try").alias("amount_try"),
        )
    )


def station_prices(events: DataFrame) -> DataFrame:
    """Return purchase totals and expected cost at fleet average prices per month, source, station and fuel class.

    A fuel's daily price is its volume-weighted average across both providers. ``expected_try`` values each sale at that
    day's price, so a mid-month price increase does not penalize any station. A ``price_index`` above 100 means more
    expensive than average. Stations are grouped by normalized name, and all unnamed stations form one group.
    """
    daily_purchases = materialize(_daily_purchases(events), "daily-purchases")
    prices = daily_purchases.groupBy("day", "fuel_class").agg(
        expr("double(sum(amount_try)) / double(sum(liters)) AS price")
    )
    return (
        # Small enough to broadcast: one row per calendar day and fuel class.
        daily_purchases.join(broadcast(prices), ["day", "fuel_class"])
        .withColumns(
            {
                "year_month": year_month(col("day")),
                "station": folded_text("station_name"),
            }
        )
        .groupBy("year_month", "source", "station", "fuel_class")
        .agg(
            *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
            expr("sum(liters * price) AS expected_try")
        )
        .withColumn("price_index", expr("100 * amount_try / expected_try"))
    )
