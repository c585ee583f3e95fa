"""Reconcile Shell's two feeds with each other and with the stored events."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit, when

from fleetfuel.functions.arrays import string_array_literal
from fleetfuel.functions.identifiers import clean_plate
from fleetfuel.functions.text import to_lowercase, or_empty, trimmed
from fleetfuel.functions.times import from_ordinal_seconds, moment, to_ordinal_seconds
from fleetfuel.operators.duplicates import is_shell_source
from fleetfuel.operators.events import SHELL_LAYOUT, filter_events, filter_valid_events
from fleetfuel.scaling.ordering import top_per_group
from fleetfuel.sources.responses import SHELL_ONLINE, SHELL_SALES, XML_FEEDS

STORED = "stored"


def _deduplicate_in_interval(
    sales: DataFrame, interval: tuple[datetime, datetime]
) -> DataFrame:
    """Return the first event per feed and key within the interval, with its input row count as ``raw_rows``.

    A feed's rejected and out-of-interval sales are counted in one row with a null event, so one pass gives both counts.
    """
    is_valid_in_interval = expr("reject_reason IS NULL") & col("event_dt").between(
        *map(moment, interval)
    )
    event_struct = "struct(event_dt, plate, liters, amount_try, external_id)"
    return (
        sales.filter("sale_no > 0")
        .withColumn("event_key", when(is_valid_in_interval, col("event_key")))
        .groupBy("event_key", "feed")
        .agg(
            count("*").alias("raw_rows"),
            expr(
                f"min_by(if(event_key IS NULL, NULL, {event_struct}), (response_id, sale_no)) AS event"
            ),
        )
        .select("feed", "event_key", "raw_rows", "event.*")
    )


def feed_totals(
    sales: DataFrame, stored_events: DataFrame, interval: tuple[datetime, datetime]
) -> DataFrame:
    """Return row counts, litres and time range within the interval for each Shell feed and for the stored events.

    ``sales`` is the output of ``parse_feed_events``.
    """
    stored_sales = filter_events(
        stored_events, source=SHELL_LAYOUT.source, between=interval
    ).selectExpr(
        f"'{STORED}' AS feed", "1 AS raw_rows", "event_dt", "liters", "external_id"
    )
    feed_names = sales.sparkSession.tvf.explode(
        string_array_literal([*XML_FEEDS, STORED])
    )
    placeholder_rows = feed_names.selectExpr("col AS feed", "0 AS raw_rows")
    return (
        _deduplicate_in_interval(sales, interval)
        .unionByName(stored_sales, allowMissingColumns=True)
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("feed")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            count("event_dt").alias("valid_rows"),
            expr("coalesce(sum(liters), 0) AS liters"),
            F.min("event_dt").alias("first_event"),
            F.max("event_dt").alias("last_event"),
            count_if(trimmed("external_id") != "").alias("with_external_id"),
        )
    )


def latest_events_per_feed(
    sales: DataFrame, interval: tuple[datetime, datetime], limit: int = 15
) -> DataFrame:
    """Return each feed's latest distinct events within the interval, to help identify a lagging feed."""
    events = (
        _deduplicate_in_interval(sales, interval)
        .filter("event_dt IS NOT NULL")
        .drop("raw_rows")
    )
    return top_per_group(events, ["feed"], [desc("event_dt"), "event_key"], limit)


def find_discrepancies(sales: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Return sales that appear in one feed but are missing from the other feed or from the stored events."""
    match_columns = ["plate", "event_dt", "liters", "amount_try", "fuel_type_raw"]
    stored_sales = stored_events.filter(is_shell_source()).select(
        lit(STORED), *match_columns
    )
    all_sales = (
        filter_valid_events(sales).select("feed", *match_columns).union(stored_sales)
    )
    presence_flags = {
        "in_sales_feed": SHELL_SALES,
        "in_online_feed": SHELL_ONLINE,
        "in_store": STORED,
    }
    return (
        all_sales.groupBy(
            clean_plate("plate").alias("plate"),
            to_ordinal_seconds(col("event_dt")).alias("second"),
            F.round("liters", 2).alias("liters"),
            "amount_try",
            or_empty(to_lowercase(trimmed("fuel_type_raw"))).alias("fuel_name"),
        )
        .agg(
            *(
                expr(f"any(feed = '{feed}') AS {column}")
                for column, feed in presence_flags.items()
            )
        )
        .filter(
            "(in_sales_feed OR in_online_feed) AND NOT (in_sales_feed AND in_online_feed AND in_store)"
        )
        .withColumn("event_dt", from_ordinal_seconds(col("second")))
    )
