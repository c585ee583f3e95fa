"""The pump sales archive: the latest version of every sale, with amounts, across all vehicle groups."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    trunc,
    when,
)

from fleetfuel.functions.identifiers import clean_plate, has_plate
from fleetfuel.functions.labels import archive_fuel_class
from fleetfuel.functions.numbers import (
    DISTANCE_TYPE,
    LITERS_TYPE,
    MONEY_TYPE,
    PRICE_TYPE,
    archive_number,
)
from fleetfuel.functions.reuse import ColumnSteps, built_once, derive_columns
from fleetfuel.functions.text import null_if_empty, trim_to_null
from fleetfuel.functions.times import moment, parse_time, year_month
from fleetfuel.operators.usage import is_in_scope
from fleetfuel.scaling.ordering import first_per_key, add_row_numbers
from fleetfuel.settings import DEFAULTS, Settings
from fleetfuel.sources.field_names import TURPAK_OPTIONAL, TURPAK_RAW
from fleetfuel.tables import EVENT_FIELDS, project

ARCHIVE_SOURCE = "turpak_full"
# Pump timestamps have no time zone and use this UTC offset all year.
ARCHIVE_OFFSET = "+03:00"
NO_GROUP = "Без группы"

_RAW_TIME_SQL = "coalesce(nullif(sale_begin, ''), nullif(sale_end, ''))"
# Together with the sale time, these raw fields form the fallback key for a sale without an id.
_KEY_FIELDS = (
    "license_plate_nr",
    "group_name",
    "volume",
    "total",
    "station_code",
    "id_unit_code",
)


def with_sale_keys(sales: DataFrame) -> DataFrame:
    """Add the ``event_key`` under which each raw pump sale is archived."""
    key_parts = [
        f"coalesce({_RAW_TIME_SQL}, string(load_date))",
        *(f"coalesce({name}, '')" for name in _KEY_FIELDS),
    ]
    hash_sql = f"'hash:' || sha2(to_json(array({', '.join(key_parts)})), 256)"
    return sales.selectExpr(
        "*",
        f"'{ARCHIVE_SOURCE}:' || coalesce(nullif(sale_id, ''), {hash_sql}) AS event_key",
    )


def reported_sale_time() -> Column:
    """Parse a raw pump sale's start time, or its end time if the start is missing; null if unparseable."""
    return parse_time(F.expr(_RAW_TIME_SQL))


def archive_time() -> Column:
    """Return the reported sale time, falling back to midnight of ``load_date`` so that no sale is dropped."""
    return coalesce(reported_sale_time(), col("load_date").cast("timestamp_ntz"))


@built_once
def _parse_steps() -> ColumnSteps:
    # Both factors keep ten decimals, so that their product is rounded only once.
    cost = archive_number("volume", "decimal(19,10)") * archive_number(
        "unit_price", "decimal(18,10)"
    )
    text_columns = {
        "external_id": "sale_id",
        "plate": "license_plate_nr",
        "fuel_type_raw": "product_name",
        "station_name": coalesce(null_if_empty("station_name"), "station_code"),
        "receipt_no": coalesce(null_if_empty("receipt_no"), "sale_id"),
        "card_no": "id_unit_code",
        "department_code": "fleet_code",
        **{
            column: column
            for column in (
                "station_code",
                "station_city",
                "card_type",
                "group_name",
                "sale_type",
            )
        },
    }
    parsed_columns = {
        "source": lit(ARCHIVE_SOURCE),
        "event_dt": archive_time(),
        "fuel_type_norm": archive_fuel_class("product_name"),
        "liters": archive_number("volume", LITERS_TYPE),
        "unit_price_try": archive_number("unit_price", PRICE_TYPE),
        "amount_try": coalesce(
            archive_number("total", MONEY_TYPE), cost.try_cast(MONEY_TYPE)
        ),
        "discount_try": archive_number("discount_try", MONEY_TYPE),
        "odometer": archive_number("odo_meter", DISTANCE_TYPE),
        **{column: trim_to_null(raw) for column, raw in text_columns.items()},
    }
    return [parsed_columns, {"year_month": year_month(col("event_dt"))}]


def parse_pump_sales(sales: DataFrame) -> DataFrame:
    """Add the archive columns to keyed pump sales. Strings are only trimmed, and missing values stay null."""
    present_columns = [
        column for column in (*TURPAK_RAW, *TURPAK_OPTIONAL) if column in sales.columns
    ]
    null_exprs = (
        f"string(NULL) AS {column}"
        for column in TURPAK_OPTIONAL
        if column not in present_columns
    )
    payload = f"to_json(struct({', '.join(present_columns)}), map('ignoreNullFields', 'false')) AS raw_payload"
    return derive_columns(sales.selectExpr("*", *null_exprs, payload), _parse_steps())


def build_archive(sales: DataFrame) -> DataFrame:
    """Build the archive from raw sales, deduplicating to the latest row per key before parsing."""
    return parse_pump_sales(
        first_per_key(with_sale_keys(sales), ["event_key"], [desc("ingest_seq")])
    )


def union_refuellings(events: DataFrame, archive: DataFrame) -> DataFrame:
    """Union pump sales from the archive with card sales from the event table, leaving their values unchanged.

    The event table's pump rows are excluded because the archive already has them, along with all other vehicle groups.
    """
    schema = f"ingest_seq bigint, {EVENT_FIELDS}"
    return project(archive, schema).union(
        project(events.filter("source IN ('shell_excel', 'petrol')"), schema)
    )


def daily_totals(refuellings: DataFrame) -> DataFrame:
    """Aggregate operations, vehicles, litres and amount per source and day, with month-to-date litres per source."""
    plate = when(has_plate("plate"), clean_plate("plate"))
    totals = refuellings.groupBy(
        "source", col("event_dt").cast("date").alias("event_date")
    ).agg(
        count("*").alias("operations"),
        count_distinct(plate).alias("vehicles"),
        F.expr("coalesce(sum(liters), 0) AS liters"),
        F.expr("coalesce(sum(amount_try), 0) AS amount_try"),
    )
    month_to_date = Window.partitionBy("source", trunc("event_date", "month")).orderBy(
        "event_date"
    )
    return totals.withColumn(
        "month_to_date_liters", F.sum("liters").over(month_to_date)
    )


def totals_by_group(archive: DataFrame, *period_columns: str) -> DataFrame:
    """Aggregate operations and litres per vehicle group and rank by litres, overall or per ``period_columns``."""
    totals = archive.groupBy(
        *period_columns, coalesce("group_name", lit(NO_GROUP)).alias("group_name")
    ).agg(
        count("*").alias("operations"),
        F.expr("round(coalesce(sum(liters), 0), 2) AS liters"),
    )
    return add_row_numbers(
        totals, period_columns, [desc("liters"), "group_name"], "rank_no"
    )


def period_totals(
    refuellings: DataFrame, start: datetime, end: datetime, group: str | None = None
) -> DataFrame:
    """Aggregate operations, vehicles, litres and amount over ``[start, end)``, optionally for a single ``group``.

    The result has one row per group and source, plus a subtotal row per group with source 'all'.
    """
    group_name = coalesce(null_if_empty("group_name"), lit(NO_GROUP))
    filtered = refuellings.filter(
        (col("event_dt") >= moment(start)) & (col("event_dt") < moment(end))
    )
    if group is not None:
        filtered = filtered.filter(group_name == group)
    per_raw_plate = filtered.groupBy(
        group_name.alias("group_name"), "source", "plate"
    ).agg(
        *map(
            F.expr,
            (
                "count(*) AS operations",
                "sum(liters) AS liters",
                "sum(amount_try) AS amount_try",
            ),
        )
    )
    return (
        per_raw_plate.withColumn("plate", null_if_empty(clean_plate("plate")))
        .withColumn("source", F.expr("explode(array(source, 'all'))"))
        .groupBy("source", "group_name")
        .agg(
            F.sum("operations").alias("operations"),
            count_distinct("plate").alias("vehicles"),
            *(
                F.expr(f"round(coalesce(sum({column}), 0), 2) AS {column}")
                for column in ("liters", "amount_try")
            ),
        )
    )


def daily_load_totals(sales: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Aggregate raw operations and litres per load date and vehicle group. Days without sales are zero-filled."""
    group = coalesce(trim_to_null("group_name"), lit(NO_GROUP)).alias("group_name")
    liters = F.round(F.sum(archive_number("volume", "decimal(18,4)")), 3).alias(
        "liters"
    )
    totals = (
        sales.filter(col("load_date").between(first_day, last_day))
        .groupBy("load_date", group)
        .agg(count("*").alias("operations"), liters)
    )
    date_spine = sales.sparkSession.sql(
        f"SELECT explode(sequence(DATE '{first_day}', DATE '{last_day}')) AS load_date"
    )
    return date_spine.join(totals, "load_date", "left").fillna(
        {"group_name": "", "operations": 0, "liters": 0}
    )


def compare_with_events(
    archive: DataFrame, events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the passenger group's pump sales between the archive and the event table.

    For each month, report both sides' totals and the number of sales whose id appears nowhere on the other side.
    """
    archived = archive.select(
        "external_id",
        "year_month",
        "liters",
        lit(True).alias("archived"),
        col("group_name")
        .eqNullSafe(settings.passenger_group.replace("_", " "))
        .alias("passenger"),
    )
    stored = events.filter("source = 'turpak'").select(
        trim_to_null("external_id"),
        "year_month",
        "liters",
        lit(False),
        is_in_scope(settings),
    )
    per_id = (
        archived.union(stored)
        .groupBy("external_id", "year_month", "archived", "passenger")
        .agg(count("*").alias("sales"), F.sum("liters").alias("liters"))
    )
    id_window = Window.partitionBy("external_id")
    is_unmatched = col("external_id").isNotNull() & (
        F.min("archived").over(id_window) == F.max("archived").over(id_window)
    )
    agg_exprs = {
        "archive_rows": "sum(if(archived, sales, 0))",
        "archive_liters": "round(coalesce(sum(if(archived, liters, 0)), 0), 2)",
        "stored_rows": "sum(if(archived, 0, sales))",
        "stored_liters": "round(coalesce(sum(if(archived, 0, liters)), 0), 2)",
        "missing_in_archive": "sum(if(one_sided AND NOT archived, sales, 0))",
        "missing_in_store": "sum(if(one_sided AND archived, sales, 0))",
    }
    return (
        per_id.withColumn("one_sided", is_unmatched)
        .filter("passenger")
        .groupBy("year_month")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
    )
