"""Normalize provider sales into keyed events, and validate and filter those events."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, concat, expr, lit, when

from fleetfuel.functions.identifiers import card_number, clean_plate, digest
from fleetfuel.functions.labels import feed_fuel_class, lookup_value
from fleetfuel.functions.numbers import (
    DISTANCE_TYPE,
    LITERS_TYPE,
    MONEY_TYPE,
    PRICE_TYPE,
    feed_number,
    zero_if_null,
)
from fleetfuel.functions.reuse import ColumnSteps, built_once, derive_columns
from fleetfuel.functions.text import or_empty, trimmed
from fleetfuel.functions.times import moment, parse_time, year_month
from fleetfuel.scaling.placement import filter_without_pushdown

TEXT_FIELDS = (
    "external_id",
    "fuel_type_raw",
    "station_code",
    "station_name",
    "station_city",
    "receipt_no",
    "card_no",
    "card_type",
    "group_name",
    "sale_type",
    "department_code",
)
NUMBER_FIELDS = {
    "liters": LITERS_TYPE,
    "unit_price_try": PRICE_TYPE,
    "amount_try": MONEY_TYPE,
    "discount_try": MONEY_TYPE,
    "odometer": DISTANCE_TYPE,
}
SALE_FIELDS = ("event_dt", "plate", *TEXT_FIELDS, *NUMBER_FIELDS)
MONEY_FIELDS = ("unit_price_try", "amount_try", "discount_try")

# Uniquely identifies a stored row, even when sequence numbers were assigned externally.
EVENT_ROW_KEY = ["ingest_seq", "event_key"]
# Ingestion order. When events share a key, only the first is stored.
RESPONSE_ORDER = ("response_id", "event_dt", "plate", "sale_no")
FILE_ORDER = ("file_id", "event_dt", "plate", "row_no")


@dataclass(frozen=True)
class ProviderLayout:
    """A provider's record layout, defining the source name and event key for its sales."""

    name: str
    source: str
    id_prefix: str | None
    hash_prefix: str
    hashed: tuple[str, ...]

    def event_key(self) -> Column:
        """Build the key from the provider's ID if it has a reliable one, otherwise from a hash of the business fields."""
        hash_key = concat(
            lit(self.hash_prefix),
            digest(*(expr(f"string({column})") for column in self.hashed)),
        )
        if self.id_prefix is None:
            return hash_key
        return coalesce(
            expr(f"'{self.id_prefix}' || nullif(external_id, '')"), hash_key
        )


SHELL_LAYOUT = ProviderLayout(
    name="shell",
    source="shell_excel",
    id_prefix=None,
    hash_prefix="shell:",
    hashed=(
        "event_dt",
        "plate",
        "fuel_type_raw",
        "liters",
        "amount_try",
        "station_name",
        "card_no",
    ),
)
PETROL_FLAT_LAYOUT = ProviderLayout(
    name="petrol_flat",
    source="petrol",
    id_prefix="petrol:",
    hash_prefix="petrol_hash:",
    hashed=("event_dt", "plate", "liters", "amount_try", "receipt_no", "station_name"),
)
PETROL_API_LAYOUT = ProviderLayout(
    name="petrol_api",
    source="petrol",
    id_prefix="petrol:",
    hash_prefix="petrol_api_hash:",
    hashed=(
        "event_dt",
        "plate",
        "fuel_type_raw",
        "liters",
        "amount_try",
        "station_code",
        "receipt_no",
    ),
)
TURPAK_LAYOUT = ProviderLayout(
    name="turpak",
    source="turpak",
    id_prefix="turpak:",
    hash_prefix="turpak_hash:",
    hashed=("event_dt", "plate", "liters", "amount_try", "station_code", "group_name"),
)


@built_once
def _cleaning_steps() -> ColumnSteps:
    layout_name = col("layout")
    cleaned = {column: or_empty(trimmed(column)) for column in TEXT_FIELDS}
    cleaned |= {
        column: zero_if_null(feed_number(column, dtype), dtype)
        for column, dtype in NUMBER_FIELDS.items()
    }
    cleaned |= {
        "event_dt": parse_time("event_dt"),
        "plate": clean_plate("plate"),
        "card_no": when(
            layout_name == SHELL_LAYOUT.name, card_number("card_no")
        ).otherwise(cleaned["card_no"]),
    }
    return [cleaned]


@built_once
def _event_key_steps(*layouts: ProviderLayout) -> ColumnSteps:
    layout_name = col("layout")
    derived = {
        "source": lookup_value(
            layout_name, {layout.name: layout.source for layout in layouts}
        ),
        "event_key": coalesce(
            *(
                when(layout_name == layout.name, layout.event_key())
                for layout in layouts
            )
        ),
        "year_month": year_month(col("event_dt")),
        "fuel_type_norm": when(layout_name == TURPAK_LAYOUT.name, "diesel").otherwise(
            feed_fuel_class("fuel_type_raw")
        ),
        "reject_reason": expr("""CASE WHEN event_dt IS NULL THEN 'no_time'
                    WHEN plate = '' THEN 'no_plate'
                    WHEN liters <= 0 THEN 'no_liters' END"""),
    }
    return [derived]


def to_events(sales: DataFrame, layouts: Sequence[ProviderLayout]) -> DataFrame:
    """Clean, cast and assign keys to sales. Expects ``SALE_FIELDS`` as strings and a ``layout`` name column.

    No rows are dropped: ``reject_reason`` gives the validation failure and is null for valid events.
    """
    return derive_columns(sales, [*_cleaning_steps(), *_event_key_steps(*layouts)])


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events with a timestamp, a plate and positive liters. This excludes refunds."""
    return filter_without_pushdown(events, "reject_reason IS NULL")


def zero_pump_amounts(events: DataFrame) -> DataFrame:
    """Zero the monetary columns of in-house pump events, which track liters only. ``changed`` flags modified rows."""
    has_nonzero_amount = " OR ".join(f"{column} != 0" for column in MONEY_FIELDS)
    zeroed = {
        column: expr(
            f"if(source = 'turpak', CAST(0 AS {NUMBER_FIELDS[column]}), {column})"
        )
        for column in MONEY_FIELDS
    }
    return events.withColumns(
        {"changed": expr(f"source = 'turpak' AND ({has_nonzero_amount})"), **zeroed}
    )


def filter_by_months(df: DataFrame, months: Collection[str] | None) -> DataFrame:
    """Filter to the given yyyy-MM months, or return all rows if None. Enables partition pruning on stored tables."""
    if isinstance(months, str):
        raise TypeError(f"expected a collection of months, not the text {months!r}")
    return df if months is None else df.filter(col("year_month").isin(*months))


def filter_by_months_of(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter to the months present in ``reference_df``. Enables dynamic partition pruning on stored tables."""
    # One row per month is small enough to broadcast. Spark only plans dynamic partition pruning if this side has a filter.
    months = reference_df.filter("year_month >= ''").select("year_month").distinct()
    return df.join(broadcast(months), "year_month", "left_semi")


def distinct_months(df: DataFrame) -> list[str]:
    """Return the sorted distinct months. The result is small enough to collect regardless of the row count."""
    return sorted(
        row.year_month for row in df.select("year_month").distinct().collect()
    )


def filter_events(
    events: DataFrame,
    months: Collection[str] | None = None,
    plate: str | None = None,
    source: str | None = None,
    between: tuple[datetime, datetime] | None = None,
) -> DataFrame:
    """Filter events by month, normalized plate, source or inclusive time range."""
    events = filter_by_months(events, months)
    if source is not None:
        events = events.filter(col("source") == source)
    if between is not None:
        events = events.filter(col("event_dt").between(*map(moment, between)))
    if plate is not None:
        events = events.filter(clean_plate("plate") == clean_plate(lit(plate)))
    return events
