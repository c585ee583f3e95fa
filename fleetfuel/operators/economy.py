"""Compute distance and fuel consumption from the odometer readings on refueling events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, zeroifnull

from fleetfuel.functions.identifiers import clean_plate, has_plate
from fleetfuel.functions.times import year_month
from fleetfuel.operators.duplicates import natural_key_rule, deduplicate_events
from fleetfuel.scaling.ordering import aggregate_preceding_slices, sort_into_slices


def _build_odometer_legs(refuelings: DataFrame) -> DataFrame:
    """Return the ``distance`` and ``liters`` since the previous reading, for every reading after a vehicle's first.

    A leg's liters are the difference of two running sums. To avoid skew from pool vehicles, refuelings are sorted
    into evenly sized slices, each seeded with the running sum and last reading of the preceding slices.
    """
    slice_keys = ["plate", "slice"]
    slice_window = Window.partitionBy(slice_keys).orderBy("place")
    sliced = sort_into_slices(
        refuelings, ["plate", "event_dt", "ingest_seq"]
    ).withColumn("filled", F.sum("liters").over(slice_window))
    reading = expr("if(odometer > 0, (place, odometer, filled), NULL)")

    def add_slice_offset(column: str) -> str:
        return f"if({column} IS NULL, NULL, ({column}.place, {column}.odometer, {column}.filled + earlier AS filled))"

    slice_offsets = (
        sliced.groupBy(slice_keys)
        .agg(F.sum("liters").alias("liters"), F.max(reading).alias("last"))
        .withColumn(
            "earlier",
            zeroifnull(aggregate_preceding_slices(F.sum("liters"), ["plate"])),
        )
        .select(
            *slice_keys,
            "earlier",
            aggregate_preceding_slices(
                F.max(expr(add_slice_offset("last"))), ["plate"]
            ).alias("carried"),
        )
    )
    return (
        sliced.filter("odometer > 0")
        .withColumn("before", lag(reading).over(slice_window))
        .join(slice_offsets, slice_keys)
        .withColumn("before", expr(f"coalesce({add_slice_offset('before')}, carried)"))
        .filter("before IS NOT NULL")
        .selectExpr(
            "plate",
            "event_dt",
            "odometer - before.odometer AS distance",
            "earlier + filled - before.filled AS liters",
        )
    )


def monthly_fuel_economy(events: DataFrame) -> DataFrame:
    """Aggregate the count, distance, liters and consumption of valid legs per vehicle and month, and count invalid legs.

    A leg spans two consecutive odometer readings, belongs to the month it ends in, and is valid only if the odometer
    increased. Refuelings without a reading count toward the enclosing leg. Refunds and duplicate Shell sales are
    excluded.
    """
    refuelings = deduplicate_events(events, natural_key_rule()).filter(
        has_plate("plate") & expr("liters > 0")
    )
    legs = _build_odometer_legs(
        refuelings.select(
            clean_plate("plate").alias("plate"),
            "event_dt",
            "ingest_seq",
            "liters",
            "odometer",
        )
    )
    agg_exprs = [
        "count_if(distance > 0) AS legs",
        "count_if(distance <= 0) AS bad_legs",
        "double(sum(greatest(distance, 0))) AS distance_km",
        "double(sum(if(distance > 0, liters, 0))) AS liters",
    ]
    monthly_totals = legs.groupBy(
        year_month(col("event_dt")).alias("year_month"), "plate"
    ).agg(*map(expr, agg_exprs))
    return monthly_totals.withColumn(
        "liters_per_100km", expr("try_divide(100 * liters, distance_km)")
    )
