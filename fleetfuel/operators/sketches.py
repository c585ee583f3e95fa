"""Approximate statistics from sketches, whose size does not depend on the number of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from fleetfuel.functions.identifiers import clean_plate, has_plate

# Quantile rank error is about 1/5,000 of a group's rows; distinct counts have a standard error below 1 percent.
_QUANTILE_ACCURACY = 5000
_DISTINCT_COUNT_BITS = 14


def compute_fill_size_percentiles(events: DataFrame) -> DataFrame:
    """Return the exact refuelling count and the approximate p50, p90 and p99 litres per month and source."""
    quantiles = percentile_approx(
        col("liters").cast("double"), [0.5, 0.9, 0.99], _QUANTILE_ACCURACY
    )
    per_source = events.groupBy("year_month", "source").agg(
        count("*").alias("fills"), quantiles.alias("quantiles")
    )
    percentile_exprs = (
        f"CAST(quantiles[{index}] AS decimal(12,3)) AS p{pct}_liters"
        for index, pct in enumerate((50, 90, 99))
    )
    return per_source.selectExpr("year_month", "source", "fills", *percentile_exprs)


def estimate_active_vehicles(refuellings: DataFrame) -> DataFrame:
    """Count transactions and estimate distinct vehicles per month and source, labelling totals over either as 'all'.

    HyperLogLog sketches are built once from the rows, then merged to produce the totals.
    """
    sketches = (
        refuellings.filter(has_plate("plate"))
        .groupBy("year_month", "source")
        .agg(
            count("*").alias("operations"),
            hll_sketch_agg(clean_plate("plate"), _DISTINCT_COUNT_BITS).alias("plates"),
        )
    )
    return (
        sketches.cube("year_month", "source")
        .agg(
            F.sum("operations").alias("operations"),
            hll_sketch_estimate(hll_union_agg("plates")).alias("vehicles"),
        )
        .fillna("all")
    )
