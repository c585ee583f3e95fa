"""Aggregate each vehicle's monthly fuel usage and evaluate it against its limits.

Litres and percentages are decimals throughout, so results do not depend on summation order.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc

from fleetfuel.functions.identifiers import clean_plate, has_plate
from fleetfuel.functions.text import to_lowercase
from fleetfuel.scaling.ordering import first_per_key
from fleetfuel.settings import DEFAULTS, Settings

VEHICLE_MONTH_KEY = ["year_month", "plate"]
# Maps each limit bucket to the litres column that counts against it.
BUCKET_LITERS = {
    "combined": "total_liters",
    "turpak": "turpak_liters",
    "cards": "cards_liters",
}
# Maps each provider's litres column to its source.
PROVIDER_SOURCES = {
    "turpak_liters": "turpak",
    "shell_liters": "shell_excel",
    "petrol_liters": "petrol",
}
# Minimum usage percentage for each status, most severe first.
STATUS_THRESHOLDS = {"EXCEEDED": 100, "CRITICAL": 90, "WARNING": 80}


def is_in_scope(settings: Settings = DEFAULTS) -> Column:
    """Return a predicate for passenger fleet events: any card sale, or a pump sale to the passenger group."""
    return F.expr("source != 'turpak'") | F.expr(
        "upper(replace(trim(group_name), ' ', '_'))"
    ).eqNullSafe(settings.passenger_group)


def filter_counted_events(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the events that count against limits, with plates normalized."""
    return events.filter(is_in_scope(settings) & has_plate("plate")).withColumn(
        "plate", clean_plate("plate")
    )


def compute_monthly_totals(
    events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate transaction count, sources, litres and spend per month and vehicle.

    This is a single aggregation, so it also works on a stream, and a skewed key (a pool vehicle with
    a large share of all events) is partially aggregated before the shuffle.
    """
    agg_exprs = [
        "count(*) AS tx_count",
        "array_join(sort_array(collect_set(source)), ', ') AS sources",
        "max(event_dt) AS last_event_dt",
        *(
            f"CAST(coalesce(sum(if(source = '{source}', liters, NULL)), 0) AS decimal(18,3)) AS {column}"
            for column, source in PROVIDER_SOURCES.items()
        ),
        "CAST(sum(liters) AS decimal(18,3)) AS total_liters",
        "CAST(sum(amount_try) AS decimal(18,2)) AS total_amount_try",
    ]
    # collect_set makes Spark sort by the grouping keys, which is fast only if the first key has high cardinality.
    # Streaming queries keep the key order stored in their checkpoints.
    group_keys = VEHICLE_MONTH_KEY if events.isStreaming else VEHICLE_MONTH_KEY[::-1]
    return (
        filter_counted_events(events, settings)
        .groupBy(group_keys)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr("year_month", "* EXCEPT (year_month)")
        .withColumn(
            "cards_liters",
            F.expr("CAST(shell_liters + petrol_liters AS decimal(18,3))"),
        )
    )


def merge_monthly_totals(
    additions: Iterable[DataFrame], retractions: Iterable[DataFrame]
) -> DataFrame:
    """Merge ``compute_monthly_totals`` results, subtracting ``retractions`` for events double-counted in ``additions``."""
    liter_columns = (*PROVIDER_SOURCES, "cards_liters", "total_liters")
    metric_types = {
        "tx_count": "bigint",
        **dict.fromkeys(liter_columns, "decimal(18,3)"),
        "total_amount_try": "decimal(18,2)",
    }
    deltas = [
        df.select(*VEHICLE_MONTH_KEY, "sources", "last_event_dt", *metric_types)
        for df in additions
    ]
    deltas += [
        df.selectExpr(
            *VEHICLE_MONTH_KEY, "NULL", "NULL", *(f"-{name}" for name in metric_types)
        )
        for df in retractions
    ]
    agg_exprs = [
        "array_join(sort_array(array_distinct(flatten(collect_set(split(sources, ', '))))), ', ') AS sources",
        "max(last_event_dt) AS last_event_dt",
        *(
            f"CAST(sum({name}) AS {data_type}) AS {name}"
            for name, data_type in metric_types.items()
        ),
    ]
    return (
        reduce(DataFrame.union, deltas)
        .groupBy(VEHICLE_MONTH_KEY)
        .agg(*map(F.expr, agg_exprs))
        .filter("tx_count > 0")
    )


def get_effective_limits(limits: DataFrame) -> DataFrame:
    """Deduplicate limits by normalized plate, keeping the latest row when a plate is stored in several spellings."""
    normalized = limits.withColumns(
        {"plate": clean_plate("plate"), "limit_mode": to_lowercase("limit_mode")}
    )
    return first_per_key(normalized, ["plate"], [desc("limit_id")]).selectExpr(
        "plate",
        "limit_mode",
        "unlimited",
        *(f"{bucket}_limit_liters" for bucket in BUCKET_LITERS),
    )


def join_limits(
    df: DataFrame, limits: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left join ``get_effective_limits`` output on normalized ``plate`` and fill in defaults. A stored 0 is preserved."""
    default_limit = f"CAST({settings.default_limit_liters} AS decimal(12,2))"
    fill_exprs = {
        f"{bucket}_limit_liters": f"coalesce({bucket}_limit_liters, {default_limit})"
        for bucket in BUCKET_LITERS
    }
    fill_exprs |= {
        "limit_mode": "coalesce(nullif(limit_mode, ''), 'combined')",
        "unlimited": "coalesce(unlimited, false)",
    }
    joined = df.join(limits, "plate", "left")
    return joined.withColumns(
        {column: F.expr(expr) for column, expr in fill_exprs.items()}
    )


def usage_pct(used: str, limit: str, decimals: int = 2) -> Column:
    """Return usage as a rounded percentage of the limit, or 0 if the limit is 0."""
    return F.expr(f"coalesce(round(try_divide(100 * {used}, {limit}), {decimals}), 0)")


def _status_sql(usage_column: str) -> str:
    when_clauses = " ".join(
        f"WHEN {usage_column} >= {threshold} THEN '{status}'"
        for status, threshold in STATUS_THRESHOLDS.items()
    )
    return f"CASE {when_clauses} ELSE 'OK' END"


def add_usage_status(totals_with_limits: DataFrame) -> DataFrame:
    """Add each bucket's remaining litres and usage percentage, and a status derived from the active buckets.

    In 'separate' mode the pump and card buckets are active; in any other mode the combined bucket is.
    """
    bucket_columns = {}
    for bucket, liters_column in BUCKET_LITERS.items():
        bucket_columns[f"{bucket}_remaining_liters"] = F.expr(
            f"round({bucket}_limit_liters - {liters_column}, 2)"
        )
        bucket_columns[f"{bucket}_usage_pct"] = usage_pct(
            liters_column, f"{bucket}_limit_liters"
        )
    return totals_with_limits.withColumns(bucket_columns).selectExpr(
        "*",
        """CASE WHEN unlimited THEN 0
                WHEN limit_mode = 'separate' THEN greatest(turpak_usage_pct, cards_usage_pct)
                ELSE combined_usage_pct END AS display_usage_pct""",
        """CASE WHEN unlimited THEN NULL
                WHEN limit_mode = 'separate' THEN least(turpak_remaining_liters, cards_remaining_liters)
                ELSE combined_remaining_liters END AS display_remaining_liters""",
        f"if(unlimited, 'UNLIMITED', {_status_sql('display_usage_pct')}) AS status",
        f"""CASE WHEN status IN ('OK', 'UNLIMITED') THEN NULL
                 WHEN limit_mode != 'separate' THEN 'combined'
                 WHEN status = {_status_sql("turpak_usage_pct")} THEN 'turpak'
                 ELSE 'cards' END AS worst_bucket""",
    )


def evaluate_limits(
    totals: DataFrame, limits: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join totals keyed by normalized plate to the stored ``limits``, then add usage and status."""
    return add_usage_status(join_limits(totals, get_effective_limits(limits), settings))


def build_monthly_summary(
    events: DataFrame, limits: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return totals, limits, usage and status for each vehicle and month in which it refuelled."""
    return evaluate_limits(compute_monthly_totals(events, settings), limits, settings)


def usage_display_order() -> list[Column]:
    """Return the sort order for displaying a month's vehicles."""
    return [desc("display_usage_pct"), desc("total_liters"), asc("plate")]
