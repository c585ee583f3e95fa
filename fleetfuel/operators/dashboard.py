"""Lists and metrics for the management dashboard, derived from the monthly summary."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lit,
    when,
)

from fleetfuel.functions.arrays import string_array_literal
from fleetfuel.functions.identifiers import clean_plate
from fleetfuel.functions.labels import UNKNOWN_LABEL, bucket_label, mode_label
from fleetfuel.functions.text import to_lowercase, trim_to_null, trimmed
from fleetfuel.operators.alerts import alert_priority_order
from fleetfuel.operators.duplicates import fingerprint_rule, deduplicate_events
from fleetfuel.operators.events import filter_by_months
from fleetfuel.operators.roster import PERSON_COLUMNS, join_nearest_roster
from fleetfuel.operators.usage import (
    BUCKET_LITERS,
    PROVIDER_SOURCES,
    join_limits,
    get_effective_limits,
    build_monthly_summary,
    compute_monthly_totals,
    add_usage_status,
    usage_pct,
)
from fleetfuel.scaling.ordering import first_per_key, top_per_group
from fleetfuel.scaling.placement import filter_without_pushdown
from fleetfuel.scratch import materialize
from fleetfuel.settings import DEFAULTS, Settings

NO_RUNS = "Нет запусков"

# Searchable columns for each list.
SEARCH_COLUMNS = {
    "vehicles": (
        "plate",
        *PERSON_COLUMNS,
        "vehicle_model",
        "sources",
        "status",
        "mode_label",
    ),
    "alerts": ("plate", *PERSON_COLUMNS, "limit_bucket_label", "status"),
    "limits": ("plate", *PERSON_COLUMNS),
}

_NEAR_LIMIT_AGG = (
    "count_if(status IN ('WARNING', 'CRITICAL', 'EXCEEDED')) AS near_limit"
)
_EXCEEDED_AGG = "count_if(status = 'EXCEEDED') AS exceeded"


def vehicle_list(
    events: DataFrame,
    limits: DataFrame,
    roster: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the monthly summary with Shell rows deduplicated, adding each vehicle's user and limit mode label."""
    summary = build_monthly_summary(
        deduplicate_events(events, fingerprint_rule()), limits, settings
    )
    enriched = join_nearest_roster(
        summary, roster, [*PERSON_COLUMNS, "vehicle_model", "roster_date"]
    )
    return enriched.withColumn(
        "mode_label", mode_label(col("limit_mode"), col("unlimited"))
    )


def alert_list(
    alert_state: DataFrame, roster: DataFrame, limit: int | None = None
) -> DataFrame:
    """Return active alerts with bucket label and user. If ``limit`` is set, rank by priority and keep the top N per month."""
    if limit is not None:
        alert_state = top_per_group(
            alert_state, ["year_month"], [*alert_priority_order(), "state_id"], limit
        )
    return join_nearest_roster(alert_state, roster, PERSON_COLUMNS).withColumn(
        "limit_bucket_label", bucket_label(col("limit_bucket"))
    )


def known_plates(events: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the distinct normalized plates in events or limits. Each raw value is normalized only once."""
    raw_plates = events.select("plate").union(limits.select("plate")).distinct()
    return filter_without_pushdown(
        raw_plates.select(clean_plate("plate").alias("plate")), "plate != ''"
    ).distinct()


def _limits_with_usage(
    events: DataFrame, limits: DataFrame, month: str, settings: Settings
) -> DataFrame:
    metric_columns = [
        *PROVIDER_SOURCES,
        "cards_liters",
        "total_liters",
        *(f"{bucket}_usage_pct" for bucket in BUCKET_LITERS),
    ]
    usage = add_usage_status(
        join_limits(
            compute_monthly_totals(filter_by_months(events, [month]), settings),
            limits,
            settings,
        )
    ).select("plate", "last_event_dt", "status", "worst_bucket", *metric_columns)
    display_limits = {
        f"{bucket}_limit_liters": expr(
            f"coalesce(nullif({bucket}_limit_liters, 0), {settings.default_limit_liters})"
        )
        for bucket in BUCKET_LITERS
    }
    return (
        join_limits(known_plates(events, limits), limits, settings)
        .withColumns({"year_month": lit(month), **display_limits})
        .join(usage, "plate", "left")
        .fillna({"status": "OK", **dict.fromkeys(metric_columns, 0)})
    )


def limit_list(
    events: DataFrame,
    limits: DataFrame,
    roster: DataFrame,
    month: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return every known vehicle with its limits, its usage for the month and its user.

    Vehicles without usage show zeros and 'OK'. A limit of 0 is displayed as the default, the initial value for editing.
    """
    vehicles = _limits_with_usage(events, get_effective_limits(limits), month, settings)
    return join_nearest_roster(vehicles, roster, [*PERSON_COLUMNS, "roster_date"])


def search_lists(
    events: DataFrame,
    limits: DataFrame,
    alert_state: DataFrame,
    roster: DataFrame,
    search_text: str,
    month: str,
    status: str | None = None,
    mode: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a case-insensitive substring search over the vehicle list, the alert list and one month's limit list.

    ``status`` filters the vehicles and ``mode`` filters the limits, with 'unlimited' overriding the other modes.
    The lists share computation: effective limits are resolved once, events are aggregated once (except for the
    Shell rows, which must be deduplicated), and the three lists are unioned before a single roster join.
    """
    rule = fingerprint_rule()
    subtotals = events.groupBy("year_month", "plate", "source", "group_name").agg(
        *map(
            expr,
            (
                "max(event_dt) AS event_dt",
                "sum(liters) AS liters",
                "sum(amount_try) AS amount_try",
            ),
        )
    )
    subtotals = materialize(subtotals, "subtotals")
    limits = materialize(get_effective_limits(limits), "limits")
    deduplicated = first_per_key(
        events.filter(rule.applies), rule.identity, rule.preference
    ).select(subtotals.columns)
    totals = compute_monthly_totals(
        subtotals.filter(~rule.applies).union(deduplicated), settings
    )
    vehicles = add_usage_status(join_limits(totals, limits, settings))
    limit_usage = _limits_with_usage(subtotals, limits, month, settings)
    if status is not None:
        vehicles = vehicles.filter(col("status") == status)
    if mode is not None:
        limit_usage = limit_usage.filter(
            expr("if(unlimited, 'unlimited', limit_mode)") == mode
        )

    common_columns = (
        "year_month",
        "plate",
        "status",
        "last_event_dt",
        "limit_mode",
        "unlimited",
    )
    combined = (
        vehicles.selectExpr(
            *common_columns, "'vehicles' AS list_name", "'' AS limit_bucket", "sources"
        )
        .union(
            alert_state.selectExpr(*common_columns, "'alerts'", "limit_bucket", "NULL")
        )
        .union(limit_usage.selectExpr(*common_columns, "'limits'", "''", "NULL"))
    )
    labels = {
        "mode_label": mode_label(col("limit_mode"), col("unlimited")),
        "limit_bucket_label": bucket_label(col("limit_bucket")),
    }
    search_fields = coalesce(
        *(
            when(col("list_name") == name, array(*columns))
            for name, columns in SEARCH_COLUMNS.items()
        )
    )
    is_match = to_lowercase(array_join(search_fields, " ", "")).contains(
        to_lowercase(trimmed(lit(search_text)))
    )
    return (
        join_nearest_roster(combined, roster, [*PERSON_COLUMNS, "vehicle_model"])
        .withColumns(labels)
        .filter(is_match)
    )


def fleet_metrics(summary: DataFrame) -> DataFrame:
    """Aggregate fleet liters, limits and vehicle counts per month. Each status count includes more severe statuses."""
    agg_exprs = [
        "count(*) AS vehicles",
        *(
            f"CAST(sum({column}) AS decimal(20,3)) AS {column}"
            for column in ("total_liters", *PROVIDER_SOURCES)
        ),
        _NEAR_LIMIT_AGG,
        "count_if(status IN ('CRITICAL', 'EXCEEDED')) AS critical",
        _EXCEEDED_AGG,
        "CAST(sum(combined_limit_liters) AS decimal(20,2)) AS limit_liters",
    ]
    metrics = summary.groupBy("year_month").agg(*map(expr, agg_exprs))
    return metrics.withColumn(
        "utilization_pct", usage_pct("total_liters", "limit_liters", decimals=0)
    )


def largest_consumers(summary: DataFrame, limit: int = 8) -> DataFrame:
    """Return each month's top consumers among vehicles that have a fuel limit.

    ``share_pct`` is a vehicle's bar length relative to the top consumer's, floored at 3 to keep the bar visible.
    """
    order_by = [desc("total_liters"), desc("display_usage_pct"), asc("plate")]
    top_consumers = top_per_group(
        summary.filter("NOT unlimited"), ["year_month"], order_by, limit
    )
    liters = col("total_liters").cast("double")
    max_liters = greatest(
        F.max(liters).over(Window.partitionBy("year_month")), lit(1.0)
    )
    return top_consumers.withColumn(
        "share_pct", greatest(100 * liters / max_liters, lit(3.0))
    )


def usage_by_directorate(summary: DataFrame, roster: DataFrame) -> DataFrame:
    """Aggregate vehicles, liters, spend and overruns per month and directorate. Each vehicle has exactly one directorate."""
    directorate = coalesce(trim_to_null("directorate"), lit(UNKNOWN_LABEL)).alias(
        "directorate"
    )
    agg_exprs = [
        "count(*) AS vehicles",
        "sum(total_liters) AS total_liters",
        "sum(total_amount_try) AS total_amount_try",
        _NEAR_LIMIT_AGG,
        _EXCEEDED_AGG,
        "sum(greatest(-display_remaining_liters, 0)) AS overrun_liters",
        "min_by(plate, (-total_liters, plate)) AS top_plate",
    ]
    return (
        join_nearest_roster(summary, roster, ["directorate"])
        .groupBy("year_month", directorate)
        .agg(*map(expr, agg_exprs))
    )


def source_health(runs: DataFrame) -> DataFrame:
    """Return each provider's most recently started run, or a 'no_data' placeholder if it has none."""
    sources = list(PROVIDER_SOURCES.values())
    provider_runs = runs.filter(col("source").isin(sources)).selectExpr(
        "source",
        "status",
        "rows_loaded",
        "coalesce(finished_at, started_at) AS last_sync",
        "coalesce(detail, '') AS detail",
        "started_at",
        "run_id",
    )
    placeholders = runs.sparkSession.tvf.explode(
        string_array_literal(sources)
    ).selectExpr(
        "col AS source",
        "'no_data' AS status",
        "0 AS rows_loaded",
        f"'{NO_RUNS}' AS detail",
    )
    candidates = provider_runs.unionByName(placeholders, allowMissingColumns=True)
    return first_per_key(candidates, ["source"], [desc("started_at"), desc("run_id")])
