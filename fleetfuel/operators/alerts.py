"""Due, new and active alerts for vehicles that reach a usage threshold of their fuel limit."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, format_string, zeroifnull

from fleetfuel.functions.labels import bucket_label
from fleetfuel.functions.times import moment
from fleetfuel.operators.usage import (
    BUCKET_LITERS,
    join_limits,
    filter_counted_events,
    get_effective_limits,
    usage_pct,
)
from fleetfuel.scaling.ordering import (
    aggregate_preceding_slices,
    first_per_key,
    sort_into_slices,
)
from fleetfuel.scaling.placement import explode_without_recompute
from fleetfuel.settings import DEFAULTS, Settings

STATE_KEY = ["year_month", "plate", "limit_bucket"]
ALERT_KEY = [*STATE_KEY, "threshold_pct"]

# Format strings for the lines of an alert message.
MESSAGE_LINES = (
    "⛽ Лимит топлива: %s",
    "Контур лимита: %s",
    "Месяц: %s",
    "Порог: %s%%",
    "Текущий расход: %s%%",
    "Остаток: %s л",
    "Статус: %s",
)


def _explode_active_buckets(df: DataFrame, **metrics: str) -> DataFrame:
    """Return one row per active bucket of each vehicle that has a limit.

    Each metric is a SQL template in which {bucket} is the bucket name and {liters} is its litres column.
    """

    def build_struct_sql(bucket: str) -> str:
        placeholders = {"bucket": bucket, "liters": BUCKET_LITERS[bucket]}
        fields = (
            f"{template.format(**placeholders)} AS {name}"
            for name, template in metrics.items()
        )
        return f"struct('{bucket}' AS limit_bucket, {', '.join(fields)})"

    buckets_sql = f"if(limit_mode = 'separate', array({build_struct_sql('turpak')}, {build_struct_sql('cards')}), array({build_struct_sql('combined')}))"
    return df.filter("NOT unlimited").selectExpr("*", f"inline({buckets_sql})")


def _filter_thresholds_sql(condition: str, settings: Settings) -> str:
    thresholds = ", ".join(map(str, sorted(set(settings.alert_thresholds))))
    return f"filter(CAST(array({thresholds}) AS array<int>), threshold -> {condition})"


def active_buckets(summary: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per vehicle, month and active bucket, with its usage metrics and ``reached`` thresholds."""
    buckets = _explode_active_buckets(
        summary,
        usage_pct="{bucket}_usage_pct",
        remaining_liters="{bucket}_remaining_liters",
        limit_liters="{bucket}_limit_liters",
        consumed_liters="{liters}",
    )
    return buckets.withColumn(
        "reached", F.expr(_filter_thresholds_sql("usage_pct >= threshold", settings))
    )


def due_alerts(summary: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per threshold that an active bucket has reached. ``status`` is per vehicle, not per bucket."""
    buckets = active_buckets(summary, settings).withColumn(
        "limit_bucket_label", bucket_label(col("limit_bucket"))
    )
    return explode_without_recompute(
        buckets, "reached", "threshold_no", "threshold_pct"
    ).drop("threshold_no")


def exclude_known_alerts(alerts: DataFrame, known_alerts: DataFrame) -> DataFrame:
    """Return the alerts whose key (month, plate, bucket, threshold) is not in ``known_alerts``."""
    return alerts.join(known_alerts, ALERT_KEY, "left_anti")


def alert_message() -> Column:
    """Format the notification text for a due alert."""
    return format_string(
        "\n".join(MESSAGE_LINES),
        "plate",
        "limit_bucket_label",
        "year_month",
        "threshold_pct",
        F.expr("string(CAST(usage_pct AS decimal(38,2)))"),
        F.expr("string(CAST(remaining_liters AS decimal(38,2)))"),
        "status",
    )


def next_alert_state(
    summary: DataFrame, state: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the currently active alerts. Existing ones carry over their id, first trigger and maximum threshold."""
    now = moment(as_of)
    previous_state = first_per_key(state, STATE_KEY, [desc("state_id")]).select(
        *STATE_KEY,
        "state_id",
        "first_threshold_pct",
        "max_threshold_pct",
        "first_triggered_at",
    )
    active = active_buckets(summary, settings).filter("size(reached) > 0")
    return active.join(previous_state, STATE_KEY, "left").withColumns(
        {
            "first_threshold_pct": F.expr(
                "coalesce(first_threshold_pct, array_min(reached))"
            ),
            "max_threshold_pct": F.expr(
                "greatest(max_threshold_pct, array_max(reached))"
            ),
            "first_triggered_at": coalesce("first_triggered_at", now),
            "last_seen_at": now,
        }
    )


def alert_priority_order() -> list[Column]:
    """Return the sort order for displaying a month's active alerts."""
    return [
        *map(desc, ("max_threshold_pct", "usage_pct", "consumed_liters")),
        asc("plate"),
        asc("limit_bucket"),
    ]


def _with_running_liters(
    events: DataFrame, limits: DataFrame, settings: Settings
) -> DataFrame:
    """Return each counted event with its limits, its litres per bucket and their month-to-date ``running_`` totals.

    The totals are computed over evenly sized slices of the sorted events, and the limits are joined to one row per
    vehicle, month and slice. This avoids skew by spreading a pool vehicle's month across many tasks.
    """
    vehicle_month = ["plate", "year_month"]
    liter_exprs = {
        "total_liters": "liters",
        "turpak_liters": "if(source = 'turpak', liters, NULL)",
        "cards_liters": "if(source IN ('shell_excel', 'petrol'), liters, NULL)",
    }
    counted_events = filter_counted_events(events, settings).selectExpr(
        *vehicle_month,
        "event_dt",
        "ingest_seq",
        *(f"{expr} AS {column}" for column, expr in liter_exprs.items()),
    )
    sliced = sort_into_slices(
        counted_events, [*vehicle_month, "event_dt", "ingest_seq"]
    )

    slice_key = [*vehicle_month, "slice"]
    slice_offsets = (
        sliced.groupBy(slice_key)
        .agg(*(F.sum(column).alias(column) for column in liter_exprs))
        .select(
            *slice_key,
            *(
                aggregate_preceding_slices(F.sum(column), vehicle_month).alias(
                    f"carried_{column}"
                )
                for column in liter_exprs
            ),
        )
    )
    running_window = (
        Window.partitionBy(slice_key)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sliced.join(
        join_limits(slice_offsets, get_effective_limits(limits), settings), slice_key
    ).withColumns(
        {
            f"running_{column}": F.sum(column).over(running_window)
            + zeroifnull(f"carried_{column}")
            for column in liter_exprs
        }
    )


def threshold_crossings(
    events: DataFrame, limits: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first event that reached each threshold, per vehicle, month and bucket."""
    running_usage = _explode_active_buckets(
        _with_running_liters(events, limits, settings),
        consumed_liters="running_{liters}",
        consumed_before="running_{liters} - {liters}",
        limit_liters="{bucket}_limit_liters",
    )
    # Prefilter in floating point, with a safety margin, to skip the exact decimal divisions for most events.
    candidates = running_usage.filter(
        f"""try_divide(100 * double(consumed_liters), limit_liters) > {min(settings.alert_thresholds) - 1}
        AND try_divide(100 * double(consumed_before), limit_liters) < {max(settings.alert_thresholds) + 1}"""
    )
    with_usage_pct = candidates.withColumns(
        {
            "usage_pct": usage_pct("consumed_liters", "limit_liters"),
            "usage_before": usage_pct("consumed_before", "limit_liters"),
        }
    )
    crossed_sql = _filter_thresholds_sql(
        "usage_before < threshold AND threshold <= usage_pct", settings
    )
    crossings = with_usage_pct.selectExpr(
        *STATE_KEY,
        f"explode({crossed_sql}) AS threshold_pct",
        "ingest_seq",
        "event_dt AS crossed_at",
        "consumed_liters",
        "usage_pct",
    )
    return first_per_key(crossings, ALERT_KEY, ["crossed_at", "ingest_seq"])


def with_sent_at(alerts: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Add ``sent_at`` from the alert log; null for an alert that was never sent."""
    return alerts.join(
        alert_log.groupBy(ALERT_KEY).agg(F.min("sent_at").alias("sent_at")),
        ALERT_KEY,
        "left",
    )
