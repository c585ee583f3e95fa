"""Process any number of consecutive load cycles in a single batch instead of sequentially.

A row is valid from the cycle that loaded it, ``born_at``, until the cycle in which a preferred duplicate replaced it,
``removed_at``. Previously stored rows have a null ``born_at``. Counts and usage after each cycle are then running
sums of these inserts and deletes, with the number of steps bounded by the number of scheduled cycles.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fleetfuel.functions.arrays import string_array_literal
from fleetfuel.functions.labels import lookup_value
from fleetfuel.functions.times import moment, month_of, year_month
from fleetfuel.operators.alerts import STATE_KEY, active_buckets
from fleetfuel.operators.duplicates import is_shell_source, natural_key_rule
from fleetfuel.operators.events import EVENT_ROW_KEY, filter_by_months
from fleetfuel.operators.usage import filter_counted_events, evaluate_limits
from fleetfuel.scratch import materialize
from fleetfuel.settings import DEFAULTS, Settings
from fleetfuel.sources.responses import FEED_SOURCES

# Columns of an inserted or deleted row that the running sums require.
_MOVEMENT_COLUMNS = ["source", "year_month", "plate", "group_name", "liters", "born_at"]


def get_cycle_time(timestamp: Column, settings: Settings = DEFAULTS) -> Column:
    """Return the latest scheduled cycle time at or before ``timestamp``."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    hours = [max(settings.cycle_hours) - 24, *settings.cycle_hours]
    cycle_starts = [midnight + expr(f"INTERVAL {hour} HOURS") for hour in hours]
    return greatest(*(when(start <= timestamp, start) for start in cycle_starts))


def find_removed_duplicates(events: DataFrame, first_cycle: datetime) -> DataFrame:
    """Return the Shell rows removed by natural key deduplication.

    ``removed_at`` is the first cycle in which both the row and a preferred duplicate exist. Among equally complete
    duplicates the oldest is preferred, so only the oldest at each preference level can replace another row or
    remain after its own cycle. Each sale is reduced to these candidates before the shuffle, however many duplicates
    it has. Unique sales are filtered out first by counting key hashes; hash collisions are resolved afterwards.
    """
    rule = natural_key_rule()
    *preference_columns, _ = rule.preference
    sales = events.filter(rule.applies).select(
        *EVENT_ROW_KEY,
        *_MOVEMENT_COLUMNS,
        struct(*rule.identity).alias("sale"),
        struct(*preference_columns).alias("kind"),
    )
    sales = sales.withColumns(
        {
            "sale_hash": xxhash64("sale"),
            "since": coalesce("born_at", moment(first_cycle)),
        }
    )
    duplicate_hashes = materialize(
        sales.groupBy("sale_hash").count().filter("count > 1").drop("count"),
        "repeated-hashes",
    )
    duplicates = materialize(
        sales.join(duplicate_hashes, "sale_hash", "left_semi"), "repeated-sales"
    )
    oldest = duplicates.groupBy("sale_hash", "sale", "kind").agg(
        F.min(struct(*EVENT_ROW_KEY, "since")).alias("row")
    )
    preferred_window = (
        Window.partitionBy("sale_hash", "sale")
        .orderBy("kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = oldest.select(
        "row.ingest_seq",
        "row.event_key",
        array(F.min("row.since").over(preferred_window)).alias("rival"),
    )
    joined = duplicates.dropna(subset=EVENT_ROW_KEY).join(
        candidates, EVENT_ROW_KEY, "left"
    )
    removed = joined.filter("rival IS NULL OR rival[0] IS NOT NULL")
    return removed.selectExpr(
        *EVENT_ROW_KEY, *_MOVEMENT_COLUMNS, "greatest(since, rival[0]) AS removed_at"
    )


def exclude_removed_events(events: DataFrame, removed: DataFrame) -> DataFrame:
    """Exclude the rows returned by ``find_removed_duplicates``. Regardless of their count, only Shell rows are shuffled."""
    is_shell = is_shell_source().eqNullSafe(True)
    return events.filter(~is_shell).unionByName(
        events.filter(is_shell).join(removed, EVENT_ROW_KEY, "left_anti")
    )


def build_event_changelog(events: DataFrame, removed: DataFrame) -> DataFrame:
    """Build a changelog of loaded events (``sign`` 1) and removed duplicates (-1), each effective at ``cycle_at``."""
    inserts = events.selectExpr(*_MOVEMENT_COLUMNS, "1 AS sign", "born_at AS cycle_at")
    return inserts.union(
        removed.selectExpr(*_MOVEMENT_COLUMNS, "-1 AS sign", "removed_at AS cycle_at")
    )


def last_cycle_of_month(cycles: Sequence[datetime]) -> Column:
    """Return the last entry of ``cycles`` that falls in each row's ``year_month``."""
    return lookup_value(
        col("year_month"), {month_of(cycle): str(cycle) for cycle in cycles}
    ).cast("timestamp_ntz")


def summarize_cycles(
    changelog: DataFrame,
    polls: DataFrame,
    cycles: Sequence[datetime],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarize each cycle and source: reload start time, response counts, net rows loaded and total rows stored."""
    deltas = (
        changelog.filter(col("source").isin(*FEED_SOURCES.values()))
        .groupBy("source", "year_month", "cycle_at")
        .agg(
            expr("sum(sign) AS added"),
            expr("sum(if(cycle_at = born_at, sign, 0)) AS loaded"),
            expr("sum(if(cycle_at = born_at, sign * liters, 0)) AS liters"),
        )
    )
    response_counts = polls.groupBy("source", "cycle_at").agg(
        expr("count(*) AS responses"), expr("count(failure) AS failed")
    )
    scheduled_runs = changelog.sparkSession.tvf.explode(
        string_array_literal(map(str, cycles))
    ).select(
        expr("CAST(col AS timestamp_ntz) AS cycle_at"),
        explode(string_array_literal(FEED_SOURCES.values())).alias("source"),
    )
    cycle_month = year_month(col("cycle_at"))
    runs = scheduled_runs.unionByName(
        response_counts, allowMissingColumns=True
    ).withColumn("year_month", cycle_month)
    prior_row_count_sql = (
        "sum(added) OVER (PARTITION BY source, year_month ORDER BY cycle_at) - added"
    )
    metric_aliases = {
        "responses": "responses",
        "failed": "failed",
        "loaded": "rows_loaded",
        "liters": "liters_loaded",
    }
    return (
        deltas.unionByName(runs, allowMissingColumns=True)
        .groupBy("source", "year_month", "cycle_at")
        .agg(
            *(
                zeroifnull(F.sum(column)).alias(column)
                for column in ("added", *metric_aliases)
            )
        )
        .withColumn(
            "had_rows",
            (col("year_month") == cycle_month) & (expr(prior_row_count_sql) > 0),
        )
        .groupBy("source", "cycle_at")
        .agg(
            expr("any(had_rows) AS had_rows"),
            expr("sum(added) AS added"),
            *(F.sum(column).alias(name) for column, name in metric_aliases.items()),
        )
        .selectExpr(
            "cycle_at",
            "source",
            f"""if(had_rows, cycle_at - INTERVAL {settings.lookback_days} DAYS,
                   CAST(trunc(date(cycle_at), 'month') AS timestamp_ntz)) AS reload_from""",
            *metric_aliases.values(),
            "sum(added) OVER (PARTITION BY source ORDER BY cycle_at) AS stored_rows",
        )
        .filter("cycle_at IS NOT NULL")
    )


def compute_usage_by_cycle(
    changelog: DataFrame,
    limits: DataFrame,
    cycles: Sequence[datetime],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate each vehicle's usage against its limits after a month's first cycle and each later one that changed it."""
    source_filters = {
        "total_liters": "true",
        "turpak_liters": "source = 'turpak'",
        "cards_liters": "source IN ('shell_excel', 'petrol')",
    }
    deltas = (
        filter_counted_events(
            filter_by_months(changelog, set(map(month_of, cycles))), settings
        )
        .withColumn("cycle_at", greatest("cycle_at", last_cycle_of_month(cycles[::-1])))
        .filter(year_month(col("cycle_at")) == col("year_month"))
        .groupBy("plate", "year_month", "cycle_at")
        .agg(
            *(
                expr(f"sum(if({condition}, sign * liters, 0)) AS {column}")
                for column, condition in source_filters.items()
            )
        )
    )
    cumulative_window = Window.partitionBy("plate", "year_month").orderBy("cycle_at")
    totals = deltas.withColumns(
        {
            column: F.sum(column).over(cumulative_window).cast("decimal(18,3)")
            for column in source_filters
        }
    )
    return evaluate_limits(totals, limits, settings)


def compute_active_alert_history(
    usage: DataFrame, state: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first trigger and peak threshold of each active alert since it last cleared.

    ``usage`` comes from ``compute_usage_by_cycle``. Only alerts that never cleared carry over their stored ``state``.
    """
    last_cleared_at = F.max(expr("if(size(reached) = 0, cycle_at, NULL)")).over(
        Window.partitionBy(*STATE_KEY)
    )
    active_periods = (
        active_buckets(usage, settings)
        .withColumn("lapsed_at", last_cleared_at)
        .filter("lapsed_at IS NULL OR cycle_at > lapsed_at")
        .groupBy(*STATE_KEY, expr("lapsed_at IS NULL AS unbroken"))
        .agg(
            *map(
                expr,
                (
                    "min(cycle_at) AS since",
                    "min(reached[0]) AS lowest",
                    "max(array_max(reached)) AS peak",
                ),
            )
        )
    )
    return active_periods.join(
        state.withColumn("unbroken", lit(True)), [*STATE_KEY, "unbroken"], "left"
    ).selectExpr(
        *STATE_KEY,
        "state_id",
        "coalesce(first_threshold_pct, lowest) AS first_threshold_pct",
        "greatest(max_threshold_pct, peak) AS max_threshold_pct",
        "coalesce(first_triggered_at, since) AS first_triggered_at",
    )
