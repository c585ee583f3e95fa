"""Audit summaries of the rows that loads received and stored, and the time windows that loads cover."""

import math
from collections.abc import Collection, Iterable
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    floor,
    least,
    lit,
    trunc,
)

from fleetfuel.functions.arrays import string_array_literal
from fleetfuel.functions.times import (
    to_epoch_seconds,
    moment,
    month_of,
    start_of_month,
    to_ordinal_seconds,
    year_month,
)
from fleetfuel.operators.events import filter_by_months, filter_events
from fleetfuel.scaling.placement import filter_without_pushdown
from fleetfuel.settings import DEFAULTS, Settings
from fleetfuel.sources.responses import FEED_SOURCES


def _aggregate_by_source(
    feeds: Collection[str], agg_exprs: Iterable[str], *dfs: DataFrame
) -> DataFrame:
    """Union ``dfs`` by name and apply the SQL ``agg_exprs``, returning exactly one row per source of ``feeds``."""
    sources = [FEED_SOURCES[feed] for feed in feeds]
    sources_df = (
        dfs[0].sparkSession.tvf.explode(string_array_literal(sources)).toDF("source")
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), dfs, sources_df
    )
    return (
        combined.filter(col("source").isin(sources))
        .groupBy("source")
        .agg(*map(expr, agg_exprs))
    )


def source_outcomes(
    polls: DataFrame, inserted: DataFrame, feeds: Collection[str]
) -> DataFrame:
    """Return one run summary per feed, from its routed polls and the inserted events.

    The status is 'skipped' without responses, and 'error' only if no poll succeeded, even through a fallback.
    ``detail`` reports the overall window and, if any poll failed, the detail of the last failure.
    """
    agg_exprs = [
        "CASE WHEN any(status = 'ok') THEN 'ok' WHEN count(status) > 0 THEN 'error' ELSE 'skipped' END AS status",
        "count(liters) AS rows_loaded",
        """concat_ws('; ',
            'window ' || min(window_start) || ' to ' || max(window_end),
            format_string('responses=%d, failed=%d, received=%d', count(status), count(failure), nvl(sum(received), 0)),
            'last failure: ' || max_by(detail, if(failure IS NULL, NULL, response_id))) AS detail""",
    ]
    return _aggregate_by_source(
        feeds, agg_exprs, polls, inserted.select("source", "liters")
    )


def export_outcomes(
    records: DataFrame, inserted: DataFrame, feeds: Collection[str]
) -> DataFrame:
    """Return one run summary per disabled feed, from the records of its single fallback export, if any."""
    received = records.selectExpr(
        "source", "file_id", "file_name", "error", "reject_reason IS NULL AS is_valid"
    )
    agg_exprs = [
        *(f"max({column}) AS {column}" for column in ("file_id", "file_name", "error")),
        "count_if(is_valid) AS valid_rows",
        "count(liters) AS rows_loaded",
        "coalesce(sum(liters), 0) AS liters_loaded",
    ]
    return _aggregate_by_source(
        feeds, agg_exprs, received, inserted.select("source", "liters")
    ).selectExpr(
        "*",
        "CASE WHEN file_id IS NULL THEN 'skipped' WHEN error IS NULL THEN 'ok' ELSE 'error' END AS status",
        "'feed is off; ' || nvl(file_name || ': ' || nvl(error, 'valid=' || valid_rows), 'no export') AS detail",
    )


def with_scheduled_run_status(cycles: DataFrame) -> DataFrame:
    """Add the run ledger's ``status`` and ``detail`` for each source in a scheduled cycle."""
    return cycles.selectExpr(
        "*",
        "CASE WHEN responses = 0 THEN 'skipped' WHEN failed < responses THEN 'ok' ELSE 'error' END AS status",
        """format_string('window %s to %s; responses=%d, failed=%d',
            string(reload_from), string(cycle_at), responses, failed) AS detail""",
    )


def response_outcomes(polls: DataFrame, inserted: DataFrame) -> DataFrame:
    """Add to each routed poll the counts of its valid rows that were duplicates and that were newly loaded."""
    loaded = inserted.groupBy("response_id").agg(
        expr("count(*) AS rows_loaded"), expr("sum(liters) AS liters_loaded")
    )
    metric_columns = [
        "received",
        "invalid",
        "valid_rows",
        "rows_loaded",
        "liters_loaded",
    ]
    poll_metrics = polls.join(loaded, "response_id", "left").fillna(0, metric_columns)
    return poll_metrics.withColumn("duplicates", expr("valid_rows - rows_loaded"))


def file_outcomes(
    records: DataFrame, inserted: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each file's name, ``error`` and ``extra_columns``, with its total, valid and inserted record counts."""
    file_columns = ("file_name", "error", *extra_columns)
    received = records.selectExpr(
        "file_id",
        *file_columns,
        "row_no > 0 AS is_record",
        "reject_reason IS NULL AS is_valid",
    )
    agg_exprs = [
        *(f"max({column}) AS {column}" for column in file_columns),
        "count_if(is_record) AS records",
        "count_if(is_valid) AS valid_rows",
        "count_if(is_new) AS inserted_rows",
    ]
    return (
        received.unionByName(
            inserted.selectExpr("file_id", "true AS is_new"), allowMissingColumns=True
        )
        .groupBy("file_id")
        .agg(*map(expr, agg_exprs))
    )


def upload_outcomes(
    records: DataFrame, inserted: DataFrame, deduplicated: DataFrame
) -> DataFrame:
    """Return each uploaded file's status and row counts, including ``inserted`` rows removed by deduplication."""
    retained = deduplicated.filter(
        col("ingest_seq") >= inserted.select(F.min("ingest_seq")).scalar()
    )
    removed = (
        inserted.join(retained, "ingest_seq", "left_anti")
        .groupBy("file_id")
        .agg(count("*").alias("removed"))
    )
    per_file = file_outcomes(records, inserted, "file_key").join(
        removed, "file_id", "left"
    )
    return per_file.selectExpr(
        "file_key",
        "file_id",
        "file_name",
        "CASE WHEN error IS NOT NULL THEN 'error' WHEN inserted_rows > 0 THEN 'ok' ELSE 'warning' END AS status",
        "inserted_rows AS imported_rows",
        "if(error IS NULL, records - valid_rows, 0) AS skipped_rows",
        "valid_rows - inserted_rows AS duplicates",
        "coalesce(removed, 0) AS deduped_rows",
        "error",
    )


def month_outcomes(
    batch: DataFrame, inserted: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the received, inserted and currently stored totals for each month in a batch of valid events."""
    tagged_dfs = [
        df.selectExpr("year_month", "liters", "event_dt", f"'{tag}' AS part")
        for tag, df in {"batch": batch, "added": inserted, "before": existing}.items()
    ]
    agg_exprs = [
        "count_if(part = 'batch') AS file_rows",
        "sum(if(part = 'batch', liters, 0)) AS file_liters",
        "count_if(part = 'added') AS inserted_rows",
        "count_if(part != 'batch') AS stored_rows",
        "sum(if(part != 'batch', liters, 0)) AS stored_liters",
        "max(if(part != 'batch', event_dt, NULL)) AS last_event",
    ]
    per_month = (
        tagged_dfs[0]
        .union(tagged_dfs[1])
        .union(tagged_dfs[2])
        .groupBy("year_month")
        .agg(*map(expr, agg_exprs))
    )
    return per_month.filter("file_rows > 0").selectExpr(
        "*", "file_rows - inserted_rows AS skipped_rows"
    )


def select_events_to_reload(
    batch: DataFrame,
    existing: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the events within a regular sync's reload window, with the ``reload_from`` of their source.

    The window is the lookback period, or the month to date for a source with no stored events in the current month.
    """
    this_month = filter_by_months(existing, [month_of(as_of)]).filter(
        col("source").isin(*FEED_SOURCES.values())
    )
    lookback_start = moment(as_of - timedelta(days=settings.lookback_days))
    loaded_sources = this_month.select("source", lookback_start.alias("reload_from"))
    # Safe to broadcast: at most one row for each of the three providers.
    joined = batch.join(
        broadcast(loaded_sources.distinct()), "source", "left"
    ).withColumns(
        {
            "reload_from": coalesce("reload_from", moment(start_of_month(as_of))),
            "reload_to": moment(as_of),
        }
    )
    return filter_without_pushdown(
        joined, "event_dt BETWEEN reload_from AND reload_to"
    ).drop("reload_to")


def time_slice_outcomes(
    inserted: DataFrame,
    start: datetime,
    end: datetime,
    slice_duration: timedelta = timedelta(days=1),
) -> DataFrame:
    """Split a period into time slices and aggregate the events in each. The last slice stops at ``end``, inclusive."""
    num_slices = math.ceil((end - start) / slice_duration)
    slice_seconds = int(slice_duration.total_seconds())
    step = f"INTERVAL {slice_seconds} SECONDS"
    slices = inserted.sparkSession.range(0, num_slices, numPartitions=1).select(
        expr("id + 1 AS slice_no"),
        (moment(start) + expr(f"id * {step}")).alias("slice_start"),
        least(moment(start) + expr(f"(id + 1) * {step}"), moment(end)).alias(
            "slice_end"
        ),
    )
    elapsed = to_ordinal_seconds(col("event_dt")) - to_ordinal_seconds(moment(start))
    totals = (
        filter_events(inserted, between=(start, end))
        .groupBy(
            least(floor(elapsed / slice_seconds) + 1, lit(num_slices)).alias("slice_no")
        )
        .agg(
            count("*").alias("new_events"),
            count_distinct("plate").alias("vehicles"),
            F.sum("liters").alias("liters"),
            F.sum("amount_try").alias("amount_try"),
        )
    )
    return slices.join(totals, "slice_no", "left").fillna(0)


def report_calendar(reports: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each report date's report count, its month with half-open bounds, and its first and last epoch second."""
    day = col("report_date")
    midnight = day.cast("timestamp_ntz")
    return (
        reports.groupBy("report_date")
        .agg(count_distinct("report_id").alias("reports"))
        .withColumns(
            {
                "year_month": year_month(day),
                "month_start": trunc(day, "month"),
                "next_month_start": add_months(trunc(day, "month"), 1),
                "epoch_from": to_epoch_seconds(midnight, settings.time_zone),
                "epoch_to": to_epoch_seconds(
                    midnight + expr("INTERVAL '23:59:59' HOUR TO SECOND"),
                    settings.time_zone,
                ),
            }
        )
    )
