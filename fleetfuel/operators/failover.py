"""How each provider poll ended, and where it takes its rows from when Shell's feed is down."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, expr, greatest

from fleetfuel.functions.labels import lookup_value
from fleetfuel.operators.events import filter_valid_events
from fleetfuel.operators.exports import shell_export_events
from fleetfuel.scaling.ordering import aggregate_preceding_slices, sort_into_slices
from fleetfuel.scratch import materialize
from fleetfuel.sources.inbox import IS_EXPORT, SHELL_EXPORT, read_tables
from fleetfuel.sources.responses import FEED_SOURCES, SHELL_SALES
from fleetfuel.tables import RECEIVED_EVENTS, project


@dataclass(frozen=True)
class RoutingResult:
    """``polls`` has one row per poll. ``events`` has the valid events of all chosen responses and files."""

    polls: DataFrame
    events: DataFrame


def match_latest_exports(polls: DataFrame, exports: DataFrame) -> DataFrame:
    """For each poll, the ``file_id`` of the newest export that existed at its ``fetched_at``.

    This is an as-of join in which all rows share one key, the feed. Polls and files form a timeline that is
    cut into even slices, and each slice starts from the newest file of the slices before it.
    """
    files = exports.selectExpr(
        f"'{SHELL_SALES}' AS feed",
        "modified_at AS time",
        "(modified_at, file_id) AS export",
    )
    asked = polls.selectExpr("feed", "fetched_at AS time", "response_id")
    timeline = asked.unionByName(files, allowMissingColumns=True)
    sliced = sort_into_slices(
        timeline, ["feed", "time", asc_nulls_first("response_id"), "export"]
    )
    part = ["feed", "slice"]
    carried = (
        sliced.groupBy(part)
        .agg(F.max("export").alias("export"))
        .select(
            *part,
            aggregate_preceding_slices(F.max("export"), ["feed"]).alias("carried"),
        )
    )
    so_far = (
        Window.partitionBy(part)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    newest = greatest("carried", F.max("export").over(so_far))
    matched = sliced.join(carried, part).select(
        "response_id", newest["file_id"].alias("file_id")
    )
    return matched.filter("response_id IS NOT NULL AND file_id IS NOT NULL")


def _described(polls: DataFrame) -> DataFrame:
    """Add each poll's ``route``, ``status``, ``valid_rows`` and a ``detail`` that says why it ended as it did."""
    detail = """concat_ws('; ',
        format_string('window %s to %s', string(window_start), string(window_end)),
        coalesce(failure || coalesce(' (HTTP ' || http_status || ')', ''), 'received ' || received),
        'code ' || provider_code,
        provider_message,
        if(route = 'file', 'fallback ', 'unreadable fallback ') || fallback_file)"""
    return polls.withColumn(
        "source", lookup_value(col("feed"), FEED_SOURCES)
    ).selectExpr(
        "*",
        "CASE WHEN failure IS NULL THEN 'api' WHEN in_file IS NOT NULL THEN 'file' ELSE 'none' END AS route",
        "if(route = 'none', 'error', 'ok') AS status",
        "coalesce(in_file, received - invalid) AS valid_rows",
        f"{detail} AS detail",
    )


def route_polls(sales: DataFrame, files: DataFrame | None = None) -> RoutingResult:
    """Decide for every response among ``feed_events`` between its own sales, a Shell export in ``files`` and nothing.

    A failed Shell poll falls back to the newest export at hand, and never to an older one. Only the
    files chosen are decoded, and each is handed on once, under the first poll that chose it.
    ``sales`` is read several times.
    """
    counts = (
        "count_if(sale_no > 0) AS received",
        "count_if(sale_no > 0 AND reject_reason IS NOT NULL) AS invalid",
    )
    polls = (
        sales.groupBy("response_id", "feed", "fetched_at", "failure")
        .agg(F.max("poll").alias("poll"), *map(expr, counts))
        .selectExpr("* EXCEPT (poll)", "poll.*")
    )
    events = project(filter_valid_events(sales), RECEIVED_EVENTS.schema)
    if files is None:
        no_file = (
            "bigint(NULL) AS file_id",
            "string(NULL) AS fallback_file",
            "bigint(NULL) AS in_file",
        )
        return RoutingResult(_described(polls.selectExpr("*", *no_file)), events)

    exports = files.filter(f"folder = '{SHELL_EXPORT}' AND ({IS_EXPORT})")
    failed = sales.filter(f"feed = '{SHELL_SALES}' AND failure IS NOT NULL")
    choices = materialize(match_latest_exports(failed, exports), "fallback-choices")
    first_polls = choices.groupBy("file_id").agg(
        F.min("response_id").alias("response_id")
    )
    chosen_files = exports.join(first_polls, "file_id", "left_semi")
    records = materialize(
        shell_export_events(read_tables(chosen_files, SHELL_EXPORT)), "fallback-records"
    )

    # In an outage all polls choose one file. Joined to a written table, that key can be split over tasks.
    per_file = records.groupBy("file_id", col("file_name").alias("fallback_file"))
    per_file = per_file.agg(
        expr("if(count(error) = 0, count_if(reject_reason IS NULL), NULL) AS in_file")
    )
    fallbacks = choices.join(materialize(per_file, "fallback-files"), "file_id", "left")
    from_files = filter_valid_events(records).join(first_polls, "file_id")
    from_files = project(
        from_files.selectExpr("*", "row_no AS sale_no", "NULL AS fetched_at"),
        RECEIVED_EVENTS.schema,
    )
    return RoutingResult(
        _described(polls.join(fallbacks, "response_id", "left")),
        events.union(from_files),
    )
