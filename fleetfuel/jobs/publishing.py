"""Publish the monthly reports and daily tank rankings, with a catalogue that flags the latest exports."""

import re
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, substring_index

from fleetfuel.functions.arrays import nested_string_array_literal
from fleetfuel.functions.times import YEAR_MONTH
from fleetfuel.jobs.export_folder import ExportFolder
from fleetfuel.jobs.reports import publish_report
from fleetfuel.jobs.tanks import export_ranking
from fleetfuel.operators.events import distinct_months
from fleetfuel.operators.usage import filter_counted_events
from fleetfuel.session import run_concurrently
from fleetfuel.settings import DEFAULTS, Settings
from fleetfuel.tables import FUEL_EVENTS, Table
from fleetfuel.warehouse import Transaction

CATALOGUE = Table(
    "catalogue",
    "dataset string, period string, path string, row_count bigint, latest boolean",
)


def _count_export_rows(folder: ExportFolder) -> DataFrame:
    """Return one row per export with the row count of the data at its path."""
    exports_array = nested_string_array_literal(
        (export.dataset, export.period, export.path) for export in folder.exports
    )
    exports_df = folder.spark.tvf.explode(exports_array).selectExpr(
        "col[0] AS dataset", "col[1] AS period", "col[2] AS path"
    )
    counts = [exports_df.selectExpr("path", "0L AS count")]
    for table in {export.table for export in folder.exports}:
        paths = [export.path for export in folder.exports if export.table == table]
        path_depth = paths[0].count("/") + 1
        relative_path = substring_index(
            substring_index("_metadata.file_path", "/", -path_depth - 1),
            "/",
            path_depth,
        )
        counts.append(
            folder.read(table, paths)
            .select(relative_path.alias("path"))
            .groupBy("path")
            .count()
        )
    totals = (
        reduce(DataFrame.union, counts)
        .groupBy("path")
        .agg(F.sum("count").alias("row_count"))
    )
    return exports_df.join(totals, "path")


def _update_catalogue(folder: ExportFolder) -> DataFrame:
    """Upsert the folder's exports into the catalogue, which stays small because entries are per calendar period."""
    is_new = col("path").isin([export.path for export in folder.exports])
    existing = folder.read(CATALOGUE, [CATALOGUE.name]).filter(~is_new).drop("latest")
    entries = existing.unionByName(
        _count_export_rows(folder).filter("dataset != 'Tanks' OR row_count > 0")
    )
    entries = entries.withColumn(
        "latest", expr("period = max(period) OVER (PARTITION BY dataset)")
    )
    folder.write_whole(
        CATALOGUE, entries.repartition(1).sortWithinPartitions("dataset", "period")
    )
    return folder.read(CATALOGUE, [CATALOGUE.name]).filter(is_new)


def publish(
    tx: Transaction,
    output_path: str,
    reports: DataFrame,
    units: DataFrame,
    settings: Settings = DEFAULTS,
    month: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Publish the report for ``month`` and the tank ranking for ``day``, or all of both if neither is given.

    Reports are built from the stored tables and rankings from the telematics ``reports``; no table is modified. Returns
    the published catalogue entries, with paths relative to ``output_path``. A day without refills has no entry.
    """
    folder = ExportFolder(tx.spark, output_path)
    publish_all = month is None and day is None

    def publish_monthly_reports() -> None:
        candidate_months = (
            distinct_months(filter_counted_events(tx.read(FUEL_EVENTS), settings))
            if publish_all
            else [month]
        )
        if months := [m for m in candidate_months if m and re.fullmatch(YEAR_MONTH, m)]:
            publish_report(tx, settings, months, folder)

    def publish_tank_rankings() -> None:
        if publish_all or day:
            export_ranking(tx, reports, units, settings, day and [day], folder=folder)

    run_concurrently(tx.spark, publish_monthly_reports, publish_tank_rankings)
    return _update_catalogue(folder)
