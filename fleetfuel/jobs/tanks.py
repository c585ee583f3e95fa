"""Build the tank-level mart and the dispatchers' ranking from telematics reports covering any number of days."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from fleetfuel.functions.times import moment, format_with_offset
from fleetfuel.jobs.export_folder import ExportFolder
from fleetfuel.jobs.loading import replace_changed, upsert
from fleetfuel.operators.ownership import resolve_owners
from fleetfuel.operators.refills import (
    REFILL_KEY,
    TANK_LEVEL,
    select_refill_tables,
    rank_by_tank_level,
    latest_reading_order,
    deduplicate_readings,
    filter_parse_errors,
    read_refill_rows,
    read_refills,
    filter_valid_refills,
    add_calendar_columns,
)
from fleetfuel.scaling.placement import sort_for_partitioned_write
from fleetfuel.scratch import materialize
from fleetfuel.session import run_concurrently
from fleetfuel.settings import DEFAULTS, Settings
from fleetfuel.tables import TANK_MART, Table
from fleetfuel.warehouse import Transaction

# One JSON record per row of a selected report table, with both the raw cells and the parsed values.
# A report without a usable table gets a single record with the reject reason.
TANK_EXTRACTS = Table(
    "tank_extracts",
    f"""report_id bigint, source_table_index int, source_row_number int, headers array<string>, cells array<string>,
    reject_reason string, filling_source string, gos_number string, vehicle_type string,
    event_datetime timestamp_ntz, {TANK_LEVEL} decimal(6,2), risk_zone string, report_date date""",
    "report_date",
    "json",
)

# Column headers for the dispatchers' CSV files.
RANKING_HEADERS = {
    "rank_no": "№",
    "gos_number": "Госномер",
    "vehicle_type": "Тип техники",
    "firm": "Фирма",
    "department": "Дирекция",
    "filling_source": "Место заправки",
    "event_date": "Дата",
    "event_time": "Время заправки",
    "zoned_time": "Дата и время",
    TANK_LEVEL: "Начальный уровень топлива в баке при въезде на АЗС %",
    "risk_zone": "Зона риска",
    "source_report_name": "Источник",
}
TANK_RANKING = Table(
    "tank_ranking",
    "".join(f"`{header}` string, " for header in RANKING_HEADERS.values())
    + "report_date date",
    "report_date",
    "csv",
    {
        "header": "true",
        "sep": ";",
        "escape": '"',
        "emptyValue": "",
        "multiLine": "true",
    },
)


@dataclass(frozen=True)
class MartLoadResult:
    """The full ``mart`` after a load, and the ``problems``: reports and rows that could not be parsed into refills."""

    mart: DataFrame
    problems: DataFrame


def _filter_by_days(reports: DataFrame, days: Collection[date] | None) -> DataFrame:
    return reports if days is None else reports.filter(col("report_date").isin(*days))


def _collect_report_days(reports: DataFrame) -> list[date]:
    return [
        row.report_date for row in reports.select("report_date").distinct().collect()
    ]


def load_tank_mart(
    tx: Transaction,
    reports: DataFrame,
    units: DataFrame,
    settings: Settings = DEFAULTS,
    days: Collection[date] | None = None,
    table_index: int | None = None,
) -> MartLoadResult:
    """Extract the reports for ``days`` (all by default) and upsert their refills, one per vehicle and timestamp."""
    reports = _filter_by_days(reports, days)
    parsed_rows = materialize(
        read_refill_rows(
            select_refill_tables(reports, settings, table_index), settings
        ),
        "report-rows",
    )
    refills = add_calendar_columns(
        resolve_owners(
            deduplicate_readings(filter_valid_refills(parsed_rows)),
            reports,
            units,
            settings,
        )
    )
    changes = refills.withColumn("loaded_at", moment(tx.as_of))
    run_concurrently(
        tx.spark,
        lambda: upsert(
            tx,
            TANK_MART,
            changes,
            REFILL_KEY,
            [*latest_reading_order(), desc("loaded_at")],
        ),
        lambda: replace_changed(
            tx,
            TANK_EXTRACTS,
            sort_for_partitioned_write(
                parsed_rows, "report_date", "report_id", then=["source_row_number"]
            ),
            _collect_report_days(parsed_rows),
        ),
    )
    return MartLoadResult(tx.read(TANK_MART), filter_parse_errors(parsed_rows))


def export_ranking(
    tx: Transaction,
    reports: DataFrame,
    units: DataFrame,
    settings: Settings = DEFAULTS,
    days: Collection[date] | None = None,
    table_index: int | None = None,
    folder: ExportFolder | None = None,
) -> DataFrame:
    """Overwrite the CSV files for ``days`` (all by default) with each report's refills, lowest tank level first.

    Writes to fixed paths in ``folder`` if given, otherwise to the warehouse, where unchanged days keep their files.
    """
    reports = _filter_by_days(reports, days)
    refills = materialize(read_refills(reports, settings, table_index), "refills")
    ranking = materialize(
        rank_by_tank_level(resolve_owners(refills, reports, units, settings)), "ranking"
    )
    csv_rows = (
        add_calendar_columns(
            sort_for_partitioned_write(
                ranking, "report_date", "report_id", then=["rank_no"]
            )
        )
        .withColumn(
            "zoned_time", format_with_offset(col("event_datetime"), settings.time_zone)
        )
        .withColumnsRenamed(RANKING_HEADERS)
    )
    write = folder.write if folder else replace_changed
    write(tx, TANK_RANKING, csv_rows, _collect_report_days(reports))
    return ranking
