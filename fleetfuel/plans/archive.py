"""Queries for the pump archive and its downstream views over all three providers."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetfuel.jobs.archive import (
    archive_responses,
    backfill_archive,
    load_archive,
    register_refuellings_view,
    register_stored_refuellings_view,
)
from fleetfuel.operators import archive
from fleetfuel.operators.sketches import estimate_active_vehicles
from fleetfuel.plans.folder import SNAPSHOT_TIME, read, trial
from fleetfuel.tables import (
    API_RESPONSES,
    FUEL_EVENTS,
    PUMP_ARCHIVE,
    TURPAK_SALES,
    project,
)

_SALE_SCHEMA = """external_id string, event_dt timestamp_ntz, year_month string, plate string, fuel_type_raw string,
    fuel_type_norm string, liters decimal(12,3), unit_price_try decimal(12,4), amount_try decimal(14,2),
    station_code string, card_no string, group_name string, odometer decimal(14,2), department_code string"""


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.build_archive(read(spark, data_dir, TURPAK_SALES))


def _load_refuellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.union_refuellings(
        read(spark, data_dir, FUEL_EVENTS), _archive(spark, data_dir)
    )


def turpak_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all raw pump sales into an empty archive and return the latest version of each sale."""
    with trial(spark, data_dir) as tx:
        load_archive(tx, read(spark, data_dir, TURPAK_SALES))
    return project(
        tx.read(PUMP_ARCHIVE), f"ingest_seq bigint, event_key string, {_SALE_SCHEMA}"
    )


def archive_turpak_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid and invalid sales from the landed Turpak responses, keeping their amounts, and return the archive."""
    with trial(spark, data_dir) as tx:
        archive_responses(tx, read(spark, data_dir, API_RESPONSES))
    return project(tx.read(PUMP_ARCHIVE), f"event_key string, {_SALE_SCHEMA}")


def turpak_archive_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 12, 1),
    last_day: date = date(2026, 5, 27),
    dry_run: bool = False,
) -> DataFrame:
    """Backfill the archive for a range of load dates and return daily transaction counts and litres per vehicle group."""
    with trial(spark, data_dir) as tx:
        totals = backfill_archive(
            tx, read(spark, data_dir, TURPAK_SALES), first_day, last_day, dry_run
        )
    return project(
        totals, "load_date date, group_name string, operations bigint, liters double"
    )


def three_source_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``all_refuellings`` view of archived pump sales and stored card sales, and return its rows."""
    view = register_refuellings_view(
        read(spark, data_dir, FUEL_EVENTS), _archive(spark, data_dir)
    )
    return project(view, f"source string, ingest_seq bigint, {_SALE_SCHEMA}")


def analyst_period_totals(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 1, 1),
    end: datetime = SNAPSHOT_TIME,
    group: str | None = None,
) -> DataFrame:
    """Load the archive, then query the stored tables for a period's totals per source and vehicle group."""
    with trial(spark, data_dir, FUEL_EVENTS) as tx:
        load_archive(tx, read(spark, data_dir, TURPAK_SALES))
    return project(
        archive.period_totals(register_stored_refuellings_view(tx), start, end, group),
        "source string, group_name string, operations bigint, vehicles bigint, liters double, amount_try double",
    )


def group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's transaction counts and litres per month and vehicle group."""
    return project(
        archive.totals_by_group(_archive(spark, data_dir), "year_month"),
        "year_month string, group_name string, rank_no int, operations bigint, liters double",
    )


def daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return litres and spend per day and source across all vehicle groups, with a month-to-date total."""
    return project(
        archive.daily_totals(_load_refuellings(spark, data_dir)),
        """source string, event_date date, operations bigint, vehicles bigint, liters double, amount_try double,
        month_to_date_liters double""",
    )


def archive_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the passenger group's pump sales between the archive and the event table, by month."""
    return project(
        archive.compare_with_events(
            _archive(spark, data_dir), read(spark, data_dir, FUEL_EVENTS)
        ),
        """year_month string, archive_rows bigint, archive_liters double, stored_rows bigint, stored_liters double,
        missing_in_archive bigint, missing_in_store bigint""",
    )


def active_fleet_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct vehicles that refuelled per month and source, and across all months and sources."""
    return estimate_active_vehicles(_load_refuellings(spark, data_dir))
