"""Queries that run each streaming job by replaying a table from the data directory in batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetfuel.plans.folder import (
    SNAPSHOT_TIME,
    adopt_tables,
    location,
    create_scratch_warehouse,
)
from fleetfuel.plans.maintenance import SALE_COLUMNS
from fleetfuel.streaming import loads, usage
from fleetfuel.streaming.deliveries import SinkConfig, replay_table
from fleetfuel.tables import (
    ALERT_LOG,
    ALERT_OUTBOX,
    ALERT_STATE,
    API_RESPONSES,
    FUEL_EVENTS,
    MONTHLY_USAGE,
    PUMP_ARCHIVE,
    TURPAK_SALES,
    VEHICLE_LIMITS,
    Table,
    project,
)
from fleetfuel.warehouse import Warehouse

DEFAULT_DELIVERIES = 3


def _seed_warehouse(spark: SparkSession, data_dir: str, *stored: Table) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    with warehouse.transaction(SNAPSHOT_TIME) as tx:
        adopt_tables(tx, data_dir, *stored)
    return warehouse


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, SinkConfig], StreamingQuery],
    source: Table,
    deliveries: int,
    *stored: Table,
) -> Warehouse:
    """Seed a scratch warehouse with the ``stored`` tables and return it after replaying ``source`` through ``job``."""
    warehouse = _seed_warehouse(spark, data_dir, *stored)
    replay_table(
        source,
        location(data_dir, source),
        job,
        warehouse,
        lambda: SNAPSHOT_TIME,
        deliveries,
    )
    return warehouse


def stream_ingest(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Stream API responses into the event table and return the inserted events with their response IDs."""
    warehouse = _replay_stream(
        spark, data_dir, loads.ingest_responses, API_RESPONSES, deliveries, FUEL_EVENTS
    )
    events_df = warehouse.read(FUEL_EVENTS.with_notes("response_id bigint"))
    return project(
        events_df.filter("response_id IS NOT NULL"),
        """event_key string, source string, external_id string, event_dt timestamp_ntz, year_month string,
        plate string, fuel_type_norm string, liters decimal(12,3), amount_try decimal(14,2), station_name string,
        response_id bigint""",
    )


def stream_monthly_usage(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Stream events into the usage table and return the latest usage per vehicle and month."""
    usage_job = partial(usage.track_usage, whole_table=True)
    warehouse = _replay_stream(
        spark, data_dir, usage_job, FUEL_EVENTS, deliveries, VEHICLE_LIMITS
    )
    return project(
        warehouse.read(MONTHLY_USAGE),
        """year_month string, plate string, tx_count bigint, last_event_dt timestamp_ntz, turpak_liters double,
        cards_liters double, total_liters double, total_amount_try double, display_usage_pct double,
        display_remaining_liters double, status string, worst_bucket string""",
    )


def stream_threshold_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Stream events through the alerting job and return each alert with the usage at the time it fired."""
    warehouse = _seed_warehouse(spark, data_dir, VEHICLE_LIMITS, ALERT_LOG, ALERT_STATE)
    usage.replay_alerts(
        location(data_dir, FUEL_EVENTS), warehouse, lambda: SNAPSHOT_TIME, deliveries
    )
    return warehouse.read(ALERT_OUTBOX).select(
        "year_month",
        "plate",
        "limit_bucket",
        "threshold_pct",
        "limit_liters",
        "usage_pct",
    )


def stream_shell_dedupe(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Stream Shell events into an empty event table and return the sales deduplicated by natural key."""
    warehouse = _replay_stream(
        spark, data_dir, loads.keep_best_shell_copies, FUEL_EVENTS, deliveries
    )
    return warehouse.read(FUEL_EVENTS).select(*SALE_COLUMNS)


def stream_archive_upsert(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Upsert a stream of raw pump sales into an empty archive and return the latest version of each sale."""
    warehouse = _replay_stream(
        spark, data_dir, loads.archive_pump_sales, TURPAK_SALES, deliveries
    )
    return warehouse.read(PUMP_ARCHIVE).select(
        "ingest_seq",
        "external_id",
        "event_dt",
        "year_month",
        "plate",
        "group_name",
        "liters",
        "amount_try",
    )
