"""Helpers for reading tables from a data directory and running jobs on them in a scratch warehouse."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetfuel.jobs.export_folder import ExportFolder
from fleetfuel.scratch import create_scratch_folder
from fleetfuel.session import configure_session
from fleetfuel.tables import Table
from fleetfuel.warehouse import Transaction, Warehouse

# Default as-of time for a data directory snapshot. Queries never read the system clock.
SNAPSHOT_TIME = datetime(2026, 5, 28, 18, 0)


def location(data_dir: str, table: Table) -> str:
    """Return the table's Parquet path under ``data_dir``."""
    return f"{data_dir}/{table.name}.parquet"


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir`` with an explicit schema to avoid a schema inference job."""
    return (
        configure_session(spark)
        .read.schema(table.schema)
        .parquet(location(data_dir, table))
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared checkpoint directory, scoped to the application's lifetime."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def adopt_tables(tx: Transaction, data_dir: str, *tables: Table) -> None:
    """Seed the tables from their datasets in ``data_dir``."""
    for table in tables:
        tx.adopt(table, location(data_dir, table))


@contextmanager
def trial(
    spark: SparkSession, data_dir: str, *stored: Table, as_of: datetime = SNAPSHOT_TIME
) -> Iterator[Transaction]:
    """Yield a transaction on a new scratch warehouse seeded with the ``stored`` tables from ``data_dir``."""
    with create_scratch_warehouse(spark).transaction(as_of) as tx:
        adopt_tables(tx, data_dir, *stored)
        yield tx


def decimals_to_doubles(schema: str) -> str:
    """Replace decimal types with double in a DDL schema string for reporting."""
    return re.sub(r"decimal\(\d+,\d+\)", "double", schema)


def resolve_export_folder(spark: SparkSession, path: str | None) -> ExportFolder:
    """Return the export folder at ``path``, defaulting to a new application-scoped scratch folder."""
    return ExportFolder(spark, path or create_scratch_folder(spark, "exports"))
