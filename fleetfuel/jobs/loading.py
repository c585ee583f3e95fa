"""Shared write helpers for jobs: incremental appends, upserts, write metrics and run logging."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from fleetfuel.functions.times import moment
from fleetfuel.jobs.keys import KeyIndex
from fleetfuel.operators.events import (
    distinct_months,
    filter_by_months,
    filter_by_months_of,
)
from fleetfuel.scaling.ordering import SortOrder, first_per_key, next_id
from fleetfuel.scratch import materialize
from fleetfuel.tables import FUEL_EVENTS, IMPORT_RUNS, Table, project
from fleetfuel.warehouse import Transaction, WriteResult

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RewriteResult:
    """The ``rows`` written by a job and the ``counts`` observed during the write."""

    rows: DataFrame
    counts: dict[str, int]


def rewrite_table(
    tx: Transaction,
    table: Table,
    rows: DataFrame,
    months: Collection[str] | None = None,
    **metrics: str,
) -> RewriteResult:
    """Overwrite the table, or only ``months``, and evaluate the SQL aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation,
        *(F.expr(f"coalesce({expr}, 0) AS {name}") for name, expr in metrics.items()),
    )
    written = tx.replace(table, observed, months).read()
    log.info("%s: %s", table.name, observation.get)
    return RewriteResult(written, observation.get)


def _compute_partition_checksums(table: Table, rows: DataFrame) -> dict:
    """Return the sum of row hashes per partition. Partitions are date-based, so there are few enough to collect."""
    # CSV output does not distinguish empty strings from nulls.
    column_template = (
        "nullif(string(`{0}`), '') AS `{0}`" if table.format == "csv" else "`{0}`"
    )
    row_json = (
        f"to_json(struct({', '.join(map(column_template.format, table.columns))}))"
    )
    checksum = F.expr(f"sum(CAST(xxhash64({row_json}) AS decimal(38,0)))")
    return dict(
        project(rows, table.schema).groupBy(table.partition).agg(checksum).collect()
    )


def replace_changed(
    tx: Transaction, table: Table, rows: DataFrame, partitions: Collection | None
) -> WriteResult:
    """Overwrite ``partitions`` (None for all) with ``rows``, keeping the files of unchanged partitions.

    Rerunning an export therefore creates no duplicate files, and downstream paths stay valid. The result reads
    all of ``partitions``, whether rewritten or unchanged.
    """

    def read_partitions() -> DataFrame:
        stored = tx.read(table)
        return (
            stored
            if partitions is None
            else stored.filter(col(table.partition).isin(*partitions))
        )

    outdated = partitions
    if old_checksums := tx.has(table) and _compute_partition_checksums(
        table, read_partitions()
    ):
        unchanged = [
            partition
            for partition, _ in old_checksums.items()
            & _compute_partition_checksums(table, rows).items()
        ]
        rows, outdated = (
            rows.filter(~col(table.partition).isin(unchanged).eqNullSafe(True)),
            old_checksums.keys() - unchanged,
        )
    tx.replace(table, rows, outdated)
    return WriteResult(read_partitions)


def generate_ids(tx: Transaction, table: Table) -> Column:
    """Generate IDs for the table's first column that are greater than all stored values."""
    return next_id(tx.read(table) if tx.has(table) else None, table.columns[0])


def new_events(
    tx: Transaction,
    batch: DataFrame,
    arrival_order: Sequence[str],
    exclusion_tables: Sequence[Table] = (),
) -> DataFrame:
    """Return the first event per key, by ``arrival_order``, excluding keys stored in any month of the event table.

    The events are timestamped and numbered in that order, after all stored events. Keys in ``exclusion_tables`` are
    also excluded. ``batch`` is read more than once.
    """
    event_index = KeyIndex(tx, FUEL_EVENTS)
    new_events = first_per_key(batch, ["event_key"], arrival_order)
    for index in (event_index, *(KeyIndex(tx, table) for table in exclusion_tables)):
        new_events = new_events.join(index.among(batch), "event_key", "left_anti")
    return new_events.orderBy(*arrival_order).withColumns(
        {"ingest_seq": event_index.next_ids(), "created_at": moment(tx.as_of)}
    )


def append_events(tx: Transaction, events: DataFrame, source_id_col: str) -> DataFrame:
    """Append events from ``new_events`` and return them, including the ``source_id_col`` column."""
    return tx.append(FUEL_EVENTS.with_notes(f"{source_id_col} bigint"), events).read()


def append_new_events(
    tx: Transaction, batch: DataFrame, arrival_order: Sequence[str]
) -> DataFrame:
    """Append the first event for each key not yet stored. ``arrival_order`` must start with the source ID column."""
    return append_events(tx, new_events(tx, batch, arrival_order), arrival_order[0])


def select_winning_changes(
    stored: DataFrame, changes: DataFrame, order_by: SortOrder
) -> DataFrame:
    """Return the ``identity`` of each change that sorts before all its stored matches.

    ``rival_months`` lists the months containing those matches.
    """
    matches = first_per_key(
        stored.join(changes, "identity", "left_semi"),
        ["identity", "year_month"],
        order_by,
    )
    matched_months = F.expr(
        "collect_set(if(is_change, NULL, year_month)) OVER (PARTITION BY identity)"
    )
    candidates = matches.selectExpr("*", "false AS is_change").unionByName(
        changes.selectExpr("*", "true AS is_change")
    )
    candidates = candidates.withColumn("rival_months", matched_months)
    top_ranked = first_per_key(candidates, ["identity"], [*order_by, "is_change"])
    return top_ranked.filter("is_change").select("identity", "rival_months")


def upsert(
    tx: Transaction,
    table: Table,
    changes: DataFrame,
    merge_keys: SortOrder,
    order_by: SortOrder,
    among: Column | None = None,
    locate: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Merge ``changes``, one row per key, into a month-partitioned table, keeping the first row by ``order_by``.

    By default, only the months in ``changes`` are searched for matches, which works when ``merge_keys`` includes the
    timestamp. Otherwise, ``locate`` must take the changes and return the ``year_month`` of their stored matches.

    Changes that sort after a stored row, or tie with it, are dropped. Only months containing a replaced row are
    rewritten; the others are appended to. A row that moves to another month therefore leaves no duplicate.
    Stored rows that fail the ``among`` condition are never matched and remain unchanged.
    """
    if not tx.has(table):
        tx.append(table, changes)
        return
    key = struct(*merge_keys) if among is None else when(among, struct(*merge_keys))
    stored = tx.read(table).withColumn("identity", key)
    changes = materialize(
        project(changes, table.schema), "changes", tx.spark
    ).withColumn("identity", key)
    candidates = filter_by_months_of(stored, locate(changes) if locate else changes)
    upsert_keys = materialize(
        select_winning_changes(candidates, changes, order_by), "winning-changes"
    )
    months = distinct_months(
        upsert_keys.selectExpr("explode(rival_months) AS year_month")
    )
    unchanged = filter_by_months(stored, months).join(
        upsert_keys, "identity", "left_anti"
    )
    tx.replace(
        table,
        unchanged.unionByName(changes.join(upsert_keys, "identity", "left_semi")),
        months,
    )


def with_run_times(tx: Transaction, runs: DataFrame) -> DataFrame:
    """Add ``started_at`` (the transaction's start time) and ``finished_at`` (its current time)."""
    return runs.withColumns(
        {"started_at": moment(tx.as_of), "finished_at": moment(tx.clock())}
    )


def record_runs(tx: Transaction, runs: DataFrame) -> None:
    """Append rows with ``source``, ``status``, ``rows_loaded`` and ``detail`` to the import run log."""
    runs_with_ids = runs.withColumn("run_id", generate_ids(tx, IMPORT_RUNS))
    tx.append(IMPORT_RUNS, with_run_times(tx, runs_with_ids))
