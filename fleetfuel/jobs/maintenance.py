"""Data quality checks and repair jobs for stored tables."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count_if

from fleetfuel.functions.times import moment
from fleetfuel.jobs.loading import RewriteResult, rewrite_table
from fleetfuel.operators.duplicates import DeduplicationRule, deduplicate_with_counts
from fleetfuel.operators.events import filter_by_months, zero_pump_amounts
from fleetfuel.operators.integrity import UNIQUE_KEYS, broken_rules, rule_totals
from fleetfuel.operators.plate_repair import (
    PLATE_TABLES,
    plate_changes,
    with_clean_plates,
)
from fleetfuel.scaling.placement import repartition_if_few_files
from fleetfuel.scratch import materialize
from fleetfuel.session import run_concurrently
from fleetfuel.settings import DEFAULTS, Settings
from fleetfuel.tables import (
    ALERT_LOG,
    ALERT_OUTBOX,
    ALERT_STATE,
    FUEL_EVENTS,
    TABLE_CHECKS,
    TABLE_FINDINGS,
    Table,
)
from fleetfuel.warehouse import Transaction

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PlateRepairResult:
    """The ``changes`` found by a plate repair, their row count, and whether they were ``applied``."""

    changes: DataFrame
    changed_rows: int
    applied: bool


@dataclass(frozen=True)
class TableCheckResult:
    """The ``findings``, one per row and violated rule, and the ``totals`` per table and rule."""

    findings: DataFrame
    totals: DataFrame


def _events_to_rewrite(tx: Transaction, months: Collection[str] | None) -> DataFrame:
    return repartition_if_few_files(
        filter_by_months(tx.read(FUEL_EVENTS), months), "ingest_seq"
    )


def remove_duplicates(
    tx: Transaction, rule: DeduplicationRule, months: Collection[str] | None = None
) -> RewriteResult:
    """Deduplicate the event table, or only ``months``, according to ``rule`` and count the rows ``removed``."""
    deduplicated = deduplicate_with_counts(_events_to_rewrite(tx, months), rule)
    return rewrite_table(
        tx,
        FUEL_EVENTS.with_notes("copies bigint"),
        deduplicated,
        months,
        removed="sum(copies - 1)",
    )


def clear_pump_money(
    tx: Transaction, months: Collection[str] | None = None
) -> RewriteResult:
    """Zero the pump amounts in the event table, or only ``months``, and count ``pump_rows`` and ``changed`` rows."""
    zeroed = zero_pump_amounts(_events_to_rewrite(tx, months))
    metrics = {
        "pump_rows": "count_if(source = 'turpak')",
        "changed": "count_if(changed)",
    }
    return rewrite_table(
        tx, FUEL_EVENTS.with_notes("changed boolean"), zeroed, months, **metrics
    )


def repair_stored_plates(tx: Transaction) -> PlateRepairResult:
    """Normalize the plates in all tables. Nothing is changed if this would violate a unique key.

    Only the tables and months containing a plate that needs normalizing are rewritten.
    """
    all_changes = reduce(
        DataFrame.union,
        (plate_changes(table, tx.read(table)) for table in PLATE_TABLES),
    )
    changes = materialize(all_changes, "plate-changes")
    stats_df = changes.groupBy("table_name").agg(
        F.count("*").alias("rows"),
        count_if("collides").alias("collisions"),
        collect_set("year_month").alias("months"),
    )
    stats_by_table = {stats.table_name: stats for stats in stats_df.collect()}
    changed_rows = sum(stats.rows for stats in stats_by_table.values())
    if collisions := sum(stats.collisions for stats in stats_by_table.values()):
        log.warning(
            "%d of %d changed plates collide with another row; nothing was repaired",
            collisions,
            changed_rows,
        )
        return PlateRepairResult(changes, changed_rows, applied=False)

    def repair_table(table: Table) -> None:
        if table.name in stats_by_table:
            months = stats_by_table[table.name].months if table.partition else None
            tx.replace(
                table,
                with_clean_plates(filter_by_months(tx.read(table), months)),
                months,
            )

    run_concurrently(
        tx.spark, *(partial(repair_table, table) for table in PLATE_TABLES)
    )
    log.info("repaired %d plates", changed_rows)
    return PlateRepairResult(changes, changed_rows, applied=True)


def reset_alerts(tx: Transaction, month: str) -> dict[str, int]:
    """Delete a month's alerts, including queued messages, so that they fire again.

    Returns the number of rows deleted from the alert log and alert state, keyed by table name.
    """
    counted_tables = (ALERT_LOG, ALERT_STATE)
    count_tasks = [
        filter_by_months(tx.read(table), [month]).count for table in counted_tables
    ]
    drop_tasks = [
        partial(tx.drop, table, [month]) for table in (*counted_tables, ALERT_OUTBOX)
    ]
    deleted = {
        table.name: count
        for table, count in zip(
            counted_tables, run_concurrently(tx.spark, *count_tasks, *drop_tasks)
        )
    }
    log.info("deleted from %s: %s", month, deleted)
    return deleted


def check_tables(
    tx: Transaction,
    tables: Mapping[Table, DataFrame] | None = None,
    settings: Settings = DEFAULTS,
) -> TableCheckResult:
    """Validate ``tables`` (by default the stored events, limits and alerts) without modifying them.

    The findings overwrite those of the previous check, and the totals are appended to the check history.
    """
    tables = tables or {table: tx.read(table) for table in UNIQUE_KEYS}
    violations = run_concurrently(
        tx.spark, *(partial(broken_rules, *item, settings) for item in tables.items())
    )
    findings = tx.replace(TABLE_FINDINGS, reduce(DataFrame.union, violations)).read()
    totals = rule_totals(tables, findings).withColumn("checked_at", moment(tx.as_of))
    return TableCheckResult(findings, tx.append(TABLE_CHECKS, totals).read())
