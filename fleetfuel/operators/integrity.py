"""Integrity checks for the stored tables: unique key constraints and the row-level rules that loads rely on."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from fleetfuel.functions.arrays import string_array_literal
from fleetfuel.functions.identifiers import has_plate
from fleetfuel.functions.text import to_lowercase
from fleetfuel.functions.times import year_month
from fleetfuel.operators.alerts import ALERT_KEY, STATE_KEY
from fleetfuel.operators.usage import PROVIDER_SOURCES, is_in_scope
from fleetfuel.scratch import materialize
from fleetfuel.settings import DEFAULTS, Settings
from fleetfuel.tables import ALERT_LOG, ALERT_STATE, FUEL_EVENTS, VEHICLE_LIMITS, Table

UNIQUE_KEYS = {
    FUEL_EVENTS: ["event_key"],
    VEHICLE_LIMITS: ["plate"],
    ALERT_LOG: ALERT_KEY,
    ALERT_STATE: STATE_KEY,
}
REPEATED_KEY = "repeated_key"


def row_rules(table: Table, settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Return the predicates each row must satisfy, keyed by violation name. A null result counts as a violation."""
    if table == FUEL_EVENTS:
        return {
            "wrong_month": col("year_month") == year_month(col("event_dt")),
            "invalid_sale": has_plate("plate") & (col("liters") > 0),
            "unknown_source": col("source").isin(*PROVIDER_SOURCES.values()),
            "out_of_scope": is_in_scope(settings),
        }
    return (
        {"unknown_mode": to_lowercase("limit_mode").isin("combined", "separate")}
        if table == VEHICLE_LIMITS
        else {}
    )


def _find_duplicate_keys(table: Table, rows: DataFrame) -> DataFrame:
    """Return the rows that duplicate an earlier row's key, with the id of the first occurrence.

    Duplicate keys are aggregated and materialized first. There are usually few enough to broadcast; otherwise the rows
    of a hot key are split across tasks.
    """
    keyed = rows.select(
        struct(*UNIQUE_KEYS[table]).alias("key"),
        col(table.columns[0]).alias("row_id"),
        "plate",
    )
    key_stats = keyed.groupBy("key").agg(
        F.min("row_id").alias("first_row_id"), count("*").alias("rows")
    )
    return keyed.join(
        materialize(key_stats.filter("rows > 1"), "repeated-keys"), "key"
    ).filter("row_id > first_row_id")


def broken_rules(
    table: Table, rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one violation per row and failed rule: ``table_name``, ``row_id``, ``rule``, ``plate``, ``first_row_id``."""
    violations = _find_duplicate_keys(table, rows).selectExpr(
        "row_id", f"'{REPEATED_KEY}' AS rule", "plate", "first_row_id"
    )
    if rules := row_rules(table, settings):
        failed_rules = array_compact(
            array(*(when(~rule.eqNullSafe(True), name) for name, rule in rules.items()))
        )
        invalid_rows = rows.filter(
            ~reduce(Column.__and__, rules.values()).eqNullSafe(True)
        )
        violations = violations.union(
            invalid_rows.select(
                table.columns[0], explode(failed_rules), "plate", lit(None)
            )
        )
    return violations.select(lit(table.name).alias("table_name"), "*")


def rule_totals(tables: Mapping[Table, DataFrame], violations: DataFrame) -> DataFrame:
    """Return ``rows_checked`` and ``rows_at_fault`` per table and rule, including rules with no violations."""

    def count_checked_rows(table: Table) -> DataFrame:
        rules = explode(string_array_literal([REPEATED_KEY, *row_rules(table)])).alias(
            "rule"
        )
        row_count = tables[table].agg(count("*").alias("rows_checked"))
        return row_count.select(
            lit(table.name).alias("table_name"), rules, "rows_checked"
        )

    violation_counts = violations.groupBy("table_name", "rule").agg(
        count("*").alias("rows_at_fault")
    )
    return (
        reduce(DataFrame.union, map(count_checked_rows, tables))
        .join(violation_counts, ["table_name", "rule"], "left")
        .fillna(0)
    )
