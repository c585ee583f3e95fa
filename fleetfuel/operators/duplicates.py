"""Deduplicate Shell sales that were stored more than once under different keys.

Deduplication uses partial aggregation before the shuffle, so each sale shuffles one row per input
partition regardless of how many duplicates it has. Rows from other sources are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, min_by, struct, trim

from fleetfuel.functions.identifiers import clean_plate, normalize_identifier
from fleetfuel.functions.labels import upload_fuel_class
from fleetfuel.functions.text import (
    canonical_text,
    null_if_empty,
    to_lowercase,
    or_empty,
)
from fleetfuel.functions.times import to_ordinal_seconds
from fleetfuel.scaling.ordering import first_per_key


@dataclass(frozen=True)
class DeduplicationRule:
    """A row filter, a deduplication key and a sort order. The first row per key is kept."""

    applies: Column
    identity: Sequence[Column]
    preference: Sequence[Column]


def is_shell_source() -> Column:
    """Return a predicate matching Shell rows under the current or any legacy source name."""
    return to_lowercase("source").contains("shell")


def natural_key_rule() -> DeduplicationRule:
    """Build a rule matching the same sale across ingestion paths, which represent station and card differently.

    Prefers the row with a station name, then the one with the current source name, then the earliest ingested.
    """
    return DeduplicationRule(
        applies=is_shell_source(),
        identity=[
            to_ordinal_seconds(col("event_dt")),
            col("plate"),
            F.round("liters", 2),
            col("amount_try"),
            or_empty(to_lowercase(trim("fuel_type_raw"))),
        ],
        preference=[
            expr("coalesce(trim(station_name), '') = ''"),
            expr("source != 'shell_excel'"),
            col("ingest_seq"),
        ],
    )


def fingerprint_rule() -> DeduplicationRule:
    """Build a rule matching rows whose fields are equal after normalization. The earliest ingested row is kept."""
    return DeduplicationRule(
        applies=expr("source = 'shell_excel'"),
        identity=[
            to_ordinal_seconds(col("event_dt")),
            clean_plate("plate"),
            col("liters"),
            col("amount_try"),
            coalesce(
                null_if_empty("fuel_type_norm"),
                upload_fuel_class("fuel_type_raw"),
                lit(""),
            ),
            canonical_text("station_name"),
            normalize_identifier("station_code"),
            normalize_identifier("card_no"),
            normalize_identifier("receipt_no"),
        ],
        preference=[col("ingest_seq")],
    )


def deduplicate_events(events: DataFrame, rule: DeduplicationRule) -> DataFrame:
    """Deduplicate events according to ``rule``. Only columns used downstream are shuffled."""
    deduplicated = first_per_key(
        events.filter(rule.applies), rule.identity, rule.preference
    )
    return deduplicated.unionByName(events.filter(~rule.applies))


def deduplicate_with_counts(events: DataFrame, rule: DeduplicationRule) -> DataFrame:
    """Deduplicate events according to ``rule``, adding the size of each duplicate group as ``copies``."""
    deduplicated = (
        events.filter(rule.applies)
        .groupBy(*rule.identity)
        .agg(
            min_by(expr("struct(*)"), struct(*rule.preference)).alias("kept"),
            count("*").alias("copies"),
        )
        .select("kept.*", "copies")
    )
    return deduplicated.unionByName(
        events.filter(~rule.applies).withColumn("copies", lit(1))
    )
