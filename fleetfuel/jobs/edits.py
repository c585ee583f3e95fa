"""Jobs that apply user edits to vehicle limits and monthly comments."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetfuel.jobs.loading import RewriteResult, rewrite_table
from fleetfuel.operators.comments import apply_comment_edits, validate_comment_edits
from fleetfuel.operators.limits import (
    apply_patches,
    changes_from_edits,
    changes_from_tables,
    migrate_legacy_limits,
    compact_changes,
)
from fleetfuel.scratch import materialize
from fleetfuel.sources.inbox import LIMITS, read_tables
from fleetfuel.tables import APPLIED_EDITS, VEHICLE_COMMENTS, VEHICLE_LIMITS
from fleetfuel.warehouse import Transaction


@dataclass(frozen=True)
class CommentMergeResult:
    """The merged ``comments`` and the ``rejected`` edits with their rejection reasons."""

    comments: DataFrame
    rejected: DataFrame


def _claim_new_edits(tx: Transaction, edits: DataFrame, kind: str) -> DataFrame:
    """Return unapplied edits of the given ``kind``, marking them as applied once the transaction commits."""
    new_edits = edits.filter(col("kind") == kind).join(
        tx.read(APPLIED_EDITS), "edit_id", "left_anti"
    )
    tx.append(APPLIED_EDITS, new_edits.select("edit_id").distinct())
    return new_edits


def _apply_changes(tx: Transaction, changes: DataFrame) -> RewriteResult:
    updated_limits = apply_patches(
        tx.read(VEHICLE_LIMITS), compact_changes(changes), tx.as_of
    )
    return rewrite_table(
        tx,
        VEHICLE_LIMITS,
        updated_limits,
        applied="sum(changes)",
        vehicles="count(changes)",
    )


def apply_limit_edits(tx: Transaction, edits: DataFrame) -> RewriteResult:
    """Apply new user edits to the limits table, counting ``applied`` edits and affected ``vehicles``."""
    return _apply_changes(tx, changes_from_edits(_claim_new_edits(tx, edits, "limit")))


def load_limit_lists(tx: Transaction, files: DataFrame) -> RewriteResult:
    """Update the limits table from CSV files, counting ``applied`` records and affected ``vehicles``."""
    return _apply_changes(tx, changes_from_tables(read_tables(files, LIMITS)))


def migrate_limits(tx: Transaction, legacy: DataFrame) -> RewriteResult:
    """Migrate any legacy limits table to the current schema, counting rows whose combined limit was ``backfilled``."""
    table = VEHICLE_LIMITS.with_notes("backfilled boolean")
    return rewrite_table(
        tx, table, migrate_legacy_limits(legacy), backfilled="count_if(backfilled)"
    )


def merge_comment_edits(tx: Transaction, edits: DataFrame) -> CommentMergeResult:
    """Merge new edits into the stored comments. Redelivered edits are ignored."""
    validated_edits = materialize(
        validate_comment_edits(_claim_new_edits(tx, edits, "comment")), "comment-edits"
    )
    comments = tx.replace(
        VEHICLE_COMMENTS,
        apply_comment_edits(tx.read(VEHICLE_COMMENTS), validated_edits),
    ).read()
    return CommentMergeResult(
        comments, validated_edits.filter("reject_reason IS NOT NULL")
    )
