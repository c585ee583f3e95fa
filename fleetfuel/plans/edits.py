"""Queries that apply user edits to vehicle limits and comments."""

from pyspark.sql import DataFrame, SparkSession

from fleetfuel.jobs import edits
from fleetfuel.operators.comments import validate_comment_edits
from fleetfuel.plans.folder import location, read, trial
from fleetfuel.scaling.placement import filter_without_pushdown
from fleetfuel.tables import ADMIN_EDITS, INBOX_FILES, VEHICLE_LIMITS, project

_LIMIT_SCHEMA = """plate string, limit_mode string, unlimited boolean, monthly_limit_liters decimal(12,2),
    combined_limit_liters decimal(12,2), turpak_limit_liters decimal(12,2), cards_limit_liters decimal(12,2),
    group_name string, note string"""


def patch_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply field-level limit edits and return the updated limits table."""
    with trial(spark, data_dir, VEHICLE_LIMITS) as tx:
        return project(
            edits.apply_limit_edits(tx, read(spark, data_dir, ADMIN_EDITS)).rows,
            _LIMIT_SCHEMA,
        )


def load_limit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load limit files (legacy or current format) from the inbox and return the updated limits table."""
    with trial(spark, data_dir, VEHICLE_LIMITS) as tx:
        return project(
            edits.load_limit_lists(tx, read(spark, data_dir, INBOX_FILES)).rows,
            _LIMIT_SCHEMA,
        )


def backfill_legacy_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the limits table from its inferred schema and return it with backfilled rows flagged."""
    with trial(spark, data_dir) as tx:
        migration_result = edits.migrate_limits(
            tx, spark.read.parquet(location(data_dir, VEHICLE_LIMITS))
        )
    return project(
        migration_result.rows, f"limit_id bigint, {_LIMIT_SCHEMA}, backfilled boolean"
    )


def merge_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge comment edits into an empty table and return the resulting comments."""
    with trial(spark, data_dir) as tx:
        return edits.merge_comment_edits(
            tx, read(spark, data_dir, ADMIN_EDITS)
        ).comments


def rejected_comment_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid comment edits with a user-facing rejection reason."""
    validated_df = validate_comment_edits(read(spark, data_dir, ADMIN_EDITS))
    rejected_df = filter_without_pushdown(validated_df, "reject_reason IS NOT NULL")
    return rejected_df.selectExpr("edit_id", "plate", "reject_reason AS reason")
