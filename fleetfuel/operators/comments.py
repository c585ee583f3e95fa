"""Maintain one comment per vehicle and month from an edit log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    map_contains_key,
    pmod,
    schema_of_variant,
    when,
    xxhash64,
)

from fleetfuel.functions.documents import (
    is_number,
    get_json_map,
    parse_json,
    get_json_string,
)
from fleetfuel.functions.identifiers import clean_plate
from fleetfuel.functions.text import or_empty, trim_to_null, trimmed
from fleetfuel.functions.times import YEAR_MONTH, year_month

COMMENT_KEY = ["plate", "year_month"]
MAX_COMMENT_LENGTH = 4000

_SALT_BUCKETS = 1024


def validate_comment_edits(edits: DataFrame) -> DataFrame:
    """Return deduplicated comment edits with their key, trimmed text and ``reject_reason`` (null if valid)."""
    fields = col("fields")
    comment = fields["comment"]
    is_text = (schema_of_variant(comment) == "STRING") & ~is_number(comment)
    month = coalesce(
        trim_to_null(get_json_string(fields["year_month"])),
        year_month(col("edited_at")),
    )
    reject_reason = (
        when(fields.isNull(), "bad_body")
        .when(col("plate") == "", "no_plate")
        .when(~col("year_month").rlike(rf"^{YEAR_MONTH}\z"), "bad_month")
        .when(
            map_contains_key(fields, "comment") & ~is_text.eqNullSafe(True), "not_text"
        )
        .when(length(get_json_string(comment)) > MAX_COMMENT_LENGTH, "too_long")
    )
    return (
        edits.filter("kind = 'comment'")
        .dropDuplicates(["edit_id"])
        .withColumns(
            {"plate": clean_plate("plate"), "fields": get_json_map(parse_json("body"))}
        )
        .withColumn("year_month", month)
        .select(
            "edit_id",
            "edited_at",
            *COMMENT_KEY,
            or_empty(trimmed(get_json_string(comment))).alias("comment_text"),
            reject_reason.alias("reject_reason"),
        )
    )


def apply_comment_edits(comments: DataFrame, validated_edits: DataFrame) -> DataFrame:
    """Apply valid edits in ``edit_id`` order and return the updated comment table. Blank text deletes a comment.

    Only the edits after a key's latest deletion are retained. That deletion is joined back to the edits
    on a salted key, so a heavily edited vehicle does not skew the join.
    """
    existing_comments = comments.withColumn("edit_id", lit(-(2**63)))
    accepted_edits = validated_edits.filter("reject_reason IS NULL").selectExpr(
        *COMMENT_KEY,
        "comment_text",
        "edited_at AS created_at",
        "edited_at AS updated_at",
        "edit_id",
    )
    history = existing_comments.unionByName(accepted_edits).withColumn(
        "salt", pmod(xxhash64("edit_id"), lit(_SALT_BUCKETS))
    )
    deletions = (
        history.groupBy(*COMMENT_KEY, "salt")
        .agg(expr("max(if(comment_text = '', edit_id, NULL)) AS deleted_by"))
        .withColumn(
            "deleted_by", F.max("deleted_by").over(Window.partitionBy(*COMMENT_KEY))
        )
    )
    return (
        history.join(deletions, [*COMMENT_KEY, "salt"])
        .filter("deleted_by IS NULL OR edit_id > deleted_by")
        .groupBy(*COMMENT_KEY)
        .agg(
            expr("max_by(comment_text, edit_id) AS comment_text"),
            expr("min_by(created_at, edit_id) AS created_at"),
            expr("max_by(updated_at, edit_id) AS updated_at"),
        )
    )


def attach_comments(df: DataFrame, comments: DataFrame) -> DataFrame:
    """Left-join ``comment_text`` on plate and month. Comments do not carry over between months."""
    return df.join(comments.select(*COMMENT_KEY, "comment_text"), COMMENT_KEY, "left")
