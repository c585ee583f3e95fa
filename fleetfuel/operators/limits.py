"""Parse user edits and CSV imports into change records and upsert them into the limit table.

A change has a normalized ``plate``, a ``sequence`` for ordering, and ``fields``: a string map in which
a missing key is distinct from a null value.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    expr,
    map_contains_key,
    struct,
    transform_values,
    when,
)

from fleetfuel.functions.documents import (
    is_number,
    get_json_map,
    parse_json,
    get_json_string,
)
from fleetfuel.functions.identifiers import clean_plate, has_plate
from fleetfuel.functions.numbers import LIMIT_TYPE, limit_number
from fleetfuel.functions.text import (
    null_if_empty,
    first_non_empty,
    to_lowercase,
    trimmed,
)
from fleetfuel.functions.times import moment
from fleetfuel.scaling.ordering import first_per_key, next_id
from fleetfuel.scaling.placement import filter_without_pushdown
from fleetfuel.sources.inbox import explode_records
from fleetfuel.tables import VEHICLE_LIMITS

# Strings that set ``unlimited`` to true.
TRUTHY_VALUES = ("1", "true", "yes", "y", "on", "да")

_BUCKET_LIMIT_COLUMNS = (
    "combined_limit_liters",
    "turpak_limit_liters",
    "cards_limit_liters",
)
_DESCRIPTION_COLUMNS = ("group_name", "note")


def _is_truthy(text: Column) -> Column:
    return to_lowercase(trimmed(text)).isin(*TRUTHY_VALUES)


def changes_from_edits(edits: DataFrame) -> DataFrame:
    """Parse limit edits that have a plate and a JSON object body into changes, deduplicated by ``edit_id``."""

    def stringify_field(name: Column, value: Column) -> Column:
        # Any non-zero number is true, whereas a string is true only if it is in TRUTHY_VALUES.
        non_zero = (get_json_string(value).try_cast("double") != 0).cast("string")
        return when((name == "unlimited") & is_number(value), non_zero).otherwise(
            get_json_string(value)
        )

    changes = (
        edits.filter(expr("kind = 'limit'") & has_plate("plate"))
        .dropDuplicates(["edit_id"])
        .select(
            clean_plate("plate").alias("plate"),
            col("edit_id").alias("sequence"),
            transform_values(get_json_map(parse_json("body")), stringify_field).alias(
                "fields"
            ),
        )
    )
    return filter_without_pushdown(changes, "fields IS NOT NULL")


def changes_from_tables(tables: DataFrame) -> DataFrame:
    """Parse CSV limit records that have a plate into changes. An empty cell becomes a key with a null value."""
    records = explode_records(
        tables.withColumn("names", array_distinct("header")),
        "file_id",
        "header",
        "names",
    )
    changes = records.selectExpr(
        "(file_id, row_no) AS sequence",
        """map_from_arrays(
            names, transform(names, name -> nullif(get(cells, int(array_position(header, name)) - 1), ''))
        ) AS fields""",
    )
    return filter_without_pushdown(
        changes.withColumn("plate", clean_plate(col("fields.plate"))), "plate != ''"
    )


def compact_changes(changes: DataFrame) -> DataFrame:
    """Compact each plate's changes into one ``patch`` with the latest valid value of each field.

    Applying changes sequentially would require a plate's full history in one task. Since the last valid
    write wins for every field, a regular aggregation gives the same result.
    """
    fields = col("fields")
    sequence = col("sequence")
    combined_limit = first_non_empty(
        fields["combined_limit_liters"], fields["monthly_limit_liters"]
    )
    parsed_fields = {
        "combined_limit_liters": limit_number(combined_limit, LIMIT_TYPE),
        "turpak_limit_liters": limit_number(fields["turpak_limit_liters"], LIMIT_TYPE),
        "cards_limit_liters": limit_number(fields["cards_limit_liters"], LIMIT_TYPE),
        "limit_mode": null_if_empty(fields["limit_mode"]),
        "unlimited": _is_truthy(null_if_empty(fields["unlimited"])),
        # Wrap in an array to distinguish an explicit null from a missing field.
        **{
            name: when(map_contains_key(fields, name), array(fields[name]))
            for name in _DESCRIPTION_COLUMNS
        },
    }
    latest_values = (
        expr(f"max_by({name}, if({name} IS NULL, NULL, sequence)) AS {name}")
        for name in parsed_fields
    )
    return (
        changes.select(
            "plate",
            sequence,
            *(value.alias(name) for name, value in parsed_fields.items()),
        )
        .groupBy("plate")
        .agg(struct(*latest_values).alias("patch"), count("*").alias("changes"))
    )


def apply_patches(limits: DataFrame, patches: DataFrame, as_of: datetime) -> DataFrame:
    """Upsert patches into the limit table, matching on the exact stored plate.

    ``changes`` counts the changes applied to each row; unpatched rows are unchanged. If the same exact
    plate is stored twice, only the newer row, which is the one in effect, is kept.
    """
    mode = to_lowercase(trimmed(coalesce("patch.limit_mode", "limit_mode")))
    updates = {name: coalesce(f"patch.{name}", name) for name in _BUCKET_LIMIT_COLUMNS}
    updates |= {
        name: expr(f"coalesce(patch.{name}, array({name}))[0]")
        for name in _DESCRIPTION_COLUMNS
    }
    updates |= {
        "limit_id": coalesce("limit_id", next_id(limits, "limit_id")),
        "monthly_limit_liters": updates["combined_limit_liters"],
        "limit_mode": when(mode == "separate", "separate").otherwise("combined"),
        "unlimited": expr("coalesce(patch.unlimited, unlimited, false)"),
        "updated_at": moment(as_of),
    }
    has_patch = col("changes").isNotNull()
    joined = first_per_key(limits, ["plate"], [desc("limit_id")]).join(
        patches, "plate", "full"
    )
    return joined.withColumns(
        {
            name: when(has_patch, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def migrate_legacy_limits(limits: DataFrame) -> DataFrame:
    """Migrate a limit table to the current schema and backfill null combined limits from the legacy monthly limit.

    ``backfilled`` flags the affected rows.
    """
    if "unlimited" in limits.columns:
        flag = col("unlimited").cast("string")
        limits = limits.withColumn(
            "unlimited", coalesce(flag.try_cast("boolean"), _is_truthy(flag))
        )
    aligned = limits.unionByName(
        VEHICLE_LIMITS.empty(limits.sparkSession), allowMissingColumns=True
    )
    migration_exprs = {
        "backfilled": "combined_limit_liters IS NULL AND monthly_limit_liters IS NOT NULL",
        "combined_limit_liters": "coalesce(combined_limit_liters, monthly_limit_liters)",
        "limit_mode": "coalesce(limit_mode, 'combined')",
        "unlimited": "coalesce(unlimited, false)",
    }
    return aligned.withColumns(
        {column: expr(value) for column, value in migration_exprs.items()}
    )
