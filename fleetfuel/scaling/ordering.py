"""Ranking, row numbering and as-of joins that stay parallel under data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from fleetfuel.scratch import materialize

SortOrder = Sequence[Column | str]

_MAX_CANDIDATES_PER_TASK = 100_000


def _rank_and_limit(
    df: DataFrame, group_by: SortOrder, order_by: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(f"{rank_col} <= {limit}")


def first_per_key(df: DataFrame, keys: SortOrder, order_by: SortOrder) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in sort order.

    Spark keeps one row per key in each input partition before the shuffle, so a key with
    millions of duplicates does not cause skew.
    """
    return _rank_and_limit(df, keys, order_by, 1, "_rank").drop("_rank")


def sort_into_slices(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort the rows globally and materialize the result.

    Adds ``slice``, the ID of the row's range partition, and ``place``, a consecutive position
    within that slice. Slices are evenly sized regardless of skew, provided that
    ``order_by`` has no ties. A running total can then be computed as a window over each slice
    plus the total of the preceding slices.
    """
    sorted_df = df.orderBy(*order_by).withColumns(
        {"slice": spark_partition_id(), "place": monotonically_increasing_id()}
    )
    return materialize(sorted_df, "slices")


def aggregate_preceding_slices(aggregate: Column, group_by: Sequence[str]) -> Column:
    """Apply ``aggregate`` over each group's preceding slices. Expects one row per group and slice."""
    window = (
        Window.partitionBy(*group_by)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return aggregate.over(window)


def add_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add 1-based row numbers per group without requiring a whole group to fit in one task."""
    return add_row_numbers_from_slices(
        sort_into_slices(df, [*group_by, *order_by]), group_by, output_col
    )


def add_row_numbers_from_slices(
    df: DataFrame, group_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers per group from materialized ``slice`` and ``place`` columns."""
    sizes = df.groupBy(*group_by, "slice").agg(
        count("*").alias("size"), F.min("place").alias("first_place")
    )
    offset = coalesce(
        aggregate_preceding_slices(F.sum("size"), group_by), lit(0)
    ) + expr("1 - first_place")
    offsets = sizes.select(*group_by, "slice", offset.alias("offset"))
    joined = df.join(offsets, [*group_by, "slice"])
    return joined.withColumn(output_col, expr("place + offset")).drop(
        "slice", "place", "offset"
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group with a 1-based ``rank_no``. ``order_by`` must have no ties.

    For a small limit, Spark shuffles only each partition's top rows per group. If that optimization does not
    apply, or would still send too many rows to one task, fall back to distributed row numbering.
    """
    conf = df.sparkSession.conf
    uses_group_limit = limit <= int(
        conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if (
        uses_group_limit
        and limit * int(conf.get("spark.sql.shuffle.partitions"))
        <= _MAX_CANDIDATES_PER_TASK
    ):
        return _rank_and_limit(df, group_by, order_by, limit, "rank_no")
    top_rows = add_row_numbers(df, group_by, order_by, "rank_no").filter(
        f"rank_no <= {limit}"
    )
    return top_rows.withColumn("rank_no", expr("int(rank_no)"))


def next_id(existing_df: DataFrame | None, id_col: str) -> Column:
    """Generate IDs that increase in row order, starting above the highest existing ID, if any.

    Gaps are allowed to avoid a second pass over the data. The IDs are stable only once the rows are written.
    """
    row_id = expr("monotonically_increasing_id() + 1")
    return (
        row_id
        if existing_df is None
        else existing_df.selectExpr(f"coalesce(max({id_col}), 0)").scalar() + row_id
    )


def join_asof_neighbours(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """As-of join in both directions, adding the nearest ``mark`` values as ``before`` (inclusive) and ``after``.

    Both inputs have ``keys`` and a time column ``tick``; ``lookup_df`` also has a struct ``mark`` and one row per
    key and time. Uses a union and window functions to avoid a many-to-many join.
    """
    timeline = df.unionByName(lookup_df, allowMissingColumns=True)
    window = f"IGNORE NULLS OVER (PARTITION BY {', '.join(keys)} ORDER BY tick, mark IS NULL)"
    return (
        timeline.selectExpr(
            "*", f"lag(mark) {window} AS before", f"lead(mark) {window} AS after"
        )
        .filter("mark IS NULL")
        .drop("mark")
    )
