"""Utilities for controlling partitioning and predicate pushdown."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def _count_input_files(df: DataFrame) -> int:
    """Count input files in the JVM, since ``inputFiles`` would transfer every path to Python."""
    return len(df._jdf.inputFiles())


def repartition_if_few_files(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work if there are fewer input files than cores.

    Large inputs, which have far more files than cores, and micro-batches are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, xxhash64(*keys))
        if 0 < _count_input_files(df) < num_cores
        else df
    )


def sort_for_partitioned_write(
    df: DataFrame, *range_cols: str, then: Sequence[str] = ()
) -> DataFrame:
    """Range-partition and sort to write few files per output partition while splitting large ones across tasks.

    Rows with equal ``range_cols`` values stay in one file, with ``then`` as the secondary sort order.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, _count_input_files(df)
    )
    return df.repartitionByRange(num_partitions, *range_cols).sortWithinPartitions(
        *range_cols, *then
    )


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on computed columns without computing them twice.

    Spark pushes a plain filter below the projections and inlines the parsing expressions into it.
    It cannot push one below a generator, so the condition is passed through a single-element explode.
    """
    return (
        df.selectExpr("*", f"explode(array({condition})) AS _keep")
        .filter("_keep")
        .drop("_keep")
    )


def explode_without_recompute(
    df: DataFrame, array_col: str, position_col: str, element_col: str
) -> DataFrame:
    """Explode a computed array into elements and their 1-based positions without computing it twice.

    Spark infers and pushes down a filter on the array for a plain explode, but not for an outer explode.
    """
    exploded = df.selectExpr(
        f"* EXCEPT ({array_col})",
        f"posexplode_outer({array_col}) AS (_index, {element_col})",
    )
    return exploded.filter("_index IS NOT NULL").selectExpr(
        "* EXCEPT (_index)", f"_index + 1 AS {position_col}"
    )
