"""Helpers that limit the disk and memory usage of multi-step jobs to what the next step needs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetfuel.scratch import create_scratch_folder, scratch_scope
from fleetfuel.session import configure_session

_SPARK_OPTIONS = {
    # Each step writes a table to shared storage, so its shuffle files are not needed for later steps or recovery.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Cap the batch size: both the JVM and Python hold several copies of a batch outside Spark-managed memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000000",
}


@contextmanager
def tidy_steps(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each query in the block, and delete the block's scratch tables on exit."""
    previous_conf = {
        name: configure_session(spark).conf.get(name) for name in _SPARK_OPTIONS
    }
    try:
        for name, value in _SPARK_OPTIONS.items():
            spark.conf.set(name, value)
        with scratch_scope(spark):
            yield
    finally:
        for name, value in previous_conf.items():
            spark.conf.set(name, value)


def run_and_checkpoint(
    spark: SparkSession, label: str, run_steps: Callable[[], DataFrame]
) -> DataFrame:
    """Call ``run_steps`` and persist only its result, as a table in the shared checkpoint directory."""
    path = f"{create_scratch_folder(spark, label)}/rows"
    with tidy_steps(spark):
        result_df = run_steps()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)
