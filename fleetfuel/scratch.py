"""Scratch storage in the shared checkpoint folder, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fleetfuel.filesystem import NO_SUCCESS_FILE_OPTIONS, TemporaryFolder

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetfuel-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that lasts until the application or the enclosing ``scratch_scope`` exits."""
    return TemporaryFolder(
        spark,
        _current_scope.get() or get_checkpoint_folder(spark),
        f"fleetfuel-{purpose}",
    ).location


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the block's scratch folders on exit, so that they do not accumulate in a long-running stream."""
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark), "fleetfuel-scope")
    token = _current_scope.set(folder.location)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


def materialize(
    rows: DataFrame, purpose: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and read them back, by default in the DataFrame's own session.

    Unlike a cache, this survives executor loss. Downstream steps read only the columns they need,
    and Spark has accurate size statistics when deciding whether to broadcast the result.
    """
    spark = spark or rows.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    rows.write.options(**NO_SUCCESS_FILE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
