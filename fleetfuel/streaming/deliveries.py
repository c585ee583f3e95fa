"""Parquet streaming sources and a ``foreachBatch`` sink that commits each micro-batch to the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetfuel.scratch import create_scratch_folder, scratch_scope
from fleetfuel.settings import DEFAULTS
from fleetfuel.tables import Table
from fleetfuel.warehouse import Transaction, Warehouse

# Glob pattern that never matches a file name.
_NO_FILE = "/"


@dataclass(frozen=True)
class SinkConfig:
    """Sink, checkpoint and trigger settings for a streaming query.

    Attributes:
        warehouse: Target warehouse, written in one transaction per micro-batch.
        checkpoint: Checkpoint directory on shared storage. Restarting with the same directory resumes the query.
        clock: Returns the timestamp applied to a micro-batch's rows.
        interval: Trigger interval, such as '5 minutes'. If unset, the query processes the available data and stops.
    """

    warehouse: Warehouse
    checkpoint: str
    clock: Callable[[], datetime] = DEFAULTS.now
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[Transaction, DataFrame], object],
    ) -> StreamingQuery:
        """Run ``process_batch`` on each micro-batch. It must be idempotent, as a crash may replay the last batch."""

        def commit_batch(batch: DataFrame, _batch_id: int) -> None:
            with scratch_scope(self.warehouse.spark), self.warehouse.transaction(
                self.clock()
            ) as tx:
                process_batch(tx, batch)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(commit_batch).start()


def get_stream_id(spark: SparkSession) -> str:
    """Return the query ID from within a micro-batch. The ID is stable across restarts from the same checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def read_parquet_stream(
    spark: SparkSession, table: Table, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving under ``path``, oldest first, using the table's schema."""
    options = {"recursiveFileLookup": True} | (
        {"maxFilesPerTrigger": max_files} if max_files else {}
    )
    return spark.readStream.schema(table.schema).options(**options).parquet(path)


def replay_table(
    table: Table,
    path: str,
    job: Callable[[DataFrame, SinkConfig], StreamingQuery],
    warehouse: Warehouse,
    clock: Callable[[], datetime],
    num_batches: int,
) -> None:
    """Backfill a streaming job's tables by replaying a stored dataset in several batches.

    Each batch covers a range of the table's first column and has its own streaming source, which reads the files in
    place. The job is started once per batch, in order, and resumes from the same checkpoint; a source matches no
    files until its batch is reached.
    """
    spark = warehouse.spark
    order_column = table.columns[0]
    probabilities = [index / num_batches for index in range(1, num_batches + 1)]
    boundaries = (
        spark.read.schema(table.schema)
        .parquet(path)
        .approxQuantile(order_column, probabilities, 0.01)[:-1]
    )
    ranges = list(pairwise([-(2**63), *sorted(set(map(int, boundaries))), 2**63 - 1]))
    # Rewrite the path as a glob so it can refer to either a single file or a directory.
    folder, _, name = path.rstrip("/").rpartition("/")

    def read_range_stream(index: int, current_batch: int) -> DataFrame:
        reader = spark.readStream.schema(table.schema).option(
            "pathGlobFilter", "*" if index <= current_batch else _NO_FILE
        )
        lower, upper = ranges[index]
        return reader.parquet(f"{folder or '.'}/{{{name}}}").filter(
            f"{order_column} > {lower} AND {order_column} <= {upper}"
        )

    sink = SinkConfig(warehouse, create_scratch_folder(spark, "stream"), clock)
    for current_batch in range(len(ranges)):
        stream = reduce(
            DataFrame.union,
            (read_range_stream(index, current_batch) for index in range(len(ranges))),
        )
        job(stream, sink).awaitTermination()
