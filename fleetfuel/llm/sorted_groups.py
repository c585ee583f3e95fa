"""Stream groups of any size as sorted Arrow batches. Spark's sort spills to disk, so groups need not fit in memory."""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from fleetfuel.scaling.ordering import SortOrder

Batches = Iterator[pa.RecordBatch]


def _repartition_and_sort(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def _iter_key_runs(
    keys: Sequence[str], batch: pa.RecordBatch
) -> Iterator[tuple[tuple, slice]]:
    """Yield ``(key, slice)`` for each run of consecutive rows with the same key."""
    start = 0
    for key, run in groupby(zip(*(batch[name].to_pylist() for name in keys))):
        stop = start + len(list(run))
        yield key, slice(start, stop)
        start = stop


def _apply_per_group(
    keys: Sequence[str], consume: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    keyed_batches = (
        (key, batch[run])
        for batch in batches
        for key, run in _iter_key_runs(keys, batch)
    )
    for _, group in groupby(keyed_batches, itemgetter(0)):
        yield from consume(map(itemgetter(1), group))


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    consume: Callable[[Batches], Batches],
    schema: str,
) -> DataFrame:
    """Call ``consume`` once per group, with rows sorted by ``order``, and return its output as a DataFrame."""
    return _repartition_and_sort(df, keys, order).mapInArrow(
        partial(_apply_per_group, keys, consume), schema
    )


def _hash_groups(keys: Sequence[str], separator: bytes, batches: Batches) -> Batches:
    current_key, digest, schema = None, None, None

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    for batch in batches:
        schema = batch.select(keys).schema.append(pa.field("sha256", pa.string()))
        parts = batch["part"].to_pylist()
        completed_groups = []
        for key, run in _iter_key_runs(keys, batch):
            if key == current_key:
                digest.update(separator + separator.join(parts[run]))
                continue
            if digest:
                completed_groups.append((*current_key, digest.hexdigest()))
            current_key = key
            digest = hashlib.sha256(separator.join(parts[run]))
        yield to_record_batch(completed_groups)
    if digest:
        yield to_record_batch([(*current_key, digest.hexdigest())])


def sha256_by_group(
    df: DataFrame, keys: Sequence[str], order: str, part: Column, separator: str
) -> DataFrame:
    """Compute the ``sha256`` hex digest of each group's non-null parts, sorted by column ``order`` and concatenated.

    The concatenated text is never materialized. Hashing is sequential, so a single task reads all parts of a group.
    """
    parts_df = df.select(*keys, order, part.cast("binary").alias("part")).filter(
        "part IS NOT NULL"
    )
    schema = StructType([parts_df.schema[key] for key in keys]).add("sha256", "string")
    return _repartition_and_sort(parts_df, keys, [order]).mapInArrow(
        partial(_hash_groups, keys, separator.encode()), schema
    )
