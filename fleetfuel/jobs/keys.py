"""A bucketed Spark table of stored event keys, used to detect duplicates on load without shuffling historical data.

Data folders are immutable, so each folder's keys are bucketed once into their own partition, by the first load that
encounters it. A lookup reads only the partitions of the current folders. Jobs do not need to keep the index in sync,
and a failed transaction cannot leave it inconsistent.

Each bucket is sorted, and a lookup pushes its key ranges down to Parquet. Providers with sequential sale numbers
produce narrow ranges, so the pages holding their older keys are skipped, as are those of all other providers.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
)

from fleetfuel.filesystem import NO_SUCCESS_FILE_OPTIONS, HadoopPath
from fleetfuel.jobs.freshness import compute_fingerprint
from fleetfuel.operators.events import filter_by_months
from fleetfuel.session import run_concurrently
from fleetfuel.tables import Table
from fleetfuel.warehouse import Snapshot

_KEY_INDEX_TABLE = Table(
    "keys", "event_key string, ingest_seq bigint, year_month string"
)
# Prefix of the empty marker file written when a partition is complete. The suffix is an upper bound on its IDs.
_WATERMARK_PREFIX = "_ids_up_to_"
# Up to this index size, a full scan is faster than computing a batch's key ranges. Neither limit affects results.
_READ_WHOLE_BYTES = 32 * 2**20
_MOST_SPANS = 128


@dataclass(frozen=True)
class _KeySource:
    """A write batch or adopted dataset of a table. In a batch partitioned by month, only some ``months`` may remain."""

    name: str
    path: str
    months: frozenset[str] | None = None
    replaced: frozenset[str] = frozenset()


def _origins(snapshot: Snapshot, table: Table) -> list[_KeySource]:
    contents = snapshot.contents(table)
    months_by_batch = {}
    for folder in contents.folders:
        batch, _, month = folder.partition("/")
        months_by_batch.setdefault(batch, set()).add(unquote(month.partition("=")[2]))
    sources = [
        _KeySource(
            batch.partition("=")[2],
            f"{snapshot.root}/{table.name}/{batch}",
            table.partition and frozenset(months),
        )
        for batch, months in months_by_batch.items()
    ]
    if path := contents.adopted:
        name = f"adopted-{compute_fingerprint(path, HadoopPath(snapshot.spark, path).modified_millis())}"
        sources.append(_KeySource(name, path, replaced=frozenset(contents.replaced)))
    return sources


def _build_key_range_filter(df: DataFrame) -> Column:
    """Build an ``event_key`` range predicate that covers every key in ``df`` and can be pushed down to Parquet.

    Ranges are computed per key prefix, key length and month, so that a late-arriving sale does not widen a range
    to cover all keys in between. If there are too many ranges, the predicate matches all rows.
    """
    key_groups = df.groupBy(
        regexp_extract("event_key", "^[^:]*:", 0), length("event_key"), "year_month"
    )
    ranges_df = key_groups.agg(
        F.min("event_key").alias("low"), F.max("event_key").alias("high")
    )
    key_ranges = ranges_df.select("low", "high").take(_MOST_SPANS + 1)
    if len(key_ranges) > _MOST_SPANS:
        return lit(True)
    return reduce(
        or_, (col("event_key").between(*bounds) for bounds in key_ranges), lit(False)
    )


class KeyIndex:
    """An index of the ``event_key``, ``ingest_seq`` and ``year_month`` of a table's current rows.

    Creating an instance buckets any keys that are not indexed yet. The bucket count equals the session's number of
    shuffle partitions; using a different number rebuilds the index.
    """

    def __init__(self, snapshot: Snapshot, table: Table):
        self._spark = snapshot.spark
        self._origins = _origins(snapshot, table)
        self._buckets = int(snapshot.spark.conf.get("spark.sql.shuffle.partitions"))
        self._folder = f"{snapshot.root}/{table.name}_keys/sorted-{self._buckets}"
        self._name = f"fleetfuel_keys_{compute_fingerprint(self._folder)}"
        marker_paths = HadoopPath(
            self._spark, f"{self._folder}/origin=*/{_WATERMARK_PREFIX}*"
        ).matches()
        watermarks = (
            path.rpartition("origin=")[2].split(f"/{_WATERMARK_PREFIX}")
            for path in marker_paths
        )
        self._highest_ids = {name: int(max_id) for name, max_id in watermarks}
        if self._origins:
            self._register()
        if unindexed := [
            source for source in self._origins if source.name not in self._highest_ids
        ]:
            self._add(unindexed)

    def among(self, df: DataFrame, months: Collection[str] | None = None) -> DataFrame:
        """Return the stored keys that occur in ``df``. Only ``df`` is broadcast or shuffled for the bucketed join.

        Pass ``months`` if the keys can only occur in those months; batches containing none of them are skipped.
        The ``year_month`` of ``df`` is only used to group keys into ranges and need not match the stored month.
        """
        sources = [
            src
            for src in self._origins
            if None in (months, src.months) or src.months.intersection(months)
        ]
        if not sources:
            return _KEY_INDEX_TABLE.empty(self._spark)
        folder = concat_ws("/", "origin", "year_month")
        active = [
            f"{src.name}/{month}" for src in sources for month in src.months or ()
        ]
        replaced = [f"{src.name}/{month}" for src in sources for month in src.replaced]
        covers_all_months = col("origin").isin(
            [src.name for src in sources if src.months is None]
        )
        keys = self._spark.table(self._name).filter(
            col("origin").isin([src.name for src in sources])
        )
        keys = filter_by_months(
            keys.filter(
                folder.isin(active) | (covers_all_months & ~folder.isin(replaced))
            ),
            months,
        )
        if HadoopPath(self._spark, self._folder).total_bytes() > _READ_WHOLE_BYTES:
            keys = keys.filter(_build_key_range_filter(df))
        return keys.select(_KEY_INDEX_TABLE.columns).join(
            df.select("event_key"), "event_key", "left_semi"
        )

    def next_ids(self) -> Column:
        """Generate IDs greater than all stored IDs. They increase in row order but are not consecutive."""
        max_id = max(
            (self._highest_ids[source.name] for source in self._origins), default=0
        )
        return monotonically_increasing_id() + (max_id + 1)

    def _register(self) -> None:
        """Register the index in the session catalog to enable bucketing, including partitions added by other jobs."""
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._name} ({_KEY_INDEX_TABLE.schema}, origin string) USING parquet
            PARTITIONED BY (origin) CLUSTERED BY (event_key) SORTED BY (event_key)
            INTO {self._buckets} BUCKETS LOCATION :folder""",
            {"folder": HadoopPath(self._spark, self._folder).qualified()},
        )
        registered = {
            name.partition("=")[2]
            for [name] in self._spark.sql(f"SHOW PARTITIONS {self._name}").collect()
        }
        if unregistered := self._highest_ids.keys() - registered:
            partitions = " ".join(
                f"PARTITION (origin = '{name}')" for name in unregistered
            )
            self._spark.sql(f"ALTER TABLE {self._name} ADD IF NOT EXISTS {partitions}")

    def _add(self, sources: list[_KeySource]) -> None:
        """Index the keys of ``sources``. Keys left by a failed attempt are duplicated, which is harmless."""
        reader = self._spark.read.schema(_KEY_INDEX_TABLE.schema)
        key_dfs = (
            reader.parquet(src.path).select(
                *_KEY_INDEX_TABLE.columns, lit(src.name).alias("origin")
            )
            for src in sources
        )
        keys = reduce(DataFrame.union, key_dfs)
        writer = keys.repartition(self._buckets, "event_key").write.options(
            **NO_SUCCESS_FILE_OPTIONS
        )
        writer = writer.format("parquet").mode("append").partitionBy("origin")
        writer = writer.bucketBy(self._buckets, "event_key").sortBy("event_key")
        max_id_df = keys.selectExpr("greatest(max(ingest_seq), 0)")
        _, [max_id] = run_concurrently(
            self._spark, partial(writer.saveAsTable, self._name), max_id_df.first
        )
        for source in sources:
            HadoopPath(
                self._spark,
                f"{self._folder}/origin={source.name}/{_WATERMARK_PREFIX}{max_id}",
            ).write_text("")
            self._highest_ids[source.name] = max_id
