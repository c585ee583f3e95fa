"""Size-balanced sharding using a fixed set of virtual slots.

Records are hashed into thousands of slots, and a small versioned map assigns each slot to a shard. Rebalancing
updates the map, so only records in reassigned slots change shard. Records are processed with DataFrame functions
only; just one total per slot is collected to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from fleetfuel.filesystem import HadoopPath


@dataclass(frozen=True)
class Records:
    """Column expressions used for sharding: each record's size and its grouping key."""

    size: Column
    group: Column

    @classmethod
    def of_texts(cls, text_column: str = "text") -> "Records":
        """Size documents by UTF-8 byte length plus one separator byte. Identical texts are co-located."""
        size = coalesce(octet_length(text_column), lit(0)).cast("long") + 1
        return cls(size, col(text_column))


@dataclass(frozen=True)
class SlotMap:
    """Versioned mapping from virtual slot to shard."""

    version: int
    shard_count: int
    shards: tuple[int, ...]

    @classmethod
    def initial(cls, shard_count: int, slot_count: int = 4096) -> "SlotMap":
        """Create version 0, with slots assigned round-robin. The number of slots never changes."""
        return cls(
            0, shard_count, tuple(slot % shard_count for slot in range(slot_count))
        )

    def slot_of(self, records: Records) -> Column:
        return pmod(xxhash64(records.group), len(self.shards)).cast("int")

    def shard_of(self, slot: Column) -> Column:
        return get(expr(f"array({', '.join(map(str, self.shards))})"), slot)


def compute_slot_bytes(df: DataFrame, records: Records, slot_map: SlotMap) -> list[int]:
    """Return the total bytes per slot. Map-side aggregation keeps hot slots from skewing the shuffle."""
    totals_df = df.groupBy(slot_map.slot_of(records)).agg(
        coalesce(F.sum(records.size), lit(0))
    )
    bytes_by_slot = dict(totals_df.collect())
    return [bytes_by_slot.get(slot, 0) for slot in range(len(slot_map.shards))]


def _balance_slots(
    shards: tuple[int, ...], weights: list[int], shard_count: int, tolerance: float
) -> tuple[int, ...]:
    """Greedily move slots to the least-loaded shard until all shards are within ``tolerance`` or no move helps."""
    slots_by_shard = [[] for _ in range(shard_count)]
    for slot, shard in enumerate(shards):
        slots_by_shard[shard if shard < shard_count else slot % shard_count].append(
            slot
        )
    loads = [sum(weights[slot] for slot in slots) for slots in slots_by_shard]
    allowed_gap = tolerance * sum(loads) / shard_count
    while True:
        target_shard, *other_shards = sorted(range(shard_count), key=loads.__getitem__)
        for source_shard in reversed(other_shards):
            gap = loads[source_shard] - loads[target_shard]
            candidate_slots = [
                slot for slot in slots_by_shard[source_shard] if 0 < weights[slot] < gap
            ]
            if gap > allowed_gap and candidate_slots:
                break
        else:
            shard_by_slot = {
                slot: shard
                for shard, slots in enumerate(slots_by_shard)
                for slot in slots
            }
            return tuple(shard_by_slot[slot] for slot in range(len(shards)))
        _, best_slot = min(
            (abs(gap - 2 * weights[slot]), slot) for slot in candidate_slots
        )
        slots_by_shard[source_shard].remove(best_slot)
        slots_by_shard[target_shard].append(best_slot)
        loads[source_shard] -= weights[best_slot]
        loads[target_shard] += weights[best_slot]


def rebalance(
    df: DataFrame,
    records: Records,
    current_map: SlotMap,
    shard_count: int | None = None,
    tolerance: float = 0.001,
) -> SlotMap:
    """Return the next version of the slot map, balanced by byte size and optionally with a new shard count.

    ``tolerance`` is the allowed size gap between two shards, as a fraction of the mean. Groups are never split, so a
    larger gap can remain, bounded by the size of the largest slot. Ties between moves go to the lowest slot, null
    sizes count as zero, and empty input causes no balancing moves.
    """
    shard_count = shard_count or current_map.shard_count
    shards = _balance_slots(
        current_map.shards,
        compute_slot_bytes(df, records, current_map),
        shard_count,
        tolerance,
    )
    return SlotMap(current_map.version + 1, shard_count, shards)


def assign_shards(df: DataFrame, records: Records, slot_map: SlotMap) -> DataFrame:
    """Add or replace the ``virtual_slot`` and ``shard`` columns, without a join or a shuffle.

    Null is a valid grouping key. All rows of a group, including duplicates, go to one shard regardless of its size.
    """
    slotted_df = df.withColumn("virtual_slot", slot_map.slot_of(records))
    return slotted_df.withColumn("shard", slot_map.shard_of(col("virtual_slot")))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new directory partitioned by shard. Multiple tasks can write one shard."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def save_slot_map(spark: SparkSession, slot_map: SlotMap, path: str) -> None:
    """Save the map as a version partition of the table at ``path``. Existing versions are never overwritten."""
    slot = col("id").cast("int")
    spark.range(len(slot_map.shards), numPartitions=1).select(
        slot.alias("virtual_slot"),
        slot_map.shard_of(slot).alias("shard"),
        lit(slot_map.shard_count).alias("shard_count"),
    ).write.parquet(f"{path}/version={slot_map.version:06d}")


def load_slot_map(
    spark: SparkSession, path: str, version: int | None = None
) -> SlotMap:
    """Load a saved slot map, defaulting to the latest committed version."""
    if version is None:
        version_dirs = HadoopPath(spark, path).children()
        latest = next(
            name
            for name in reversed(version_dirs)
            if HadoopPath(spark, f"{path}/{name}/_SUCCESS").exists()
        )
        version = int(latest.removeprefix("version="))
    slots = sorted(spark.read.parquet(f"{path}/version={version:06d}").collect())
    return SlotMap(version, slots[0].shard_count, tuple(slot.shard for slot in slots))
