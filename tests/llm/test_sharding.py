import zlib
from collections import Counter, defaultdict
from itertools import count

import pytest
import xxhash
from pyspark.errors import AnalysisException

from fleetfuel.llm import queries
from fleetfuel.llm.sharding import (
    Records,
    SlotMap,
    assign_shards,
    load_slot_map,
    rebalance,
    save_slot_map,
    compute_slot_bytes,
    write_shards,
)
from tests.builders import values
from tests.llm.support import (
    collect_by_id,
    write_data_folder,
    make_document_table,
    documents,
)


def get_shard_sizes(df, slot_map):
    records = Records.of_texts()
    sharded_df = assign_shards(df, records, slot_map).withColumn("size", records.size)
    return values(sharded_df.groupBy("shard").sum("size"), "`sum(size)`")


def test_query_returns_balanced_shards_with_contiguous_positions(
    cluster_like, corpus_dir, corpus_table
):
    actual = collect_by_id(queries.document_shards(cluster_like, corpus_dir))
    shards = defaultdict(list)
    shard_by_text = {}
    for doc in corpus_table("documents").to_pylist():
        row, text_bytes = actual[doc["doc_id"]], doc["text"].encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
            "bytes",
        )
        assert shard_by_text.setdefault(text_bytes, row["shard"]) == row["shard"]
        shards[row["shard"]].append(row)
    assert sorted(shards) == list(range(8))
    assert all(
        sorted(row["slot"] for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    sizes = [sum(row["size"] for row in rows) for rows in shards.values()]
    assert max(sizes) < 1.002 * min(sizes)


def test_query_matches_reference_slot_balancing(spark, tmp_path):
    rows = [
        (doc_id, "much copied" if doc_id % 3 == 0 else "x" * (doc_id % 701))
        for doc_id in range(1500)
    ]

    def hash_to_slot(text):
        text_hash = xxhash.xxh64_intdigest(text.encode(), 42)
        return xxhash.xxh64_intdigest(text_hash.to_bytes(8, "little"), 42) % 4096

    slot_bytes = Counter()
    for _, text in rows:
        slot_bytes[hash_to_slot(text)] += len(text) + 1
    shard_by_slot = {slot: slot % 8 for slot in slot_bytes}
    while True:
        shard_bytes = [
            sum(slot_bytes[slot] for slot in slot_bytes if shard_by_slot[slot] == shard)
            for shard in range(8)
        ]
        gaps = {
            slot: shard_bytes[shard] - min(shard_bytes)
            for slot, shard in shard_by_slot.items()
        }
        candidates = [
            slot
            for slot, gap in gaps.items()
            if gap > max(slot_bytes[slot], sum(shard_bytes) / 8000)
        ]
        if not candidates:
            break
        best_slot = min(
            candidates,
            key=lambda slot: (
                -gaps[slot],
                -shard_by_slot[slot],
                abs(gaps[slot] - 2 * slot_bytes[slot]),
                slot,
            ),
        )
        shard_by_slot[best_slot] = shard_bytes.index(min(shard_bytes))
    position_counters = defaultdict(count)
    expected = []
    for slot, doc_id in sorted((hash_to_slot(text), doc_id) for doc_id, text in rows):
        expected.append(
            (doc_id, shard_by_slot[slot], next(position_counters[shard_by_slot[slot]]))
        )
    result_df = queries.document_shards(
        spark, write_data_folder(tmp_path, documents=make_document_table(rows))
    )
    assert values(result_df, "doc_id", "shard", "slot") == sorted(expected)


def test_groups_are_colocated_and_skew_is_bounded_by_largest_slot(spark, capsys):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, md5('same'), md5(string(id div 3))) AS text"
    )
    slot_map = rebalance(df, Records.of_texts(), SlotMap.initial(8))
    sizes = get_shard_sizes(df, slot_map)
    assert (
        sizes[-1] == max(compute_slot_bytes(df, Records.of_texts(), slot_map))
        and sizes[-2] < 1.002 * sizes[0]
    )
    assert assign_shards(df, Records.of_texts(), slot_map).distinct().count() == 10_001
    assign_shards(df, Records.of_texts(), slot_map).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan


def test_adding_shard_moves_few_slots_and_preserves_old_versions(spark, tmp_path):
    df = spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat(id, id % 9 + 1) AS text"
    )
    path = str(tmp_path)
    old_map = rebalance(df, Records.of_texts(), SlotMap.initial(8))
    save_slot_map(spark, old_map, path)
    new_map = rebalance(
        df, Records.of_texts(), load_slot_map(spark, path), shard_count=9
    )
    save_slot_map(spark, new_map, path)
    (tmp_path / "version=000003").mkdir()

    assert (load_slot_map(spark, path, 1), load_slot_map(spark, path)) == (
        old_map,
        new_map,
    )
    assert (
        sum(old != new for old, new in zip(old_map.shards, new_map.shards))
        < 1.1 * 4096 / 9
    )
    assert rebalance(df, Records.of_texts(), new_map).shards == new_map.shards
    for slot_map in (
        new_map,
        rebalance(df, Records.of_texts(), new_map, shard_count=5),
    ):
        sizes = get_shard_sizes(df, slot_map)
        assert len(sizes) == slot_map.shard_count and sizes[-1] < 1.002 * sizes[0]
    with pytest.raises(AnalysisException, match="exists"):
        save_slot_map(spark, old_map, path)


def test_writes_all_edge_case_rows(spark, tmp_path):
    rows = [(None, None), (1, ""), (2, "é"), (2, "é"), (3, "x" * 10**6)]
    docs = documents(spark, rows, ["shard", "virtual_slot"])
    records = Records.of_texts()
    write_shards(
        assign_shards(docs, records, rebalance(docs, records, SlotMap.initial(2))),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(written_df.groupBy("shard").count(), "count") == [1, 4]

    result_df = queries.document_shards(
        spark, write_data_folder(tmp_path, documents=make_document_table(rows))
    )
    assert values(result_df, "doc_id", "size") == [
        (None, 1),
        (1, 1),
        (2, 3),
        (2, 3),
        (3, 10**6 + 1),
    ]
    assert len(set(values(result_df, "shard", "slot"))) == len(rows)


def test_handles_empty_input(spark, tmp_path):
    assert queries.document_shards(
        spark, write_data_folder(tmp_path, documents=make_document_table([]))
    ).isEmpty()
