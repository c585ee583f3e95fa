import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetfuel.llm import queries
from fleetfuel.llm.decontamination import find_contamination, remove_spans
from fleetfuel.llm.fm_index import FmIndex, build_suffix_array
from fleetfuel.llm.queries_sql import BENCHMARK_OVERLAP
from tests.builders import values
from tests.llm.support import (
    collect_by_id,
    write_data_folder,
    make_document_table,
    documents,
    prose,
    run_sql_by_id,
)

ITEM_SCHEMA = "item_id long, text string"


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=150),
    st.lists(st.sampled_from([-1, 1, 2, 3]), min_size=1, max_size=4),
)
def test_fm_index_matches_linear_scan(sequence, pattern):
    sequence = [3, *sequence, 0]
    assert build_suffix_array(np.array(sequence)).tolist() == sorted(
        range(len(sequence)), key=lambda pos: sequence[pos:]
    )
    index = FmIndex(np.array(sequence), sample_step=5)
    length = np.array([len(pattern)])
    [first], [count] = index.search(np.array(pattern), length, length)
    assert sorted(index.locate(np.arange(first, first + count))) == [
        pos
        for pos in range(len(sequence))
        if sequence[pos : pos + len(pattern)] == pattern
    ]


def test_benchmark_overlap_matches_reference_sql(spark, corpus_table, tmp_path):
    item = prose(1, 20)
    items = {
        9: " ".join(item),
        1000: " ".join(item[3:]),
        77: "Two, WORDS",
        78: "ha ha",
        79: None,
        80: "?!",
    }
    texts = [
        *(
            item,
            item[:12],
            item[:7],
            item[7:14],
            item[:13] + prose(2, 247),
            item[:13] + prose(2, 248),
        ),
        *(
            "two-words two words",
            "two",
            "words",
            "ha ha ha",
            "twö words",
            "TWO WORDS",
            None,
            "",
        ),
        prose(3, 20_000) + item,
    ]
    base_docs = corpus_table("documents")
    tables = {
        "documents": pa.concat_tables(
            [
                base_docs,
                make_document_table(enumerate(texts, 10**6)).cast(base_docs.schema),
            ]
        ),
        "benchmark": pa.concat_tables(
            [
                corpus_table("benchmark"),
                pa.table(
                    [list(items), list(items.values())],
                    corpus_table("benchmark").schema,
                ),
            ]
        ),
    }
    expected = run_sql_by_id(BENCHMARK_OVERLAP, **tables)
    assert sum(row["contaminated"] for row in expected.values()) > 10
    assert (
        collect_by_id(
            queries.benchmark_overlap(spark, write_data_folder(tmp_path, **tables))
        )
        == expected
    )


def test_merges_and_removes_spans_across_shards_and_benchmark_blocks(spark):
    items_df = spark.createDataFrame(
        [(1, "a b c"), (2, "c d e"), (None, "x y"), (3, "y q"), (1, "a b c")],
        ITEM_SCHEMA,
    )
    rows = [(1, "Ünï: A b, c d e. keep x y")] * 2 + [(None, "q a b c"), (2, None)]
    docs_df = documents(spark, rows, clashing=("spans", "item_ids", "contaminated"))
    for size_options in ({}, {"shard_bytes": 1, "block_bytes": 16}):
        result_df = find_contamination(
            docs_df, items_df, window_words=3, **size_options
        ).withColumn("rest", remove_spans())
        assert values(
            result_df,
            "doc_id",
            "n_hit",
            "item_ids",
            "spans.first_word",
            "spans.end_word",
            "rest",
        ) == [
            (None, 3, ["1"], [1], [4], "q "),
            *[(1, 7, ["1", "2"], [1, 7], [6, 9], "Ünï: . keep ")] * 2,
            (2, 0, [], [], [], ""),
        ]


def test_handles_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), spark.createDataFrame([(1, "a")], ITEM_SCHEMA)
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), spark.createDataFrame([], ITEM_SCHEMA)
    )
    assert values(result_df, "n_words", "n_hit", "contaminated") == [(2, 0, False)]


def test_multi_block_benchmark_uses_single_pass(spark, capsys):
    items_df = spark.createDataFrame(
        [(item_id, f"item {item_id}") for item_id in range(3)], ITEM_SCHEMA
    )
    result_df = find_contamination(
        documents(spark, [(1, "item 0, item 2")]), items_df, block_bytes=8
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "parquet" not in plan
    assert values(result_df, "n_hit", "item_ids") == [(4, ["0", "2"])]
