import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from fleetfuel.llm import near_duplicates, queries
from fleetfuel.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from fleetfuel.llm.queries_sql import NEAR_DUPLICATES
from tests.builders import values
from tests.llm.support import (
    collect_by_id,
    write_data_folder,
    make_document_table,
    documents,
    prose,
    run_concurrently,
    run_sql_by_id,
)


def make_unique_words(prefix, count):
    return [f"{prefix}w{i}" for i in range(count)]


def replace_random_words(words, seed, num_edits):
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return [
        f"edit{seed}" if position in positions else word
        for position, word in enumerate(words)
    ]


def make_edge_case_texts():
    """Return similarity chains, pairs on both sides of the threshold, and large, sparsely connected clusters."""
    chain, pair, base, template = (
        make_unique_words(prefix, 300)
        for prefix in ("line", "pair", "base", "template")
    )
    return [
        *(chain[start : start + 100] for start in range(0, 200, 7)),
        *(pair[:102], pair[:87], pair[150:252], pair[150:236]),
        *(replace_random_words(base, seed, seed % 9) for seed in range(60)),
        *(
            template[:100] + make_unique_words(f"tail{seed // 2}", 14 + seed % 2)
            for seed in range(60)
        ),
        *(
            None,
            "",
            " \t\n",
            "One",
            "one",
            "one two",
            "ONE\ttwo ",
            "É",
            "é",
            "a\xa0b",
            "a b",
            "x x x x x x",
            "x x x",
        ),
        *(prose(1, 30_000), prose(1, 30_000)[:-5] + ["end"], prose(1, 20_000)),
    ]


def test_query_matches_all_pairs_comparison(spark, corpus_table, tmp_path):
    corpus = corpus_table("documents")
    table = pa.concat_tables(
        [
            corpus,
            make_document_table(enumerate(make_edge_case_texts(), 10**6)).cast(
                corpus.schema
            ),
        ]
    )
    result_df = queries.near_duplicates(
        spark, write_data_folder(tmp_path, documents=table)
    )
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert collect_by_id(result_df) == run_sql_by_id(NEAR_DUPLICATES, documents=table)


def test_secondary_leaders_do_not_change_groups(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_wants_leaders", lambda *_: True)
    rows = list(enumerate(make_edge_case_texts()[:-3]))
    groups_df = near_duplicate_groups(documents(spark, rows), SimilarityConfig(3, 85))
    assert collect_by_id(groups_df) == run_sql_by_id(
        NEAR_DUPLICATES, documents=make_document_table(rows)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    text_a, text_b = prose(1, 40), prose(2, 40)
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (3, text_b),
        (None, text_a),
        (9, text_a),
        (7, None),
        (8, None),
        (None, "alone"),
    ]
    conflicting_columns = ("node", "digest", "sketch", "text_hash", "kept")
    groups_df, empty_df = run_concurrently(
        lambda: near_duplicate_groups(documents(spark, rows, conflicting_columns)),
        lambda: near_duplicate_groups(documents(spark, [])),
    )
    assert Counter(values(groups_df, "doc_id", "component_id", "kept")) == {
        (5, 5, True): 2,
        **dict.fromkeys(
            [(3, 3, True), (5, 3, False), (9, 5, False), (7, 7, True), (8, 8, True)], 1
        ),
        **dict.fromkeys([(None, 5, False), (None, None, False)], 1),
    }
    assert empty_df.isEmpty()


def test_keeps_one_row_per_group_when_dissimilar_texts_share_an_id(spark):
    duplicate_words = prose("copied", 40)
    originals = [
        (doc_id, " ".join(prose(doc_id, 40)), "first") for doc_id in range(1, 9)
    ]
    duplicates = [(doc_id, text, "second") for doc_id, text, _ in originals]
    rows = [
        *duplicates,
        *originals,
        *((doc_id, duplicate_words, "copy") for doc_id in range(9)),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows, ("row", "text_hash", "component"))
    )
    assert values(deduplicated_df, "doc_id", "text", "lang") == [
        (0, " ".join(duplicate_words), "copy"),
        *originals,
    ]


def test_large_near_duplicate_and_template_clusters_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    pair_counts = []
    original_links = near_duplicates._links
    monkeypatch.setattr(
        near_duplicates,
        "_links",
        lambda *args: pair_counts.append(args[0].count()) or original_links(*args),
    )
    base = make_unique_words("base", 200)
    template = make_unique_words("template", 100)
    close_variants = [replace_random_words(base, seed, 1) for seed in range(1200)]
    template_pages = [template + make_unique_words(seed, 15) for seed in range(1200)]
    distant_variants = [
        [word if (n - seed) % 20 else "x" for n, word in enumerate(base)] + [str(seed)]
        for seed in range(600)
    ]
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(close_variants + template_pages + distant_variants))
    )
    assert values(groups_df.filter("kept"), "doc_id") == [0, *range(1200, 2420)]
    assert sum(pair_counts) < 10 * 3000


@pytest.mark.parametrize("percent", [80, 85])
def test_pairs_at_threshold_pass_sketch_filter(percent):
    similarity = SimilarityConfig(1, percent)
    texts = [
        make_unique_words(seed, 1000)[:length]
        for seed in range(200)
        for length in (1000, 10 * percent)
    ]
    sketches = near_duplicates._compute_sketches(
        similarity, pa.array(map(" ".join, texts))
    )["sketch"]

    def count_matches(left, right):
        return len(
            set(sorted({*left, *right})[: similarity.sketch_size]).intersection(
                left, right
            )
        )

    assert (
        min(map(count_matches, sketches[::2], sketches[1::2]))
        >= similarity.least_matches
        > similarity.sketch_size / 2
    )
    assert not any(count_matches(*pair) for pair in combinations(sketches[:40:2], 2))
