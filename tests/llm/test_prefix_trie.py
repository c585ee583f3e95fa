"""Tests for the conversation prefix trie. All chat turns are synthetic."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetfuel.llm.conversations import TurnColumns
from fleetfuel.llm.parentheses import BalancedParentheses
from fleetfuel.llm.prefix_trie import build_prefix_trie
from tests.llm.brute_conversations import (
    group_ordered_turns,
    generate_random_turns,
    build_trie_nodes,
    make_turn_table,
)


def collect_trie_nodes(trie):
    ends_by_node = defaultdict(list)
    for ending in trie.endings.orderBy("part_no").collect():
        ends_by_node[ending.conv_id, ending.depth] += ending.ends
    rows = trie.nodes.toArrow().to_pylist()
    nodes = {
        (row["conv_id"], row["depth"]): row
        | {"ends": ends_by_node[row["conv_id"], row["depth"]]}
        for row in rows
    }
    assert len(nodes) == len(rows)
    return nodes


def expected_nodes(rows, empty_conv_ids=()):
    paths = {
        conv_id: [turn[1:] for turn in turns]
        for conv_id, turns in group_ordered_turns(rows).items()
    }
    return build_trie_nodes(dict.fromkeys(empty_conv_ids, ()) | paths)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=30))
def test_balanced_parentheses_queries_match_brute_force(runs):
    bits, depth = [True], 0
    for num_opens, num_closes in runs:
        num_closes = min(num_closes, depth + num_opens)
        bits += [True] * num_opens + [False] * num_closes
        depth += num_opens - num_closes
    bits = np.array(bits + [False] * (depth + 1))
    excess = np.cumsum(2 * bits - 1)
    text = "".join("(" if bit else ")" for bit in bits)
    tree = BalancedParentheses(bits)
    opens = np.flatnonzero(bits)
    closes = tree.find_close(opens)
    leaf_counts = tree.leaves_before(closes) - tree.leaves_before(opens)
    for node, close, height, leaf_count in zip(
        opens, closes, tree.height(opens, closes), leaf_counts
    ):
        assert close == node + np.argmax(excess[node:] < excess[node])
        assert height == excess[node:close].max() - excess[node]
        assert leaf_count == text[node : close + 1].count("()")


@pytest.mark.parametrize("shard_turns", [1, 17, 2**17])
def test_trie_is_independent_of_shard_size(cluster_like, shard_turns):
    rows = generate_random_turns(
        shard_turns, 400, ["user", None], ["Hi 😀.", "", "Go on."], longest=5
    )
    rows += [
        (conv_id, turn, "user", "A much copied turn.")
        for conv_id in range(6000, 6200)
        for turn in range(2)
    ]
    empty_conversations_df = cluster_like.range(-103, -100).toDF("conv_id")
    trie = build_prefix_trie(
        cluster_like.createDataFrame(make_turn_table(rows)),
        empty_conversations_df,
        shard_turns=shard_turns,
    )
    assert collect_trie_nodes(trie) == expected_nodes(rows, range(-103, -100))
    assert trie.endings.filter("conv_id = 6000").count() > 1


@pytest.mark.parametrize(("band_turns", "shard_turns"), [(1, 2**17), (3, 11)])
def test_trie_is_independent_of_band_size(spark, band_turns, shard_turns):
    rows = generate_random_turns(
        band_turns, 300, ["user"], ["Hi 😀.", "Hi 😀.", "Hi 😀.", None], longest=10
    )
    rows += [
        (conv_id, turn, "user", f"Turn {turn}.")
        for conv_id in (6000, 6003)
        for turn in range(conv_id - 5940)
    ]
    turns_df = spark.createDataFrame(make_turn_table(rows))
    conv_ids_df = turns_df.select("conv_id").union(spark.range(-103, -100))
    trie = build_prefix_trie(
        turns_df, conv_ids_df, shard_turns=shard_turns, band_turns=band_turns
    )
    assert collect_trie_nodes(trie) == expected_nodes(rows, range(-103, -100))


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    rows = [
        (None, 0, "user", "Of no conversation."),
        *[(1, None, None, None)] * 2,
        *[(2, 5, "", ""), (2, 9, "", "")],
        *[(3, 0, "ab", "c"), (4, 0, "a", "bc")],
        *[
            (5, 0, "user", long_text),
            (6, 0, "user", long_text),
            (7, 0, "user", long_text + "!"),
        ],
        *[
            (conv_id, turn, "user", f"Turn {turn}.")
            for conv_id in (8, 9)
            for turn in range(300 + conv_id)
        ],
    ]
    df = spark.createDataFrame(make_turn_table(rows)).toDF(
        "chat", "turn", "speaker", "text"
    )
    df = df.selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in ("conv_id", "role", "depth", "place", "step")
        ),
    )
    assert collect_trie_nodes(
        build_prefix_trie(df, columns=TurnColumns("chat", role="speaker"))
    ) == expected_nodes(rows)


def test_tied_turn_numbers_sort_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "One."),
        (1, 0, "user", "Two."),
        (2, 0, "user", "Two."),
        (2, 0, "user", "One."),
    ]
    nodes = collect_trie_nodes(
        build_prefix_trie(spark.createDataFrame(make_turn_table(rows)))
    )
    assert [nodes[1, depth]["saved_tokens"] for depth in range(len(nodes))] == [8, 8, 4]


def test_trie_has_no_root_without_conversations(spark):
    empty_df = spark.createDataFrame(make_turn_table([]))
    assert collect_trie_nodes(build_prefix_trie(empty_df)) == {}
    assert collect_trie_nodes(
        build_prefix_trie(empty_df, spark.range(2).toDF("conv_id"))
    ) == expected_nodes([], range(2))
