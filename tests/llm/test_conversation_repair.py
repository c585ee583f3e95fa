"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
from collections import defaultdict
from dataclasses import asdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from fleetfuel.llm.conversation_repair import repair_conversations
from fleetfuel.llm.edit_paths import (
    ASSISTANT,
    NO_BOUNDARY,
    USER,
    EditCosts,
    find_min_cost_edits,
    compute_transfer_costs,
    resolve_boundary_states,
)
from fleetfuel.llm.ragged import bounds_from_sizes
from fleetfuel.llm.sorted_groups import sha256_by_group
from tests.llm.brute_conversations import (
    group_ordered_turns,
    generate_random_turns,
    repair_conversation,
    make_turn_table,
)
from tests.llm.support import collect_by_id

ROLES = [
    "system",
    "user",
    "user",
    "assistant",
    "assistant",
    "tool",
    "unknown",
    "",
    None,
]
TEXTS = [
    *(f"Sentence {number}." for number in range(8)),
    "Why? \n",
    "Cut off",
    "No! ",
    " \t",
    "",
    None,
]


def assert_matches_brute_force(repairs, rows, empty_conv_ids=(), costs=EditCosts()):
    conversations = dict.fromkeys(empty_conv_ids, ()) | group_ordered_turns(rows)
    expected = {
        conv_id: repair_conversation(turns, **asdict(costs))
        for conv_id, turns in conversations.items()
    }
    assert collect_by_id(repairs.report, "conv_id") == {
        key: {"conv_id": key} | result[0] for key, result in expected.items()
    }
    repaired = defaultdict(list)
    for turn in repairs.turns.orderBy("turn").collect():
        assert turn.turn == len(repaired[turn.conv_id])
        repaired[turn.conv_id].append((turn.role, turn.text))
    assert repaired == {key: turns for key, (_, turns) in expected.items() if turns}


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(5, 2, 1, 2)]
)
def test_short_conversations_get_lexicographically_first_min_cost_audit(costs):
    cases = [
        case
        for length in range(4)
        for case in product(product(range(4), range(3)), repeat=length)
    ]
    roles, conditions = np.array([turn for case in cases for turn in case]).T
    edits = find_min_cost_edits(
        roles, conditions, bounds_from_sizes(list(map(len, cases))), costs
    )
    for case, cost, opcodes in zip(
        cases, edits.costs, np.split(edits.letters, edits.bounds[1:])
    ):
        turns = [
            (n, "suax"[role], (f"{n}.", f"{n}", "")[condition])
            for n, (role, condition) in enumerate(case)
        ]
        report, _ = repair_conversation(turns, **asdict(costs))
        assert (cost, opcodes.tobytes().decode()) == (report["cost"], report["audit"])


def test_finds_edits_for_long_conversation_without_chunking():
    roles = np.array([USER, ASSISTANT, USER, USER, ASSISTANT] * 10_000)
    edits = find_min_cost_edits(
        roles, np.zeros_like(roles), np.array([0, len(roles)]), EditCosts()
    )
    assert edits.letters.tobytes() == b"KKKIKK" * 10_000


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(5, 2, 1, 2)]
)
def test_repair_is_independent_of_chunk_boundaries(costs):
    rng = np.random.default_rng(costs.rerole)
    for length in rng.integers(2, 25, 150):
        roles = rng.integers(4, size=length)
        conditions = rng.choice(3, length, p=[0.6, 0.2, 0.2])
        splits = np.unique(rng.integers(1, length, 4))
        chunks = enumerate(zip(np.split(roles, splits), np.split(conditions, splits)))
        transfer_costs = [
            compute_transfer_costs(*chunk, index == len(splits), costs)
            for index, chunk in chunks
        ]
        states = np.array(
            [NO_BOUNDARY, *resolve_boundary_states(transfer_costs), NO_BOUNDARY]
        )
        chunked = find_min_cost_edits(
            roles,
            conditions,
            np.array([0, *splits, length]),
            costs,
            states[:-1],
            states[1:],
        )
        unchunked = find_min_cost_edits(roles, conditions, np.array([0, length]), costs)
        assert (chunked.costs.sum(), chunked.letters.tobytes()) == (
            unchunked.costs[0],
            unchunked.letters.tobytes(),
        )
        not_deleted = unchunked.letters != ord("D")
        assert (chunked.roles[not_deleted] == unchunked.roles[not_deleted]).all()


def test_skewed_conversation_is_repaired_in_chunks(cluster_like):
    role_expr = "if(id % 5 IN (1, 4), 'assistant', 'user') AS role"
    turns_df = cluster_like.range(50_005).selectExpr(
        "id DIV 50000 AS conv_id", "id AS turn", role_expr, "id || '.' AS text"
    )
    repairs = repair_conversations(turns_df, piece_turns=999)
    report_rows = (
        repairs.report.orderBy("conv_id")
        .select("gaps", "illegal", "cost", "audit")
        .collect()
    )
    assert list(map(tuple, report_rows)) == [
        (0, 10_000, 20_000, "KKKIKK" * 10_000),
        (0, 1, 2, "KKKIKK"),
    ]
    roles_alternate = "bool_and(role = if(turn % 2 = 0, 'user', 'assistant'))"
    stats_df = repairs.turns.filter("conv_id = 0").selectExpr(
        "count(DISTINCT turn)", "max(turn)", roles_alternate
    )
    assert tuple(stats_df.first()) == (60_000, 59_999, True)


@pytest.mark.parametrize("piece_turns", [3, 2**14])
@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(1, 1, 1, 1)])
def test_repairs_match_brute_force(cluster_like, costs, piece_turns):
    rows = generate_random_turns(costs.delete, 300, ROLES, TEXTS, longest=9)
    rows += [
        (conv_id, turn, "user", "Its number is taken.")
        for conv_id, turn, _, _ in rows[::11]
    ] + rows[::17]
    empty_convs_df = cluster_like.range(-102, -100).toDF("conv_id")
    turns_df = cluster_like.createDataFrame(make_turn_table(rows))
    repairs = repair_conversations(
        turns_df, empty_convs_df, costs, piece_turns=piece_turns
    )
    assert_matches_brute_force(repairs, rows, range(-102, -100), costs)


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    rows = [
        (None, 0, "user", "Of no conversation."),
        (1, None, None, None),
        *[
            (2, turn, "user", long_text + suffix)
            for turn, suffix in enumerate([".", ".", "!", " "])
        ],
        *[(3, -(2**61), "user", "Far."), (3, 2**61, "assistant", "Apart.")],
    ]
    conflicting_columns = (
        f"'extra' AS {name}" for name in ("place", "fault", "audit", "kept", "slice")
    )
    repairs = repair_conversations(
        spark.createDataFrame(make_turn_table(rows)).selectExpr(
            "*", *conflicting_columns
        )
    )
    assert_matches_brute_force(repairs, rows)


def test_handles_empty_input(spark):
    empty_df = spark.createDataFrame(make_turn_table([]))
    assert_matches_brute_force(repair_conversations(empty_df), [])
    assert_matches_brute_force(
        repair_conversations(empty_df, spark.range(1).toDF("conv_id")), [], [0]
    )


def test_rejects_zero_cost_edits():
    with pytest.raises(ValueError, match="at least 1"):
        EditCosts(insert=0)


def test_group_digest_spans_arrow_batches(cluster_like):
    cluster_like.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = cluster_like.range(200).selectExpr("id", "nullif(id % 3, 0) AS key")
    actual = dict(
        sha256_by_group(df, ["key"], "id", col("id").cast("string"), ",").collect()
    )
    text_by_key = {
        key or None: ",".join(map(str, range(key, 200, 3))) for key in range(3)
    }
    assert actual == {
        key: hashlib.sha256(text.encode()).hexdigest()
        for key, text in text_by_key.items()
    }
