"""Brute-force reference implementations of the conversation operators. All test chat turns are synthetic."""

import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise

import pyarrow as pa

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
VALID_ROLE_PATTERN = re.compile("(s?(ua)+)?")


def make_turn_table(rows):
    return pa.Table.from_pylist(
        [dict(zip(TURN_SCHEMA.names, row)) for row in rows], TURN_SCHEMA
    )


def generate_random_turns(seed, num_conversations, roles, texts, longest=7):
    rng = random.Random(seed)
    return [
        (conv_id, turn, rng.choice(roles), rng.choice(texts))
        for conv_id in rng.sample(range(-50, 5000), num_conversations)
        for turn in rng.sample([None, *range(longest + 2)], rng.randint(1, longest))
    ]


def group_ordered_turns(rows):
    """Group rows by conversation ID into sorted lists of (turn, role, text)."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda turn: (turn[0] is not None, *turn))
        for key, turns in conversations.items()
    }


def build_trie_nodes(paths):
    """Build a trie of the (role, text) sequences and return its nodes keyed by (minimum conversation ID, depth)."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, path in sorted(paths.items()):
        prefixes = [tuple(path[:depth]) for depth in range(len(path) + 1)]
        for prefix in prefixes:
            members[prefix].append(conv_id)
        for parent, child in pairwise(prefixes):
            children[parent].add(child)

    def get_subtree(root):
        nodes = [root]
        for node in nodes:
            nodes.extend(children[node])
        return nodes

    return {
        (ids[0], len(node)): {
            "conv_id": ids[0],
            "depth": len(node),
            "parent_conv_id": members[node[:-1]][0] if node else None,
            "n_convs": len(ids),
            "n_children": len(children[node]),
            "n_leaves": sum(
                not children[descendant] for descendant in get_subtree(node)
            ),
            "saved_tokens": sum(
                (len(members[descendant]) - 1) * len(descendant[-1][1])
                for descendant in get_subtree(node)
                if descendant
            ),
            "height": max(map(len, get_subtree(node))) - len(node),
            "ends": [conv_id for conv_id in ids if len(paths[conv_id]) == len(node)],
        }
        for node, ids in members.items()
    }


def find_turn_defects(turns):
    seen = set()
    for _, role, text in turns:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        yield next((defect for defect, detected in checks.items() if detected), None)
        seen.add((role, text))


def repair_conversation(turns, rerole=2, delete=3, insert=2, truncated=1):
    """Return a conversation's repair report and repaired (role, text) turns using an exhaustive edit search."""
    defects = list(find_turn_defects(turns))

    @cache
    def find_best_repair(position, role_prefix):
        """Return the minimum (cost, audit, turns) for the remaining turns, or None if no valid repair exists."""
        if len(role_prefix) > 2 * position + 2 or not any(
            VALID_ROLE_PATTERN.fullmatch(role_prefix + suffix) for suffix in ("a", "ua")
        ):
            return None
        edits = [
            ("I", insert, position, ((role, ""),)) for role in ("user", "assistant")
        ]
        if position < len(turns):
            (_, original_role, text), penalty = turns[position], truncated * (
                defects[position] == "truncated"
            )
            edits.append(("D", delete, position + 1, ()))
            if defects[position] in (None, "truncated"):
                edits.append(("K", penalty, position + 1, ((original_role, text),)))
                edits += [
                    ("R", rerole + penalty, position + 1, ((role, text),))
                    for role in ("user", "assistant")
                ]
        candidates = (
            [(0, "", ())]
            if position == len(turns) and VALID_ROLE_PATTERN.fullmatch(role_prefix)
            else []
        )
        for opcode, cost, next_position, emitted in edits:
            if remainder := find_best_repair(
                next_position,
                role_prefix + "".join(role[:1] or "?" for role, _ in emitted),
            ):
                candidates.append(
                    (cost + remainder[0], opcode + remainder[1], emitted + remainder[2])
                )
        return min(candidates, default=None)

    cost, audit, repaired = find_best_repair(0, "")
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    report = {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{
            defect: defects.count(defect)
            for defect in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        ),
        "cost": cost,
        "audit": audit,
    }
    return report, list(repaired)
