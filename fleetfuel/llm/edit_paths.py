"""Find the minimum-cost edits that give conversations a valid role sequence, breaking ties lexicographically.

A node pairs a position in a conversation with a state: the next expected role, or the end. An arc is an edit, and an
edit script is the sequence of opcodes along a path. After each assistant turn the conversation may continue or end,
so arcs with the same opcode lead to different nodes and the next opcode alone cannot break the tie. Nodes are
therefore ranked by prefix doubling, on the first 1, 2, 4, ... opcodes of their smallest scripts. Each step takes
O(log n) array operations for a conversation of n turns.

A conversation may be split into chunks that are planned independently. An insertion at a boundary belongs to the
later chunk, so the scripts of a non-final chunk are prefix-free and full scripts can be compared chunk by chunk.
A chunk is therefore fully summarized by a cost and a rank for each pair of entry and exit states.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from fleetfuel.llm.ragged import bounds_from_sizes, parent_indices

# A turn's role is one of the first three or OTHER. A node's state is the next expected role or END.
SYSTEM, USER, ASSISTANT, END = range(4)
OTHER = END
# Sentinel for the entry state of a conversation's first chunk and the exit state of its last.
NO_BOUNDARY = -1
# Turn conditions: can be kept as is, can be kept with a penalty, or must be deleted.
SOUND, FLAWED, UNUSABLE = range(3)

INITIAL_TRANSITIONS = (SYSTEM, USER, END)
ROLE_TRANSITIONS = {SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER, END)}
# Roles allowed for inserted or reassigned turns.
ASSIGNABLE_ROLES = (USER, ASSISTANT)

_STATES = np.arange(4)
_NUM_ROLES = len(_STATES)
# Position kinds without a turn: the end of a conversation, followed by one chunk boundary kind per exit state.
_END_KIND = 3 * _NUM_ROLES
_BOUNDARY_KIND = _END_KIND - NO_BOUNDARY
_NUM_KINDS = _BOUNDARY_KIND + _NUM_ROLES
_DELETE, _INSERT, _KEEP, _REROLE = b"DIKR"
_INFINITE_COST = 2**60


@dataclass(frozen=True)
class EditCosts:
    """Integer cost of each edit. Keeping a turn is free, but a retained truncated turn adds a penalty."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "an edit must cost at least 1, and the surcharge must not be negative"
            )


@dataclass(frozen=True)
class EditPaths:
    """A batch of edit scripts. Conversation ``i`` has cost ``costs[i]`` and edits ``bounds[i]:bounds[i + 1]``.

    Each edit has an opcode (``letters``), a resulting role (``roles``) and a count of preceding turns (``turns``).
    """

    costs: np.ndarray
    bounds: np.ndarray
    letters: np.ndarray
    roles: np.ndarray
    turns: np.ndarray


def _build_arc_table(costs: EditCosts) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    """Return all arcs as (opcode, state, next state), and each arc's cost for every position kind."""
    kinds = np.arange(_NUM_KINDS)
    condition, role = np.divmod(kinds, _NUM_ROLES)
    keep_cost = np.select(
        [condition == SOUND, condition == FLAWED], [0, costs.truncated], _INFINITE_COST
    )
    arcs = {
        (_DELETE, state, state): np.where(
            kinds < _END_KIND, costs.delete, _INFINITE_COST
        )
        for state in _STATES
    }
    for state, next_states in ROLE_TRANSITIONS.items():
        for next_state in next_states:
            arcs[_KEEP, state, next_state] = np.where(
                role == state, keep_cost, _INFINITE_COST
            )
            if state in ASSIGNABLE_ROLES:
                arcs[_REROLE, state, next_state] = np.minimum(
                    keep_cost + costs.rerole, _INFINITE_COST
                )
                arcs[_INSERT, state, next_state] = np.where(
                    kinds < _BOUNDARY_KIND, costs.insert, _INFINITE_COST
                )
    return list(arcs), np.array(list(arcs.values()))


def _min_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the batched min-plus product of two stacks of state transition cost matrices."""
    product = np.full(left.shape, _INFINITE_COST)
    for via_state in _STATES:
        np.minimum(
            product,
            left[:, :, via_state, None] + right[:, None, via_state],
            out=product,
        )
    return product


class _EditGraph:
    """Concatenated edit graphs for a batch of conversations. Node arrays are indexed by (position, state)."""

    def __init__(
        self,
        kinds: np.ndarray,
        bounds: np.ndarray,
        exit_states: np.ndarray | int,
        costs: EditCosts,
    ):
        kinds = np.insert(kinds, bounds[1:], _BOUNDARY_KIND + exit_states)
        bounds = bounds + np.arange(len(bounds))
        self.starts = bounds[:-1]
        self.positions = np.arange(len(kinds))
        self._turns_left = bounds[1:][parent_indices(bounds)] - 1 - self.positions
        arcs, arc_costs = _build_arc_table(costs)
        self.to_go = self._costs_to_go(arcs, arc_costs, kinds)

        self._optimal = []
        for (opcode, state, next_state), cost in zip(arcs, arc_costs):
            target = np.minimum(self.positions + (opcode != _INSERT), len(kinds) - 1)
            total_cost = cost[kinds] + self.to_go[target, next_state]
            source = np.flatnonzero(
                (total_cost == self.to_go[:, state]) & (total_cost < _INFINITE_COST)
            )
            self._optimal.append(
                (opcode, (source, state), (target[source], next_state))
            )

    def _costs_to_go(
        self, arcs: list, arc_costs: np.ndarray, kinds: np.ndarray
    ) -> np.ndarray:
        """Compute each node's minimum cost to the end by repeatedly doubling the span of each position's matrix."""
        insert_costs, advance_costs = np.full(
            (2, _NUM_KINDS, _NUM_ROLES, _NUM_ROLES), _INFINITE_COST
        )
        insert_costs[:, _STATES, _STATES] = 0
        advance_costs[_END_KIND, END, END] = advance_costs[
            _BOUNDARY_KIND + _STATES, _STATES, END
        ] = 0
        for (opcode, state, next_state), cost in zip(arcs, arc_costs):
            table = insert_costs if opcode == _INSERT else advance_costs
            table[:, state, next_state] = np.minimum(table[:, state, next_state], cost)
        for _ in _STATES:
            advance_costs = _min_plus_product(insert_costs, advance_costs)
        span_costs, span = advance_costs[kinds], 1
        while (pending := np.flatnonzero(self._turns_left >= span)).size:
            span_costs[pending] = _min_plus_product(
                span_costs[pending], span_costs[pending + span]
            )
            span *= 2
        return span_costs[:, :, END].copy()

    def audit_ranks(self) -> np.ndarray:
        """Rank nodes by their lexicographically smallest optimal edit script. Rank 0 is the empty script.

        Each node points to where its smallest script prefix of the current length ends. Equal prefixes consume the
        same number of turns, so the pointer is a single ``position`` and a ``state_mask`` bitmask.
        """
        opcodes = np.full(self.to_go.shape, 256)
        for opcode, source_nodes, _ in self._optimal:
            opcodes[source_nodes] = np.minimum(opcodes[source_nodes], opcode)
        ranks = opcodes % 256
        position = self.positions[:, None].repeat(_NUM_ROLES, 1)
        state_mask = np.where(ranks == 0, 1 << _STATES, 0).astype(np.uint8)
        for opcode, (source, state), (target, next_state) in self._optimal:
            is_min = opcodes[source, state] == opcode
            position[source[is_min], state] = target[is_min]
            state_mask[source[is_min], state] |= np.uint8(1 << next_state)

        while True:
            next_ranks = [
                np.where(
                    state_mask & (1 << state), ranks[position, state], _INFINITE_COST
                )
                for state in range(_NUM_ROLES)
            ]
            min_next_rank = np.minimum.reduce(next_ranks)
            if not min_next_rank.any():
                return ranks
            doubled_position = position
            doubled_mask = np.zeros_like(state_mask)
            for state, rank in enumerate(next_ranks):
                is_min = rank == min_next_rank
                doubled_position = np.where(
                    is_min, position[position, state], doubled_position
                )
                doubled_mask |= state_mask[position, state] * is_min
            sort_keys = ranks * (ranks.max() + 1) + min_next_rank
            ranks = np.unique(sort_keys, return_inverse=True)[1].reshape(ranks.shape)
            position, state_mask = doubled_position, doubled_mask

    def least_arcs(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the opcode and target of the first arc in each node's smallest edit script, by flat node index.

        A node without an outgoing arc has opcode 0 and points to itself.
        """
        best_keys = np.full(ranks.shape, _INFINITE_COST)
        opcodes = np.zeros(ranks.shape, np.uint8)
        successors = np.arange(ranks.size).reshape(ranks.shape)
        for opcode, (source, state), (target, next_state) in self._optimal:
            key = opcode * (ranks.size + 256) + ranks[target, next_state]
            is_better = key < best_keys[source, state]
            nodes = source[is_better], state
            best_keys[nodes], opcodes[nodes], successors[nodes] = (
                key[is_better],
                opcode,
                target[is_better] * _NUM_ROLES + next_state,
            )
        return opcodes.ravel(), successors.ravel()


def _trace_paths(
    starts: np.ndarray, opcodes: np.ndarray, successors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Trace the path from each start by pointer doubling. Return the non-terminal nodes and each path's bounds."""
    visited = np.stack([np.arange(len(starts)), np.zeros_like(starts), starts])[
        :, opcodes[starts] > 0
    ]
    span, jump = 1, successors
    while (active := visited[:, opcodes[jump[visited[2]]] > 0]).size:
        path, step, node = active
        visited = np.concatenate([visited, [path, step + span, jump[node]]], axis=1)
        span, jump = 2 * span, jump[jump]
    path, step, node = visited
    return node[np.lexsort((step, path))], bounds_from_sizes(
        np.bincount(path, minlength=len(starts))
    )


def find_min_cost_edits(
    roles: np.ndarray,
    conditions: np.ndarray,
    bounds: np.ndarray,
    costs: EditCosts,
    entry_states: np.ndarray | int = NO_BOUNDARY,
    exit_states: np.ndarray | int = NO_BOUNDARY,
) -> EditPaths:
    """Find the minimum-cost edits for each conversation ``i``, whose turns are ``bounds[i]:bounds[i + 1]``.

    When planning chunks, ``entry_states`` and ``exit_states`` are the states chosen by ``resolve_boundary_states``.
    """
    graph = _EditGraph(conditions * _NUM_ROLES + roles, bounds, exit_states, costs)
    ranks = graph.audit_ranks()
    entry_states = np.reshape(entry_states, (-1, 1))
    start_nodes = graph.starts[:, None] * _NUM_ROLES + np.where(
        entry_states == NO_BOUNDARY, INITIAL_TRANSITIONS, entry_states
    )
    start_costs = graph.to_go.ravel()[start_nodes]
    min_cost = start_costs.min(1)
    best_start = np.where(
        start_costs == min_cost[:, None], ranks.ravel()[start_nodes], _INFINITE_COST
    ).argmin(1)
    opcodes, successors = graph.least_arcs(ranks)
    nodes, edit_bounds = _trace_paths(
        start_nodes[np.arange(len(start_nodes)), best_start], opcodes, successors
    )
    position, state = np.divmod(nodes, _NUM_ROLES)
    return EditPaths(
        min_cost,
        edit_bounds,
        opcodes[nodes],
        state,
        position - graph.starts[parent_indices(edit_bounds)],
    )


def compute_transfer_costs(
    roles: np.ndarray, conditions: np.ndarray, is_last: bool, costs: EditCosts
) -> np.ndarray:
    """Return a chunk's minimum cost and edit script rank for each (exit state, entry state), as a flattened table.

    The last chunk of a conversation has only one exit state.
    """
    exit_states = np.array([NO_BOUNDARY]) if is_last else _STATES
    kinds = np.tile(conditions * _NUM_ROLES + roles, len(exit_states))
    graph = _EditGraph(
        kinds, len(roles) * np.arange(len(exit_states) + 1), exit_states, costs
    )
    starts = (graph.starts[:, None] * _NUM_ROLES + _STATES).ravel()
    opcodes, successors = graph.least_arcs(graph.audit_ranks())
    nodes, bounds = _trace_paths(starts, opcodes, successors)
    scripts = [script.tobytes() for script in np.split(opcodes[nodes], bounds[1:-1])]
    return np.column_stack(
        [graph.to_go.ravel()[starts], list(map(sorted(scripts).index, scripts))]
    ).ravel()


def resolve_boundary_states(transfer_tables: Sequence[Sequence[int]]) -> list[int]:
    """Return the optimal repair's state at each chunk boundary, given the chunks' ``compute_transfer_costs`` tables."""
    costs_to_go, suffix_ranks, best_exits = [0], [0], []
    for table in reversed(transfer_tables):
        best = [
            min(
                (cost + costs_to_go[state], rank, suffix_ranks[state], state)
                for state, (cost, rank) in enumerate(transfers)
            )
            for transfers in np.reshape(table, (-1, _NUM_ROLES, 2))
            .swapaxes(0, 1)
            .tolist()
        ]
        rank_pairs = [(rank, suffix_rank) for _, rank, suffix_rank, _ in best]
        costs_to_go, suffix_ranks = [cost for cost, *_ in best], list(
            map(sorted(rank_pairs).index, rank_pairs)
        )
        best_exits.append([state for *_, state in best])
    states = [
        min(
            INITIAL_TRANSITIONS,
            key=lambda state: (costs_to_go[state], suffix_ranks[state]),
        )
    ]
    for exit_states in reversed(best_exits):
        states.append(exit_states[states[-1]])
    return states[1:-1]
