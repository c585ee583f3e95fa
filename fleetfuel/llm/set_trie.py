"""A trie over a size-bounded block of sets, used to search for the sets that are similar to given probe sets.

Each set is a list of tokens sorted in a global order. A token represents ``weight`` elements. A set's ``size`` also
counts the elements unique to that set, which cannot match any other set and are therefore not stored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fleetfuel.llm.ragged import bounds_from_sizes, parent_indices, concat_ranges

# Number of edge tokens compared with a probe per step, so that edges that cannot match are pruned early.
_STRIDE = 24


@dataclass(frozen=True)
class OrderedSets:
    """Set ``i`` has the sorted, non-empty ``tokens[bounds[i]:bounds[i + 1]]`` and ``sizes[i]`` elements."""

    tokens: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray

    def __len__(self) -> int:
        return len(self.sizes)

    def take(self, indices: np.ndarray) -> "OrderedSets":
        lengths = np.diff(self.bounds)[indices]
        positions = concat_ranges(self.bounds[indices], lengths)
        return OrderedSets(
            self.tokens[positions],
            self.weights[positions],
            bounds_from_sizes(lengths),
            self.sizes[indices],
        )

    def remaining(self) -> np.ndarray:
        """Return each token's suffix weight: the total weight from that token to the end of its set."""
        cumulative_weights = bounds_from_sizes(self.weights)
        return (
            cumulative_weights[self.bounds[1:]][parent_indices(self.bounds)]
            - cumulative_weights[:-1]
        )

    def in_prefix(self, percent: int) -> np.ndarray:
        """Return the prefix filter mask: whether each token could be the first one shared with a similar set."""
        return (
            100 * self.remaining() >= percent * self.sizes[parent_indices(self.bounds)]
        )


def _common_prefix_length(one: np.ndarray, other: np.ndarray) -> int:
    length = min(len(one), len(other))
    return int(np.append(one[:length] != other[:length], True).argmax())


def _build_edges(paths: list[np.ndarray]) -> list[tuple[int, int, int, int, int]]:
    """Build the edges of the compressed trie of sorted paths, in breadth-first order.

    Each edge is (parent, first, stop, start_depth, end_depth) and holds the tokens that paths ``first:stop`` share in
    that depth range. Every path ends in its own leaf, using an empty edge if necessary.
    """
    prefix_lengths = np.array(
        list(map(_common_prefix_length, paths, paths[1:])), np.int64
    )
    queue, edges = [(-1, 0, len(paths), 0)], []
    for edge_index, (parent, first, stop, start_depth) in enumerate(queue):
        branch_depths = prefix_lengths[first : stop - 1]
        end_depth = (
            int(branch_depths.min()) if branch_depths.size else len(paths[first])
        )
        edges.append((parent, first, stop, start_depth, end_depth))
        if branch_depths.size:
            splits = [
                first,
                *(first + 1 + np.flatnonzero(branch_depths == end_depth)).tolist(),
                stop,
            ]
            queue.extend(
                (edge_index, start, end, end_depth)
                for start, end in zip(splits, splits[1:])
            )
    return edges


class _ProbeSets:
    """Probe sets with their tokens encoded against a trie's vocabulary and laid out for binary search."""

    def __init__(self, sets: OrderedSets, vocabulary: np.ndarray, percent: int):
        codes = np.searchsorted(vocabulary, sets.tokens)
        in_vocab = vocabulary.take(codes, mode="clip") == sets.tokens
        set_indices = parent_indices(sets.bounds)[in_vocab]
        codes = codes[in_vocab]
        in_prefix = sets.in_prefix(percent)[in_vocab]
        self.prefix_owners = set_indices[in_prefix]
        self.prefix_codes = codes[in_prefix]
        self._span = len(vocabulary)
        self._keys = np.append(set_indices * self._span + codes, len(sets) * self._span)
        self._weights = np.append(sets.weights[in_vocab], 0)
        self._before = bounds_from_sizes(self._weights)
        self._totals = self._before[
            np.searchsorted(set_indices, np.arange(len(sets)), "right")
        ]

    def weight_of(self, probe: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Return the token's weight, or 0 if the probe does not contain it."""
        key = probe * self._span + code
        position = np.searchsorted(self._keys, key)
        return self._weights[position] * (self._keys[position] == key)

    def weight_after(self, probe: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Return the total weight of the probe's in-vocabulary tokens that follow the given token."""
        return (
            self._totals[probe]
            - self._before[
                np.searchsorted(self._keys, probe * self._span + code, "right")
            ]
        )


class SetTrie:
    """An index that finds the stored sets whose Jaccard similarity with a probe is at least ``percent``.

    Sets with a common prefix share a path, so a probe's overlap with that prefix is computed only once.
    A subtree is pruned as soon as the current overlap plus the smaller remaining weight, of either the probe or the
    best set in the subtree, falls below the required overlap.
    """

    def __init__(self, sets: OrderedSets, percent: int):
        self._percent = percent
        paths = np.split(sets.tokens, sets.bounds[1:-1])
        self._stored = np.array(
            sorted(range(len(sets)), key=lambda i: paths[i].tolist())
        )
        sets = sets.take(self._stored)
        self._vocabulary, self._codes = np.unique(sets.tokens, return_inverse=True)

        parent, self._first, self._stop, start_depth, end_depth = np.array(
            _build_edges([paths[i] for i in self._stored])
        ).T
        self._children = np.searchsorted(parent, np.arange(len(parent) + 1))
        self._start, self._end = (
            sets.bounds[self._first] + start_depth,
            sets.bounds[self._first] + end_depth,
        )

        suffix_weights = sets.remaining()
        total_weights = suffix_weights[sets.bounds[:-1]]
        self._path_weight = (
            total_weights[parent_indices(sets.bounds)] - suffix_weights + sets.weights
        )
        subtree_bounds = np.column_stack([self._first, self._stop]).ravel()
        self._smallest = np.minimum.reduceat(np.append(sets.sizes, 0), subtree_bounds)[
            ::2
        ]
        max_scores = (100 + percent) * total_weights - percent * sets.sizes
        self._best_merit = np.maximum.reduceat(
            np.append(max_scores, 0), subtree_bounds
        )[::2]

        token_positions = concat_ranges(self._start, end_depth - start_depth)
        in_prefix = (100 + percent) * (self._path_weight - sets.weights)[
            token_positions
        ] <= self._spare().repeat(end_depth - start_depth)
        entry_codes = self._codes[token_positions][in_prefix]
        entry_edges = parent_indices(bounds_from_sizes(end_depth - start_depth))[
            in_prefix
        ]
        code_order = np.argsort(entry_codes)
        self._entry_edges = entry_edges[code_order]
        self._entry_bounds = np.searchsorted(
            entry_codes[code_order], np.arange(len(self._vocabulary) + 1)
        )

    def _spare(self) -> np.ndarray:
        """Return each edge's slack: the score its sets can lose to mismatches yet match the smallest eligible probe."""
        return self._best_merit - self._percent**2 * self._smallest // 100

    def _entries(self, probes: _ProbeSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the topmost edges that contain one of each probe's prefix tokens. There is no overlap above them."""
        starts = self._entry_bounds[probes.prefix_codes]
        counts = self._entry_bounds[probes.prefix_codes + 1] - starts
        probe = probes.prefix_owners.repeat(counts)
        edge = self._entry_edges[concat_ranges(starts, counts)]
        order = np.lexsort((edge, self._first[edge], probe))
        probe, edge = probe[order], edge[order]
        probe_offset = probe * len(self._stored)
        covered_stop = np.maximum.accumulate(
            np.append(0, probe_offset + self._stop[edge])
        )[:-1]
        is_topmost = probe_offset + self._first[edge] >= covered_stop
        return probe[is_topmost], edge[is_topmost]

    def matches(
        self, sets: OrderedSets, labels: np.ndarray, stored_labels: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield similar pairs as arrays of (probe, stored set, overlap), excluding pairs with the same label.

        Subtrees whose sets all have the probe's label are skipped.
        """
        probes = _ProbeSets(sets, self._vocabulary, self._percent)
        scale = 100 + self._percent
        stored_labels = stored_labels[self._stored]
        label_changes = bounds_from_sizes(stored_labels[1:] != stored_labels[:-1])
        has_mixed_labels = label_changes[self._stop - 1] != label_changes[self._first]
        first_label = stored_labels[self._first]

        probe, edge = self._entries(probes)
        frontier = np.stack([probe, edge, self._start[edge], np.zeros_like(edge)])
        while (
            frontier := frontier[
                :,
                has_mixed_labels[frontier[1]]
                | (first_label[frontier[1]] != labels[frontier[0]]),
            ]
        ).size:
            probe, edge, position, overlap = frontier
            steps = np.minimum(self._end[edge] - position, _STRIDE)
            matched_weights = probes.weight_of(
                probe.repeat(steps), self._codes[concat_ranges(position, steps)]
            )
            overlap += np.diff(
                bounds_from_sizes(matched_weights)[bounds_from_sizes(steps)]
            )
            position += steps

            threshold = self._percent * (sets.sizes[probe] + self._smallest[edge])
            probe_can_match = (
                scale
                * (overlap + probes.weight_after(probe, self._codes[position - 1]))
                >= threshold
            )
            max_score = self._best_merit[edge] - scale * (
                self._path_weight[position - 1] - overlap
            )
            is_candidate = probe_can_match & (
                max_score >= self._percent * sets.sizes[probe]
            )
            at_end = position == self._end[edge]
            n_children = self._children[edge + 1] - self._children[edge]
            is_match = at_end & (n_children == 0) & (scale * overlap >= threshold)
            yield probe[is_match], self._stored[self._first[edge[is_match]]], overlap[
                is_match
            ]

            n_children *= is_candidate & at_end
            child_edges = concat_ranges(self._children[edge], n_children)
            child_frontier = np.stack(
                [
                    probe.repeat(n_children),
                    child_edges,
                    self._start[child_edges],
                    overlap.repeat(n_children),
                ]
            )
            frontier = np.concatenate(
                [frontier[:, is_candidate & ~at_end], child_frontier], axis=1
            )
