"""An ordered tree encoded as balanced parentheses with a range min-max tree (Navarro and Sadakane, TALG 2014).

Each node is encoded as an opening bit, its children and a closing bit. The *excess* at a position is the number of
opening bits minus closing bits up to and including it. All query methods are vectorized over arrays of positions.
"""

import numpy as np

from fleetfuel.llm.ragged import bounds_from_sizes

_BLOCK_BITS = 8
_OFFSETS = np.arange(_BLOCK_BITS)
# Lookup table: the cumulative excess at each bit offset, for every possible 8-bit block.
_EXCESS = np.cumsum(
    2 * ((np.arange(256)[:, None] >> _OFFSETS) & 1) - 1, axis=1, dtype=np.int32
)


class _RankBitVector:
    """A packed bit vector that stores the number of set bits before each block for rank queries."""

    def __init__(self, bits: np.ndarray):
        self.blocks = np.packbits(np.append(bits, False), bitorder="little")
        self.ones_before = bounds_from_sizes(np.bitwise_count(self.blocks))[:-1]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        return self.ones_before[block] + np.bitwise_count(
            self.blocks[block] & ((1 << offset) - 1)
        )


def _build_segment_tree(
    leaves: np.ndarray, width: int, combine: np.ufunc
) -> np.ndarray:
    """Build a flat segment tree: node ``i`` combines ``2 i`` and ``2 i + 1``, and leaves start at ``width``."""
    levels = [np.pad(leaves, (0, width - len(leaves)), mode="edge")]
    while len(levels[-1]) > 1:
        levels.append(combine(levels[-1][::2], levels[-1][1::2]))
    return np.concatenate([levels[-1], *reversed(levels)])


class BalancedParentheses:
    """A succinct tree in which set bits are opening parentheses. A node is identified by its opening position."""

    def __init__(self, bits: np.ndarray):
        self._opens = _RankBitVector(bits)
        self._leaves = _RankBitVector(bits & ~np.roll(bits, -1))
        n_blocks = len(self._opens.blocks)
        self._excess_before = (
            2 * self._opens.ones_before - _BLOCK_BITS * np.arange(n_blocks)
        ).astype(np.int32)
        self._width = 1 << (n_blocks - 1).bit_length()
        self._least = _build_segment_tree(
            self._excess_before + _EXCESS.min(1)[self._opens.blocks],
            self._width,
            np.minimum,
        )
        self._most = _build_segment_tree(
            self._excess_before + _EXCESS.max(1)[self._opens.blocks],
            self._width,
            np.maximum,
        )

    def nodes_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the opening bits before each position. For a node, this is its preorder index."""
        return self._opens.rank(positions)

    def leaves_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves (``()`` pairs) that start before each position."""
        return self._leaves.rank(positions)

    def depth(self, nodes: np.ndarray) -> np.ndarray:
        return 2 * self.nodes_before(nodes) - nodes

    def find_close(self, nodes: np.ndarray) -> np.ndarray:
        """Return each node's closing position: the first later position whose excess equals the node's depth."""
        block, offset = np.divmod(nodes, _BLOCK_BITS)
        depth = self.depth(nodes)
        reaches_depth = (self._excess_in(block) <= depth[:, None]) & (
            _OFFSETS > offset[:, None]
        )
        unresolved = np.flatnonzero(~reaches_depth.any(1))
        block[unresolved] = self._next_block_down_to(
            block[unresolved], depth[unresolved]
        )
        reaches_depth[unresolved] = (
            self._excess_in(block[unresolved]) <= depth[unresolved, None]
        )
        return block * _BLOCK_BITS + reaches_depth.argmax(1)

    def height(self, nodes: np.ndarray, closes: np.ndarray) -> np.ndarray:
        """Return each node's height, computed from the maximum excess between its parentheses."""
        max_excess = np.zeros(len(nodes), np.int32)
        for block in (nodes // _BLOCK_BITS, closes // _BLOCK_BITS):
            positions = block[:, None] * _BLOCK_BITS + _OFFSETS
            in_range = (positions >= nodes[:, None]) & (positions <= closes[:, None])
            max_excess = np.maximum(
                max_excess, self._excess_in(block).max(1, where=in_range, initial=0)
            )
        low = nodes // _BLOCK_BITS + self._width + 1
        high = closes // _BLOCK_BITS + self._width
        while (active := np.flatnonzero(low < high)).size:
            max_excess[active] = np.maximum.reduce(
                [
                    max_excess[active],
                    self._most[low[active]],
                    self._most[high[active] - 1],
                ]
            )
            low, high = (low + 1) // 2, high // 2
        return max_excess - 1 - self.depth(nodes)

    def _excess_in(self, blocks: np.ndarray) -> np.ndarray:
        return self._excess_before[blocks, None] + _EXCESS[self._opens.blocks[blocks]]

    def _next_block_down_to(self, blocks: np.ndarray, excess: np.ndarray) -> np.ndarray:
        """Find the next block whose minimum excess is at most ``excess``, searching up and then down the tree."""
        node = blocks + self._width
        active = np.arange(len(node))
        while (
            active := active[
                (node[active] % 2 == 1)
                | (self._least[node[active] | 1] > excess[active])
            ]
        ).size:
            node[active] //= 2
        node += 1
        while (active := np.flatnonzero(node < self._width)).size:
            left = 2 * node[active]
            node[active] = left + (self._least[left] > excess[active])
        return node - self._width
