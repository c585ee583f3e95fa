"""An FM-index over integer symbols with batched pattern search."""

import numpy as np

from fleetfuel.llm.ragged import bounds_from_sizes


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    The last symbol must be unique in the sequence.
    """
    num_symbols = len(symbols)
    radix = max(num_symbols, int(symbols.max()) + 1)
    suffix_array = np.arange(num_symbols)
    rank = symbols.astype(np.int64)
    tied, prefix_length = np.arange(num_symbols), 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] * radix + rank.take(suffixes + prefix_length, mode="clip")
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        suffix_array[tied] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        prefix_length = 2 * prefix_length
    return suffix_array


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = bounds_from_sizes(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] & self._bit(positions)) != 0

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & (self._bit(positions) - np.uint64(1))
        )

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


class WaveletTree:
    """A wavelet tree in matrix layout: one bit vector per level, from the least to the most significant bit.

    This order sorts the leaves by symbol, so a traversal yields a symbol's rank plus the count of smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal ones before each position. Defaults to that position's symbol."""
        for level, bits in enumerate(self._levels):
            is_set = bits.at(positions) if symbols is None else (symbols >> level) & 1
            ones = bits.ones_before(positions)
            positions = np.where(is_set, bits.zeros + ones, positions - ones)
        return positions


class FmIndex:
    """A Burrows-Wheeler transform in a wavelet tree, with a suffix array sampled every ``sample_step`` text positions.

    The last symbol must be unique in the sequence. *Rows* are the suffixes in sorted order.
    """

    def __init__(self, symbols: np.ndarray, sample_step: int = 8):
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % sample_step == 0
        self._rows = len(symbols)
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and match count of each pattern ``symbols[end - length:end]``.

        Uses backward search. A negative symbol represents one that does not occur in the indexed sequence.
        """
        row_ranges = np.tile([[0], [self._rows]], len(ends))
        active = np.arange(len(ends))
        for num_matched in range(int(lengths.max(initial=0))):
            query_symbols = symbols[ends[active] - num_matched - 1]
            row_ranges[:, active[query_symbols < 0]] = 0
            active = active[query_symbols >= 0]
            query_symbols = query_symbols[query_symbols >= 0]
            row_ranges[:, active] = self._transform.sorted_rank(
                row_ranges[:, active], query_symbols
            )
            active = active[
                (row_ranges[0, active] < row_ranges[1, active])
                & (lengths[active] > num_matched + 1)
            ]
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending, steps = np.arange(len(rows)), 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.ones_before(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps = steps + 1
        return positions
