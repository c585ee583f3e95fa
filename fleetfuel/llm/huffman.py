"""Length-limited canonical Huffman coding for long arrays of small integers."""

from dataclasses import dataclass

import numpy as np

from fleetfuel.llm.ragged import bounds_from_sizes

# A code must fit in the four-byte window starting at its first byte, and the lookup table should fit in memory.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge. Unused symbols get length 0."""
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_symbols) > 2**max_bits:
        raise ValueError(f"cannot code {len(used_symbols)} symbols in {max_bits} bits")
    sorted_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    leaves = counts[sorted_symbols].astype(np.int64)
    packages, leaf_flags = leaves[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        leaf_flags.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(1)
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(leaves) - 2, 1)
    for is_leaf in reversed(leaf_flags):
        lengths[sorted_symbols[: np.count_nonzero(is_leaf[:n_selected])]] += 1
        n_selected = 2 * np.count_nonzero(~is_leaf[:n_selected])
    return lengths


@dataclass(frozen=True)
class EncodedBlocks:
    """Codes packed most significant bit first, with the starting bit offset of each block."""

    payload: bytes
    checkpoints: np.ndarray


class HuffmanCode:
    """A canonical Huffman code built from code lengths. Codes are assigned in order of length, then symbol."""

    def __init__(self, lengths: np.ndarray, block_size: int):
        self._block_size = block_size
        self._lengths = lengths.astype(np.uint8)
        self._width = int(lengths.max(initial=1))
        used_symbols = np.flatnonzero(lengths)
        symbols = used_symbols[np.argsort(lengths[used_symbols], kind="stable")]
        n_slots = 1 << (self._width - lengths[symbols].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[symbols] = bounds_from_sizes(n_slots)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._width)
        # Lookup table indexed by the next ``_width`` bits. Entries pack a symbol above a five-bit code length.
        self._table = np.zeros(2**self._width, np.uint32)
        self._table[: n_slots.sum()] = np.repeat(
            symbols << 5 | lengths[symbols], n_slots
        )

    def encode(self, symbols: np.ndarray) -> EncodedBlocks:
        """Encode a non-empty array of symbols into bit-packed blocks."""
        symbols = symbols.astype(np.intp)
        offsets = bounds_from_sizes(self._lengths[symbols])
        starts = offsets[:-1]
        # Shift each code into a 64-bit window starting at its 32-bit word; the lower half spills into the next word.
        shifted_codes = self._left_aligned[symbols] >> (starts & 31).view(np.uint64)
        packed_codes = np.bitwise_or.reduceat(
            shifted_codes, np.flatnonzero(np.diff(starts >> 5, prepend=-1) > 0)
        )
        words = np.append(packed_codes >> np.uint64(32), np.uint64(0))
        words[1:] |= packed_codes & np.uint64(0xFFFFFFFF)
        return EncodedBlocks(
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            starts[:: self._block_size],
        )

    def decode(self, encoded: EncodedBlocks, start: int, stop: int) -> np.ndarray:
        """Decode the symbols in ``start:stop``.

        Only blocks overlapping the range are decoded, vectorized across blocks with one table lookup per symbol.
        """
        first_block = start // self._block_size
        offsets = encoded.checkpoints[
            first_block : -(-stop // self._block_size)
        ].astype(np.int64)
        padded = encoded.payload + bytes(4)
        byte_windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        entries = np.empty((self._block_size, len(offsets)), np.uint32)
        for row in entries:
            lookahead = byte_windows.take(offsets >> 3, mode="clip") << (
                offsets & 7
            ).astype(np.uint32)
            self._table.take(lookahead >> (32 - self._width), out=row, mode="clip")
            offsets += row & 31
        block_start = first_block * self._block_size
        return entries.T.ravel()[start - block_start : stop - block_start] >> 5
