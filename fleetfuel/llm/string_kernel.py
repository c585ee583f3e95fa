"""Gap-weighted subsequence kernel (Lodhi et al., JMLR 2002) between many words and a small set of landmark words.

Similarity is based on shared three-character subsequences, each decayed by the number of characters it skips. This
makes the kernel robust to character insertions. Capping the gap size keeps the cost linear in word length.

Two insertions disrupt most trigrams of a short word, so each full landmark, from its first character to its last,
also counts as a subsequence. The two kernels are summed.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from fleetfuel.llm.ragged import (
    bounds_from_sizes,
    parent_indices,
    concat_ranges,
    chunk_by_size,
)

DECAY = 0.8
MAX_GAP = 2
# Kernel exponent. A power of a kernel is still a kernel; this one makes unrelated words negligible in a sentence.
SUBSEQUENCE_LENGTH = 3
MAX_TOTAL_GAP = 3

_CHARACTERS_PER_BATCH = 2**14
_SKIP_BITS, _HASH_BITS = 3, 44


def _to_code_points(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each word in boundary markers and return the concatenated code points and word offsets."""
    code_points = np.frombuffer(
        "".join(f"<{word}>" for word in words).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    return code_points, bounds_from_sizes([len(word) + 2 for word in words])


def _outlines(code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Pack each word's first character, last character and length into an integer sort key."""
    packed_chars = (
        code_points[bounds[:-1] + 1] << 42 | code_points[bounds[1:] - 2] << 21
    )
    return packed_chars.view(np.int64) + np.diff(bounds).clip(max=2**20)


def _subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse unit vectors as (word index, subsequence hash, weight) arrays. Boundary markers are included."""
    code_points, bounds = _to_code_points(words)
    word_idx = parent_indices(bounds)
    keys = []
    for second, third in combinations(range(1, MAX_GAP + 3), 2):
        starts = np.flatnonzero(word_idx[third:] == word_idx[:-third])
        trigrams = (
            code_points[starts] << 42
            | code_points[starts + second] << 21
            | code_points[starts + third]
        )
        hashes = (trigrams * np.uint64(0x9E3779B97F4A7C15) >> (64 - _HASH_BITS)).view(
            np.int64
        )
        keys.append((word_idx[starts] << _HASH_BITS | hashes) << _SKIP_BITS | third - 2)
    keys = np.sort(np.concatenate(keys))
    entries = keys >> _SKIP_BITS
    gaps = keys & (2**_SKIP_BITS - 1)
    is_new = np.diff(entries, prepend=-1) != 0
    weights = np.bincount(
        np.cumsum(is_new) - 1, (DECAY ** np.arange(MAX_GAP + 1))[gaps]
    )
    word_idx = entries[is_new] >> _HASH_BITS
    features = entries[is_new] & (2**_HASH_BITS - 1)
    return (
        word_idx,
        features,
        weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
    )


class LandmarkIndex:
    """Inverted index from subsequences to landmark words."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        landmark_idx, features, weights = _subsequence_features(self.words)
        order = np.argsort(features)
        self._landmark = landmark_idx[order]
        self._weight = weights[order]
        # Append a sentinel feature that no word has, so that binary searches stay in bounds.
        self._features, self._firsts, self._counts = np.unique(
            np.append(features[order], 2**_HASH_BITS),
            return_index=True,
            return_counts=True,
        )
        self._points, self._bounds = _to_code_points(self.words)
        sort_keys = _outlines(self._points, self._bounds)
        self._by_outline = np.argsort(sort_keys)
        self._outlines = sort_keys[self._by_outline]
        self._wholes = np.zeros((len(self.words),) * 2, np.float32)
        word_idx, matched_landmarks = self._wholes_in(self.words)
        self._wholes[matched_landmarks, word_idx] = 1

    def _wholes_in(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return (word, landmark) indices where the word is the landmark with up to ``MAX_TOTAL_GAP`` insertions."""
        code_points, bounds = _to_code_points(words)
        sort_keys = _outlines(code_points, bounds)
        starts = np.searchsorted(self._outlines, sort_keys - MAX_TOTAL_GAP)
        counts = np.searchsorted(self._outlines, sort_keys, "right") - starts
        word_idx = parent_indices(bounds_from_sizes(counts))
        landmark_idx = self._by_outline[concat_ranges(starts, counts)]
        word_pos = bounds[word_idx]
        landmark_pos = self._bounds[landmark_idx]
        pending = np.arange(len(word_idx))
        while (
            pending := pending[word_pos[pending] < bounds[word_idx[pending] + 1]]
        ).size:
            landmark_pos[pending] += code_points[
                word_pos[pending]
            ] == self._points.take(landmark_pos[pending], mode="clip")
            word_pos[pending] += 1
        is_full_match = landmark_pos == self._bounds[landmark_idx + 1]
        return word_idx[is_full_match], landmark_idx[is_full_match]

    def _kernel_rows(self, words: Sequence[str]) -> Iterator[tuple[slice, np.ndarray]]:
        for chunk in chunk_by_size(
            [len(word) + 2 for word in words], _CHARACTERS_PER_BATCH
        ):
            word_idx, features, weights = _subsequence_features(words[chunk])
            feature_idx = np.searchsorted(self._features, features)
            counts = self._counts[feature_idx] * (
                self._features[feature_idx] == features
            )
            entries = concat_ranges(self._firsts[feature_idx], counts)
            flat_idx = (
                np.repeat(word_idx * len(self.words), counts) + self._landmark[entries]
            )
            shape = chunk.stop - chunk.start, len(self.words)
            products = np.bincount(
                flat_idx,
                np.repeat(weights, counts) * self._weight[entries],
                shape[0] * shape[1],
            )
            kernel = cosines = products.astype(np.float32).reshape(shape)
            for _ in range(SUBSEQUENCE_LENGTH - 1):
                kernel = kernel * cosines
            word_idx, matched_landmarks = self._wholes_in(words[chunk])
            np.add.at(kernel, word_idx, self._wholes[matched_landmarks])
            yield chunk, kernel

    def project(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Multiply the word-by-landmark kernel matrix by ``weights``, which has one row per landmark."""
        projected = np.empty((len(words), *weights.shape[1:]), np.float32)
        for chunk, kernel in self._kernel_rows(words):
            projected[chunk] = kernel @ weights.astype(np.float32)
        return projected

    def nystroem_map(self) -> np.ndarray:
        """Return Nystroem weights that project words to vectors whose dot products approximate the kernel."""
        eigvals, eigvecs = np.linalg.eigh(
            self.project(self.words, np.eye(len(self.words))).astype(np.float64)
        )
        is_significant = eigvals > 1e-4
        return eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant])
