"""Detect benchmark contamination in training documents by n-gram overlap.

Each task splits its documents into shards, builds an FM-index over each shard's words and searches it for every
benchmark n-gram. The corpus is read once and never shuffled. The benchmark is broadcast in blocks of bounded size,
at four bytes per word, and every block is searched against each index.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    col,
    concat_ws,
    expr,
    length,
    lit,
    substr,
    zip_with,
)

from fleetfuel.llm.fm_index import FmIndex
from fleetfuel.llm.ragged import (
    bounds_from_sizes,
    parent_indices,
    concat_ranges,
    to_struct_lists,
)
from fleetfuel.llm.texts import (
    NOT_ALPHANUMERIC,
    CHUNK_BYTES,
    TokenizedTexts,
    annotate,
    split_words,
    sanitize_text,
)

_SPANS_TYPE = (
    "array<struct<first_word: long, end_word: long, first_byte: long, end_byte: long>>"
)
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)


@dataclass(frozen=True)
class _Items:
    """A tokenized benchmark block. Item ``i`` has ID ``ids[i]`` and word codes ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    ids: list[str | None]

    @classmethod
    def of(cls, items: list[tuple[str | None, str]]) -> "_Items":
        words = split_words(
            pa.array([text for _, text in items], pa.large_string()), NOT_ALPHANUMERIC
        )
        return cls(
            words.vocabulary,
            words.codes,
            words.bounds,
            [item_id for item_id, _ in items],
        )

    def windows(
        self, width: int, is_missing: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index, end offset and length of each n-gram that contains no missing words."""
        sizes = np.diff(self.bounds)
        lengths = np.minimum(sizes, width)
        counts = np.where(sizes > 0, sizes - lengths + 1, 0)
        item_indices = parent_indices(bounds_from_sizes(counts))
        ends = concat_ranges(self.bounds[:-1] + lengths, counts)
        missing_prefix_sum = bounds_from_sizes(is_missing)
        is_complete = (
            missing_prefix_sum[ends] == missing_prefix_sum[ends - lengths[item_indices]]
        )
        return (
            item_indices[is_complete],
            ends[is_complete],
            lengths[item_indices[is_complete]],
        )


def _batch_items(
    items_df: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield blocks of at most ``block_bytes``, or of one oversized item. Empty input yields one empty block."""
    block, size = [], 0
    for item_id, text in items_df.toLocalIterator():
        item_size = len(f"{item_id} {text}".encode())
        if block and size + item_size > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += item_size
    yield block


def _find_occurrences(
    words: TokenizedTexts, index: FmIndex, items: _Items, width: int
) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
    """Return the start and end word offsets of each n-gram match in the shard, and the matched item IDs per text."""
    num_texts = len(words.bounds) - 1
    symbols = (
        pc.add(pc.index_in(items.vocabulary, words.vocabulary), num_texts)
        .fill_null(-1)
        .to_numpy()[items.codes]
    )
    item_indices, ends, lengths = items.windows(width, symbols < 0)
    first_rows, row_counts = index.search(symbols, ends, lengths)

    # Deduplicate n-grams shared between items, so their index rows are located only once.
    ngrams: dict[tuple[int, int, int], set[str | None]] = {}
    for window in np.flatnonzero(row_counts):
        ngram = first_rows[window], row_counts[window], lengths[window]
        ngrams.setdefault(ngram, set()).add(items.ids[item_indices[window]])
    first_rows, row_counts, lengths = np.array(list(ngrams), np.int64).reshape(-1, 3).T
    positions = index.locate(concat_ranges(first_rows, row_counts))
    ngram = np.repeat(np.arange(len(ngrams)), row_counts)
    text_indices = np.searchsorted(words.bounds[1:] + np.arange(num_texts), positions)

    ids_by_ngram = list(ngrams.values())
    ids_by_text = [set() for _ in range(num_texts)]
    for text_index, ngram_index in set(zip(text_indices.tolist(), ngram.tolist())):
        ids_by_text[text_index] |= ids_by_ngram[ngram_index]
    return (
        positions - text_indices,
        positions - text_indices + lengths[ngram],
        [ids - {None} for ids in ids_by_text],
    )


def _merge_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word spans within each text. Return their text indices, starts and ends."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (text_indices[1:] != text_indices[:-1])
    return (
        text_indices[is_new_span],
        starts[is_new_span],
        ends[np.roll(is_new_span, -1)],
    )


def _search_shard(blocks: list[Broadcast], width: int, texts: pa.Array) -> dict:
    """Index the texts once and search the index for the n-grams of every benchmark block."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    # Terminate each text with a unique sentinel so that matches cannot cross text boundaries.
    index = FmIndex(
        np.insert(words.codes + len(texts), words.bounds[1:], np.arange(len(texts)))
    )
    starts, ends, ids_by_block = zip(
        *(
            _find_occurrences(words, index, _Items(**block.value), width)
            for block in blocks
        )
    )
    text_indices, starts, ends = _merge_spans(
        words, np.concatenate(starts), np.concatenate(ends)
    )
    return {
        "n_words": np.diff(words.bounds),
        "n_hit": np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64),
        "item_ids": [sorted(set().union(*id_sets)) for id_sets in zip(*ids_by_block)],
        "spans": to_struct_lists(
            text_indices,
            len(texts),
            first_word=starts - words.bounds[text_indices],
            end_word=ends - words.bounds[text_indices],
            first_byte=words.starts[starts] - words.text_starts[text_indices],
            end_byte=words.ends[ends - 1] - words.text_starts[text_indices],
        ),
    }


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    text_column: str = "text",
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Annotate each document with the spans that match an n-gram of a ``benchmark`` item (``item_id``, ``text``).

    Text is split into words on non-alphanumeric ASCII characters, and A to Z are lowercased. An n-gram is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. The following columns are
    added, replacing any existing columns of the same name:

    - ``n_words`` and ``n_hit``: the total word count, and the number of words covered by a match;
    - ``item_ids``: the sorted distinct IDs of the matched items, as strings;
    - ``spans``: the merged matches, as zero-based, half-open ranges of words and of UTF-8 bytes;
    - ``contaminated``: whether ``n_hit`` is positive and at least ``min_hit_percent`` percent of ``n_words``.

    Each row is evaluated independently and in full, so duplicate rows are preserved. Null text is treated as empty in
    both documents and items. An item with a null ID still matches but is omitted from ``item_ids``. An empty benchmark
    matches nothing, and an empty ``docs_df`` produces no rows.
    """
    items_df = benchmark.select(col("item_id").cast("string"), sanitize_text("text"))
    broadcast = docs_df.sparkSession.sparkContext.broadcast
    blocks = [
        broadcast(vars(_Items.of(block)))
        for block in _batch_items(items_df, block_bytes)
    ]
    # Every shard is searched for the whole benchmark, so use fewer, larger shards when the benchmark is large.
    shard_bytes = max(shard_bytes, block_bytes) if len(blocks) > 1 else shard_bytes
    search = partial(_search_shard, blocks, window_words)
    docs_df = annotate(
        docs_df,
        [sanitize_text(text_column)],
        _FINDINGS_SCHEMA,
        lambda: search,
        shard_bytes,
    )
    return docs_df.withColumn(
        "contaminated",
        expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"),
    )


def remove_spans(text_column: str = "text") -> Column:
    """Return the text with the ``spans`` from ``find_contamination`` removed. Null text becomes an empty string."""
    text_bytes = sanitize_text(text_column).cast("binary")
    starts = array_prepend("spans.end_byte", lit(0).cast("long"))
    ends = array_append("spans.first_byte", length(text_bytes).cast("long"))
    clean_segments = zip_with(
        starts,
        ends,
        lambda start, end: substr(text_bytes, start + 1, end - start).cast("string"),
    )
    return concat_ws("", clean_segments)
