"""Shared utilities for text operators: size-bounded chunks of whole texts and dictionary-encoded words."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fleetfuel.llm.ragged import to_binary_array, flatten_bytes, chunk_by_size

CHUNK_BYTES = 4 * 2**20

# Word separator bytes: either ASCII whitespace or all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Annotator = Callable[..., Mapping[str, object]]


def sanitize_text(column: str) -> Column:
    """Normalize a column for the text operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def iter_chunks(
    batch: pa.StructArray, max_bytes: int = CHUNK_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield a batch's columns in chunks of rows with at most ``max_bytes`` of text. A text is never split."""
    sizes = sum(
        pc.binary_length(column).to_numpy() + 1
        for column in batch.flatten()
        if _is_string_column(column)
    )
    for chunk in chunk_by_size(sizes, max_bytes):
        yield batch[chunk].flatten()
    pa.default_memory_pool().release_unused()


def _is_string_column(column: pa.Array) -> bool:
    return pa.types.is_string(column.type) or pa.types.is_large_string(column.type)


def annotate(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    make_annotator: Callable[[], Annotator],
    max_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema``, without a shuffle.

    Each task calls ``make_annotator`` once. The annotator receives the ``inputs`` as Arrow arrays, one chunk
    at a time, and returns the new columns keyed by name. Other columns stay in the JVM.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotator = make_annotator()
        for batch in batches:
            for columns in iter_chunks(batch, max_bytes):
                outputs = annotator(*columns)
                yield pa.StructArray.from_arrays(
                    [pa.array(outputs[f.name], f.type) for f in fields], fields=fields
                )

    # Mark the UDF nondeterministic so Spark does not duplicate the call into every filter on one of its outputs.
    udf = arrow_udf(annotate_batches, struct).asNondeterministic()
    udf_input = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    tmp_col = f"annotation_{uuid.uuid4().hex}"
    return (
        df.withColumn(tmp_col, udf(udf_input))
        .withColumns({n: col(tmp_col)[n] for n in struct.names})
        .drop(tmp_col)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch of texts, in order. Text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    ``codes`` index into the ``vocabulary`` of distinct words. ``starts`` and ``ends`` are each word's offsets
    in the concatenated texts, where text ``i`` begins at ``text_starts[i]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray


def split_by_char_class(
    chars: np.ndarray,
    classes: np.ndarray,
    text_bounds: np.ndarray,
    breaks: Sequence[int] = (),
) -> TokenizedTexts:
    """Split bytes or code points into words at character class changes and at ``breaks``. Class 0 is dropped."""
    is_boundary = np.ones(len(chars) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text_bounds] = is_boundary[np.asarray(breaks, np.intp)] = True
    offsets = np.flatnonzero(is_boundary)
    runs = np.flatnonzero(classes[offsets[:-1]])
    encoded = to_binary_array(chars, offsets).take(runs).dictionary_encode()
    starts = offsets[runs]
    bounds = np.searchsorted(starts, text_bounds)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        bounds,
        starts,
        offsets[runs + 1],
        text_bounds[:-1],
    )


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split UTF-8 texts into words on ASCII ``separators``. Only A to Z are lowercased."""
    data, text_bounds = flatten_bytes(texts)
    data = data.tobytes().lower()
    classes = data.translate(bytes(code not in separators for code in range(256)))
    return split_by_char_class(
        np.frombuffer(data, np.uint8), np.frombuffer(classes, bool), text_bounds
    )


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, yield the sorted, distinct 64-bit hashes of its ``width``-word shingles."""
    words = split_words(texts, WHITE_SPACE)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Right-pad each text so that one with fewer than ``width`` words still produces a single shingle.
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.bounds[1:], width - 1), 0
    )
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        shingles += padded[offset : offset + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    for text_idx, count in enumerate(np.diff(words.bounds).tolist()):
        start = words.bounds[text_idx] + text_idx * (width - 1)
        text_shingles = np.sort(
            shingles[start : start + max(count - width + 1, min(count, 1))].view(
                np.int64
            )
        )
        yield np.concatenate(
            [
                text_shingles[:1],
                text_shingles[1:][text_shingles[1:] != text_shingles[:-1]],
            ]
        )


class WordCache:
    """Memoizes an expensive per-word function. The cache is cleared once it reaches ``capacity`` words."""

    def __init__(self, compute: Callable[[list], pa.Array], capacity: int = 2_000_000):
        self._compute = compute
        self._capacity = capacity
        self._words, self._values = [], []

    def values(self, vocabulary: pa.Array) -> pa.Array:
        """Return the value for each of the distinct words in ``vocabulary``, computing only cache misses."""
        if sum(map(len, self._words)) >= self._capacity:
            self._words, self._values = [], []
        vocab_idx = (
            pc.index_in(pa.chunked_array(self._words, vocabulary.type), vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[vocab_idx[vocab_idx >= 0]] = np.flatnonzero(vocab_idx >= 0)
        uncached_words = vocabulary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(vocab_idx) + np.arange(len(uncached_words))
        self._words.append(uncached_words)
        self._values.append(
            self._compute(uncached_words.to_numpy(zero_copy_only=False).tolist())
        )
        return pa.concat_arrays(self._values).take(cache_idx)
