"""Span-level language identification for mixed-language text.

Text is tokenized into words, each a run of letters in the same script. A word's script determines its candidate
languages, a character n-gram model scores each candidate, and Viterbi decoding finds the best label sequence given
a penalty for each language switch.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fleetfuel.llm.ragged import (
    bounds_from_sizes,
    flatten_bytes,
    parent_indices,
    concat_ranges,
    to_struct_lists,
)
from fleetfuel.llm.texts import (
    CHUNK_BYTES,
    Annotator,
    TokenizedTexts,
    annotate,
    iter_chunks,
    sanitize_text,
    split_by_char_class,
)

UNDETERMINED = "und"

# Unicode ranges of the major scripts. Letters outside these ranges share a single fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 16
_NUM_BUCKETS = 2**_BUCKET_BITS
# A language is a candidate for a script if at least this fraction of its training words use that script.
_MIN_SCRIPT_SHARE = 0.01
# Smoothing: probability mass reserved per language for n-grams not seen in training.
_UNSEEN_PROBABILITY_MASS = 0.02
# Cap each word's evidence against a candidate so that a single name or loanword cannot start a new span.
_MAX_WORD_EVIDENCE = 8.0
_EXCLUDED_SCORE = -1e4
_QUOTATION_WEIGHT = 0.25
_LANGUAGES_PER_BATCH = 64
_BLOCK_WORDS = 512


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model storing each language's observed hash buckets, their log probabilities, and its scripts.

    Storage is sparse: a language uses at most 384 KiB, and a rare label only stores the n-grams in its few texts.
    """

    languages: list[str]
    buckets: list[np.ndarray]
    log_chances: list[np.ndarray]
    writes: np.ndarray

    def all_log_chances(self, language_id: int) -> np.ndarray:
        log_probs = np.full(
            _NUM_BUCKETS, np.log(_UNSEEN_PROBABILITY_MASS / _NUM_BUCKETS), np.float32
        )
        log_probs[self.buckets[language_id]] = self.log_chances[language_id]
        return log_probs


class _CodePointTable:
    """Lookup table from code point to script ID and lowercase form. Script 0 marks non-word characters."""

    def __init__(self):
        self._lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        characters = self._lower.view("U1")
        self._is_letter = np.strings.isalpha(characters)
        is_word_char = self._is_letter.copy()
        is_word_char[
            [
                code
                for code in range(0x3100)
                if unicodedata.category(chr(code)).startswith("M")
            ]
        ] = True
        self._script = self._is_letter.astype(np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 2):
            for first, last in ranges:
                self._script[first : last + 1] = (
                    script_id * is_word_char[first : last + 1]
                )
        uppercase_codes = np.flatnonzero(np.strings.isupper(characters))
        self._lower[uppercase_codes] = [
            ord(chr(code).lower()[0]) for code in uppercase_codes
        ]

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts into lowercase UTF-32 words."""
        strings = texts.to_pylist()
        code_points = self._lower[
            np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        ]
        return split_by_char_class(
            code_points,
            self._script[code_points],
            bounds_from_sizes([len(s) for s in strings]),
        )

    def describe(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's script ID and letter count, excluding combining marks."""
        code_points, bounds = _to_code_points(vocabulary)
        return self._script[code_points[bounds[:-1]]], np.diff(
            bounds_from_sizes(self._is_letter[code_points])[bounds]
        )


def _to_code_points(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flatten_bytes(vocabulary)
    return data.view(np.uint32), bounds // 4


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word IDs, hash buckets) for each n-gram length, padding each word with a space on both sides."""
    code_points, bounds = _to_code_points(vocabulary)
    padded = np.insert(code_points, np.repeat(bounds, 2)[1:-1], ord(" "))
    word_ids = parent_indices(bounds + 2 * np.arange(len(bounds)))
    hashes = np.zeros(len(padded), np.uint32)
    for shift in range(_MAX_NGRAM_LENGTH):
        shifted = padded[shift:]
        hashes = (hashes[: len(shifted)] ^ shifted) * np.uint32(0x9E3779B1) + np.uint32(
            1
        )
        in_same_word = word_ids[shift:] == word_ids[: len(shifted)]
        yield word_ids[shift:][in_same_word], (
            hashes[in_same_word] >> (32 - _BUCKET_BITS)
        ).astype(np.intp)


def _flush_counts(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Drain ``counts`` into record batches. Always emit the script 0 feature to retain labels with no words."""
    while counts:
        label, row = counts.popitem()
        feature_ids = np.append(np.flatnonzero(row), _NUM_BUCKETS).astype(np.int32)
        yield pa.record_batch(
            {
                "label": pa.repeat(label, len(feature_ids)),
                "cell": feature_ids,
                "count": row[feature_ids],
            }
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams and words per script in a partition, yielding sparse (label, cell, count) rows."""
    alphabet = _CodePointTable()
    counts = defaultdict(partial(np.zeros, _NUM_BUCKETS + _NUM_SCRIPTS))
    for batch in batches:
        for labels, texts in iter_chunks(batch.to_struct_array()):
            for label in labels.unique().to_pylist():
                words = alphabet.split(texts.filter(pc.equal(labels, label)))
                word_counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                for word_ids, buckets in _hash_ngrams(words.vocabulary):
                    counts[label][:_NUM_BUCKETS] += np.bincount(
                        buckets, word_counts[word_ids], _NUM_BUCKETS
                    )
                counts[label][_NUM_BUCKETS:] += np.bincount(
                    alphabet.describe(words.vocabulary)[0], word_counts, _NUM_SCRIPTS
                )
                if len(counts) > _LANGUAGES_PER_BATCH:
                    yield from _flush_counts(counts)
    yield from _flush_counts(counts)


def train_language_model(
    docs: DataFrame, label_column: str = "lang", text_column: str = "text"
) -> LanguageModel:
    """Train a model from the n-gram and script counts of all labelled rows. Supports any number of labels.

    Rows are not deduplicated. If no rows are labelled, the model has no languages.
    """
    labelled_df = docs.select(
        col(label_column).cast("string").alias("label"),
        sanitize_text(text_column).alias("text"),
    )
    counts_table = (
        labelled_df.filter("label IS NOT NULL")
        .mapInArrow(_count_features, "label string, cell int, count double")
        .groupBy("label", "cell")
        .agg(F.sum("count").alias("count"))
        .groupBy("label")
        .agg(expr("collect_list(struct(cell, count)) AS cells"))
        .toArrow()
        .sort_by("label")
    )
    buckets = []
    log_probs = []
    uses_script = np.zeros((len(counts_table), _NUM_SCRIPTS), bool)
    for language_id, row in enumerate(counts_table["cells"]):
        feature_ids, counts = (field.to_numpy() for field in row.values.flatten())
        ngram_counts = counts[feature_ids < _NUM_BUCKETS]
        script_counts = counts[feature_ids >= _NUM_BUCKETS]
        probs = (1 - _UNSEEN_PROBABILITY_MASS) * ngram_counts / max(
            ngram_counts.sum(), 1
        ) + _UNSEEN_PROBABILITY_MASS / _NUM_BUCKETS
        buckets.append(feature_ids[feature_ids < _NUM_BUCKETS].astype(np.uint16))
        log_probs.append(np.log(probs).astype(np.float32))
        uses_script[
            language_id, feature_ids[feature_ids >= _NUM_BUCKETS] - _NUM_BUCKETS
        ] = (script_counts / max(script_counts.sum(), 1) >= _MIN_SCRIPT_SHARE)
    return LanguageModel(
        counts_table["label"].to_pylist(), buckets, log_probs, uses_script
    )


def _score_words(
    model: LanguageModel, vocabulary: pa.Array, script_ids: np.ndarray
) -> np.ndarray:
    """Return a word-by-language matrix of natural-log scores, relative to each word's best candidate."""
    is_candidate = model.writes.T[script_ids]
    scores = np.zeros(is_candidate.shape, np.float32)
    word_ids, buckets = map(np.concatenate, zip(*_hash_ngrams(vocabulary)))
    for language_id in np.flatnonzero(is_candidate.any(0)):
        scores[:, language_id] = np.bincount(
            word_ids, model.all_log_chances(language_id)[buckets], len(scores)
        )
    best_scores = scores.max(1, keepdims=True, where=is_candidate, initial=-np.inf)
    # Average over n-gram lengths to avoid counting the same letters multiple times.
    scores = np.where(
        is_candidate,
        ((scores - best_scores) / _MAX_NGRAM_LENGTH).clip(-_MAX_WORD_EVIDENCE),
        _EXCLUDED_SCORE,
    )
    return scores * is_candidate.any(1, keepdims=True)


def _schedule_blocks(
    block_ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    """Return the block IDs sorted by descending length and the number of active blocks at each step."""
    block_ids = block_ids[np.argsort(-lengths[block_ids])]
    return (
        block_ids,
        np.searchsorted(
            -lengths[block_ids], -np.arange(lengths[block_ids[0]])
        ).tolist(),
    )


def viterbi_decode(
    scores: np.ndarray, codes: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each text's Viterbi path, which maximises total ``scores[code, label]`` minus a penalty per switch.

    Texts are split into blocks and decoding is vectorised across blocks, one word per step. Each block starts from an
    estimated boundary state and is recomputed until that state matches the adjacent block's output. The penalty makes
    initial errors fade quickly, so two iterations usually suffice. The result is identical to sequential decoding.
    """
    block_counts = -(-np.diff(bounds) // _BLOCK_WORDS)
    text_ids = parent_indices(bounds_from_sizes(block_counts))
    first_words = bounds[text_ids] + _BLOCK_WORDS * concat_ranges(
        np.zeros_like(block_counts), block_counts
    )
    lengths = np.minimum(bounds[text_ids + 1] - first_words, _BLOCK_WORDS)
    last_words = first_words + lengths - 1
    continuation_blocks = np.flatnonzero(first_words > bounds[text_ids])

    best_labels = np.empty(len(codes), np.intp)
    keep_label = np.empty((len(codes), scores.shape[1]), bool)
    entry_scores, exit_scores = np.zeros(
        (2, len(text_ids), scores.shape[1]), scores.dtype
    )
    pending = np.arange(len(text_ids))
    while len(pending):
        pending, active_counts = _schedule_blocks(pending, lengths)
        prev_scores = entry_scores[pending]
        starts = first_words[pending]
        for step, num_active in enumerate(active_counts):
            positions = starts[:num_active] + step
            path_scores = prev_scores[:num_active] + scores.take(
                codes[positions], axis=0
            )
            path_scores -= path_scores.max(1, keepdims=True)
            best_labels[positions], keep_label[positions] = (
                path_scores.argmax(1),
                path_scores >= -penalty,
            )
            np.maximum(path_scores, -penalty, out=prev_scores[:num_active])
        exit_scores[pending] = prev_scores
        pending = continuation_blocks[
            (
                entry_scores[continuation_blocks]
                != exit_scores[continuation_blocks - 1]
            ).any(1)
        ]
        entry_scores[pending] = exit_scores[pending - 1]

    labels = np.empty_like(best_labels)
    next_labels = best_labels[last_words]
    pending = np.arange(len(text_ids))
    while len(pending):
        pending, active_counts = _schedule_blocks(pending, lengths)
        step_labels = next_labels[pending]
        ends = last_words[pending]
        for step, num_active in enumerate(active_counts):
            positions = ends[:num_active] - step
            step_labels = step_labels[:num_active]
            labels[positions] = step_labels = np.where(
                keep_label[positions, step_labels], step_labels, best_labels[positions]
            )
        pending = (
            continuation_blocks[
                next_labels[continuation_blocks - 1]
                != labels[first_words[continuation_blocks]]
            ]
            - 1
        )
        next_labels[pending] = labels[first_words[pending + 1]]
    return labels


def _span_weights(text_ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return a weight per span, down-weighting likely quotations (spans between two spans that share a language)."""
    weights = np.ones(len(labels))
    weights[1:-1][
        (text_ids[:-2] == text_ids[2:]) & (labels[:-2] == labels[2:])
    ] = _QUOTATION_WEIGHT
    return weights


def _identify_batch(
    model: LanguageModel, penalty: float, alphabet: _CodePointTable, texts: pa.Array
) -> dict:
    words = alphabet.split(texts)
    script_ids, letter_counts = alphabet.describe(words.vocabulary)
    scores = _score_words(model, words.vocabulary, script_ids)
    labels = viterbi_decode(scores, words.codes, words.bounds, penalty)
    text_ids = parent_indices(words.bounds)
    num_texts = len(texts)
    num_labels = len(model.languages)
    is_span_start = np.diff(text_ids * num_labels + labels, prepend=-1) != 0

    votes = (
        letter_counts[words.codes]
        * _span_weights(text_ids[is_span_start], labels[is_span_start])[
            np.cumsum(is_span_start) - 1
        ]
    )
    total_votes = np.bincount(text_ids, votes, num_texts)
    is_known_script = model.writes.any(0)[script_ids][words.codes]
    votes_by_label = np.bincount(
        text_ids * num_labels + labels, votes * is_known_script, num_texts * num_labels
    ).reshape(num_texts, num_labels)
    predictions = votes_by_label.argmax(1)
    matches_prediction = labels == predictions[text_ids]
    matched_text_ids = text_ids[matches_prediction]
    matched_codes = words.codes[matches_prediction]
    logits = np.stack(
        [
            np.bincount(matched_text_ids, column[matched_codes], num_texts)
            for column in scores.T
        ],
        axis=1,
    )
    exp_logits = np.exp(logits - logits.max(1, keepdims=True))
    confidence = exp_logits[np.arange(num_texts), predictions] / exp_logits.sum(1)

    languages = np.array(model.languages, object)
    has_letters = total_votes > 0
    first_words = np.flatnonzero(is_span_start & has_letters[text_ids])
    last_words = np.flatnonzero(np.roll(is_span_start, -1) & has_letters[text_ids])
    text_offsets = words.text_starts[text_ids[first_words]]
    return {
        "lang_pred": np.where(has_letters, languages[predictions], UNDETERMINED),
        "lang_score": confidence
        * votes_by_label.max(1)
        / np.where(has_letters, total_votes, 1),
        "lang_spans": to_struct_lists(
            text_ids[first_words],
            num_texts,
            start=words.starts[first_words] - text_offsets,
            end=words.ends[last_words] - text_offsets,
            lang=pa.array(languages[labels[first_words]], pa.string()),
        ),
    }


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 12.0,
    text_column: str = "text",
) -> DataFrame:
    """Add language prediction columns, overwriting existing columns with the same names:

    - ``lang_spans``: single-language spans, as zero-based, half-open code point ranges.
    - ``lang_pred``: the language with the most letters, with letters in quotations weighted by 0.25. Ties are broken
      by language name.
    - ``lang_score``: that language's weighted share of letters times the probability that its spans are in it.

    Null texts and texts without letters get ``und``, score 0 and no spans. Words in a script unknown to the model take
    their neighbours' label and lower the score; a text with only such words gets the first language and score 0. An
    empty model predicts ``und`` for every row. Rows are processed independently, without truncation or deduplication.
    Empty input returns an empty DataFrame.
    """
    if not model.languages:
        model = LanguageModel([UNDETERMINED], [], [], np.zeros((1, _NUM_SCRIPTS), bool))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def create_annotator() -> Annotator:
        return partial(
            _identify_batch,
            LanguageModel(**broadcast_model.value),
            switch_penalty,
            _CodePointTable(),
        )

    schema = "lang_pred string, lang_score double, lang_spans array<struct<start: long, end: long, lang: string>>"
    # Per-chunk matrices have one column per language, so use smaller chunks for larger models to bound memory.
    max_chunk_bytes = min(CHUNK_BYTES, 32 * CHUNK_BYTES // len(model.languages))
    return annotate(
        docs, [sanitize_text(text_column)], schema, create_annotator, max_chunk_bytes
    )
