"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The kernel of two sentences is the sum of the subsequence kernel over their word pairs, approximated with
Nyström landmarks. A sentence's margin is therefore a sum over its words, and a task evaluates the kernel only once
per distinct word. Logistic regression maps the margins of all sentences in a text to its score.

A labelled text may be one sentence or a document. All sentences of a clean text are clean. Sentence labels in toxic
texts are learned jointly with the SVM, as in multiple-instance learning (Andrews et al., NIPS 2002).
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from fleetfuel.llm.linear_models import fit_balanced_logistic, fit_svm, sigmoid
from fleetfuel.llm.ragged import (
    bounds_from_sizes,
    flatten_bytes,
    parent_indices,
    concat_ranges,
    chunk_by_size,
)
from fleetfuel.llm.steps import tidy_steps
from fleetfuel.llm.string_kernel import LandmarkIndex
from fleetfuel.llm.texts import (
    WHITE_SPACE,
    Annotator,
    WordCache,
    annotate,
    split_words,
    sanitize_text,
)
from fleetfuel.scratch import materialize

# Text without punctuation is split into sentences of at most this many words.
_MAX_SENTENCE_LENGTH = 40
_MIN_SPELLED_LETTERS = 4
_STEM_LENGTHS = (4, 5, 6, 7)
_SUSPECT_FROM, _SURE_FROM = 0.6, 0.8
_RELABEL_ITERATIONS = 3
_MAX_INSERTIONS = 2
# Smoothing: add this many harmless words to the word count, so one borderline word does not flag a short text.
_PRIOR_WORDS = 50


@dataclass(frozen=True)
class TrainingConfig:
    """Per-class limits on the training sample, and the SVM hyperparameters.

    From the sampled texts, each fit takes at most ``sentences_per_kind`` examples of each kind: toxic sentences,
    random clean sentences, hard negatives and obfuscated insults.
    """

    texts_per_class: int = 3000
    bytes_per_class: int = 8 * 2**20
    sentences_per_kind: int = 6000
    landmarks: int = 384
    cost: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. A sentence's margin is ``bias`` plus its word-to-landmark kernel values times ``weights``."""

    landmarks: LandmarkIndex
    weights: np.ndarray
    bias: float
    curve_weights: np.ndarray
    curve_bias: float

    @cached_property
    def insults(self) -> list[str]:
        """The landmarks that make a sentence toxic on their own."""
        words = self.landmarks.words
        return list(
            compress(words, self.bias + self.landmarks.project(words, self.weights) > 0)
        )


@dataclass(frozen=True)
class _Sentences:
    """Dictionary-encoded words (``codes``) with sentence offsets (``bounds``) and text offsets (``text_bounds``)."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[self.codes], self.bounds[:-1])

    def codes_of(self, indices: np.ndarray) -> np.ndarray:
        return self.codes[
            concat_ranges(
                self.bounds[indices], self.bounds[indices + 1] - self.bounds[indices]
            )
        ]

    def count_by_text(self, mask: np.ndarray) -> np.ndarray:
        return np.diff(bounds_from_sizes(mask)[self.text_bounds])

    def highest_by_text(self, values: np.ndarray, initial: float) -> np.ndarray:
        maxima = np.full(len(self.text_bounds) - 1, initial, values.dtype)
        np.maximum.at(maxima, parent_indices(self.text_bounds), values)
        return maxima


def _merge_spelled_out_words(
    vocab: pa.Array, codes: np.ndarray, text_bounds: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Replace the first token in a run of single letters with the word that the run spells."""
    is_single_char = (pc.utf8_length(vocab).to_numpy() == 1)[codes]
    continues_run = np.concatenate(
        [[False], is_single_char[1:] & is_single_char[:-1], [False]]
    )
    continues_run[text_bounds] = False
    runs = np.flatnonzero(np.diff(continues_run)).reshape(-1, 2) + [0, 1]
    runs = runs[runs[:, 1] - runs[:, 0] >= _MIN_SPELLED_LETTERS]
    merged_words = pa.array(
        ["".join(vocab.take(codes[start:end]).to_pylist()) for start, end in runs],
        vocab.type,
    )
    codes = codes.copy()
    codes[runs[:, 0]] = len(vocab) + np.arange(len(runs))
    return pa.concat_arrays([vocab, merged_words]), codes


def _merge_split_insults(
    vocab: pa.Array, codes: np.ndarray, is_boundary: np.ndarray, insults: Sequence[str]
) -> tuple[pa.Array, np.ndarray]:
    """Where two adjacent tokens in a sentence concatenate to an insult, replace the first with that insult."""
    split_to_index = {
        (word[:pos], word[pos:]): i
        for i, word in enumerate(insults)
        for pos in range(1, len(word))
    }
    parts = (
        pa.array([pair[side] for pair in split_to_index], vocab.type) for side in (0, 1)
    )
    is_prefix, is_suffix = (
        pc.is_in(vocab, part).to_numpy(zero_copy_only=False)[codes] for part in parts
    )
    positions = np.flatnonzero(is_prefix[:-1] & is_suffix[1:] & ~is_boundary[1:-1])
    pairs = zip(
        vocab.take(codes[positions]).to_pylist(),
        vocab.take(codes[positions + 1]).to_pylist(),
    )
    insult_indices = np.array([split_to_index.get(pair, -1) for pair in pairs], int)
    codes = codes.copy()
    codes[positions[insult_indices >= 0]] = (
        len(vocab) + insult_indices[insult_indices >= 0]
    )
    return pa.concat_arrays([vocab, pa.array(insults, vocab.type)]), codes


def _first_bigram_positions(codes: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the positions of the words that end the first occurrence of a bigram in their text.

    Only first occurrences count, because weak matches would otherwise add up to a false positive in repetitive text.
    """
    radix = int(codes.max(initial=0)) + 2
    prev_codes = np.insert(codes + 1, 0, 0)
    prev_codes[text_bounds] = 0
    is_first = np.empty(len(codes), bool)
    for chunk in chunk_by_size(np.diff(text_bounds), 2**16):
        bounds = text_bounds[chunk.start : chunk.stop + 1]
        span = slice(bounds[0], bounds[-1])
        bigram_ids = (
            pa.array(
                (parent_indices(bounds) * radix + prev_codes[span]) * radix
                + codes[span]
            )
            .dictionary_encode()
            .indices
        )
        is_first[span] = np.diff(
            np.maximum.accumulate(bigram_ids.to_numpy()), prepend=-1
        )
    return np.flatnonzero(is_first)


def _split_sentences(texts: pa.Array, insults: Sequence[str] = ()) -> _Sentences:
    """Split at sentence-ending punctuation and newlines. Lowercase words and strip non-alphanumeric characters."""
    words = split_words(texts, WHITE_SPACE)
    raw_vocab = words.vocabulary.cast(pa.large_string())
    is_boundary = np.zeros(len(words.codes) + 1, bool)
    is_boundary[1:] = pc.match_substring_regex(raw_vocab, "[.!?]$").to_numpy(
        zero_copy_only=False
    )[words.codes]
    is_boundary[
        np.searchsorted(
            words.starts, np.flatnonzero(flatten_bytes(texts)[0] == ord("\n"))
        )
    ] = True
    is_boundary[words.bounds] = True
    bounds = np.flatnonzero(is_boundary)
    for i in np.flatnonzero(np.diff(bounds) > _MAX_SENTENCE_LENGTH):
        is_boundary[bounds[i] : bounds[i + 1] : _MAX_SENTENCE_LENGTH] = True

    vocab = pc.replace_substring_regex(pc.utf8_lower(raw_vocab), r"[^\pL\pM\pN]+", "")
    vocab, codes = _merge_spelled_out_words(vocab, words.codes, words.bounds)
    vocab, codes = _merge_split_insults(vocab, codes, is_boundary, insults)
    vocab = vocab.dictionary_encode()
    bounds = np.flatnonzero(is_boundary)
    return _Sentences(
        vocab.dictionary,
        vocab.indices.to_numpy()[codes],
        bounds,
        bounds.searchsorted(words.bounds),
    )


def _drop_repeated_bigrams(sentences: _Sentences) -> _Sentences:
    text_starts = sentences.bounds[sentences.text_bounds]
    first_positions = _first_bigram_positions(sentences.codes, text_starts)
    bounds = first_positions.searchsorted(sentences.bounds)
    bounds = bounds[np.diff(bounds, prepend=-1) > 0]
    text_bounds = bounds.searchsorted(first_positions.searchsorted(text_starts))
    return _Sentences(
        sentences.vocabulary, sentences.codes[first_positions], bounds, text_bounds
    )


def _text_features(sentences: _Sentences, margins: np.ndarray) -> np.ndarray:
    """Return per-text features: maximum margin, toxic sentence count and density of excess margin."""
    num_texts = len(sentences.text_bounds) - 1
    excess = np.bincount(
        parent_indices(sentences.text_bounds), np.maximum(margins + 0.5, 0), num_texts
    )
    per_hundred_words = (
        100 * excess / (np.diff(sentences.bounds[sentences.text_bounds]) + _PRIOR_WORDS)
    )
    max_margin = sentences.highest_by_text(margins, -1).clip(max=1)
    return np.column_stack(
        [
            max_margin,
            np.log1p(sentences.count_by_text(margins > 0)),
            np.log1p(4 * per_hundred_words),
        ]
    )


def _word_toxicity_lower_bounds(
    sentences: _Sentences, in_toxic_text: np.ndarray
) -> np.ndarray:
    """Return a lower confidence bound on the share of each word's (or its stem's) occurrences in toxic texts.

    Uses the Wilson bound at three standard errors, with the classes weighted equally. A word counts once per
    distinct preceding word, so ordinary words in a heavily duplicated text do not get inflated scores.
    """
    vocab_size = len(sentences.vocabulary)
    bigrams = (
        np.roll(sentences.codes, 1).astype(np.int64) * vocab_size + sentences.codes
    )
    is_toxic = np.repeat(in_toxic_text, np.diff(sentences.bounds))
    sorted_bigrams = (np.sort(bigrams[is_toxic == label]) for label in (True, False))
    toxic_counts, clean_counts = (
        np.bincount(
            ids[np.diff(ids, prepend=-1) != 0] % vocab_size, minlength=vocab_size
        )
        for ids in sorted_bigrams
    )
    base_rate = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())

    def wilson_lower_bound(forms: pa.Array) -> np.ndarray:
        form_ids = forms.dictionary_encode().indices.to_numpy()
        toxic = np.bincount(form_ids, toxic_counts)[form_ids]
        total = np.bincount(form_ids, toxic_counts + clean_counts)[form_ids]
        share = (
            toxic + 4.5 - 3 * np.sqrt(toxic * (1 - toxic / total.clip(1)) + 2.25)
        ) / (total + 9)
        return share / base_rate / (share / base_rate + (1 - share) / (1 - base_rate))

    stems = (
        pc.utf8_slice_codeunits(sentences.vocabulary, 0, length)
        for length in _STEM_LENGTHS
    )
    return np.max(
        [wilson_lower_bound(forms) for forms in (sentences.vocabulary, *stems)], axis=0
    )


def _features(
    sentences: _Sentences,
    indices: np.ndarray,
    landmarks: LandmarkIndex,
    mapping: np.ndarray,
) -> np.ndarray:
    sizes = np.diff(sentences.bounds)[indices]
    features = np.empty((len(indices), mapping.shape[1]), np.float32)
    for chunk in chunk_by_size(sizes, 2**14):
        unique_codes, inverse = np.unique(
            sentences.codes_of(indices[chunk]), return_inverse=True
        )
        word_features = landmarks.project(
            sentences.vocabulary.take(unique_codes).to_pylist(), mapping
        )
        features[chunk] = np.add.reduceat(
            word_features[inverse], bounds_from_sizes(sizes[chunk])[:-1]
        )
    return features


def _obfuscate_word(word: str, rng: np.random.Generator) -> str:
    """Return the word with up to ``_MAX_INSERTIONS`` characters doubled or random letters inserted."""
    for _ in range(rng.integers(_MAX_INSERTIONS) + 1):
        pos = rng.integers(max(len(word), 1))
        letter = (
            string.ascii_lowercase[rng.integers(26)]
            if rng.random() < 0.75
            else word[pos : pos + 1]
        )
        word = word[:pos] + letter + word[pos:]
    return word


def _fit(
    texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    sentences = _drop_repeated_bigrams(_split_sentences(texts))
    pa.default_memory_pool().release_unused()
    text_indices = parent_indices(sentences.text_bounds)
    in_toxic_text = is_toxic[text_indices]
    clean_indices = np.flatnonzero(~is_toxic[text_indices])
    if not in_toxic_text.any() or not len(clean_indices):
        return ToxicityModel(LandmarkIndex([]), np.zeros(0), -1.0, np.zeros(3), -np.inf)
    rng = np.random.default_rng(0)
    vocab = np.array(sentences.vocabulary.to_pylist(), object)

    def subsample(indices: np.ndarray) -> np.ndarray:
        return rng.permutation(indices)[: config.sentences_per_kind]

    # Half of the landmarks are the highest-scoring words, and half the harmless words most easily confused with them.
    word_scores = _word_toxicity_lower_bounds(sentences, in_toxic_text)
    toxic_codes = np.argsort(-word_scores, kind="stable")[: config.landmarks // 2]
    similarity = LandmarkIndex(vocab[toxic_codes]).project(
        vocab, word_scores[toxic_codes] ** 4
    )
    confusability = (
        similarity
        * np.bincount(sentences.codes_of(clean_indices), minlength=len(vocab)) ** 0.25
    )
    confusable_codes = np.argsort(-confusability, kind="stable")[
        : config.landmarks // 2
    ]
    landmarks = LandmarkIndex(vocab[np.union1d(toxic_codes, confusable_codes)])
    mapping = landmarks.nystroem_map()

    # Initialize each sentence's margin from its highest word score. A mislabelled text may have no toxic sentence.
    margins = np.maximum.reduceat(word_scores[sentences.codes], sentences.bounds[:-1])
    margins -= min(
        _SUSPECT_FROM, np.median(sentences.highest_by_text(margins, 0)[is_toxic])
    )
    is_candidate = margins >= 0
    negatives = subsample(clean_indices)
    # Augment with obfuscated high-confidence insults as one-word sentences, so the SVM learns how fuzzy a match may be.
    insults = vocab[
        subsample(sentences.codes[word_scores[sentences.codes] > _SURE_FROM])[
            : is_candidate.sum() // 2
        ]
    ]
    obfuscated_features = landmarks.project(
        [_obfuscate_word(word, rng) for word in insults], mapping
    )
    for _ in range(_RELABEL_ITERATIONS):
        is_text_max = (
            margins == sentences.highest_by_text(margins, -np.inf)[text_indices]
        )
        positives = subsample(
            np.flatnonzero(
                in_toxic_text & ((is_text_max & is_candidate) | (margins > 0))
            )
        )
        hard_negatives = clean_indices[
            np.argsort(-margins[clean_indices], kind="stable")[
                : config.sentences_per_kind // _RELABEL_ITERATIONS
            ]
        ]
        negatives = np.union1d(negatives, hard_negatives)
        features = np.vstack(
            [
                _features(
                    sentences, np.append(negatives, positives), landmarks, mapping
                ),
                obfuscated_features,
            ]
        )
        weights, bias = fit_svm(
            features, np.arange(len(features)) >= len(negatives), config.cost
        )
        margins = bias + sentences.sums(landmarks.project(vocab, mapping @ weights))
    calibration = fit_balanced_logistic(
        _text_features(sentences, margins), is_toxic, ridge=0.001 * len(is_toxic)
    )
    return ToxicityModel(landmarks, mapping @ weights, bias, *calibration)


def _sample_by_class(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample whole texts by id hash, within the per-class row and byte limits."""
    labels = labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = labels.withColumn("draw", xxhash64("doc_id")).orderBy("draw")
    toxic, clean = (
        labels.filter(condition).limit(config.texts_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    sampled = texts.join(broadcast(toxic.union(clean)), "doc_id")
    sampled = sampled.groupBy("toxic", "draw").agg(F.min("text").alias("text"))
    sampled = sampled.withColumn("size", octet_length("text")).filter(
        f"size <= {config.bytes_per_class}"
    )
    sampled = materialize(sampled, "labelled-texts")
    running_sizes = sampled.selectExpr(
        "draw", "sum(size) OVER (PARTITION BY toxic ORDER BY draw) AS size"
    )
    within_budget = broadcast(running_sizes.filter(f"size <= {config.bytes_per_class}"))
    return sampled.join(within_budget, "draw", "left_semi").toArrow().sort_by("draw")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit the model on a bounded sample of the texts that appear in ``labels`` (id, ``toxic`` 0 or 1).

    Null ids and labels are ignored. Rows are deduplicated by id: the first text in sort order is kept, and is toxic
    if any of the id's labels is. If either class has no words, the model scores everything 0.
    """
    texts = docs.select(
        col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    labels = labels.select(col(id_column).alias("doc_id"), col("toxic").cast("boolean"))
    with tidy_steps(docs.sparkSession):
        sample = _sample_by_class(texts, labels, config)
    return _fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy().astype(bool), config
    )


def _score(model: ToxicityModel, cache: WordCache, texts: pa.Array) -> dict:
    sentences = _split_sentences(texts, model.insults)
    word_margins = cache.values(sentences.vocabulary).to_numpy()
    deduplicated = _drop_repeated_bigrams(sentences)
    features = _text_features(
        deduplicated, model.bias + deduplicated.sums(word_margins)
    )
    scores = sigmoid(features @ model.curve_weights + model.curve_bias)
    return {
        "toxicity": scores * (np.diff(sentences.text_bounds) > 0),
        "n_toxic_sentences": sentences.count_by_text(
            model.bias + sentences.sums(word_margins) > 0
        ),
    }


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``n_toxic_sentences``, replacing any columns of the same name.

    The score is the probability of the toxic class under equal class priors. Insults are detected despite embedded
    punctuation, one embedded space, spaces between all letters, or up to three inserted letters. A bigram repeated in
    a text counts once towards the score; toxic sentences are counted each time. A null or wordless text scores 0.
    Each row is scored independently and in full, including duplicates. Empty input gives empty output.
    """

    def create_annotator() -> Annotator:
        return partial(
            _score,
            model,
            WordCache(
                lambda words: pa.array(model.landmarks.project(words, model.weights))
            ),
        )

    return annotate(
        docs,
        [sanitize_text(text_column)],
        "toxicity double, n_toxic_sentences long",
        create_annotator,
    )
