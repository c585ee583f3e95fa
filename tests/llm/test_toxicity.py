import random
import re
from collections import Counter
from functools import cache
from itertools import combinations, pairwise

import numpy as np
import pytest

from fleetfuel.llm import queries, string_kernel, toxicity
from fleetfuel.llm.linear_models import fit_svm
from fleetfuel.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity_model
from tests.builders import values
from tests.llm.support import collect_by_id, documents, prose

# Synthetic insults used only in tests.
INSULTS = ("grumblewort", "snivelpox", "dribblefig")
LABEL_SCHEMA = "doc_id long, toxic int"


def make_sentence(seed, *extra_words):
    words = prose(seed, 10)
    words[random.Random(seed).randrange(10) : 0] = extra_words
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            seed,
            make_sentence(seed, INSULTS[seed % 3]) if seed % 2 else make_sentence(seed),
        )
        for seed in range(400)
    ]
    labels = [(seed, seed % 2) for seed in range(400)] + [
        (1, 0),
        (1, 1),
        (None, 1),
        (2, None),
        (400, 1),
        (999, 1),
    ]
    docs = documents(
        spark, [*rows, rows[0], (400, None), (None, "no id")], ["toxic", "draw", "size"]
    )
    return train_toxicity_model(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), TrainingConfig(landmarks=64)
    )


def brute_force_kernel(words, landmarks):
    """Compute the reference kernel matrix by enumerating all subsequences."""

    @cache
    def embed_word(word):
        weights = Counter()
        for positions in combinations(range(len(word) + 2), 3):
            if (gap := positions[2] - positions[0] - 2) <= string_kernel.MAX_GAP:
                weights["".join(f"<{word}>"[position] for position in positions)] += (
                    string_kernel.DECAY**gap
                )
        return Counter(
            {
                key: weight / np.linalg.norm(list(weights.values()))
                for key, weight in weights.items()
            }
        )

    def match_landmarks(word):
        min_length = len(word) - string_kernel.MAX_TOTAL_GAP
        return [
            int(
                len(landmark) >= min_length
                and bool(re.fullmatch(".*".join(landmark), word))
            )
            for landmark in landmarks
        ]

    cosines = [
        [
            sum(weight * embed_word(b)[key] for key, weight in embed_word(a).items())
            for b in landmarks
        ]
        for a in words
    ]
    return np.power(cosines, string_kernel.SUBSEQUENCE_LENGTH) + np.inner(
        list(map(match_landmarks, words)), list(map(match_landmarks, landmarks))
    )


def test_scores_match_brute_force_kernel_summed_per_sentence(spark, model):
    texts = [
        [
            make_sentence(2000 + n + m, *INSULTS[: (n + m) % 3 // 2])
            for m in range(1 + n % 4)
        ]
        for n in range(12)
    ]
    expected = []
    for sentences in texts:
        seen_bigrams, previous_word, margins = set(), None, []
        for words in (sentence.removesuffix(".").split() for sentence in sentences):
            new_bigrams = {*pairwise([previous_word, *words])} - seen_bigrams
            seen_bigrams = seen_bigrams | new_bigrams
            previous_word = words[-1]
            kernel = brute_force_kernel(
                [word for _, word in new_bigrams], model.landmarks.words
            )
            margins.append(model.bias + kernel.sum(0) @ model.weights)
        density = (
            400
            * sum(max(margin + 0.5, 0) for margin in margins)
            / (len(seen_bigrams) + 50)
        )
        features = [
            np.clip(max(margins), -1, 1),
            np.log1p(sum(margin > 0 for margin in margins)),
            np.log1p(density),
        ]
        expected.append(
            1 / (1 + np.exp(-model.curve_weights @ features - model.curve_bias))
        )
    actual = values(
        score_toxicity(documents(spark, enumerate(texts)), model), "doc_id", "toxicity"
    )
    assert [score for _, score in actual] == pytest.approx(expected, abs=1e-3)


def test_kernel_matches_brute_force():
    words = ["banana", "ba", "bna", "bandana", "ananas", "b", "", "бaнaн😀"]
    kernel = brute_force_kernel(words, words)
    landmarks = string_kernel.LandmarkIndex(words)
    assert landmarks.project(words, np.eye(len(words))) == pytest.approx(
        kernel, abs=1e-5
    )
    features = landmarks.project(words, landmarks.nystroem_map())
    assert features @ features.T == pytest.approx(kernel, abs=1e-4)


def test_svm_maximizes_margin():
    weights, bias = fit_svm(
        np.array([[0.0], [1], [3], [9]]), np.array([False, False, True, True]), cost=1e4
    )
    assert (weights[0], bias) == pytest.approx((1, -2), abs=0.01)


def test_detects_obfuscated_insults_without_false_positives(spark, model):
    obfuscated_insults = [
        "SNIVELPOX!",
        "s.n.i.v.e.l.p.o.x",
        "d r i b b l e f i g",
        "grumbleewort",
        "snivxelpox",
        "dribble*fig",
    ]
    obfuscated_insults += ["grumb lewort", "sxnivqelpzox", "dqribbzlefig"]
    rows = [
        (seed, make_sentence(1000 + seed, word))
        for seed, word in enumerate(obfuscated_insults)
    ]
    rows += [(seed, make_sentence(1000 + seed)) for seed in range(100, 200)]
    scored = score_toxicity(documents(spark, rows), model)
    assert values(scored.filter("toxicity >= 0.7"), "doc_id") == list(
        range(len(obfuscated_insults))
    )


def test_counts_every_occurrence_of_repeated_sentence(spark, model):
    scored = score_toxicity(
        documents(spark, [(1, [make_sentence(1, INSULTS[0])] * 50)]), model
    )
    assert values(scored, "n_toxic_sentences") == [50]


def test_scores_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, INSULTS[0]),
        (4, INSULTS[0]),
        (None, "k" * 200_000),
    ]
    rows.append((5, prose(1, 50_000) + [INSULTS[1]]))
    scored = score_toxicity(documents(spark, rows, ["toxicity"]), model)
    assert values(
        scored, "doc_id", "n_toxic_sentences", "toxicity BETWEEN 0 AND 1"
    ) == [(doc_id, int(doc_id in (4, 5)), True) for doc_id in (None, 1, 2, 3, 4, 4, 5)]
    assert values(score_toxicity(documents(spark, rows[:2]), model), "toxicity") == [
        0,
        0,
    ]
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_scores_are_zero_when_a_training_class_is_missing(spark, labels):
    docs = documents(spark, [(1, INSULTS[0])])
    model = train_toxicity_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert values(score_toxicity(docs, model), "toxicity") == [0]


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = documents(
        spark, [(doc_id, "x" * (10 if doc_id % 2 else 1)) for doc_id in range(40)]
    )
    labels = docs.selectExpr("doc_id", "doc_id % 2 = 1 AS toxic")
    sample = toxicity._sample_by_class(
        docs, labels, TrainingConfig(texts_per_class=5, bytes_per_class=35)
    )
    assert Counter(sample["toxic"].to_pylist()) == {True: 3, False: 5}


def test_held_out_f1_exceeds_threshold(spark, corpus_dir, corpus_table):
    scores_by_id = collect_by_id(queries.toxicity_scores(spark, corpus_dir))
    assert len(scores_by_id) == corpus_table("documents").num_rows
    held_out = [
        row
        for row in corpus_table("labels").to_pylist()
        if scores_by_id[row["doc_id"]]["held_out"]
    ]
    confusion = Counter(
        (row["toxic"], scores_by_id[row["doc_id"]]["predicted"]) for row in held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.85
    )
