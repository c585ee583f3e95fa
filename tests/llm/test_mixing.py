import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from fleetfuel.llm import mixing, queries
from fleetfuel.llm.mixing import Mixture, TemperatureTarget, sample_mixture, fit_mixture
from fleetfuel.llm.topics import learn_topics, with_topics
from tests.builders import values
from tests.llm.support import documents

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_tokens long"


def collect_probabilities(fitted_df):
    return {tuple(row.cell): row.probability for row in fitted_df.collect()}


def test_window_and_join_fits_match_reference_raking(spark, monkeypatch):
    tokens = np.array([[900.0, 100], [200, 800]])
    rows = [
        (0, "ab"[source], "xy"[lang], int(count))
        for (source, lang), count in np.ndenumerate(tokens)
    ]
    mixture = Mixture(
        {"source": {"a": 3, "b": 1}, "lang": TemperatureTarget(0)},
        token_share=0.1,
        most_sweeps=4,
    )
    weights = tokens.copy()
    for _ in range(4):
        weights *= [[150], [50]] / weights.sum(1, keepdims=True)
        weights *= 100 / weights.sum(0)
    expected = pytest.approx(
        {row[1:3]: rate for row, rate in zip(rows, (weights / tokens).flat)}
    )
    assert (
        collect_probabilities(
            fit_mixture(spark.createDataFrame(rows, DOCUMENT_SCHEMA), mixture)
        )
        == expected
    )
    monkeypatch.setattr(mixing, "MOST_CELLS_IN_ONE_TASK", 0)
    assert (
        collect_probabilities(
            fit_mixture(spark.createDataFrame(rows, DOCUMENT_SCHEMA), mixture)
        )
        == expected
    )


def test_sample_matches_three_marginals_with_skewed_source(spark, capsys):
    docs = spark.range(200_000).selectExpr(
        "id AS doc_id",
        "string(if(id % 2 = 0, 0, id % 5)) AS source",
        "if(id % 4 = 0 OR id % 3 = 0, 'x', 'y') AS lang",
        "string(id % 7 < 2) AS topic",
        "1 + id % 11 AS n_tokens",
    )
    mixture = Mixture(
        {
            "source": TemperatureTarget(0),
            "lang": {"x": 1, "y": 3},
            "topic": TemperatureTarget(0),
        },
        token_share=0.2,
    )
    sample_df = sample_mixture(docs, mixture, fit_mixture(docs, mixture)).filter(
        "sampled"
    )
    for column, shares in {
        "source": [0.2] * 5,
        "lang": [0.25, 0.75],
        "topic": [0.5, 0.5],
    }.items():
        sampled_tokens = [
            tokens
            for _, tokens in sorted(sample_df.groupBy(column).sum("n_tokens").collect())
        ]
        assert sampled_tokens == pytest.approx(
            np.multiply(shares, 0.2 * 1_200_000), rel=0.04
        )
    sample_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_handles_edge_case_rows_and_source_smaller_than_target(spark):
    rows = [
        (1, "big", "x", 500),
        (1, "big", "x", 500),
        (None, None, "x", 980),
        (2, "small", "x", 20),
    ]
    rows += [
        (3, "big", "unlisted", 50),
        (4, "big", None, 50),
        (5, "hollow", "x", None),
        (6, "hollow", "x", -1),
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "0 AS cell", "0 AS probability", "0 AS sampled"
    )
    mixture = Mixture(
        {"source": TemperatureTarget(0), "lang": {"x": 1, "absent": 5}}, token_share=0.5
    )
    result_df = sample_mixture(docs, mixture, fit_mixture(docs, mixture))
    assert sorted(result_df.columns) == sorted([*docs.columns, "residuals"])
    assert values(result_df, "doc_id", "round(probability, 3)") == [
        (None, 0.5),
        *[(1, 0.49)] * 2,
        (2, 1),
        *((doc_id, 0) for doc_id in (3, 4, 5, 6)),
    ]
    assert values(result_df.filter("sampled AND doc_id > 1"), "doc_id") == [2]


def test_residuals_report_conflicting_targets(spark):
    docs = spark.createDataFrame(
        [(1, "a", "x", 100), (2, "b", "y", 100)], DOCUMENT_SCHEMA
    )
    mixture = Mixture(
        {"source": {"a": 3, "b": 1}, "lang": TemperatureTarget(0)},
        token_share=0.2,
        most_sweeps=4,
    )
    assert values(
        fit_mixture(docs, mixture), "transform(residuals, share -> round(share, 3))"
    ) == [[-0.333, 0], [1, 0]]
    assert sample_mixture(
        docs.limit(0), mixture, fit_mixture(docs.limit(0), mixture)
    ).isEmpty()


def test_assigns_topics_and_counts_tokens(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "Court, COURT; a doctor's patient"),
        (4, "court doctor"),
        (5, "x " * 10**5 + "api"),
    ]
    topics = {"law": ["court"], "health": ["doctor", "patient"], "computing": ["api"]}
    assert values(
        with_topics(documents(spark, rows, ["topic"]), topics),
        "doc_id",
        "topic",
        "n_tokens",
    ) == [
        (1, "general", 0),
        (2, "general", 0),
        (3, "health", 6),
        (4, "health", 2),
        (5, "computing", 10**5 + 1),
    ]


def test_learned_topics_separate_synthetic_subjects_per_language(spark):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            [
                f"{lang}{subject}word{rng.randrange(40)}"
                for subject in [doc_id % 3] * 15 + ["any"] * 10
            ],
            lang,
        )
        for doc_id, lang in enumerate(["north", "south"] * 300)
    ]
    docs = documents(spark, [*rows, (None, None, None)], ["found", "word"])
    labelled_df = with_topics(docs, learn_topics(docs)).filter("doc_id IS NOT NULL")
    subject_counts = labelled_df.groupBy(
        "lang", "topic", labelled_df.doc_id % 3
    ).count()
    assert sum(
        values(subject_counts.groupBy("lang", "topic").max("count"), "`max(count)`")
    ) > 0.95 * len(rows)
    assert values(with_topics(docs.limit(1), learn_topics(docs.limit(0))), "topic") == [
        "general"
    ]


def test_query_expected_token_counts_match_smoothed_targets(
    spark, corpus_dir, corpus_table
):
    rows = queries.mixture_sample(spark, corpus_dir).collect()
    assert len(rows) == corpus_table("documents").num_rows
    for column, target in queries.TRAINING_MIXTURE.targets.items():
        available_tokens, expected_tokens = Counter(), Counter()
        for row in rows:
            available_tokens[row[column]] += row.n_tokens
            expected_tokens[row[column]] += row.n_tokens * row.probability
        scale = (
            available_tokens.total()
            / 2
            / sum(tokens**target.power for tokens in available_tokens.values())
        )
        target_tokens = {
            value: min(tokens, scale * tokens**target.power)
            for value, tokens in available_tokens.items()
        }
        assert dict(expected_tokens) == pytest.approx(target_tokens, rel=0.01)
    seed = xxhash.xxh64_intdigest(bytes(4), 42)
    for row in rows:
        uniform_draw = (
            xxhash.xxh64_intdigest(row.doc_id.to_bytes(8, "little"), seed) >> 11
        ) / 2**53
        assert (
            row.sampled == (uniform_draw < row.probability)
            and max(map(abs, row.residuals)) < 0.01
        )
