import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from fleetfuel.llm.ragged import chunk_by_size
from fleetfuel.llm.texts import (
    NOT_ALPHANUMERIC,
    WordCache,
    annotate,
    split_words,
    sanitize_text,
)
from tests.builders import values


@given(st.lists(st.text("aB9 ,\n\0Éж😀", max_size=12), min_size=1))
def test_split_words_matches_regex(texts):
    words = split_words(pa.array(["sliced off", *texts])[1:], NOT_ALPHANUMERIC)
    actual = [word.decode() for word in words.vocabulary.take(words.codes).to_pylist()]
    assert [
        actual[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ] == [re.findall("[ab9Éж😀]+", text.replace("B", "b")) for text in texts]


def test_chunks_respect_size_limit_without_dropping_oversized_items():
    assert list(chunk_by_size([2, 2, 9, 1, 3, 1], 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_word_cache_clears_when_full():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.append(words) or pa.array(map(len, words)),
        capacity=3,
    )
    actual = [
        cache.values(pa.array(words)).to_pylist()
        for words in (["a", "bb"], ["ccc", "bb"], ["a"])
    ]
    assert actual == [[1, 2], [3, 2], [1]]
    assert cache_misses == [["a", "bb"], ["ccc"], ["a"]]


def test_annotate_preserves_row_alignment_and_evaluates_udf_once(spark, capsys):
    text_expr = "if(id = 7, string(X'FF'), repeat('x', id)) AS text"
    df = spark.range(50).selectExpr("id", text_expr, "0 AS N", "1 AS `a.b`")
    annotated_df = annotate(
        df,
        [sanitize_text("text")],
        "n long",
        lambda: lambda texts: {"n": list(map(len, texts.to_pylist()))},
        40,
    )
    assert annotated_df.columns == ["id", "text", "n", "a.b"]
    assert values(annotated_df.filter("n != id"), "id", "n") == [(7, 1)]
    annotated_df.filter("n > 3").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
