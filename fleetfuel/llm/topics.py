"""Learn coarse topics from a corpus and add each document's topic and token count, using only DataFrame functions.

A topic is a list of keywords. Clustering alternates between two steps: assign each document to the topic matching most
of its keywords, then assign each keyword to the topic in whose documents it is most over-represented.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    desc,
    explode_outer,
    expr,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    when,
)

from fleetfuel.llm.steps import tidy_steps
from fleetfuel.scratch import materialize

GENERAL_TOPIC = "general"

# Maps each topic name to its keywords, which are lowercase alphanumeric tokens.
Topics = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class TopicOptions:
    """Keywords are the top ``keyword_count`` words by document frequency with at least ``least_letters`` characters."""

    topic_count: int = 8
    keyword_count: int = 1024
    least_letters: int = 6
    passes: int = 4


def _words(text_column: str, min_length: int = 1) -> Column:
    text = lower(coalesce(col(text_column).cast("string"), lit("")))
    return regexp_extract_all(text, lit(rf"[\p{{L}}\p{{N}}]{{{min_length},}}"), 0)


def _filter_keywords(column: str, keywords: Iterable[str]) -> Column:
    """Filter an array column to the words in ``keywords``, using a hash set lookup."""
    in_list = ", ".join(f"'{keyword}'" for keyword in keywords if keyword.isalnum())
    return expr(f"filter({column}, word -> word IN ({in_list or 'NULL'}))")


def _best_topic(column: str, topics: Topics) -> Column:
    scores = [
        struct((-size(_filter_keywords(column, words))).alias("rank"), lit(name))
        for name, words in topics.items()
    ]
    best = array_min(array(*scores))["col2"] if topics else None
    return when(size(column) > 0, best).otherwise(GENERAL_TOPIC)


def _group_by_topic(assignments: Iterable[tuple[str, str]]) -> Topics:
    topics = defaultdict(list)
    for keyword, topic in sorted(assignments):
        topics[topic].append(keyword)
    return dict(topics)


def _reassign_keywords(doc_keywords_df: DataFrame, topics: Topics) -> Topics:
    """Reassign each keyword to the topic where it is most over-represented, controlling for language."""
    word_total, topic_total, lang_total = (
        f"sum(count) OVER (PARTITION BY lang{suffix})"
        for suffix in (", word", ", topic", "")
    )
    residuals_df = (
        doc_keywords_df.withColumn("topic", _best_topic("found", topics))
        .selectExpr("lang", "topic", "explode(found) AS word")
        .groupBy("lang", "topic", "word")
        .count()
        .selectExpr("*", f"{word_total} / {lang_total} * {topic_total} AS expected")
        .groupBy("word", "topic")
        .agg(expr("(sum(count) - sum(expected)) / sqrt(sum(expected)) AS surplus"))
    )
    return _group_by_topic(
        residuals_df.groupBy("word")
        .agg(expr("max(struct(round(surplus, 6), topic)).topic"))
        .collect()
    )


def learn_topics(
    docs: DataFrame,
    options: TopicOptions = TopicOptions(),
    text_column: str = "text",
    language_column: str = "lang",
) -> Topics:
    """Cluster the keywords of all documents into at most ``topic_count`` topics, named ``topic-0`` and so on.

    Keywords are scored within each language, so the topics do not simply separate languages. A null language is its
    own group, a null text has no words, and duplicate rows are each counted. Ties in document frequency are broken
    alphabetically. Empty input returns no topics.
    """
    words_df = docs.select(
        col(language_column).alias("lang"),
        _words(text_column, options.least_letters).alias("found"),
    )
    with tidy_steps(docs.sparkSession):
        doc_freq_df = (
            words_df.select(explode_outer(array_distinct("found")).alias("word"))
            .dropna()
            .groupBy("word")
            .count()
        )
        keywords = [
            row.word
            for row in doc_freq_df.orderBy(desc("count"), "word").take(
                options.keyword_count
            )
        ]
        doc_keywords_df = materialize(
            words_df.withColumn(
                "found", array_distinct(_filter_keywords("found", keywords))
            ),
            "keywords",
        )
        topics = _group_by_topic(
            (word, f"topic-{rank % options.topic_count}")
            for rank, word in enumerate(keywords)
        )
        for _ in range(options.passes):
            topics = _reassign_keywords(doc_keywords_df, topics)
    return topics


def with_topics(
    docs: DataFrame, topics: Topics, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the number of alphanumeric tokens in the full text, and the document's ``topic``.

    Selects the topic with the most distinct keywords in the text, breaking ties by name, or ``general`` if no keyword
    matches. A null text has zero tokens. Existing columns with the same names are replaced.
    """
    # Reuse the topic column for the intermediate words and then keywords, so that each is computed only once.
    return (
        docs.withColumn("topic", _words(text_column))
        .withColumn("n_tokens", size("topic").cast("long"))
        .withColumn(
            "topic",
            array_distinct(
                _filter_keywords(
                    "topic", (word for words in topics.values() for word in words)
                )
            ),
        )
        .withColumn("topic", _best_topic("topic", topics))
    )
