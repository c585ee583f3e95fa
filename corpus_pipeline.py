"""Pipeline that turns raw documents into token files for a training run.

Each stage takes a session, the previous stage's output and the data directory. All stages but the last preserve the
input columns, even those whose names collide with an operator's output columns. Every stage processes texts of any
length without truncation and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from fleetfuel.llm.decontamination import find_contamination
from fleetfuel.llm.language_id import identify_languages, train_language_model
from fleetfuel.llm.mixing import sample_mixture, fit_mixture
from fleetfuel.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from fleetfuel.llm.queries import TRAINING_MIXTURE, read_table, word_tokenization
from fleetfuel.llm.token_files import checksum_token_files, write_token_files
from fleetfuel.llm.topics import learn_topics, with_topics
from fleetfuel.scratch import materialize, create_scratch_folder
from fleetfuel.session import build_session

MIN_LANGUAGE_SCORE = 0.4


def _pack_rows(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` plus the full row as a ``document`` struct, to avoid collisions with operator outputs."""
    return docs.select(struct("*").alias("document"), *input_cols)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the language predicted by a model trained on the documents' existing labels.

    Documents with no letters (including null texts) or no dominant language are dropped. If there are no labels to
    train on, all documents with letters are kept as ``und``. Rows are evaluated independently, including duplicates.
    """
    model = train_language_model(docs)
    keep_condition = (
        col("lang_score") >= MIN_LANGUAGE_SCORE
        if model.languages
        else size("lang_spans") > 0
    )
    filtered_df = identify_languages(_pack_rows(docs, "text"), model).filter(
        keep_condition
    )
    return filtered_df.withColumn(
        "document", col("document").withField("lang", col("lang_pred"))
    ).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by smallest id. Null ids are dropped; texts without words are kept."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark dataset in ``sf_dir``.

    Other rows, including null and empty texts, are unchanged. Rows are evaluated independently, including duplicates.
    """
    flagged_df = find_contamination(
        _pack_rows(docs, "text"), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("document.*")


def draw_training_mixture(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample documents to match the target proportions by source, language and topic (learned from ``docs``).

    Null is treated as a regular value. Sampling is deterministic by id, so duplicate rows are kept or dropped together.
    """
    with_topics_df = with_topics(
        _pack_rows(docs, "doc_id", "text", "lang", "source"), learn_topics(docs)
    )
    mixture_df = sample_mixture(
        with_topics_df, TRAINING_MIXTURE, fit_mixture(with_topics_df, TRAINING_MIXTURE)
    )
    return mixture_df.filter("sampled").select("document.*")


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write the token files, by default to a scratch folder, and return each document's position and checksum.

    A null text is written as just the end-of-document token. Duplicate rows are written once per occurrence.
    """
    path = path or create_scratch_folder(spark, "token-files")
    write_token_files(docs, path, word_tokenization())
    return checksum_token_files(spark, path)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", draw_training_mixture),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_path: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediates as Parquet in the checkpoint folder.

    Set ``token_path`` to a new folder to keep the token files after the application exits.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, write_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return write_stage(spark, docs, sf_dir, token_path)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into the token files of a training run."
    )
    parser.add_argument(
        "data_dir",
        help="folder with the Parquet datasets of the documents and the benchmark",
    )
    parser.add_argument("token_path", help="new folder for the token files")
    args = parser.parse_args()
    result_df = run(build_session(), args.data_dir, args.token_path)
    result_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
