"""Named queries that apply each corpus operator, with its production parameters, to the tables in a data folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from fleetfuel.llm.decontamination import find_contamination
from fleetfuel.llm.html_text import extract_main_text
from fleetfuel.llm.jaccard_join import JaccardJoin, find_similar_groups
from fleetfuel.llm.language_id import identify_languages, train_language_model
from fleetfuel.llm.licenses import scan_licenses
from fleetfuel.llm.mixing import Mixture, TemperatureTarget, sample_mixture, fit_mixture
from fleetfuel.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from fleetfuel.llm.neighbours import build_indexes, search_indexes
from fleetfuel.llm.sharding import (
    Records,
    SlotMap,
    assign_shards,
    load_slot_map,
    rebalance,
    save_slot_map,
)
from fleetfuel.llm.token_files import (
    TokenizerConfig,
    checksum_token_files,
    write_token_files,
)
from fleetfuel.llm.topics import learn_topics, with_topics
from fleetfuel.llm.toxicity import score_toxicity, train_toxicity_model
from fleetfuel.scaling.ordering import add_row_numbers
from fleetfuel.scratch import materialize, create_scratch_folder
from fleetfuel.session import configure_session

SHARD_COUNT = 8
TOXICITY_THRESHOLD = 0.7
END_OF_DOCUMENT_ID = 1
# Sample half of the tokens, downsampling large sources the most and leaving the topic distribution nearly unchanged.
TRAINING_MIXTURE = Mixture(
    {
        "topic": TemperatureTarget(0.9),
        "lang": TemperatureTarget(0.7),
        "source": TemperatureTarget(0.5),
    },
    token_share=0.5,
)


def word_tokenization(tokenizer_dir: str | None = None) -> TokenizerConfig:
    """Return the config for the word-level BPE tokenizer in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return TokenizerConfig(tokenizer_path, END_OF_DOCUMENT_ID, by_word=True)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def _is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document belongs to ``fold``, based on the CRC32 of its id. Null ids belong to no fold."""
    return expr(f"crc32(CAST(doc_id AS string)) % {n_folds} <=> {fold}")


def _join_labels_sql(detections_col: str) -> str:
    return f"array_join(array_sort(array_distinct({detections_col}.label)), ',')"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components at 85% similarity on three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, with its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a hash of the matched item ids and a contamination flag."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter marked ``held_out`` is excluded from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_in_fold(2, 4)
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "lang_pred",
        "lang_score AS score",
        "size(lang_spans) AS n_spans",
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files to the scratch folder and read back each document's position, length and checksum."""
    path = create_scratch_folder(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"), path, word_tokenization()
    )
    return checksum_token_files(spark, path)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The third marked ``held_out`` is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, 3)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs.withColumn("held_out", held_out), model).selectExpr(
        "doc_id",
        "held_out",
        "toxicity AS score",
        f"int(toxicity >= {TOXICITY_THRESHOLD}) AS predicted",
        "n_toxic_sentences",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the word positions of its first and last base phrases."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("licenses", lambda detection: detection["is_base"])
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        f"{_join_labels_sql('base')} AS base_labels",
        f"{_join_labels_sql('licenses')} AS labels",
        "license_score AS score",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight byte-balanced shards using a saved slot map. ``slot`` is the index within a shard."""
    text_records = Records.of_texts()
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        text_records.size.alias("size"),
        expr("crc32(coalesce(text, '')) AS text_crc32"),
        xxhash64(text_records.group).alias("text_hash"),
    )
    doc_sizes = materialize(doc_sizes, "document-sizes")
    records = Records(col("size"), col("text_hash"))
    slot_map_dir = create_scratch_folder(spark, "slot-maps")
    save_slot_map(
        spark, rebalance(doc_sizes, records, SlotMap.initial(SHARD_COUNT)), slot_map_dir
    )
    assigned = assign_shards(doc_sizes, records, load_slot_map(spark, slot_map_dir))
    return add_row_numbers(
        assigned, ["shard"], ["virtual_slot", "doc_id", "text_hash"], "number"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "number - 1 AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each row whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = search_indexes(
        build_indexes(embeddings), embeddings.filter("vec_id % 100 = 0")
    )
    return neighbours.withColumnRenamed("distance", "score")


def mixture_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability in the training mixture and whether it is sampled."""
    docs = read_table(spark, data_dir, "documents")
    doc_topics = with_topics(docs, learn_topics(docs))
    doc_topics = materialize(
        doc_topics.select("doc_id", "source", "lang", "topic", "n_tokens"),
        "document-topics",
    )
    return sample_mixture(
        doc_topics, TRAINING_MIXTURE, fit_mixture(doc_topics, TRAINING_MIXTURE)
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components using an exact Jaccard join at 85% on four-word shingles."""
    return find_similar_groups(
        read_table(spark, data_dir, "documents"), JaccardJoin(gram_words=4, percent=85)
    )
