"""Store token ids in compact binary files, Huffman-coded by corpus-wide frequency.

The token ids of all documents form a single stream, sorted by ascending ``doc_id``. The output directory holds three
Parquet datasets, so Spark's commit protocol handles task failures on any file system:

- ``codebook``: the code length of each token id, which determines the canonical code, and the block size in tokens;
- ``segments``: chunks of whole documents, each with its encoded ``payload`` and the bit offset of every block;
- ``parts``: the stream offset at which each segment file starts. It is written last.
"""

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from fleetfuel.llm.huffman import EncodedBlocks, HuffmanCode, code_lengths
from fleetfuel.llm.ragged import (
    to_binary_array,
    bounds_from_sizes,
    flatten_bytes,
    chunk_by_size,
)
from fleetfuel.llm.steps import tidy_steps
from fleetfuel.llm.texts import (
    WHITE_SPACE,
    WordCache,
    TokenizedTexts,
    iter_chunks,
    sanitize_text,
    split_by_char_class,
)
from fleetfuel.scratch import materialize

_SEGMENT_SCHEMA = "offset long, doc_ids array<long>, lengths array<long>, checkpoints array<long>, payload binary"
_SEGMENT_TOKENS = 2**18
_ROW_GROUP_BYTES = 16 * 2**20
_WORDS_PER_CALL = 256
# The word cache hit rate rises as a task reads more data, so per-word encoding coalesces input partitions.
_PARTITIONS_PER_TASK = 8
_WORD_SEPARATOR = " \0 "
# Excludes the apostrophe, which starts contractions, and the brackets and pipes that delimit special tokens.
_PUNCTUATION = b'.,;:!?"()*#$%&'
_SPACE, _LETTER, _MARK, _OTHER = range(4)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if code in WHITE_SPACE
        else (
            _LETTER
            if bytes([code]).isalpha()
            else _MARK if code in _PUNCTUATION else _OTHER
        )
    )
    for code in range(256)
)


@dataclass(frozen=True)
class TokenizerConfig:
    """Path to a tokenizer file for the ``tokenizers`` library, and the end-of-document token id.

    Set ``by_word`` only if the tokenizer drops whitespace and uses no context across whitespace or between an ASCII
    letter and the punctuation after it. Each task then encodes a distinct word only once, producing the same ids.
    """

    file: str
    end_id: int
    by_word: bool = False


def _pre_tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split on whitespace, and between an ASCII letter and a following punctuation mark."""
    data, text_bounds = flatten_bytes(texts)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    breaks = 1 + np.flatnonzero((classes[:-1] == _LETTER) & (classes[1:] == _MARK))
    return split_by_char_class(data, classes != _SPACE, text_bounds, breaks)


def _encode_text(tokenizer: Tokenizer, id_type: np.dtype, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, id_type
    )


def _encode_words(encode: Callable[[str], np.ndarray], words: list[str]) -> pa.Array:
    """Encode words in separator-delimited batches, falling back to one call per word on a separator count mismatch."""
    encoded = [pa.array([], pa.large_binary())]
    separator_ids = encode(_WORD_SEPARATOR)
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        ids = encode(_WORD_SEPARATOR.join([*batch, ""]))
        ends = np.flatnonzero(ids == separator_ids) if len(separator_ids) == 1 else []
        if len(ends) == len(batch):
            encoded.append(
                to_binary_array(
                    np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
                )
            )
        else:
            encoded.append(
                pa.array([encode(word).tobytes() for word in batch], pa.large_binary())
            )
    return pa.concat_arrays(encoded)


def _tokenize(
    definition: Broadcast,
    tokenization: TokenizerConfig,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenizer = Tokenizer.from_str(definition.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(_encode_text, tokenizer, id_type)
    cache = WordCache(partial(_encode_words, encode))
    end_token = np.array(tokenization.end_id, id_type).tobytes()

    def encode_by_word(texts: pa.Array) -> Iterator[np.ndarray]:
        words = _pre_tokenize(texts)
        data, bounds = flatten_bytes(
            cache.values(words.vocabulary.cast(pa.large_string())).take(words.codes)
        )
        return (data[start:stop] for start, stop in pairwise(bounds[words.bounds]))

    for batch in batches:
        for doc_ids, texts in iter_chunks(batch.to_struct_array()):
            encoded = (
                encode_by_word(texts)
                if tokenization.by_word
                else map(encode, texts.to_pylist())
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "ids": [ids.tobytes() + end_token for ids in encoded],
                }
            )


def _count_ids(
    id_count: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(id_count, np.int64)
    for batch in batches:
        ids = flatten_bytes(batch["ids"])[0].view(id_type)
        for start in range(0, len(ids), _SEGMENT_TOKENS):
            counts += np.bincount(
                ids[start : start + _SEGMENT_TOKENS], minlength=id_count
            )
    yield pa.record_batch({"id": np.flatnonzero(counts), "count": counts[counts > 0]})


def _encode_segments(
    code: HuffmanCode, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in batches:
        lengths = (
            pc.binary_length(batch["ids"]).to_numpy().astype(np.int64)
            // id_type.itemsize
        )
        for chunk in chunk_by_size(lengths, _SEGMENT_TOKENS):
            ids = flatten_bytes(batch["ids"][chunk])[0].view(id_type)
            encoded = code.encode(ids)
            yield pa.record_batch(
                {
                    "offset": [offset],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, chunk.stop - chunk.start], batch["doc_id"][chunk]
                    ),
                    "lengths": [lengths[chunk]],
                    "checkpoints": [encoded.checkpoints],
                    "payload": [encoded.payload],
                }
            )
            offset += len(ids)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenization: TokenizerConfig,
    max_code_bits: int = 20,
    block_size: int = 256,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize each text without truncation, append the end token, and write the stream to the new directory ``path``.

    A null or empty text produces only the end token. Every row is written: null document ids sort first, and rows with
    duplicate ids are ordered by a hash of their tokens. Other columns are ignored. Empty input gives an empty stream.
    """
    spark = docs.sparkSession
    definition = Path(tokenization.file).read_text(encoding="utf-8")
    id_count = (
        max(tokenization.end_id, *Tokenizer.from_str(definition).get_vocab().values())
        + 1
    )
    id_type = np.min_scalar_type(id_count - 1)
    tokenize = partial(
        _tokenize, spark.sparkContext.broadcast(definition), tokenization, id_type
    )
    texts_df = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    if tokenization.by_word:
        task_count = texts_df.rdd.getNumPartitions() // _PARTITIONS_PER_TASK
        texts_df = texts_df.coalesce(
            max(task_count, spark.sparkContext.defaultParallelism)
        )

    with tidy_steps(spark):
        tokens_df = materialize(
            texts_df.mapInArrow(tokenize, "doc_id long, ids binary"), "token-ids"
        )
        frequencies = tokens_df.select("ids").mapInArrow(
            partial(_count_ids, id_count, id_type), "id long, count long"
        )
        frequencies = (
            frequencies.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(id_count, np.int64)
        counts[frequencies["id"].to_numpy()] = frequencies["count"].to_numpy()
        lengths = code_lengths(counts, max_code_bits)
        codebook = pa.table(
            {"code_lengths": [lengths.tobytes()], "block_size": [block_size]}
        )
        spark.createDataFrame(codebook).write.parquet(f"{path}/codebook")

        sort_keys = [col("doc_id"), xxhash64("ids")]
        (
            tokens_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                partial(_encode_segments, HuffmanCode(lengths, block_size), id_type),
                _SEGMENT_SCHEMA,
            )
            .selectExpr(
                "spark_partition_id() AS part",
                "*",
                "aggregate(lengths, 0L, (n, more) -> n + more) AS size",
            )
            .write.option("parquet.block.size", _ROW_GROUP_BYTES)
            .parquet(f"{path}/segments")
        )
        # There is only one row per file, so a single task can compute the running total.
        sizes_df = (
            spark.read.parquet(f"{path}/segments")
            .groupBy("part")
            .agg(F.sum("size").alias("size"))
        )
        sizes_df.selectExpr(
            "part", "sum(size) OVER (ORDER BY part) - size AS first"
        ).write.parquet(f"{path}/parts")


def _open(spark: SparkSession, path: str) -> tuple[HuffmanCode, DataFrame]:
    """Load the Huffman code and segments from ``path``, with each segment's stream offset as ``start``."""
    codebook = spark.read.parquet(f"{path}/codebook").first()
    segments_df = spark.read.parquet(f"{path}/segments").join(
        spark.read.parquet(f"{path}/parts"), "part"
    )
    code = HuffmanCode(
        np.frombuffer(codebook.code_lengths, np.uint8), codebook.block_size
    )
    return code, segments_df.selectExpr(
        "first + offset AS start",
        "size",
        "doc_ids",
        "lengths",
        "checkpoints",
        "payload",
    )


def _iter_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, EncodedBlocks]]:
    for batch in batches:
        for row_idx in range(batch.num_rows):
            segment = batch.drop_columns("checkpoints").slice(row_idx, 1).to_pylist()[0]
            yield segment, EncodedBlocks(
                segment["payload"], batch["checkpoints"][row_idx].values.to_numpy()
            )


def _read_documents(
    spark: SparkSession,
    path: str,
    column_ddl: str,
    transform: Callable[[np.ndarray], object],
) -> DataFrame:
    code, segments_df = _open(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, encoded in _iter_segments(batches):
            ids, bounds = code.decode(encoded, 0, segment["size"]), bounds_from_sizes(
                segment["lengths"]
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": segment["start"] + bounds[:-1],
                    "n_tokens": segment["lengths"],
                    column_ddl.split()[0]: [
                        transform(ids[start:stop]) for start, stop in pairwise(bounds)
                    ],
                }
            )

    return segments_df.mapInArrow(
        decode, f"doc_id long, start long, n_tokens long, {column_ddl}"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document, with ``doc_id``, its stream offset ``start``, ``n_tokens`` and ``ids``."""
    return _read_documents(
        spark, path, "ids array<int>", lambda ids: ids.view(np.int32)
    )


def checksum_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_token_files``, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian uint32s."""
    return _read_documents(
        spark,
        path,
        "ids_crc32 long",
        lambda ids: zlib.crc32(ids.astype("<u4", copy=False)),
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read stream positions ``start:stop`` as rows of ``start`` and ``ids``. Only overlapping blocks are decoded."""
    code, segments_df = _open(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, encoded in _iter_segments(batches):
            local_start, local_stop = np.clip(
                np.array([start, stop]) - segment["start"], 0, segment["size"]
            ).tolist()
            ids = code.decode(encoded, local_start, local_stop).view(np.int32)
            yield pa.record_batch(
                {"start": [segment["start"] + local_start], "ids": [ids]}
            )

    overlapping_df = segments_df.filter(
        f"greatest(start, {start}) < least(start + size, {stop})"
    )
    return overlapping_df.mapInArrow(decode, "start long, ids array<int>")
