import os
import zlib
from itertools import accumulate, product
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetfuel.llm import queries, token_files
from fleetfuel.llm.huffman import EncodedBlocks, HuffmanCode, code_lengths
from fleetfuel.llm.token_files import (
    TokenizerConfig,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.builders import values
from tests.llm.support import documents, prose


def make_encoder(config):
    tokenizer = Tokenizer.from_file(config.file)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        config.end_id,
    ]


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_under_length_limit(counts, limit):
    feasible = [
        candidate
        for candidate in product(range(1, limit + 1), repeat=len(counts))
        if sum(2**-n for n in candidate) <= 1
    ]
    unused_symbol_length, *lengths = code_lengths(
        np.array([0, *counts]), limit
    ).tolist()
    assert unused_symbol_length == 0 and tuple(lengths) in feasible
    assert np.dot(lengths, counts) == np.dot(feasible, counts).min()


def test_rejects_length_limit_too_small_for_alphabet():
    with pytest.raises(ValueError, match="cannot code"):
        code_lengths(np.ones(9), 3)


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=200), st.integers(1, 9), st.data()
)
def test_decodes_any_range_without_preceding_blocks(symbols, block_size, data):
    code = HuffmanCode(code_lengths(2 ** np.arange(40), 18), block_size)
    start = data.draw(st.integers(0, len(symbols) - 1))
    stop = data.draw(st.integers(start + 1, len(symbols)))
    encoded = code.encode(np.array(symbols))
    byte_offset = encoded.checkpoints[start // block_size] // 8
    masked = EncodedBlocks(
        bytes(int(byte_offset)) + encoded.payload[byte_offset:], encoded.checkpoints
    )
    assert code.decode(masked, start, stop).tolist() == symbols[start:stop]


@settings(deadline=None, max_examples=5)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aJs'.,! \n7İ\u030c\xa0", "<|endoftext|>"])).map(
            "".join
        ),
        min_size=200,
    )
)
@example(["a \0 b\0", "c"])
def test_per_word_tokenization_matches_full_text_tokenization(texts):
    config = queries.word_tokenization()
    fake_broadcast = SimpleNamespace(value=Path(config.file).read_text("utf-8"))
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    [encoded] = token_files._tokenize(fake_broadcast, config, np.dtype("<u2"), [batch])
    assert [
        np.frombuffer(ids, "<u2").tolist() for ids in encoded["ids"].to_pylist()
    ] == list(map(make_encoder(config), texts))


def test_query_matches_tokenizer(cluster_like, corpus_dir, corpus_table):
    docs = corpus_table("documents").sort_by("doc_id").to_pydict()
    token_ids = list(map(make_encoder(queries.word_tokenization()), docs["text"]))
    checksums = (zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in token_ids)
    expected = list(
        zip(
            docs["doc_id"],
            accumulate(map(len, token_ids), initial=0),
            map(len, token_ids),
            checksums,
        )
    )
    result_df = queries.token_stream(cluster_like, corpus_dir)
    assert values(result_df, "doc_id", "start", "n_tokens", "ids_crc32") == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_sorted_files(cluster_like, tmp_path, name):
    config = TokenizerConfig(
        os.path.join(os.environ["TOKENIZER_DIR"], name),
        1,
        by_word=name.startswith("word"),
    )
    edge_case_text = "It's\tJ̌ İ ́e ΣΑΣ\xa0x\x1c\x85 <|endoftext|> 12,5 😀 \0 中文"
    long_text = " ".join(prose(1, 200_000 if config.by_word else 200))
    rows = [
        (None, "no id"),
        (-4, None),
        (2, ""),
        (3, " \n"),
        (4, "\xa0"),
        (5, edge_case_text),
        (5, edge_case_text),
        (6, long_text),
        (7, "last"),
    ]
    path = str(tmp_path / "tokens")
    write_token_files(
        documents(cluster_like, rows[::-1], ["ids", "start", "part"]), path, config
    )

    token_ids = list(map(make_encoder(config), (text for _, text in rows)))
    actual = values(read_token_files(cluster_like, path), "start", "doc_id", "ids")
    assert [row[1:] for row in actual] == [
        (doc_id, doc_tokens) for (doc_id, _), doc_tokens in zip(rows, token_ids)
    ]
    stream = [token for doc_tokens in token_ids for token in doc_tokens]
    chunks = values(
        read_token_range(cluster_like, path, 30, len(stream) - 1), "start", "ids"
    )
    assert [token for _, chunk in chunks for token in chunk] == stream[30:-1]

    files = sorted((tmp_path / "tokens" / "segments").glob("part-*"))
    segments = [
        segment for file in files for segment in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1
    assert [doc_id for segment in segments for doc_id in segment["doc_ids"]] == [
        doc_id for doc_id, _ in rows
    ]
    assert sum(len(segment["payload"]) for segment in segments) < 1.2 * len(stream)


def test_empty_input_produces_empty_stream(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), queries.word_tokenization())
    assert read_token_files(spark, str(tmp_path)).isEmpty()
