import pyarrow as pa
import pytest

import corpus_pipeline
from fleetfuel.llm.token_files import read_token_files
from fleetfuel.scratch import materialize
from tests.builders import values
from tests.llm.support import (
    write_data_folder,
    make_document_table,
    documents,
    prose,
    run_concurrently,
)

BENCHMARK_ITEM = prose("item", 30)
BENCHMARK = pa.table({"item_id": [1], "text": [" ".join(BENCHMARK_ITEM)]})
CONFLICTING_COLUMNS = (
    "document",
    "lang_pred",
    "kept",
    "contaminated",
    "topic",
    "n_tokens",
    "sampled",
    "probability",
    "_rank",
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    clean_rows = [
        (n, prose(n, 200, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(["north", "south"] * 40)
    ]
    edge_cases = [
        (100, None, "north", "s0"),
        (101, "1234", "north", "s0"),
        (102, prose(102, 200, "south"), None, None),
    ]
    edge_cases += [
        (103, [*clean_rows[0][1], "more"], "north", "s0"),
        clean_rows[1],
        (None, prose(-1, 50), "north", "s0"),
    ]
    edge_cases += [
        (104, prose(104, 99) + BENCHMARK_ITEM, "north", "s0"),
        (105, prose(105, 5000) + BENCHMARK_ITEM, "north", "s0"),
    ]
    table = make_document_table(clean_rows + edge_cases)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * table.num_rows))
    stage_outputs = {}

    def materialize_and_record(df, stage):
        return stage_outputs.setdefault(stage, materialize(df, stage))

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_record)
    data_dir = write_data_folder(tmp_path, documents=table, benchmark=BENCHMARK)
    output_path = str(tmp_path / "tokens")
    result_df = corpus_pipeline.run(spark, data_dir, output_path)

    assert values(stage_outputs["language_id"], "doc_id") == [
        None,
        0,
        1,
        *range(1, 80),
        102,
        103,
        104,
        105,
    ]
    assert values(stage_outputs["language_id"].filter("doc_id = 102"), "lang") == [
        "south"
    ]
    assert values(stage_outputs["near_duplicates"], "doc_id") == [
        *range(80),
        102,
        104,
        105,
    ]
    assert values(stage_outputs["decontamination"], "doc_id") == [*range(80), 102, 105]
    sampled_ids = values(stage_outputs["mixing"], "doc_id")
    assert 25 < len(sampled_ids) < 60 and set(sampled_ids) < set(
        values(stage_outputs["decontamination"], "doc_id")
    )
    assert (
        values(result_df, "doc_id")
        == values(read_token_files(spark, output_path), "doc_id")
        == sampled_ids
    )
    for df in stage_outputs.values():
        assert df.columns == table.column_names
        assert set(values(df, *CONFLICTING_COLUMNS)) == {
            ("extra",) * len(CONFLICTING_COLUMNS)
        }


def test_keeps_texts_when_corpus_has_no_language_labels(spark, tmp_path):
    docs = documents(
        spark, [(1, prose(1, 20)), (2, prose(2, 20, "east")), (3, "1234"), (4, None)]
    )
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs, str(tmp_path))
    assert values(filtered_df, "doc_id", "lang") == [(1, "und"), (2, "und")]


@pytest.mark.parametrize(
    ("rows", "counts"),
    [([], [0] * 5), ([(1, None), (2, ""), (None, None)], [0, 2, 3, 0, 3])],
)
def test_every_stage_handles_empty_input_and_null_rows(spark, tmp_path, rows, counts):
    data_dir = write_data_folder(tmp_path, benchmark=BENCHMARK)
    docs = documents(spark, rows)
    jobs = (
        lambda stage=stage: stage(spark, docs, data_dir).count()
        for _, stage in corpus_pipeline.STAGES
    )
    assert run_concurrently(*jobs) == counts
