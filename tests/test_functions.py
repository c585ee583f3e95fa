"""Test column functions on fixed examples, and on generated text against brute-force reference implementations."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, size, struct, transform

from fleetfuel.functions import (
    cells,
    documents,
    identifiers,
    labels,
    numbers,
    text,
    times,
)
from fleetfuel.sources.delimited import parse_csv_cells, split_csv_lines
from tests.brute_force import files, tanks
from tests.brute_force import values as v

# Shrinking is disabled because each example is a batch of several hundred values and runs a Spark job.
hypothesis_settings = settings(
    max_examples=4,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def text_batches(*tokens):
    return st.lists(
        st.lists(st.sampled_from(tokens), max_size=9).map("".join),
        min_size=300,
        max_size=300,
    )


def apply(spark, function, inputs):
    df = spark.createDataFrame(pa.table({"value": pa.array(list(inputs), pa.string())}))
    return (
        df.select(function(col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def assert_outputs(spark, function, examples):
    assert dict(zip(examples, apply(spark, function, examples))) == examples


def test_clean_plate(spark):
    examples = {
        "6 ab-101": "06AB101",
        "033AB1": "33AB1",
        "123AB": "123AB",
        "000a": "00A",
        "007": "007",
        "ab 12": "AB12",
        None: "",
    }
    assert_outputs(spark, identifiers.clean_plate, examples)


@hypothesis_settings
@given(plates=text_batches(*"00 19-aZıж\t\xa0"))
def test_plates_match_brute_force(spark, plates):
    actual = apply(
        spark,
        lambda plate: struct(
            identifiers.clean_plate(plate), identifiers.has_plate(plate)
        ),
        plates,
    )
    assert [tuple(row.values()) for row in actual] == [
        (v.plate(plate), bool(v.plate(plate))) for plate in plates
    ]


@pytest.mark.parametrize(
    ("dialect", "expected"),
    [
        (
            numbers.feed_number,
            ["1234.56", "1234.56", "1.23", "1234.50", "1234.50", None, None],
        ),
        (
            numbers.upload_number,
            ["1234.56", "1234.56", "1.23", "1234.50", "1234.50", "45.50", None],
        ),
        (numbers.archive_number, [None, None, "1.23", "1234.50", None, None, None]),
        (numbers.limit_number, [None, None, "1.23", "1234.50", "1234.50", None, None]),
        (
            numbers.percent_number,
            ["1.23", "1.23", "1.23", "1.00", "1.00", "45.50", None],
        ),
    ],
)
def test_number_dialects(spark, dialect, expected):
    inputs = [
        "1.234,56",
        "1,234.56",
        "1,234",
        "1 234,5",
        "1\xa0234,5",
        "45,5 L",
        "-----",
    ]
    assert apply(spark, lambda value: dialect(value, numbers.MONEY_TYPE), inputs) == [
        number and Decimal(number) for number in expected
    ]


@hypothesis_settings
@given(texts=text_batches(*"0459.,-+ \xa0e", "99999"))
def test_feed_numbers_match_brute_force(spark, texts):
    expected = [v.decimal(v.strip_grouping_separators(raw), 12, 3) for raw in texts]
    assert (
        apply(
            spark, lambda value: numbers.feed_number(value, numbers.LITERS_TYPE), texts
        )
        == expected
    )


def test_identifiers_strip_spreadsheet_artifacts_and_preserve_digits(spark):
    long_card = "0099001000000030641234"
    assert_outputs(
        spark,
        identifiers.card_number,
        {"12.00": "12.00", "K-7.0": "K-7", f"{long_card}.0": long_card, None: ""},
    )
    assert_outputs(
        spark,
        identifiers.identifier,
        {"1 2.00": "12", "K-7.0": "K-7.0", "12.50": "12.50", " ": None},
    )


def test_text_normalization(spark):
    assert_outputs(
        spark, text.canonical_text, {"\tİSTASYON \xa0 Adı ": "istasyon adı", None: ""}
    )
    assert_outputs(
        spark,
        text.folded_text,
        {"#KİRALIK_VİNÇ": "kiralik vinc", "Общий литр (л)": "общий литр л"},
    )
    assert_outputs(
        spark,
        text.metadata_text,
        {" N/A ": "", "NONE": "NONE", "----": "----", None: ""},
    )


def test_fuel_classes(spark):
    names = ["MOTORİN", "Dizel", "95 oktan", "98 oktan", " "]
    assert apply(spark, labels.feed_fuel_class, names) == [
        "diesel",
        "other",
        "gasoline",
        "gasoline",
        "other",
    ]
    assert apply(spark, labels.upload_fuel_class, names) == [
        "motorin",
        "dizel",
        "gasoline_95",
        "98_oktan",
        None,
    ]
    assert apply(spark, labels.archive_fuel_class, names) == [
        "DIESEL",
        "DIESEL",
        "GASOLINE_95",
        "98 oktan",
        None,
    ]


def test_parse_time_is_day_first_without_timezone_conversion(spark):
    examples = {
        "08.05.2026": datetime(2026, 5, 8),
        "2026-05-08": datetime(2026, 5, 8),
        " 08.03.2026 02:30 ": datetime(2026, 3, 8, 2, 30),
        "2026-03-08T02:30:59.999Z": datetime(2026, 3, 8, 2, 30, 59),
    }
    unparseable = (
        "2026-05-08T10:00:00+03:00",
        "2026/05/08",
        "8.5.2026",
        "31.04.2026",
        "0000-01-01",
        "2026-05-08 10:00",
    )
    assert_outputs(spark, times.parse_time, examples | dict.fromkeys(unparseable))


@pytest.mark.parametrize(
    ("zone", "offset"), [("Europe/Istanbul", "+03:00"), ("America/St_Johns", "-02:30")]
)
def test_format_with_offset(spark, zone, offset):
    assert_outputs(
        spark,
        lambda value: times.format_with_offset(times.parse_time(value), zone),
        {"08.05.2026": f"2026-05-08T00:00:00{offset}"},
    )


@hypothesis_settings
@given(texts=text_batches("01A", "_", " ", "\xa0", "\n", "КРАН"))
def test_unit_labels_match_brute_force(spark, texts):
    actual = apply(
        spark,
        lambda label: struct(
            cells.extract_label_plate(label), cells.extract_label_vehicle_type(label)
        ),
        texts,
    )
    assert [tuple(row.values()) for row in actual] == list(
        map(tanks.split_label, texts)
    )


def test_report_time_rolls_over_to_next_day(spark):
    examples = {
        "22:30": datetime(2026, 5, 9, 1, 30),
        "01.01.2026 00:00:01": datetime(2026, 1, 1, 3, 0, 1),
        "08.05.2026": None,
    }
    assert_outputs(
        spark,
        lambda value: cells.parse_report_time(value, 3, lit("08.05.2026")),
        examples,
    )


def test_json_round_trip_preserves_number_literals(spark):
    compact = [
        '{"a":[1.50,-0.0,1E+3,123456789012345678901234567890123456789012],"b":"1.50 \\"2\\" \\\\"}',
        "7.0",
        "null",
    ]
    assert (
        apply(
            spark,
            lambda value: documents.serialize_json(documents.parse_json(value)),
            compact,
        )
        == compact
    )


def test_parse_json_handles_many_escapes_and_numbers(spark):
    document = '["' + '\\"1' * 200_000 + '"' + ",1.0" * 100_000 + "]"
    assert apply(
        spark,
        lambda value: size(documents.get_json_array(documents.parse_json(value))),
        [document],
    ) == [100_001]


@hypothesis_settings
@given(
    texts=text_batches(
        "[",
        "]",
        ",",
        " ",
        "1.50",
        "0",
        '"a"',
        '""',
        "null",
        '{"t":" x "}',
        '{"v":2}',
        '{"t":',
        "}",
    )
)
def test_cells_match_brute_force(spark, texts):
    texts = [
        raw
        for raw in texts
        if '{"t":[' not in raw.replace(" ", "") and '{"t":{' not in raw.replace(" ", "")
    ]
    actual = apply(
        spark,
        lambda cell: struct(cells.cell_value(cell), cells.display_text(cell)),
        texts,
    )
    assert [tuple(row.values()) for row in actual] == [
        (tanks.value(cell), tanks.get_display_text(cell)) for cell in texts
    ]


def csv_records(text):
    return transform(
        split_csv_lines(text, lit("|")), lambda line: parse_csv_cells(line, lit("|"))
    )


@hypothesis_settings
@given(texts=text_batches("a", " ", "|", '"', '"x""y"', "\n", "\r\n", '"|\n"'))
def test_csv_parsing_matches_standard_library(spark, texts):
    expected = [list(files.parse_csv_rows(raw, "|").values()) for raw in texts]
    assert apply(spark, csv_records, texts) == expected
