"""Tests for reading folders on disk and documents not covered by the samples. Malformed inputs are synthetic."""

import io
import os
import zipfile
from datetime import datetime

import pyarrow as pa
from fleetfuel.sources import inbox, responses
from fleetfuel.sources.payloads import read_json_sales
from fleetfuel.tables import API_RESPONSES, INBOX_FILES
from tests.builders import (
    make_df,
    make_inbox_file,
    make_response,
    values,
    make_workbook,
)


def test_files_are_numbered_by_mtime_and_use_fleet_time_zone(spark, tmp_path):
    for name, mtime in (("b.csv", 1_780_000_000), ("a ş.csv", 1_780_000_060)):
        (tmp_path / name).write_text(name)
        os.utime(tmp_path / name, (mtime, mtime))
    files_df = inbox.land_files(spark, str(tmp_path), inbox.LIMITS)
    assert values(
        files_df, "file_id", "file_name", "modified_at", "string(content)"
    ) == [
        (1, "b.csv", datetime(2026, 5, 28, 23, 26, 40), "b.csv"),
        (2, "a ş.csv", datetime(2026, 5, 28, 23, 27, 40), "a ş.csv"),
    ]


def test_explicit_export_path_overrides_latest_file(spark, tmp_path):
    files_df = make_df(
        spark,
        INBOX_FILES,
        make_inbox_file("petrol_export", "new.csv", "a\n1"),
        make_inbox_file("shell_export", "new.xlsx", ""),
    )
    (tmp_path / "old.csv").write_text("a\n2")
    os.utime(tmp_path / "old.csv", (0, 0))
    selected_df = inbox.select_latest_exports(
        files_df, {"petrol_export": str(tmp_path / "old.csv")}
    )
    assert values(selected_df, "file_name") == ["new.xlsx", "old.csv"]
    assert values(
        inbox.unpivot_records(inbox.read_tables(selected_df, inbox.PETROL_EXPORT)),
        "cell_text",
    ) == ["2"]


def test_reads_workbook_with_rich_text_custom_formats_and_implicit_positions(spark):
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    base_workbook = zipfile.ZipFile(io.BytesIO(make_workbook({"only": []})))
    parts = {name: base_workbook.read(name) for name in base_workbook.namelist()} | {
        "xl/sharedStrings.xml": f"<sst {xmlns}><si><r><t>bold</t></r><r><t> and plain</t></r></si></sst>",
        "xl/styles.xml": f"""<styleSheet {xmlns}><numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>
            <numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>
            <cellXfs><xf/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>""",
        "xl/sheet1.xml": f"""<worksheet {xmlns}><sheetData><row/><row><c t="s"><v>0</v></c><c s="1"/>
            <c s="1"><v>46150.5</v></c><c s="2"><v>46150.5</v></c><c t="str"><f>A1</f><v>result</v></c>
            <c s="1"><v>9900100000003064</v></c></row></sheetData></worksheet>""",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, part in parts.items():
            archive.writestr(name, part)
    files_df = make_df(
        spark,
        INBOX_FILES,
        make_inbox_file("any", "good.xlsx", buffer.getvalue()),
        make_inbox_file("any", "bad.xlsx", "x"),
    )
    sheets_df = inbox.read_sheets(files_df)
    assert values(sheets_df, "file_name", "damaged") == [
        ("bad.xlsx", True),
        ("good.xlsx", False),
    ]
    assert values(inbox.explode_sheet_rows(sheets_df), "row_no", "cells") == [
        (
            2,
            [
                "bold and plain",
                None,
                "2026-05-08 12:00:00",
                "46150.5",
                "result",
                "9900100000003064",
            ],
        )
    ]


def test_workbook_with_out_of_range_row_is_flagged_without_failing_job(spark):
    valid_workbook = make_workbook({"only": [["a"]]})
    parts = zipfile.ZipFile(io.BytesIO(valid_workbook))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name in parts.namelist():
            archive.writestr(
                name, parts.read(name).replace(b'<row r="1"', b'<row r="3000000000"')
            )
    files = [
        make_inbox_file("any", "good.xlsx", valid_workbook),
        make_inbox_file("any", "bad.xlsx", buffer.getvalue()),
    ]
    sheets_df = inbox.read_sheets(make_df(spark, INBOX_FILES, *files).coalesce(1))
    assert values(sheets_df, "file_name", "damaged") == [
        ("bad.xlsx", True),
        ("good.xlsx", False),
    ]


def test_140_mib_response_yields_all_sales_and_preserves_numeric_literals(spark):
    sale_expr = (
        """'{"id": 7.50, "padding": "' || repeat('x', int(1048576 + id)) || '"},'"""
    )
    body_expr = f"""'{{"salesList": [' || repeat({sale_expr}, 140) || '{{"id": 1E+3}}]}}' AS body"""
    response_df = spark.range(1, numPartitions=1).selectExpr(
        "'turpak' AS feed", "200 AS http_status", body_expr
    )
    decoded = values(read_json_sales(response_df), "failure", "sale_no", "members.id")
    assert decoded == [
        (None, *sale) for sale in enumerate(["7.50"] * 140 + ["1E+3"], 1)
    ]


def test_unpaired_surrogate_and_deep_nesting_do_not_fail_job(spark):
    bodies = [
        r'{"salesList": [{"id": "\ud83d \ud83d\ude00 \\ud83d"}]}',
        '{"salesList": ' + "[" * 100_000,
    ]
    decoded_df = read_json_sales(
        make_df(
            spark, API_RESPONSES, *(make_response("turpak", body) for body in bodies)
        )
    )
    assert values(decoded_df, "failure", "members.id") == [
        (None, "\ufffd 😀 \\ud83d"),
        ("bad_json", None),
    ]


def test_decoder_splits_response_into_bounded_batches():
    def get_batch_sizes(sale_count, body):
        input_batch = pa.record_batch(
            {"feed": ["turpak"], "http_status": [200], "body": [body]}
        )
        schemas = pa.schema([]), pa.schema({"number": "int64"})
        batches = responses._decode_sale_batches(
            lambda *_: ({}, sale_count, zip(range(sale_count))), *schemas, [input_batch]
        )
        return [batch.num_rows for batch in batches]

    assert get_batch_sizes(10_000, b"{}") == [4096, 4096, 1808]
    assert get_batch_sizes(20, bytes(20 * 2**20)) == [8, 8, 4]


def test_json_decoder_returns_only_first_non_empty_alias_per_column(spark):
    sale = {"blank": "", "nothing": None, "zero": 0, "text": "x", "unwanted": "y"}
    aliases = [
        ("blank", "nothing", "absent", "zero", "text"),
        ("text", "blank"),
        ("blank",),
        (),
    ]
    decoded_df = read_json_sales(
        make_df(spark, API_RESPONSES, make_response("turpak", {"salesList": [sale]})),
        aliases=aliases,
    )
    assert "members" not in decoded_df.columns
    assert values(decoded_df, "texts") == [["0", "x", None, None]]
