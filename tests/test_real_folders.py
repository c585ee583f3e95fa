"""Tests for reading files on disk with Spark's built-in data sources. Malformed inputs are synthetic."""

import csv
import io
import os
import random
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from fleetfuel.cli import main
from fleetfuel.jobs.feeds import sync_feeds
from fleetfuel.operators.feeds import SHELL_ALIASES
from fleetfuel.sources import inbox, soap, soap_files
from fleetfuel.sources.csv_scans import scan_records
from fleetfuel.tables import API_RESPONSES, FUEL_EVENTS, INBOX_FILES
from tests.brute_force.files import parse_csv_rows
from tests.builders import (
    make_df,
    make_inbox_file,
    make_response,
    values,
    make_workbook,
)

VARIANTS = 7


@pytest.fixture
def small_splits(cluster_like):
    """Return a session that splits files of a few kilobytes into multiple partitions."""
    cluster_like.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    return cluster_like


def write_files_in_order(folder, contents):
    """Write the files in order, with modification times one second apart."""
    folder.mkdir(exist_ok=True)
    for offset, (name, content) in enumerate(contents.items()):
        (folder / name).write_bytes(content)
        os.utime(folder / name, (1_780_000_000 + offset,) * 2)
    return str(folder)


def make_csv_text(delimiter, stations, line_terminator="\r\n"):
    rng = random.Random(delimiter)
    buffer = io.StringIO()
    rows = (
        [f"01A{number}", f"{number},5", rng.choice(stations)]
        for number in range(1, 500)
    )
    csv.writer(buffer, delimiter=delimiter, lineterminator=line_terminator).writerows(
        [["Plaka", "Miktar", "İstasyon"], *rows]
    )
    return buffer.getvalue()


def test_large_csv_split_scans_per_layout_match_whole_file_parsing(
    small_splits, tmp_path
):
    stations = ["", " Çağ ", 'the "Gate"', "a;b,c|d\te", "#1", "\\"]
    ragged_rows = '\r\nTotal\r\nx;1;4"5;;far\r\n;\r\n'
    cases = {
        "marked [1].csv": (
            ";",
            "utf-8-sig",
            make_csv_text(";", stations) + ragged_rows,
        ),
        "late %41.csv": (
            "\t",
            "cp1254",
            make_csv_text("\t", ["plain"], "\n").replace("İ", "I") + "x\t1\tĞ",
        ),
        "latin.CSV": (
            "|",
            "latin-1",
            "\n" + make_csv_text("|", ["Caf\xe9 \x81\xfe"]).replace("İ", "I"),
        ),
        "breaks.csv": (",", "utf-8", make_csv_text(",", ["two\nlines"])),
        "stray.csv": (",", "utf-8", make_csv_text(",", stations) + '"a"b,1\n  \n'),
        "small.csv": (";", "utf-8", "Plaka;Miktar\nA;1"),
    }
    folder = write_files_in_order(
        tmp_path,
        {name: text.encode(encoding) for name, (_, encoding, text) in cases.items()},
    )
    files_df = inbox.land_files(small_splits, folder, inbox.SHELL_UPLOAD)
    scanned_df = files_df.filter("scan IS NOT NULL")
    assert values(scanned_df, "file_id", "length(content) < 30") == [
        (1, True),
        (2, True),
        (3, True),
    ]
    assert len(scan_records(scanned_df).inputFiles()) > 6
    assert values(
        inbox.read_csv_upload_rows(files_df),
        "file_id",
        "row_no",
        "encoding",
        "delimiter",
        "cells",
    ) == [
        (file_id, row_no, encoding.removesuffix("-sig"), delimiter, cells)
        for file_id, (delimiter, encoding, text) in enumerate(cases.values(), 1)
        for row_no, cells in parse_csv_rows(text, delimiter).items()
    ]


def test_large_export_requires_comma_delimited_utf8(small_splits, tmp_path):
    text = make_csv_text(",", ["Çağ"])
    folder = write_files_in_order(
        tmp_path, {"good.csv": text.encode(), "bad.csv": text.encode("cp1254")}
    )
    tables_df = inbox.read_tables(
        inbox.land_files(small_splits, folder, inbox.PETROL_EXPORT), inbox.PETROL_EXPORT
    )
    assert values(tables_df, "file_name", "error", "record_count") == [
        ("bad.csv", "damaged", 0),
        ("good.csv", None, 499),
    ]
    plates_df = inbox.unpivot_records(tables_df).filter("column_name = 'Plaka'")
    assert values(plates_df, "record_no", "cell_text") == [
        (number, f"01A{number}") for number in range(1, 500)
    ]


def test_wide_csv_rows_are_fully_parsed_without_scanning_at_plan_time(spark):
    texts = [
        "a,b\n" + "," * 16_383,
        "a,b\n" + '"x,""y",z,' * 15_000,
        "a;b\n" + '"1";' * 15 + '"2"\n"open;',
    ]
    files_df = make_df(
        spark,
        INBOX_FILES,
        *(make_inbox_file(inbox.SHELL_UPLOAD, "wide.csv", text) for text in texts),
    )
    # This would raise if the files were scanned while building the plan.
    inbox.read_csv_upload_rows(
        files_df.coalesce(1).withColumn(
            "content", expr("binary(raise_error(file_name))")
        )
    )
    expected = [
        cells for text in texts for cells in parse_csv_rows(text, text[1]).values()
    ]
    assert [
        row[2]
        for row in values(
            inbox.read_csv_upload_rows(files_df), "file_id", "row_no", "cells"
        )
    ] == expected


def test_reads_only_latest_export(spark, tmp_path):
    export = make_workbook({"items": [["Plaka"], ["A"]]})
    folder = write_files_in_order(
        tmp_path, {"old.xlsx": export, "new [ş].xlsx": export, "newer.txt": b"x"}
    )
    for name in ("old.xlsx", "newer.txt"):
        # An invalid checksum makes any read of the file fail.
        Path(folder, f".{name}.crc").write_bytes(b"crc\0\0\0\2\0" + bytes(64))

    def read_latest_export(path):
        tables_df = inbox.read_tables(
            inbox.land_newest_export(spark, path, inbox.SHELL_EXPORT),
            inbox.SHELL_EXPORT,
        )
        return values(tables_df, "file_name", "error", "record_count")

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        inbox.land_files(spark, folder, inbox.SHELL_EXPORT).collect()
    assert read_latest_export(folder) == [("new [ş].xlsx", None, 1)]
    assert read_latest_export(f"{folder}/*.txt") == []
    Path(folder, "empty.xlsx").touch()
    assert read_latest_export(folder) == [("empty.xlsx", "empty", 0)]


@pytest.fixture(scope="module")
def xml_responses(sample):
    """Return the sample responses of both Shell feeds, plus variants of the first one with the known layout."""
    bodies = [
        row["body"]
        for row in sample.rows("api_responses")
        if row["feed"].startswith("shell") and row["body"]
    ]
    base_body = next(
        body
        for body in bodies
        if "<List><SALESTRANSACTIONINFO_WITH_RID" in body and "</RID>" in body
    )
    extra_elements = [
        "<RID> again\xa0</RID>",
        "<NEW_FIELD>1</NEW_FIELD>",
        "<RID><Inner/></RID>",
    ]
    bodies += [
        base_body.replace("</RID>", f"</RID>{element}") for element in extra_elements
    ]
    bodies += [
        base_body[:-20],
        base_body.replace("</List>", "<SalesTransactionInfo/></List>"),
        base_body + "<trailing",
        "",
    ]
    return [
        make_response("shell_sales", body) | {"response_id": response_id}
        for response_id, body in enumerate(bodies, 1)
    ]


@pytest.fixture(scope="module")
def xml_folder(xml_responses, tmp_path_factory):
    files = {f"{row['response_id']}.xml": row["body"].encode() for row in xml_responses}
    return write_files_in_order(tmp_path_factory.mktemp("xml"), files)


def test_xml_file_reader_matches_generic_decoder(
    spark, xml_responses, xml_folder, monkeypatch
):
    metadata_columns = (
        "response_id",
        "sale_no",
        "sale_count",
        "failure",
        "provider_code",
        "provider_message",
    )
    columns = (*metadata_columns, "field_names", "field_values", "positions")
    expected_df = soap.read_soap_sales(
        make_df(spark, API_RESPONSES, *xml_responses), aliases=SHELL_ALIASES
    )
    assert values(
        soap_files.read_soap_files(spark, xml_folder, aliases=SHELL_ALIASES), *columns
    ) == values(expected_df, *columns)

    monkeypatch.setattr(
        soap_files, "read_soap_sales", lambda df, *_: soap.read_soap_sales(df.limit(0))
    )
    jvm_parsed_ids = set(
        values(soap_files.read_soap_files(spark, xml_folder), "response_id")
    )
    known_layout_pattern = r"(?s)(?!.*CDATA).*(?:<soap:Fault>|<(?:t:)?List><(?:t:)?SALESTRANSACTIONINFO_WITH_RID.*PLATE_CD).*Envelope>"
    known_layout_ids = {
        row["response_id"]
        for row in xml_responses[:-VARIANTS]
        if re.fullmatch(known_layout_pattern, row["body"])
    }
    assert len(known_layout_ids) > 5 and known_layout_ids <= jvm_parsed_ids


def test_xml_import_uses_same_event_keys_as_feed(
    spark, warehouse, run, xml_responses, xml_folder
):
    assert main(["import-xml", warehouse.root, xml_folder], spark) == 0
    assert not warehouse.read(FUEL_EVENTS).isEmpty()
    assert run(
        sync_feeds, make_df(spark, API_RESPONSES, *xml_responses), ["shell_sales"]
    ).isEmpty()
