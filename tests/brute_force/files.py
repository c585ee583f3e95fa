"""Brute-force reference implementation that processes inbox files one at a time."""

import csv
import io
import re
import zipfile
from collections import Counter
from contextlib import suppress
from datetime import datetime, timedelta
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from fleetfuel.plans import maintenance_sql
from fleetfuel.sources import field_names as names
from fleetfuel.sources.inbox import FOLDER_FORMATS
from fleetfuel.sources.rosters import ROSTER_HEADERS, ROSTER_SHEETS
from tests.brute_force import feeds
from tests.brute_force import values as v
from tests.support import NOW


def _get_extension(file):
    return "".join(file["file_name"].lower().rsplit(".", 1)[1:])


def _get_cell(cells, index):
    return cells[index] if index is not None and index < len(cells) else None


def _parse_sheets(archive):
    def read_nodes(part, tag):
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    shared_strings = (
        [get_text(item, "t") for item in read_nodes("sharedStrings.xml", "si")]
        if "xl/sharedStrings.xml" in archive.namelist()
        else []
    )
    format_ids = [
        style.getAttribute("numFmtId")
        for style in read_nodes("styles.xml", "cellXfs")[0].childNodes
    ]
    targets = {
        relationship.getAttribute("Id"): relationship.getAttribute("Target")
        for relationship in read_nodes("_rels/workbook.xml.rels", "Relationship")
    }

    def parse_cell(cell):
        if cell.getAttribute("t") == "s":
            return shared_strings[int(get_text(cell, "v"))]
        if format_ids[int(cell.getAttribute("s") or 0)] == "22" and get_text(cell, "v"):
            return str(
                datetime(1899, 12, 30)
                + timedelta(seconds=round(float(get_text(cell, "v")) * 86400))
            )
        return get_text(cell, "t") or get_text(cell, "v")

    def parse_row(row):
        letters = [
            first + second
            for first in ("", "A", "B")
            for second in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        ]
        cells = {
            letters.index(re.sub("[0-9]", "", cell.getAttribute("r"))): parse_cell(cell)
            for cell in row.childNodes
        }
        last_index = max((index for index, text in cells.items() if text), default=-1)
        return [cells.get(index) or None for index in range(last_index + 1)]

    return {
        sheet.getAttribute("name"): {
            int(row.getAttribute("r")): parse_row(row)
            for row in read_nodes(targets[sheet.getAttribute("r:id")], "row")
            if parse_row(row)
        }
        for sheet in read_nodes("workbook.xml", "sheet")
    }


@cache
def workbook(content):
    """Parse a workbook into {sheet name: {row number: cells}}, or return {} if it is corrupt."""
    with suppress(zipfile.BadZipFile, KeyError, ExpatError):
        return _parse_sheets(zipfile.ZipFile(io.BytesIO(content)))
    return {}


def _decode_text(content):
    for encoding in ("utf-8", "cp1254", "latin-1"):
        with suppress(UnicodeDecodeError):
            return encoding, content.decode(encoding).removeprefix(
                "\N{ZERO WIDTH NO-BREAK SPACE}"
            )
    raise AssertionError("Latin-1 reads everything")


def _detect_delimiter(text):
    return max(
        ";,\t|", key=re.sub('"[^"]*"', "", text).lstrip("\r\n").split("\n")[0].count
    )


def parse_csv_rows(text, delimiter):
    return dict(
        enumerate(
            filter(
                None, csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
            ),
            1,
        )
    )


def _parse_json_rows(document):
    if isinstance(document, dict):
        lengths = {
            len(value) if isinstance(value, list) else None
            for value in document.values()
        }
        is_columnar = len(lengths) <= 1 and None not in lengths
        document = (
            [dict(zip(document, row)) for row in zip(*document.values())]
            if is_columnar
            else [document]
        )
    if not isinstance(document, list):
        return None
    records = [record for record in document if isinstance(record, dict)]
    header = list(set().union(*records))
    return dict(
        enumerate(
            [
                header,
                *([v.as_text(record.get(key)) for key in header] for record in records),
            ],
            1,
        )
    )


def _rows(file):
    if _get_extension(file) == "xlsx":
        sheets = workbook(file["content"])
        return (
            sheets.get("items")
            if file["folder"] == "shell_export"
            else next(iter(sheets.values()), None)
        )
    encoding, text = _decode_text(file["content"])
    if file["folder"] == "shell_upload":
        return parse_csv_rows(text, _detect_delimiter(text))
    if encoding != "utf-8":
        return None
    return (
        parse_csv_rows(text, ",")
        if _get_extension(file) == "csv"
        else _parse_json_rows(v.load_json(text))
    )


@cache
def tables(sample, folder):
    result = []
    for file in sample.rows("inbox_files"):
        if file["folder"] == folder:
            is_supported = _get_extension(file) in FOLDER_FORMATS[folder]
            rows = _rows(file) if is_supported else None
            errors = {
                "unsupported_extension": not is_supported,
                "empty": not file["content"],
                "damaged": rows is None,
            }
            header, *records = list((rows or {}).items()) or [(0, [])]
            error = next((error for error, applies in errors.items() if applies), None)
            result.append(
                file | {"error": error, "header": header[1], "records": dict(records)}
            )
    return result


def to_named_records(table, header=None):
    """Return {row number: {column name: text}}, using the first occurrence of a duplicate column name."""
    header = header or table["header"]
    return {
        row_no: {
            name: _get_cell(cells, header.index(name)) or None
            for name in header
            if name
        }
        for row_no, cells in table["records"].items()
    }


def scan_workbooks(sample):
    return [
        {
            "file_id": file["file_id"],
            "sheet_no": sheet_no,
            "sheet_name": name,
            "row_no": row_no,
            "cells": cells,
        }
        for file in sample.rows("inbox_files")
        if _get_extension(file) == "xlsx"
        for sheet_no, (name, rows) in enumerate(workbook(file["content"]).items(), 1)
        for row_no, cells in rows.items()
    ]


def scan_mixed_csv(sample):
    rows = []
    for file in sample.rows("inbox_files"):
        if file["folder"] == "shell_upload" and _get_extension(file) == "csv":
            encoding, text = _decode_text(file["content"])
            metadata = {
                "file_id": file["file_id"],
                "encoding": encoding,
                "delimiter": _detect_delimiter(text),
            }
            rows += [
                metadata | {"row_no": row_no, "cells": cells}
                for row_no, cells in _rows(file).items()
            ]
    return rows


def scan_tabular(sample):
    return [
        {
            "file_id": table["file_id"],
            "record_no": record_no,
            "column_name": name,
            "cell_text": text,
        }
        for table in tables(sample, "petrol_export") + tables(sample, "limits")
        for record_no, record in enumerate(to_named_records(table).values(), 1)
        for name, text in record.items()
    ]


def refused_files(sample):
    def get_error(table):
        roles = _match_column_roles(table)
        is_missing_columns = table["folder"] == "shell_upload" and "none" in (
            roles["plate"][0],
            roles["liters"][0],
        )
        return table["error"] or (
            "missing_columns" if is_missing_columns and table["records"] else None
        )

    all_tables = [
        table for folder in FOLDER_FORMATS for table in tables(sample, folder)
    ]
    return [
        table | {"error": get_error(table)} for table in all_tables if get_error(table)
    ]


def _get_latest_file(sample, folder, as_of=datetime.max):
    suffix = ".xlsx" if folder == "shell_export" else ""
    candidates = [
        table
        for table in tables(sample, folder)
        if table["file_name"].endswith(suffix) and table["modified_at"] <= as_of
    ]
    return max(
        candidates,
        key=lambda table: (table["modified_at"], table["file_id"]),
        default=None,
    )


def scan_newest_export(sample):
    latest_exports = filter(
        None,
        (
            _get_latest_file(sample, folder)
            for folder in ("shell_export", "petrol_export")
        ),
    )
    return [
        table | {"record_count": None if table["error"] else len(table["records"])}
        for table in latest_exports
    ]


def _parse_shell_events(table):
    header = table["header"]
    if {"İşlem Tarihi", "İstasyon Adı", "Plaka", "Miktar (LT)", "Tutar (TL)"} <= set(
        map(v.trim, header)
    ):
        turkish_to_russian = {
            name: names.SHELL_RUSSIAN[column]
            for column, name in names.SHELL_TURKISH.items()
        }
        header = [turkish_to_russian.get(v.trim(name), name) for name in header]
    events = []
    for row_no, record in to_named_records(table, header).items():
        raw = {column: record.get(name) for column, name in names.SHELL_RUSSIAN.items()}
        if not v.trim(raw["plate"]) and v.trim(record.get("#Н/Д")) not in (
            "Нет данных",
            "0",
            "#Н/Д",
        ):
            raw["plate"] = record.get("#Н/Д")
        events.append(
            feeds.event(raw, "shell", file_id=table["file_id"], row_no=row_no)
        )
    return feeds.filter_valid(events)


def _all_shell_events(sample):
    return [
        row
        for table in tables(sample, "shell_export")
        for row in _parse_shell_events(table)
    ]


def shell_workbook_import(sample):
    return feeds.get_new_events(sample, _all_shell_events(sample), "file_id", "row_no")


def import_month_audit(sample):
    batch = _all_shell_events(sample)
    inserted = shell_workbook_import(sample)
    stored = inserted + [
        row for row in sample.rows("fuel_events") if row["source"] == "shell_excel"
    ]
    audit_rows = []
    for month in {row["year_month"] for row in batch}:
        file_rows, inserted_rows, stored_rows = (
            [row for row in rows if row["year_month"] == month]
            for rows in (batch, inserted, stored)
        )
        audit_rows.append(
            {
                "year_month": month,
                "file_rows": len(file_rows),
                "file_liters": float(sum(row["liters"] for row in file_rows)),
                "inserted_rows": len(inserted_rows),
                "skipped_rows": len(file_rows) - len(inserted_rows),
                "stored_rows": len(stored_rows),
                "stored_liters": float(sum(row["liters"] for row in stored_rows)),
                "last_event": max(
                    (row["event_dt"] for row in stored_rows), default=None
                ),
            }
        )
    return audit_rows


def _all_petrol_events(sample):
    events = []
    for table in tables(sample, "petrol_export"):
        for row_no, record in to_named_records(table).items():
            raw = {
                column: record.get(name) for column, name in names.PETROL_FLAT.items()
            }
            raw["amount_try"] = record.get(
                "KDVli_Toplam_Tutari", record.get("Fatura_Toplam_Tutari")
            )
            events.append(
                feeds.event(raw, "flat", file_id=table["file_id"], row_no=row_no)
            )
    return feeds.filter_valid(events)


def petrol_file_import(sample):
    return feeds.get_new_events(sample, _all_petrol_events(sample), "file_id", "row_no")


def export_events(sample):
    return _all_shell_events(sample) + _all_petrol_events(sample)


def import_file_audit(sample):
    valid_counts = Counter(row["file_id"] for row in export_events(sample))
    inserted_counts = Counter(
        row["file_id"]
        for row in shell_workbook_import(sample) + petrol_file_import(sample)
    )
    exports = {
        table["file_id"]: table
        for table in tables(sample, "shell_export") + tables(sample, "petrol_export")
    }
    return [
        table
        | {
            "records": len(table["records"]),
            "valid_rows": valid_counts[file_id],
            "inserted_rows": inserted_counts[file_id],
        }
        for file_id, table in exports.items()
    ]


def source_failover(sample):
    polls = []
    for response in feeds.responses(sample):
        route = "api"
        events = feeds.filter_valid(response["events"])
        table = None
        if response["failure"]:
            table = (
                _get_latest_file(sample, "shell_export", response["fetched_at"])
                if response["feed"] == "shell_sales"
                else None
            )
            route, events = (
                ("file", _parse_shell_events(table))
                if table and not table["error"]
                else ("none", [])
            )
        if response["feed"] in feeds.SOURCE_BY_FEED:
            status = "error" if route == "none" else "ok"
            polls.append(
                response
                | {
                    "route": route,
                    "status": status,
                    "file_id": table and table["file_id"],
                    "valid_rows": len(events),
                }
            )
    return polls


def consolidate_sources(sample):
    events = feeds.get_valid_events(sample, *feeds.SOURCE_BY_FEED)
    exports = tables(sample, "shell_export")
    pending_by_file = {
        table["file_id"]: _parse_shell_events(table) for table in exports
    }
    for poll in sorted(source_failover(sample), key=lambda poll: poll["response_id"]):
        for row in pending_by_file.pop(poll["file_id"], []):
            events.append(
                row | {"response_id": poll["response_id"], "sale_no": row["row_no"]}
            )
    return events


def _match_column_roles(table):
    """Match headers to column roles and return {role: (match kind, column index)}."""
    normalized_headers = list(enumerate(map(v.fold, table["header"])))
    roles = {}
    for role, aliases in names.SHELL_UPLOAD_ROLES.items():
        exact = [
            ("exact", index)
            for alias in aliases
            for index, name in reversed(normalized_headers)
            if name == alias
        ]
        partial = [
            ("contains", index)
            for index, name in normalized_headers
            if re.search("|".join(aliases), name)
        ]
        roles[role] = [*exact, *partial, ("none", None)][0]
    return roles


def conform_fuzzy_columns(sample):
    return [
        {
            "file_id": table["file_id"],
            "role_name": role,
            "match_kind": kind,
            "column_no": None if index is None else index + 1,
            "header_text": None if index is None else table["header"][index].strip(),
        }
        for table in tables(sample, "shell_upload")
        if not table["error"]
        for role, (kind, index) in _match_column_roles(table).items()
    ]


def _normalize_upload_event(raw):
    decimal_specs = {
        name: spec for name, spec in feeds.DECIMAL_COLUMNS.items() if name in raw
    }
    row = {
        name: v.decimal(
            re.sub("[^0-9.-]", "", v.strip_grouping_separators(raw[name])), *spec
        )
        for name, spec in decimal_specs.items()
    }
    row |= {
        name: v.normalize_identifier(raw[name])
        for name in ("station_code", "card_no", "receipt_no")
    }
    row |= {
        name: v.trim(raw[name]) or None for name in ("fuel_type_raw", "station_name")
    }
    row |= {
        "source": "shell_excel",
        "plate": v.plate(raw["plate"]),
        "event_dt": v.parse_timestamp(raw["event_dt"]) or NOW,
    }
    row["fuel_type_norm"] = v.classify_upload_fuel(raw["fuel_type_raw"])
    hash_columns = "source plate event_dt liters amount_try fuel_type_norm station_code station_name card_no receipt_no"
    return (
        row
        | {"event_key": v.digest(row, hash_columns)}
        | {
            name: row[name] or v.decimal("0", *spec)
            for name, spec in decimal_specs.items()
        }
    )


def normalize_shell_upload(sample):
    events = []
    for table in sorted(
        tables(sample, "shell_upload"), key=lambda table: table["file_id"]
    ):
        roles = _match_column_roles(table)
        for row_no, cells in table["records"].items():
            row = _normalize_upload_event(
                {role: _get_cell(cells, index) for role, (_, index) in roles.items()}
            )
            events.append(row | {"file_id": table["file_id"], "row_no": row_no})
    return [row for row in events if row["plate"] and row["liters"] > 0]


def shell_upload_import(sample):
    events = normalize_shell_upload(sample)
    stored = sample.rows("fuel_events")
    seen_keys = {row["event_key"] for row in stored}
    imported = []
    for seq, row in enumerate(
        events, max((row["ingest_seq"] for row in stored), default=0) + 1
    ):
        if row["event_key"] not in seen_keys:
            seen_keys.add(row["event_key"])
            imported.append(row | {"ingest_seq": seq})
    retained_seqs = {
        row["ingest_seq"]
        for row in sample.sql(
            maintenance_sql.DEDUPE_FINGERPRINT, fuel_events=stored + imported
        )
    }
    dropped = [row for row in imported if row["ingest_seq"] not in retained_seqs]
    valid_counts, imported_counts, dropped_counts = (
        Counter(row["file_id"] for row in rows) for rows in (events, imported, dropped)
    )

    rejected_ids = {table["file_id"] for table in refused_files(sample)}
    outcomes = []
    for table in tables(sample, "shell_upload"):
        file_id = table["file_id"]
        is_rejected = table["file_id"] in rejected_ids
        metrics = {
            "status": (
                "error"
                if is_rejected
                else "ok" if imported_counts[file_id] else "warning"
            ),
            "imported_rows": imported_counts[file_id],
            "skipped_rows": (
                0 if is_rejected else len(table["records"]) - valid_counts[file_id]
            ),
            "duplicates": valid_counts[file_id] - imported_counts[file_id],
            "deduped_rows": dropped_counts[file_id],
        }
        outcomes.append(table | metrics)
    return outcomes


def _parse_roster_vehicles(rows):
    for header_no in (3, 2, 1):
        header = [" ".join((name or "").split()) for name in rows.get(header_no, [])]
        indexes = {
            column: next(
                (
                    index
                    for index, name in enumerate(header)
                    if name in (*aliases, *aliases[0].split(" / "))
                ),
                None,
            )
            for column, aliases in ROSTER_HEADERS.items()
        }
        records = [
            {"row_no": row_no}
            | {
                column: "" if index is None else _get_cell(cells, index)
                for column, index in indexes.items()
            }
            for row_no, cells in rows.items()
            if row_no > header_no
        ]
        if vehicles := [
            record | {"plate": v.plate(record["plate"])}
            for record in records
            if v.plate(record["plate"])
        ]:
            return vehicles
    return []


def load_rosters(sample):
    vehicles = []
    for file in sample.rows("inbox_files"):
        dates = [
            v.parse_timestamp(text)
            for text in re.findall(r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", file["file_name"])[
                :1
            ]
        ]
        if (
            file["folder"] == "roster"
            and _get_extension(file) == "xlsx"
            and None not in dates
        ):
            lineage = {
                "file_id": file["file_id"],
                "driver_file_name": file["file_name"],
                "roster_date": dates[0].date() if dates else None,
            }
            for sheet in ROSTER_SHEETS:
                vehicles += [
                    vehicle | lineage | {"driver_sheet_name": sheet}
                    for vehicle in _parse_roster_vehicles(
                        workbook(file["content"]).get(sheet, {})
                    )
                ]
    return vehicles
