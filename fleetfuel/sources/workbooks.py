"""Read .xlsx workbook cells as text.

A workbook is a zip archive, which Spark expressions cannot open, so an Arrow UDF parses it on the
executors. Numbers keep their stored text, so long card numbers never lose precision to float conversion.
"""

import io
import lzma
import posixpath
import re
import sys
import zipfile
import zlib
from contextlib import suppress
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROW_TYPE = pa.struct({"row_no": pa.int32(), "cells": pa.list_(pa.string())})
_SHEETS_TYPE = pa.list_(
    pa.struct({"sheet_name": pa.string(), "rows": pa.list_(_ROW_TYPE)})
)

# IDs of the built-in Office Open XML number formats for dates and times.
_DATE_FORMAT_IDS = {str(format_id) for format_id in (*range(14, 23), 45, 46, 47)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
_MAX_COLUMNS = 16384
_MAX_ROWS = 1048576

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def _parse_column_number(address: str) -> int:
    column_no = 0
    for letter in address.rstrip("0123456789"):
        column_no = 26 * column_no + ord(letter) - ord("A") + 1
    if not 0 < column_no <= _MAX_COLUMNS:
        raise ValueError(f"no such cell: {address}")
    return column_no


class _Workbook:
    def __init__(self, archive: zipfile.ZipFile):
        self._archive = archive
        self._index = self._part("workbook.xml")
        self._namespace = self._index.tag.removesuffix("workbook")
        relationships = list(self._part("_rels/workbook.xml.rels"))
        self._targets = {
            rel.attrib["Id"]: rel.attrib["Target"] for rel in relationships
        }
        part_paths = {
            posixpath.basename(rel.attrib["Type"]): rel.attrib["Target"]
            for rel in relationships
        }

        shared_strings = self._optional_part(
            part_paths.get("sharedStrings", "sharedStrings.xml")
        )
        self._strings = [self._rich_text(item) for item in shared_strings]
        self._date_styles = self._find_date_styles(
            self._optional_part(part_paths.get("styles", "styles.xml"))
        )
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in self._index.iterfind("{*}workbookPr")
        )
        self._epoch = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    def sheets(self) -> list[tuple[str, list]]:
        """Return the name and rows of each sheet, in workbook order."""
        sheets = []
        for sheet in self._index.iterfind("{*}sheets/{*}sheet"):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            sheets.append(
                (attributes["name"], self._rows(self._targets[attributes["id"]]))
            )
        return sheets

    def _open(self, target: str):
        return self._archive.open(
            posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
        )

    def _part(self, target: str) -> ElementTree.Element:
        with self._open(target) as stream:
            return ElementTree.fromstring(stream.read())

    def _optional_part(self, target: str) -> ElementTree.Element:
        try:
            return self._part(target)
        except KeyError:
            return ElementTree.Element("absent")

    @staticmethod
    def _find_date_styles(styles: ElementTree.Element) -> set[str]:
        date_format_ids = _DATE_FORMAT_IDS | {
            custom_format.get("numFmtId")
            for custom_format in styles.iterfind("{*}numFmts/{*}numFmt")
            if re.search(
                "[dmyhs]",
                _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")),
                re.IGNORECASE,
            )
        }
        cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        return {
            str(index)
            for index, style in cell_styles
            if style.get("numFmtId") in date_format_ids
        }

    def _rich_text(self, element: ElementTree.Element) -> str:
        return "".join(node.text or "" for node in element.iter(self._namespace + "t"))

    def _cell_text(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return self._rich_text(cell)
        raw_value = cell.findtext(self._namespace + "v")
        if raw_value and cell_type == "s":
            return self._strings[int(raw_value)]
        if raw_value and cell_type == "n" and cell.get("s", "0") in self._date_styles:
            # Values outside the date range, such as a card number in a date column, are returned unchanged.
            with suppress(ArithmeticError):
                seconds = (Decimal(raw_value) * 86400).to_integral_value(ROUND_HALF_UP)
                return (self._epoch + timedelta(seconds=int(seconds))).isoformat(" ")
        return raw_value

    def _rows(self, target: str) -> list[tuple[int, list]]:
        rows = []
        row_no = 0
        row_tag = self._namespace + "row"
        with self._open(target) as stream:
            for _, row in ElementTree.iterparse(stream):
                if row.tag != row_tag:
                    continue
                row_no = int(row.get("r", row_no + 1))
                if not 0 < row_no <= _MAX_ROWS:
                    raise ValueError(f"no such row: {row_no}")
                text_by_column, column_no = {}, 0
                for cell in row:
                    address = cell.get("r")
                    column_no = (
                        _parse_column_number(address) if address else column_no + 1
                    )
                    if text := self._cell_text(cell):
                        text_by_column[column_no] = text
                if text_by_column:
                    rows.append(
                        (
                            row_no,
                            [
                                text_by_column.get(index)
                                for index in range(1, max(text_by_column) + 1)
                            ],
                        )
                    )
                row.clear()
        return rows


def _decode(content: bytes | None) -> pa.Array:
    """Parse a file's sheets into a single-element array. A corrupt file yields null instead of failing the batch."""
    with suppress(*_CORRUPT_FILE_ERRORS), zipfile.ZipFile(
        io.BytesIO(content)
    ) as archive:
        return pa.array([_Workbook(archive).sheets()], _SHEETS_TYPE)
    return pa.nulls(1, _SHEETS_TYPE)


def _decode_batch(contents: pa.Array) -> pa.Array:
    return pa.concat_arrays([_decode(content.as_py()) for content in contents])


def parse_workbook_sheets(content: Column) -> Column:
    """Parse a workbook into its sheets and their non-empty rows, or null if the file is corrupt.

    Cells span from column A to the row's last non-empty cell, with nulls for gaps. Date-formatted
    numbers are rendered as yyyy-MM-dd HH:mm:ss.
    """
    return arrow_udf(_decode_batch, from_arrow_type(_SHEETS_TYPE))(content)
