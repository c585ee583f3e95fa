"""Builders for test input rows and documents. All vehicles, people, cards and responses are synthetic."""

import io
import json
import zipfile
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetfuel.sources.reports import (
    GROUPING_HEADER,
    LEVEL_HEADERS,
    LOCATION_HEADER,
    TIME_HEADER,
)
from tests.support import NOW

GEOFENCE_NAME = "Yakıt istasyon / АЗС"
MAIN_SHEET = "Список легкового автотранспорта"

_id_counter = count(10**9)


def make_arrow_table(schema: pa.Schema, rows) -> pa.Table:
    """Build an Arrow table, parsing timestamps, dates and decimals given as strings or plain numbers."""
    parsers = {
        pa.types.is_timestamp: datetime.fromisoformat,
        pa.types.is_date: date.fromisoformat,
        pa.types.is_decimal: Decimal,
    }

    def cast_value(value, data_type):
        parser = next(
            (
                parser
                for matches_type, parser in parsers.items()
                if matches_type(data_type)
            ),
            None,
        )
        return parser(str(value)) if parser and value is not None else value

    return pa.Table.from_pylist(
        [{f.name: cast_value(row.get(f.name), f.type) for f in schema} for row in rows],
        schema,
    )


def as_arrow(table, rows) -> pa.Table:
    return make_arrow_table(to_arrow_schema(StructType.fromDDL(table.schema)), rows)


def make_df(spark, table, *rows):
    return spark.createDataFrame(
        as_arrow(table, rows), StructType.fromDDL(table.schema)
    )


def values(rows, *columns):
    """Collect the given DataFrame columns as sorted tuples, or as sorted scalars for a single column."""
    collected = [
        tuple(row.values()) for row in rows.selectExpr(*columns).toArrow().to_pylist()
    ]
    sorted_rows = sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def make_event(
    plate="01AA001",
    liters=40,
    time="2026-05-10 08:00:00",
    source="shell_excel",
    **fields,
):
    ingest_seq = fields.get("ingest_seq") or next(_id_counter)
    numeric_defaults = dict.fromkeys(
        ("unit_price_try", "amount_try", "discount_try", "odometer"), 0
    )
    metadata = {
        "ingest_seq": ingest_seq,
        "event_key": f"test:{ingest_seq}",
        "created_at": NOW,
        "group_name": "#TSM BINEK ARAC",
    }
    return (
        numeric_defaults
        | metadata
        | {
            "source": source,
            "event_dt": time,
            "year_month": str(time)[:7],
            "plate": plate,
            "liters": liters,
        }
        | fields
    )


def limit(plate="01AA001", combined=None, mode="combined", **fields):
    row = {
        "limit_id": next(_id_counter),
        "plate": plate,
        "limit_mode": mode,
        "unlimited": False,
        "updated_at": "2026-01-01",
    }
    return row | {"combined_limit_liters": combined} | fields


def make_roster_entry(plate, day, user, file="roster.xlsx", sheet="main", **fields):
    source_metadata = {
        "driver_file_name": file,
        "driver_sheet_name": sheet,
        "row_no": next(_id_counter),
    }
    return (
        source_metadata
        | {"plate": plate, "roster_date": day, "user_name": user}
        | fields
    )


def make_edit(kind, plate, body, time="2026-05-20 10:00:00"):
    text = (
        body
        if body is None or isinstance(body, str)
        else json.dumps(body, ensure_ascii=False)
    )
    return {
        "edit_id": next(_id_counter),
        "edited_at": time,
        "kind": kind,
        "plate": plate,
        "body": text,
    }


def make_pump_sale(
    sale_id=None, begin="2026-05-10T08:00:00", volume="40", day="2026-05-10", **fields
):
    return {
        "ingest_seq": next(_id_counter),
        "load_date": day,
        "sale_id": sale_id,
        "sale_begin": begin,
        "volume": volume,
    } | fields


def make_response(feed, body, status=200, fetched="2026-05-28 07:00:00"):
    text = (
        body
        if body is None or isinstance(body, str)
        else json.dumps(body, ensure_ascii=False)
    )
    timestamps = {
        "fetched_at": fetched,
        "window_start": "2026-05-26",
        "window_end": fetched,
    }
    return {
        "response_id": next(_id_counter),
        "feed": feed,
        "http_status": status,
        "body": text,
    } | timestamps


def make_xml_sale(tag="SalesTransactionInfo", **fields):
    fields = {
        "SALE_DATE": "2026-05-27T09:00:00",
        "PLATE_NO": "01AA001",
        "VOLUME": "40",
    } | fields
    children = "".join(
        f"<{name}>{escape(text)}</{name}>"
        for name, text in fields.items()
        if text is not None
    )
    return f"<{tag}>{children}</{tag}>"


def make_shell_response(*content, feed="shell_sales", **options):
    body = f"<s:Body><SalesResult>{''.join(content)}</SalesResult></s:Body>"
    return make_response(
        feed, f'<s:Envelope xmlns:s="urn:test">{body}</s:Envelope>', **options
    )


def petrol_response(payload_json, info='{"responseCode": "0000"}'):
    return make_response(
        "petrol",
        f'{{"automaticResponseInfo": {info}, "jsoN_ReturnData": {payload_json}}}',
    )


def make_turpak_response(*sales):
    defaults = {
        "saleBegin": "2026-05-27T09:00:00",
        "licensePlateNr": "01AA001",
        "volume": 40,
        "groupName": "#TSM BINEK ARAC",
    }
    return make_response("turpak", {"salesList": [defaults | sale for sale in sales]})


def make_inbox_file(folder, name, content, modified_at="2026-05-20 10:00:00"):
    data = content.encode() if isinstance(content, str) else content
    return {
        "file_id": next(_id_counter),
        "folder": folder,
        "file_name": name,
        "modified_at": modified_at,
        "content": data,
    }


def make_workbook(sheets) -> bytes:
    """Build an XLSX workbook from a mapping of sheet names to rows.

    Each cell is None (empty), a string, a number or a datetime. Sheet files are numbered in reverse order.
    """
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def render_cell(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        if isinstance(value, datetime):
            return f'<c r="{address}" s="1"><v>{(value - datetime(1899, 12, 30)).total_seconds() / 86400}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_number, cells):
        column_letters = [
            prefix + letter
            for prefix in ("", "A")
            for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        ]
        cells_xml = "".join(
            render_cell(f"{column}{row_number}", value)
            for column, value in zip(column_letters, cells)
        )
        return f'<row r="{row_number}">{cells_xml}</row>'

    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{sheet_id}"/>'
        for name, sheet_id in sheet_ids.items()
    )
    rels_xml = "".join(
        f'<Relationship Id="r{n}" Type="{rels_ns}/worksheet" Target="sheet{n}.xml"/>'
        for n in sheet_ids.values()
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/styles.xml",
            f'<styleSheet {main_xmlns}><cellXfs><xf/><xf numFmtId="22"/></cellXfs></styleSheet>',
        )
        for name, rows in sheets.items():
            rows_xml = "".join(
                render_row(row_number, cells)
                for row_number, cells in enumerate(rows, 1)
            )
            archive.writestr(
                f"xl/sheet{sheet_ids[name]}.xml",
                f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
    return buffer.getvalue()


def make_cells(*contents):
    """Serialize report cells to JSON. Bytes are treated as raw JSON and only decoded."""
    return [
        content.decode() if isinstance(content, bytes) else json.dumps(content)
        for content in contents
    ]


def make_refill_row(
    label="01AA001_CRANE",
    time="10.05.2026 05:00:00",
    level="50",
    place=GEOFENCE_NAME,
    *extra_cells,
):
    return {"d": 0, "c": make_cells(label, time, place, level, *extra_cells)}


def make_report_table(
    report_id,
    rows,
    headers=(GROUPING_HEADER, TIME_HEADER, LOCATION_HEADER, LEVEL_HEADERS[0]),
    index=0,
    day="2026-05-10",
    **fields,
):
    header_list = None if headers is None else list(headers)
    return {
        "report_id": report_id,
        "table_index": index,
        "report_date": day,
        "headers": header_list,
        "top_rows": rows,
    } | fields


def make_tracker_unit(name, **properties):
    return {
        "unit_id": next(_id_counter),
        "nm": name,
        "pflds": [{"n": key, "v": value} for key, value in properties.items()],
    }
