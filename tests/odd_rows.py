"""Edge-case rows added to the smallest sample: ties, boundary values, missing values and corrupt input.

All data is synthetic, and the malformed documents are intentional.
"""

import json
from datetime import datetime
from xml.sax.saxutils import escape

from fleetfuel.sources.reports import (
    DEPARTMENT_HEADER,
    FIRM_HEADER,
    GROUPING_HEADER,
    LEVEL_HEADERS,
    LOCATION_HEADER,
    TIME_HEADER,
)
from tests.builders import (
    MAIN_SHEET,
    GEOFENCE_NAME,
    make_cells,
    make_edit,
    make_event,
    make_inbox_file,
    limit,
    petrol_response,
    make_pump_sale,
    make_refill_row,
    make_report_table,
    make_response,
    make_roster_entry,
    make_shell_response,
    make_turpak_response,
    make_tracker_unit,
    make_workbook,
    make_xml_sale,
)

# This time does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = "2026-03-08 02:30:00"


def fuel_events():
    common_fields = {"plate": "80OD001", "fuel_type_raw": "MOTORİN", "amount_try": 10}
    return [
        make_event(**common_fields, liters="40.001", time=f"{DST_GAP_TIMESTAMP}.25"),
        make_event(
            **common_fields,
            liters="40.004",
            time=DST_GAP_TIMESTAMP,
            station_name="North",
            source="Shell",
        ),
        make_event(
            **common_fields,
            liters="40.004",
            time=DST_GAP_TIMESTAMP,
            station_name="North  Gate",
            card_no="77.00",
        ),
        make_event(
            **common_fields,
            liters="40.004",
            time=DST_GAP_TIMESTAMP,
            station_name="\tNORTH GATE",
            card_no="7 7",
        ),
        make_event(
            **common_fields, liters="40.005", time=DST_GAP_TIMESTAMP, station_name="  "
        ),
        make_event(
            **common_fields,
            liters="40.004",
            time="2026-03-08 03:30:00",
            station_name="North",
        ),
        make_event(" - ", time="2025-06-01 00:00:00"),
        make_event("", source=" "),
        make_event(
            "80 od-002",
            "239.985",
            source="turpak",
            group_name=" #tsm binek_arac ",
            discount_try=1,
        ),
        make_event("80OD002", 500, source="turpak", group_name=None, external_id=" "),
        make_event("80OD002", 500, source="turpak", group_name="#TSM BINEK ARAC\t"),
        *(
            make_event("80OD003", liters, f"2026-05-{day} 08:00:00")
            for day, liters in ((10, 280), (11, -100), (12, 120))
        ),
        make_event("80OD004", "300.004", source="depot", card_no="77"),
        make_event("80OD005", 85, source="turpak"),
        make_event("80OD005", 170, source="petrol"),
        make_event("80OD005", 999, source="manual"),
        make_event("80OD006", 50, year_month="2026-04"),
        *(
            make_event("80OD007", time=time)
            for time in ("2026-05-06", "2026-04-01", "2026-06-07")
        ),
        make_event("80OD008", -5),
        *(
            make_event("80OD008", time=time, event_key="repeated")
            for time in ("2026-01-02", "2026-02-02", "2026-02-03")
        ),
    ]


def vehicle_limits():
    return [
        limit("80OD005", 10),
        limit(
            "080 od 005",
            None,
            "SEPARATE",
            turpak_limit_liters=100,
            cards_limit_liters=200,
        ),
        limit("80OD006", 0, ""),
        limit(
            "80OD009",
            None,
            " Separate",
            unlimited=True,
            monthly_limit_liters=120,
            note="idle",
        ),
        limit("--", 1),
    ]


def driver_roster():
    return [
        make_roster_entry(
            "80OD007", "2026-05-01", "first line", directorate=" Lojistik "
        ),
        make_roster_entry("80OD007", "2026-05-01", "second line"),
        make_roster_entry(
            "80OD007", "2026-05-11", "lower file", file="a.xlsx", sheet="z"
        ),
        make_roster_entry(
            "80OD007",
            "2026-05-11",
            "higher file",
            file="я.xlsx",
            sheet="a",
            directorate="\xa0",
        ),
        make_roster_entry("80OD007", None, "undated", file="яя.xlsx"),
        *(
            make_roster_entry("80OD003", None, user)
            for user in ("only undated", "undated too")
        ),
        *(
            make_roster_entry("80OD009", "2026-01-01", user, grade="LOJİSTİK")
            for user in ("idle first", "idle last")
        ),
        make_roster_entry("80OD004", None, "undated"),
        make_roster_entry("80OD004", "2036-01-01", None),
    ]


def admin_edits():
    duplicate_edit = make_edit(
        "limit",
        "80 od 010",
        {"monthly_limit_liters": "1\xa0200,505", "note": "kept", "unlimited": 2.5},
    )
    return [
        duplicate_edit,
        duplicate_edit,
        make_edit(
            "limit",
            "80OD010",
            {
                "combined_limit_liters": "yok",
                "monthly_limit_liters": 5,
                "group_name": 1.0,
            },
        ),
        make_edit(
            "limit",
            "80OD009",
            {"note": None, "unlimited": "2", "cards_limit_liters": 1e30},
        ),
        make_edit(
            "limit",
            "80OD011",
            '{"unlimited": 0.0, "turpak_limit_liters": 12.50, "limit_mode": false, "note": 1.50}',
        ),
        make_edit("limit", "80OD012", '{"unlimited": true} trailing'),
        make_edit("limit", "80OD013", {}),
        make_edit("limit", None, {"unlimited": True}),
        make_edit("comment", "80OD003", {"comment": "gone"}, "2026-05-01 10:00:00"),
        make_edit("comment", "80OD003", {"comment": " \xa0"}, "2026-05-02 10:00:00"),
        make_edit(
            "comment",
            "80od003",
            {"comment": "again", "year_month": " 2026-05"},
            "2026-05-04 10:00:00",
        ),
        make_edit(
            "comment",
            "80OD003",
            {"comment": "\tlast ", "year_month": None},
            "2026-05-03 10:00:00",
        ),
        *(
            make_edit("comment", "80OD003", {"comment": comment})
            for comment in (None, 5, True, ["x"], "x" * 4001)
        ),
        *(
            make_edit("comment", "80OD003", {"comment": "x", "year_month": month})
            for month in ("2026-13", 202605, "2026-5")
        ),
        make_edit(
            "comment", "80OD004", {"comment": "\N{FUEL PUMP}\N{DELIVERY TRUCK}" * 2000}
        ),
        make_edit("comment", "80OD004", "[]"),
        make_edit("other", "80OD004", {}),
    ]


def turpak_sales():
    totals = (
        "1.234,56",
        "1,234.56",
        "1,2.3,4",
        "+.5",
        "5.",
        "1e3",
        "NaN",
        "-0,00005",
        "9" * 20,
        "1\xa02",
        "1-2",
        "٣",
    )
    timestamps = (
        "2026-03-08T02:30:00.999999Z",
        "2026-05-10T08:00:00.1234567",
        "2026-05-10 08:00",
        "29.02.2026",
        "10.05.2026 24:00",
        "2026-05-10T08:00:00+03:00",
        "\xa010.05.2026 08:00\t",
        "2014-01-05",
        " ",
    )
    plates = ("6 ab-101", "000a", "007", "0", "1ж", "-\t1A", "\xa033ı1", None)
    near_midnight_fields = {"license_plate_nr": "80 tk 1"}
    return [
        *(
            make_pump_sale(total=total, unit_price="0,33335", volume="1.0005")
            for total in totals
        ),
        *(
            make_pump_sale(begin=timestamp, sale_end="2026-05-11")
            for timestamp in timestamps
        ),
        *(
            make_pump_sale(
                license_plate_nr=plate, id_unit_code=" -12.00 ", product_name="???"
            )
            for plate in plates
        ),
        make_pump_sale("moved", "2026-04-30T23:00:00", group_name="#TSM BINEK ARAC"),
        make_pump_sale("moved", "2026-05-01T01:00:00", "41"),
        make_pump_sale(" moved", volume="9" * 10, unit_price="1"),
        make_pump_sale("", "", None, station_code=""),
        make_pump_sale(None, None, "", station_code=None),
        make_pump_sale(day="2026-05-28"),
        make_pump_sale("tie-early", "2026-05-10T23:50:00", **near_midnight_fields),
        make_pump_sale("tie-twin", "2026-05-10T23:50:00", **near_midnight_fields),
        make_pump_sale("tie-late", "2026-05-11T00:10:00", **near_midnight_fields),
        make_pump_sale("refund", "2026-05-11T00:00:00", "-1", **near_midnight_fields),
    ]


def _shell_responses():
    soap_fault = "<s:Fault><faultstring>made-up failure</faultstring></s:Fault>"
    inner_xml = f"<Root><ProcessResult> inner </ProcessResult>{make_xml_sale(VOLUME='41')}</Root>"
    duplicate_response = make_shell_response(
        make_xml_sale(CARD_NO="12.0", DEALER_NAME=" A & <B> "),
        make_xml_sale(CARD_NO="12", DEALER_NAME="A & <B>"),
    )
    return [
        duplicate_response,
        duplicate_response,
        make_shell_response(
            make_xml_sale(VOLUME=None, Quantity="7"),
            make_xml_sale(VOLUME="1.234,5678", Plate_Cd="80od001"),
        ),
        make_shell_response(
            '<s:salestransactioninfo kind="a>b"><Date>27.05.2026</Date><!-- <Fault/> --><plateno>8&#48;OD001</plateno>'
            "<Liter>5</Liter><LITER>6</LITER><RID/><Price><![CDATA[1,5]]></Price></s:salestransactioninfo>"
        ),
        make_shell_response(
            make_xml_sale(
                SALE_DATE=DST_GAP_TIMESTAMP,
                PLATE_NO="80OD001",
                VOLUME="40.005",
                PRODUCT="motorİn",
                SALE_AMOUNT="10",
                DEALER_NAME="x",
            )
        ),
        make_shell_response(
            make_xml_sale(VOLUME="0.0004"),
            make_xml_sale(PLATE_NO="-"),
            make_xml_sale(SALE_DATE="2026-05-28T18:00:01"),
        ),
        make_shell_response(escape(inner_xml)),
        make_shell_response(
            escape(f"<OuterResult>{escape(inner_xml)}</OuterResult>"),
            feed="shell_online",
        ),
        make_shell_response(escape("<Root><unclosed></Root>")),
        make_shell_response(escape("<Fault/>")),
        make_shell_response(make_xml_sale(), soap_fault, fetched="2026-06-02 10:00:00"),
        make_shell_response(
            make_xml_sale(), status=None, fetched="2026-06-03 10:00:00"
        ),
        make_shell_response(make_xml_sale(), status=400, fetched="2020-01-01 00:00:00"),
        make_shell_response("nothing to report", status=399),
        make_response("shell_sales", "<a/><b/>", fetched="2026-06-01 10:00:00"),
        make_response("unknown", "{}"),
    ]


def _json_responses():
    api_fields = '"date": "2026-05-28T18:00:00", "quantity": "", "totalQuantity": 30.0'
    flat_fields = '"Alim_Tarihi": "27.05.2026 10:00", "PlakaNo": "80OD001", "Litre": 1.50, "Fatura_Toplam_Tutari": 9'
    nested_json = f"""{{"rows": "none", "customers": [null, {{"fleetGroups": null}}, {{"fleetGroups": [
        {{"name": "İş \\"A\\"", "fleetId": 7.50, "viuList": [{{"plate": "80OD002", "cardNo": 123456789012.0,
          "transactions": [3, {{{api_fields}}}, {{{api_fields}, "plate": null}}, {{{api_fields}, "cardNo": "", "rrpid": 1e3}}]}}]}}]}}]}}"""
    single_line_json = " ".join(nested_json.split())
    return [
        petrol_response(nested_json),
        petrol_response(json.dumps(single_line_json.replace("30.0", "31.0"))),
        petrol_response(
            json.dumps(json.dumps(single_line_json.replace("30.0", "32.0"))[1:-1]),
            '{"responseMessage": "BAŞARISIZ"}',
        ),
        petrol_response(
            f'[{{{flat_fields}}}, "{{}}", [], {{{flat_fields}, "FisNo": 2, "KDVli_Toplam_Tutari": null}}]'
        ),
        petrol_response(
            f'{{"items": [{{"PlakaNo": "x"}}], "data": [{{{flat_fields}, "Litre": 2, "FisNo": true}}]}}'
        ),
        petrol_response(f'[{{"PlakaNo": "x"}}, {{{api_fields}, "plate": "80OD003"}}]'),
        petrol_response(
            '[{"PlakaNo": "", "Alim_Tarihi": "2026-05-01"}, {"plate": "x", "date": "2026-05-01"}]'
        ),
        *map(
            petrol_response,
            (
                "12.0",
                "true",
                '"\\"text\\""',
                '" "',
                '"[1] x"',
                "\"{'a': 1}\"",
                '"[01]"',
                '"[NaN]"',
            ),
        ),
        petrol_response("[]", '{"responseCode": 0}'),
        petrol_response("[]", "null"),
        make_turpak_response(
            {"id": 5.0, "total": 9}, {"id": " "}, {"id": 5.0, "saleBegin": "2026-01-01"}
        ),
        make_turpak_response(
            {
                "saleId": "other names",
                "saleBegin": None,
                "date": "01.05.2026",
                "volume": "",
                "liters": 3,
            }
        ),
        *(
            make_response("turpak", body)
            for body in (
                '{"salesList": "[]"}',
                '{"salesList": {}}',
                "[{}]",
                "{} {}",
                "{}]",
                None,
            )
        ),
    ]


def api_responses():
    return _shell_responses() + _json_responses()


def inbox_files():
    just_before_noon = datetime(2026, 5, 9, 11, 59, 59, 700000)
    russian_rows = [
        [],
        [
            "Date",
            "Номерной знак",
            None,
            "#Н/Д",
            "Общий литр (л)",
            "Номер карты",
            "Номерной знак",
        ],
        [
            just_before_noon,
            " ",
            None,
            " 80 od 1 ",
            10.5,
            12345678901234567890,
            "ignored",
        ],
        [just_before_noon, None, None, "Нет данных", 11],
        ["", None],
        ["01.01.2020", "80OD001", None, None, "12,5", *[None] * 25, "far right"],
    ]
    turkish_rows = [
        [" İşlem Tarihi ", "İstasyon Adı", "Plaka", "Miktar (LT)", "Tutar (TL)"],
        [just_before_noon, "Kuzey", "80OD001", 5, 9],
    ]
    export_workbook = make_workbook({"cover": [["x"]], "items": russian_rows})
    roster_rows = [
        ["Plaka"],
        ["PLAKA", " Пользователь  /\nKULLANICI", "Scala", "Грейд"],
        ["80 od 1", None, " B ", "C"],
        ["-", "x"],
        ["80OD1"],
    ]
    upload_csv = 'Plate;Litres;PLATE;Total;"a,b,c,d,e,f"\r\n\r\n'
    upload_csv += (
        'x;40 L;80od1;₺ 1.200,5;"two\r\nlines, ""quoted"""\r\n;1\r\n x ;4"5;80OD1;;'
    )
    duplicate_sale_csv = "Date,Plaka,Miktar,Tutar,Ürün,Station,Card\n"
    duplicate_sale_csv += (
        f"{DST_GAP_TIMESTAMP},80OD001,40.004,10,Motorin,north gate,77\n" * 2
    )
    columnar_json = '{"PlakaNo": ["80OD001", null], "Litre": [1.50, 2], "Alim_Tarihi": ["2026-05-01", ""], "": [1, 2]}'
    return [
        make_inbox_file(
            "shell_export", "russian.xlsx", export_workbook, "2026-06-01 10:00:00"
        ),
        make_inbox_file(
            "shell_export", "again.xlsx", export_workbook, "2026-06-01 10:00:00"
        ),
        make_inbox_file(
            "shell_export",
            "turkish.XLSX",
            make_workbook({"items": turkish_rows}),
            "2026-06-02 09:00:00",
        ),
        make_inbox_file(
            "shell_export",
            "partly turkish.xlsx",
            make_workbook({"items": [row[:4] for row in turkish_rows]}),
        ),
        make_inbox_file(
            "shell_export",
            "no sheet.xlsx",
            make_workbook({"Items": russian_rows}),
            "2026-06-03 09:00:00",
        ),
        make_inbox_file("shell_export", "cut short.xlsx", export_workbook[:-30]),
        make_inbox_file("shell_upload", "quotes.csv", "\n" + upload_csv),
        make_inbox_file(
            "shell_upload", "twin.csv", duplicate_sale_csv.encode("cp1254")
        ),
        make_inbox_file(
            "shell_upload", "latin.csv", b"Plaka|Qty|Site\n80OD1|3|Caf\xe9 \x81\xfe"
        ),
        make_inbox_file(
            "shell_upload",
            "euro.csv",
            "Plaka\tQty\tSite\n80OD1\t3\t€ Ğ “x”".encode("cp1254"),
        ),
        make_inbox_file("shell_upload", "header only.csv", "nothing useful"),
        make_inbox_file("shell_upload", "no litres.csv", "Plaka\n80OD1"),
        make_inbox_file(
            "shell_upload",
            "gaps.xlsx",
            make_workbook({"first": russian_rows, "second": turkish_rows}),
        ),
        make_inbox_file("shell_upload", "csv", duplicate_sale_csv),
        make_inbox_file("petrol_export", "columns.json", columnar_json),
        make_inbox_file(
            "petrol_export", "ragged.JSON", '{"a": ["x"], "b": ["y", "z"]}'
        ),
        make_inbox_file("petrol_export", "records.json", '[{"a": 1}, 5, {"b": "007"}]'),
        make_inbox_file("petrol_export", "scalar.json", "5", "2026-07-01 00:00:00"),
        make_inbox_file("petrol_export", "twice.csv", "a,a,,b\n1,2,3\n1,2,3,4,5\n"),
        make_inbox_file(
            "petrol_export", "not utf-8.csv", "PlakaNo\nŞ".encode("cp1254")
        ),
        make_inbox_file(
            "limits",
            "list.csv",
            "\N{ZERO WIDTH NO-BREAK SPACE}plate,note,unlimited\n80OD009,,\n80od14,x,Да\n,y,1\n",
        ),
        make_inbox_file("limits", "list.json", '[{"plate": "80OD015"}]'),
        make_inbox_file(
            "roster",
            "a 01.05.2026 b 02.05.2026.xlsx",
            make_workbook({"other": roster_rows, MAIN_SHEET: roster_rows}),
        ),
        make_inbox_file(
            "roster",
            "undated.xlsx",
            make_workbook({"Подменные Yedekler": [["Plaka"], ["80OD2"], ["Plaka"]]}),
        ),
        make_inbox_file(
            "roster",
            "impossible 31.02.2026.xlsx",
            make_workbook({MAIN_SHEET: roster_rows}),
        ),
    ]


def tank_reports():
    base_report_id = 10**9
    locations = (
        {"a": [{"b": f"near {GEOFENCE_NAME.replace('АЗС', 'азс')}"}]},
        {GEOFENCE_NAME: "only a key"},
        GEOFENCE_NAME.upper(),
        GEOFENCE_NAME.replace("ist", "İst"),
        GEOFENCE_NAME.replace("st", "\N{LATIN SMALL LIGATURE ST}"),
        f'"{GEOFENCE_NAME}"\n',
        GEOFENCE_NAME.split(" / "),
        f'["{GEOFENCE_NAME}"'.encode(),
    )
    levels = (
        b"19.995",
        b"20",
        b"39.990",
        b"1e2",
        "70 %",
        "99999",
        " ",
        {"t": "", "v": 0},
        {"x": "5"},
        [["1"], [], None, {"n": 2}],
    )
    child_rows = [
        make_refill_row("80TK1 DUMP TRUCK", {"t": "21:00", "v": 1}),
        make_refill_row("80TK1", "21:00:00", None),
        make_refill_row(
            "80-tk-1 _ X_Y", [{"t": " 10.05.2026"}, "", [{"text": "21:40"}]]
        ),
        make_refill_row("080TK1", "21:40:01"),
        make_refill_row("_TYPE"),
        make_refill_row("80TK2", {"v": 1778389200}),
        make_refill_row("80TK2", "2026-05-10 05:00:00"),
        None,
        {"c": None},
    ]
    rows = [
        {
            "d": 1,
            "c": make_cells({"t": "x10.04.2026 (10.05.2026)"}),
            "subrows": child_rows,
        },
        {
            "d": 1,
            "c": make_cells("31.02.2026"),
            "subrows": [make_refill_row("80TK2 10.05.2026", "05:00")],
        },
        {
            "d": 1,
            "c": make_cells("no date"),
            "subrows": [make_refill_row("80TK2 07.03.2026", "23:30")],
        },
        make_refill_row("80TK3") | {"subrows": child_rows},
        make_refill_row("80TK3") | {"d": 5, "subrows": []},
        None,
        *(make_refill_row("80TK4", place=location) for location in locations),
        *(
            make_refill_row(
                "80TK5",
                "10.05.2026 06:00",
                level,
                GEOFENCE_NAME,
                "33",
                "own firm",
                "-",
                "surplus",
            )
            for level in levels
        ),
    ]
    owner_rows = [
        {"c": make_cells("80TK5_X", "10.05.2026 06:00:00", "-----", "at that time")},
        {
            "c": make_cells("80TK5", "soon", "any", "time"),
            "subrows": [{"c": make_cells("80TK5", "", "child", "child")}],
            "d": 1,
        },
        {"c": make_cells("80TK4", None, None, " last ")},
        {"c": make_cells("80TK4", None, " ", "")},
    ]
    return [
        make_report_table(
            base_report_id,
            rows,
            (
                GROUPING_HEADER,
                TIME_HEADER,
                LOCATION_HEADER,
                *LEVEL_HEADERS,
                FIRM_HEADER,
                DEPARTMENT_HEADER,
            ),
            1,
            table_label="",
        ),
        make_report_table(
            base_report_id,
            rows,
            (
                GROUPING_HEADER,
                TIME_HEADER,
                LOCATION_HEADER,
                *LEVEL_HEADERS,
                LOCATION_HEADER,
                None,
            ),
            2,
            table_name="equally good",
        ),
        make_report_table(
            base_report_id,
            owner_rows,
            (GROUPING_HEADER, TIME_HEADER, FIRM_HEADER, DEPARTMENT_HEADER),
            0,
        ),
        make_report_table(base_report_id + 1, [make_refill_row(place="elsewhere")]),
        make_report_table(base_report_id + 2, []),
        make_report_table(base_report_id + 2, rows, None, 1),
        make_report_table(base_report_id + 3, [make_refill_row("")], day="2026-03-08"),
    ]


def tracker_units():
    return [
        make_tracker_unit("80 TK 1_A", brand="older loose", vehicle_type="N/A"),
        make_tracker_unit("80tk1", brand="newer loose", vehicle_type="x"),
        make_tracker_unit("x", registration_plate="80 TK 1", brand="replaces older"),
        make_tracker_unit("80TK5 CRANE", brand="-")
        | {"profile": [None, {"n": " brand", "v": "too late"}, {"n": None, "v": "x"}]},
        make_tracker_unit("_ONLY TYPE", Brand="wrong case"),
        make_tracker_unit("нет данных"),
        make_tracker_unit("--_X"),
        make_tracker_unit(None, registration_plate=None),
    ]


ODD_ROWS = {
    builder.__name__: builder
    for builder in (
        fuel_events,
        vehicle_limits,
        driver_roster,
        admin_edits,
        turpak_sales,
    )
    + (api_responses, inbox_files, tank_reports, tracker_units)
}
