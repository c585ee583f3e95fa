"""Brute-force reference implementation that processes telematics reports row by row."""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache

from fleetfuel.plans.archive_sql import TURPAK_ARCHIVE_LOAD
from fleetfuel.sources.reports import (
    DEPARTMENT_HEADER,
    FIRM_HEADER,
    GROUPING_HEADER,
    LEVEL_HEADERS,
    LOCATION_HEADER,
    TIME_HEADER,
)
from tests.brute_force import values as v

GEOFENCE_NAME = "Yakıt istasyon / АЗС"
FUEL_LEVEL_COLUMN = "fuel_level_before_filling_pct"


def _group_by(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def _leaves(parsed):
    if isinstance(parsed, list):
        return [leaf for item in parsed for leaf in _leaves(item)] or [None]
    return [None if parsed is v.MALFORMED else parsed]


def _get_first_nonempty(leaf, keys):
    return next(filter(None, (v.as_text(leaf.get(key)) for key in keys.split())), "")


def value(cell):
    parsed = v.load_json(cell)
    if parsed is None or parsed is v.MALFORMED:
        return None
    to_json = v.as_text if isinstance(parsed, list) else lambda _: cell
    return " | ".join(
        (
            _get_first_nonempty(leaf, "t text name n v y") or to_json(leaf)
            if isinstance(leaf, dict)
            else v.as_text(leaf) or ""
        )
        for leaf in _leaves(parsed)
    )


def get_display_text(cell):
    texts = (
        (
            _get_first_nonempty(leaf, "t text name n")
            if isinstance(leaf, dict)
            else v.as_text(leaf)
        )
        for leaf in _leaves(v.load_json(cell))
    )
    return " ".join(filter(None, map(v.trim, texts)))


def _mentions_geofence(cell):
    queue = [v.load_json(cell)]
    for item in queue:
        queue += (
            item.values()
            if isinstance(item, dict)
            else item if isinstance(item, list) else []
        )
    return any(
        GEOFENCE_NAME.casefold() in item.casefold()
        for item in queue
        if type(item) is str
    )


def _extract_date(text):
    return next(
        iter(re.findall(r"(?<!\w)[0-9]{2}\.[0-9]{2}\.[0-9]{4}(?!\w)", text or "")), None
    )


def _parse_local_time(text):
    timestamp = v.parse_timestamp(text) if re.match(r"..\...\..... ", text) else None
    return timestamp and timestamp + timedelta(hours=3)


def split_label(label):
    plate, *type_parts = re.split(
        "_" if "_" in v.trim(label) else r"\s", v.trim(label), maxsplit=1
    )
    return plate.strip(), "".join(type_parts).strip()


def _map_cells_by_header(table, cells):
    padded = [*(cells or []), *[None] * len(table["headers"] or [])]
    return dict(reversed(list(zip(table["headers"] or [], padded))))


@cache
def expand_report_rows(sample):
    rows = []
    for table in sample.rows("tank_reports"):
        flat_rows = []
        for top_row in table["top_rows"] or []:
            top_row = top_row or dict.fromkeys(("d", "c", "subrows"))
            grouping = value(
                _map_cells_by_header(table, top_row["c"]).get(GROUPING_HEADER)
            )
            is_child = (top_row["d"] or 0) > 0 and bool(top_row["subrows"])
            parent = {
                "is_child": is_child,
                "parent_grouping": grouping,
                "parent_date": _extract_date(grouping),
            }
            flat_rows += [
                parent | {"cells": row and row["c"]}
                for row in (top_row["subrows"] if is_child else [top_row])
            ]
        rows += [
            table
            | row
            | {"row_no": row_no, "under": _map_cells_by_header(table, row["cells"])}
            for row_no, row in enumerate(flat_rows, 1)
        ]
    return rows


def report_cell_values(sample):
    return [
        row
        | {
            "column_no": column_no,
            "header_text": header,
            "cell_value": value(cell),
            "display_text": get_display_text(cell),
        }
        for row in expand_report_rows(sample)
        for column_no, header in enumerate(row["headers"] or [], 1)
        for cell in (row["cells"] or [])[column_no - 1 : column_no] or [None]
    ]


def geofence_filter(sample):
    rows = [
        row
        for row in expand_report_rows(sample)
        if _mentions_geofence(row["under"].get(LOCATION_HEADER))
    ]
    return [
        row
        | {
            "filling_source": GEOFENCE_NAME,
            "place": value(row["under"][LOCATION_HEADER]),
        }
        for row in rows
    ]


def select_report_table(sample):
    hit_counts = Counter(
        (row["report_id"], row["table_index"]) for row in geofence_filter(sample)
    )
    reports = []
    for (report_id,), tables in _group_by(
        sample.rows("tank_reports"), "report_id"
    ).items():
        candidates = [
            table | {"hits": hit_counts[report_id, table["table_index"]]}
            for table in tables
            if table["top_rows"]
            and {GROUPING_HEADER, TIME_HEADER, LOCATION_HEADER}
            <= set(table["headers"] or [])
            and set(LEVEL_HEADERS) & set(table["headers"])
        ]
        best_table = max(
            candidates,
            key=lambda table: (table["hits"], -table["table_index"]),
            default=None,
        )
        report = {
            "status": "no_zone" if best_table else "no_table",
            "table_index": None,
            "source_report_name": None,
            "hits": 0,
        }
        if best_table and best_table["hits"]:
            name = (
                best_table["table_label"]
                or best_table["table_name"]
                or f"table_{best_table['table_index']}"
            )
            report = best_table | {"status": "ok", "source_report_name": name}
        reports.append(tables[0] | report | {"candidates": len(candidates)})
    return reports


@cache
def _get_geofence_rows(sample):
    selected_tables = {
        (report["report_id"], report["table_index"]): report
        for report in select_report_table(sample)
    }
    rows = []
    for row in geofence_filter(sample):
        if report := selected_tables.get((row["report_id"], row["table_index"])):
            grouping = value(row["under"][GROUPING_HEADER])
            time_text = get_display_text(row["under"][TIME_HEADER])
            level_text = next(
                filter(
                    None, (value(row["under"].get(header)) for header in LEVEL_HEADERS)
                ),
                "",
            )
            numbers = re.findall(r"-?[0-9]+(?:\.[0-9]+)?", level_text.replace(",", "."))
            level = v.decimal([*numbers, ""][0], 6, 2)
            risk_bands = ("критично", "низкий остаток", "норма", "высокий остаток")
            parsed = {
                "source_row_number": row["row_no"],
                "source_table_index": row["table_index"],
                "source_report_name": report["source_report_name"],
                "event_datetime": _parse_local_time(time_text)
                or (
                    _parse_local_time(
                        f"{row['parent_date'] or _extract_date(grouping)} {time_text}"
                    )
                    if time_text
                    else None
                ),
                FUEL_LEVEL_COLUMN: level,
                "risk_zone": (
                    "нет данных"
                    if level is None
                    else risk_bands[
                        sum(level >= threshold for threshold in (20, 40, 70))
                    ]
                ),
            }
            rows.append(
                row
                | parsed
                | dict(zip(("gos_number", "vehicle_type"), split_label(grouping)))
            )
    return rows


def parse_tank_fills(sample):
    return [
        row
        for row in _get_geofence_rows(sample)
        if row["gos_number"] and row["event_datetime"]
    ]


def rejected_refills(sample):
    reports = [
        report for report in select_report_table(sample) if report["status"] != "ok"
    ]
    rows = [
        row
        for row in _get_geofence_rows(sample)
        if not (row["gos_number"] and row["event_datetime"])
    ]
    return [
        report | {"source_row_number": 0, "reason": report["status"], "cells": None}
        for report in reports
    ] + [
        row | {"reason": "no_time" if row["gos_number"] else "no_plate"} for row in rows
    ]


def _count_by_risk_band(refills):
    non_null_levels = [
        row[FUEL_LEVEL_COLUMN] for row in refills if row[FUEL_LEVEL_COLUMN] is not None
    ]
    return {
        "refills": len(refills),
        "machines": len({row["gos_number"] for row in refills}),
        "critical": sum(level < 20 for level in non_null_levels),
        "low": sum(20 <= level < 40 for level in non_null_levels),
        "no_data": len(refills) - len(non_null_levels),
        "mean_level_pct": (
            float(sum(non_null_levels)) / len(non_null_levels)
            if non_null_levels
            else None
        ),
    }


def risk_zone_counts(sample):
    refills_by_report = _group_by(parse_tank_fills(sample), "report_id")
    return [
        report | _count_by_risk_band(refills_by_report[report["report_id"],])
        for report in select_report_table(sample)
        if report["status"] == "ok"
    ]


def pivot_unit_properties(sample):
    units_by_plate = {}
    for unit in sorted(sample.rows("tracker_units"), key=lambda unit: unit["unit_id"]):
        entries = [
            entry
            for block in ("pflds", "profile", "flds", "aflds")
            for entry in unit[block] or []
            if entry
        ]
        properties = defaultdict(
            str,
            {
                v.trim(entry["n"]): v.real_value(entry["v"])
                for entry in reversed(entries)
            },
        )
        label = v.real_value(unit["nm"])
        if plate := v.real_value(
            properties["registration_plate"] or split_label(label)[0] or label
        ):
            row = {
                "gos_number": plate,
                "unit_id": unit["unit_id"],
                "firm": properties["brand"],
                "department": properties["vehicle_type"],
            }
            units_by_plate[plate] = (
                units_by_plate.get(plate, {"first_unit_id": unit["unit_id"]}) | row
            )
    return list(units_by_plate.values())


def unit_lookup_join(sample):
    def normalize_plate(plate):
        return "".join(re.findall("[0-9A-ZА-ЯЁ]", plate.upper()))

    units = sorted(
        pivot_unit_properties(sample), key=lambda unit: -unit["first_unit_id"]
    )
    exact_lookup = {
        unit["gos_number"]: unit | {"match_kind": "exact"} for unit in units
    }
    normalized_lookup = {
        normalize_plate(unit["gos_number"]): unit | {"match_kind": "loose"}
        for unit in units
    }
    no_match = {"match_kind": "none", "unit_id": None, "firm": None, "department": None}
    return [
        (
            exact_lookup.get(plate)
            or normalized_lookup.get(normalize_plate(plate), no_match)
        )
        | {"gos_number": plate, "refills": count}
        for plate, count in Counter(
            row["gos_number"] for row in parse_tank_fills(sample)
        ).items()
    ]


def report_metadata_join(sample):
    owners = {}
    for table in sorted(
        sample.rows("tank_reports"), key=lambda table: table["table_index"]
    ):
        if {GROUPING_HEADER, TIME_HEADER, FIRM_HEADER, DEPARTMENT_HEADER} <= set(
            table["headers"] or []
        ):
            for top_row in filter(None, table["top_rows"] or []):
                texts = {
                    header: v.trim(value(cell))
                    for header, cell in _map_cells_by_header(
                        table, top_row["c"]
                    ).items()
                }
                if texts[FIRM_HEADER] or texts[DEPARTMENT_HEADER]:
                    join_key = (
                        table["report_id"],
                        split_label(texts[GROUPING_HEADER])[0],
                    )
                    owner = {
                        "firm": texts[FIRM_HEADER],
                        "department": texts[DEPARTMENT_HEADER],
                    }
                    owners[join_key] = owner | {"match_kind": "plate"}
                    owners[join_key, _parse_local_time(texts[TIME_HEADER])] = owner | {
                        "match_kind": "time"
                    }

    def get_owner(row):
        join_key = (row["report_id"], row["gos_number"])
        no_match = {"match_kind": "none", "firm": None, "department": None}
        return owners.get((join_key, row["event_datetime"])) or owners.get(
            join_key, no_match
        )

    return [row | get_owner(row) for row in parse_tank_fills(sample)]


def export_tank_ranking(sample):
    units_by_plate = {unit["gos_number"]: unit for unit in unit_lookup_join(sample)}

    def coalesce_owner_field(row, column, header):
        candidates = (
            units_by_plate[row["gos_number"]][column],
            row[column],
            value(row["under"].get(header)),
        )
        return next(filter(None, map(v.real_value, candidates)), "-----")

    def tank_level_sort_key(row):
        return (
            row[FUEL_LEVEL_COLUMN] is None,
            row[FUEL_LEVEL_COLUMN] or 0,
            row["source_row_number"],
        )

    return [
        row
        | {
            "rank_no": rank,
            "firm": coalesce_owner_field(row, "firm", FIRM_HEADER),
            "department": coalesce_owner_field(row, "department", DEPARTMENT_HEADER),
        }
        for _, refills in sorted(
            _group_by(report_metadata_join(sample), "report_id").items()
        )
        for rank, row in enumerate(sorted(refills, key=tank_level_sort_key), 1)
    ]


def tank_mart_load(sample):
    latest_by_key = {
        (row["event_datetime"], row["gos_number"]): row
        for row in export_tank_ranking(sample)
    }
    return [
        row | {"event_date": time.date(), "event_time": f"{time:%H:%M:%S}"}
        for (time, _), row in latest_by_key.items()
    ]


def tank_risk_by_owner(sample):
    mart = [
        row | {"year_month": f"{row['event_date']:%Y-%m}"}
        for row in tank_mart_load(sample)
    ]
    return [
        refills[0] | _count_by_risk_band(refills)
        for refills in _group_by(mart, "year_month", "firm", "department").values()
    ]


def refill_sale_match(sample):
    archive = [
        sale | {"clean": v.plate(sale["plate"])}
        for sale in sample.sql(TURPAK_ARCHIVE_LOAD)
    ]
    sales_by_plate = _group_by(
        [sale for sale in archive if sale["clean"] and (sale["liters"] or 0) > 0],
        "clean",
    )
    matches = []
    for plate, refill_time in _group_by(
        parse_tank_fills(sample), "gos_number", "event_datetime"
    ):
        candidates = [
            {
                "sale_seq": sale["ingest_seq"],
                "sale_dt": sale["event_dt"],
                "gap_seconds": int((sale["event_dt"] - refill_time).total_seconds()),
                "liters": sale["liters"],
            }
            for sale in sales_by_plate[v.plate(plate),]
            if abs(sale["event_dt"] - refill_time) <= timedelta(minutes=30)
        ]
        no_match = dict.fromkeys(("sale_seq", "sale_dt", "gap_seconds", "liters"))
        nearest_sale = min(
            candidates,
            key=lambda sale: (
                abs(sale["gap_seconds"]),
                sale["sale_dt"],
                sale["sale_seq"],
            ),
            default=no_match,
        )
        matches.append(
            nearest_sale | {"gos_number": plate, "event_datetime": refill_time}
        )
    return matches
