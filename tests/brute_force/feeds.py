"""Brute-force reference implementation that processes provider responses one at a time."""

import re
from collections import Counter
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from fleetfuel.plans import alerts_sql, archive_sql, maintenance_sql, usage_sql
from fleetfuel.sources import field_names as names
from tests.brute_force import values as v
from tests.support import NOW

MONTH_START = datetime(2026, 5, 1)
SOURCE_BY_FEED = {"shell_sales": "shell_excel", "petrol": "petrol", "turpak": "turpak"}
DECIMAL_COLUMNS = {
    "liters": (12, 3),
    "unit_price_try": (12, 4),
    "amount_try": (14, 2),
    "discount_try": (14, 2),
    "odometer": (14, 2),
}
TEXT_COLUMNS = """external_id fuel_type_raw station_code station_name station_city receipt_no card_no card_type group_name
    sale_type department_code""".split()
# Layout -> (source, prefix for hash-based keys, columns to hash).
EVENT_KEY_SPECS = {
    "shell": (
        "shell_excel",
        "shell:",
        "event_dt plate fuel_type_raw liters amount_try station_name card_no",
    ),
    "flat": (
        "petrol",
        "petrol_hash:",
        "event_dt plate liters amount_try receipt_no station_name",
    ),
    "api": (
        "petrol",
        "petrol_api_hash:",
        "event_dt plate fuel_type_raw liters amount_try station_code receipt_no",
    ),
    "turpak": (
        "turpak",
        "turpak_hash:",
        "event_dt plate liters amount_try station_code group_name",
    ),
}


@dataclass
class DecodedResponse:
    failure: str | None = None
    sales: list = field(default_factory=list)
    process_result: str = ""
    payload: object = None
    shape: str = "list"
    fault: tuple = ()


def event(raw, layout, **lineage):
    source, prefix, hash_columns = EVENT_KEY_SPECS[layout]
    row = {name: v.trim(raw.get(name)) for name in TEXT_COLUMNS} | lineage
    for name, spec in DECIMAL_COLUMNS.items():
        row[name] = v.decimal(
            v.strip_grouping_separators(raw.get(name)), *spec
        ) or v.decimal("0", *spec)
    row |= {
        "source": source,
        "event_dt": v.parse_timestamp(raw.get("event_dt")),
        "plate": v.plate(raw.get("plate")),
    }
    row["year_month"] = str(row["event_dt"])[:7]
    row["fuel_type_norm"] = (
        "diesel" if layout == "turpak" else v.classify_feed_fuel(row["fuel_type_raw"])
    )
    if layout == "shell":
        row["card_no"] = row["card_no"].removesuffix(".0")
    external_id = layout != "shell" and row["external_id"]
    row["event_key"] = (
        f"{source}:{external_id}"
        if external_id
        else prefix + v.digest(row, hash_columns)
    )
    violations = {
        "no_time": not row["event_dt"],
        "no_plate": not row["plate"],
        "no_liters": row["liters"] <= 0,
    }
    return row | {
        "reason": next(
            (reason for reason, applies in violations.items() if applies), None
        )
    }


def _decode_xml(body):
    def get_text(node):
        return "".join(
            part.data for part in node.childNodes if isinstance(part, minidom.Text)
        ).strip()

    try:
        nodes = minidom.parseString(body or "").getElementsByTagName("*")
    except ExpatError:
        return DecodedResponse("bad_xml")

    def find_nodes(pattern):
        return [node for node in nodes if re.fullmatch(pattern, node.localName)]

    if find_nodes("Fault"):
        fault_fields = {
            node.localName: get_text(node)
            for node in reversed(find_nodes("Fault")[0].childNodes)
        }
        return DecodedResponse(
            "fault",
            fault=(fault_fields.get("faultcode"), fault_fields.get("faultstring")),
        )
    sales = [
        [
            (child.localName, get_text(child))
            for child in node.childNodes
            if isinstance(child, minidom.Element)
        ]
        for node in find_nodes(
            "(?i)salestransactioninfo(_with_rid)?|shell2custresponseofonlinetrn"
        )
    ]
    result_text = [*map(get_text, find_nodes("(?i).*result")), ""][0]
    decoded = (
        _decode_xml(result_text)
        if not sales and result_text[:1] == "<"
        else DecodedResponse(sales=sales)
    )
    decoded.process_result = ["", *map(get_text, find_nodes("(?i)processresult"))][
        -1
    ] or decoded.process_result
    return decoded


def _get_child_objects(parent, key):
    return (
        [item for item in parent[key] if isinstance(item, dict)]
        if isinstance(parent.get(key), list)
        else []
    )


def _decode_petrol_sales(payload):
    root = {"list": payload} | (payload if isinstance(payload, dict) else {})
    for shape in (
        "list",
        "purchaseInfoList",
        "salesList",
        "rows",
        "data",
        "items",
        "transactions",
    ):
        if isinstance(root.get(shape), list):
            return DecodedResponse(
                sales=_get_child_objects(root, shape), payload=payload, shape=shape
            )

    def get_inherited_fields(group, vehicle):
        fields = {key: vehicle.get(key) for key in ("plate", "viuId", "cardNo")}
        fields |= {"fleetGroupName": group.get("name"), "fleetId": group.get("fleetId")}
        return {key: "" if value is None else value for key, value in fields.items()}

    sales = [
        get_inherited_fields(group, vehicle) | sale
        for customer in _get_child_objects(root, "customers")
        for group in _get_child_objects(customer, "fleetGroups")
        for vehicle in _get_child_objects(group, "viuList")
        for sale in _get_child_objects(vehicle, "transactions")
    ]
    return DecodedResponse(sales=sales, payload=payload, shape="customers")


def _decode(response):
    if (response["http_status"] or 400) >= 400:
        return DecodedResponse("http_error")
    if response["feed"].startswith("shell"):
        return _decode_xml(response["body"])
    body = v.load_json(response["body"])
    if not isinstance(body, dict):
        return DecodedResponse("bad_json")
    if response["feed"] == "turpak":
        is_valid = isinstance(body.get("salesList"), list | None)
        return (
            DecodedResponse(
                sales=_get_child_objects(body, "salesList"),
                payload=body.get("salesList"),
            )
            if is_valid
            else DecodedResponse("refused")
        )
    status = next(
        filter(None, map(body.get, ("automaticResponseInfo", "AutomaticResponseInfo"))),
        {},
    )
    if v.trim(status.get("responseCode")) != "0000" and not re.search(
        "ba[şs]ar", v.lower(status.get("responseMessage"))
    ):
        return DecodedResponse("refused")
    payload = body.get("jsoN_ReturnData")
    if type(payload) is str:
        text = payload.strip() or "null"
        payload = v.load_json(text)
        if payload is v.MALFORMED:
            payload = v.load_json(v.load_json(f'"{text}"'))
    return (
        DecodedResponse("bad_payload")
        if payload is v.MALFORMED
        else _decode_petrol_sales(payload)
    )


def parse_provider_status(response):
    """Extract the provider code and message from the response body, regardless of HTTP status."""
    status_fields = None, None
    if response["feed"] == "shell_sales":
        decoded = _decode_xml(response["body"])
        status_fields = decoded.fault or (None, decoded.process_result)
    elif response["feed"] == "petrol" and isinstance(
        body := v.load_json(response["body"]), dict
    ):
        status = (
            body.get("automaticResponseInfo") or body.get("AutomaticResponseInfo") or {}
        )
        status_fields = status.get("responseCode"), status.get("responseMessage")
    return dict(
        zip(
            ("provider_code", "provider_message"),
            (v.trim(text) or None for text in status_fields),
        )
    )


def _map_raw_fields(feed, sales):
    """Map raw sale fields to event column names for each layout the feed supports."""
    if feed.startswith("shell"):
        sales = [
            {re.sub(r"[\W_]", "", name.upper()): text for name, text in reversed(sale)}
            for sale in sales
        ]
        available_fields = set().union(*sales)
        field_by_column = {
            column: next(
                (
                    key
                    for name in aliases
                    if (key := name.replace("_", "")) in available_fields
                ),
                None,
            )
            for column, aliases in names.SHELL_XML.items()
        }
        layouts = {
            "shell": {column: [name] for column, name in field_by_column.items()}
        }
    elif feed == "turpak":
        layouts = {
            "turpak": {column: [name] for column, name in names.TURPAK_API.items()}
        }
    else:
        flat_layout = {column: [name] for column, name in names.PETROL_FLAT.items()}
        if not any("KDVli_Toplam_Tutari" in sale for sale in sales):
            flat_layout["amount_try"] = ["Fatura_Toplam_Tutari"]
        layouts = {"flat": flat_layout, "api": names.PETROL_API}

    def coalesce_fields(sale, aliases):
        return next(filter(None, (v.as_text(sale.get(name)) for name in aliases)), None)

    return {
        layout: [
            {
                column: coalesce_fields(sale, aliases)
                for column, aliases in columns.items()
            }
            for sale in sales
        ]
        for layout, columns in layouts.items()
    }


@cache
def responses(sample):
    """Deduplicate responses by ID and attach their decoded fields and normalized events."""
    result = []
    for response in {
        row["response_id"]: row for row in sample.rows("api_responses")
    }.values():
        decoded = (
            _decode(response)
            if response["feed"] in (*SOURCE_BY_FEED, "shell_online")
            else DecodedResponse()
        )
        lineage = {"response_id": response["response_id"], "feed": response["feed"]}
        candidates = [
            [
                event(raw, layout, sale_no=sale_no, **lineage)
                for sale_no, raw in enumerate(sales, 1)
            ]
            for layout, sales in _map_raw_fields(
                response["feed"], decoded.sales
            ).items()
        ]
        fallback = (
            candidates[0]
            if any("PlakaNo" in sale for sale in decoded.sales)
            else candidates[-1]
        )
        events = next(
            (events for events in candidates if filter_valid(events)), fallback
        )
        result.append(response | vars(decoded) | {"events": events})
    return result


def filter_valid(events):
    return [row for row in events if row["reason"] is None]


def get_valid_events(sample, *feeds):
    return [
        row
        for response in responses(sample)
        if response["feed"] in feeds
        for row in filter_valid(response["events"])
    ]


def get_new_events(sample, events, batch_column="response_id", number="sale_no"):
    """Return the first event for each key not already stored, in ingestion order."""

    def ingest_sort_key(row):
        return row[batch_column], row["event_dt"], row["plate"], row[number]

    stored_keys = {row["event_key"] for row in sample.rows("fuel_events")}
    deduplicated = v.first_per_key(
        events, lambda row: row["event_key"], ingest_sort_key
    )
    return sorted(
        (row for row in deduplicated if row["event_key"] not in stored_keys),
        key=ingest_sort_key,
    )


def scan_soap_rows(sample):
    return [
        response
        | {
            "sale_no": sale_no,
            "field_names": [name for name, _ in sale],
            "field_values": [text for _, text in sale],
        }
        for response in responses(sample)
        if response["feed"].startswith("shell")
        for sale_no, sale in enumerate(response["sales"], 1)
    ]


def unwrap_json_responses(sample):
    rows = []
    for response in responses(sample):
        kind = {list: "list", dict: "object", type(None): "empty"}.get(
            type(response["payload"]), "scalar"
        )
        payload_fields = {
            "payload_kind": kind,
            "sale_count": len(response["sales"]),
            "payload": response["payload"],
        }
        if response["feed"] in ("petrol", "turpak"):
            rows.append(
                response
                | {"outcome": response["failure"] or "ok"}
                | (
                    dict.fromkeys(payload_fields)
                    if response["failure"]
                    else payload_fields
                )
            )
    return rows


def flatten_nested_sales(sample):
    field_by_column = {
        "plate": "plate",
        "viu_id": "viuId",
        "card_no": "cardNo",
        "fleet_group_name": "fleetGroupName",
        "fleet_id": "fleetId",
    }
    return [
        response
        | {"sale_no": sale_no, "sale_json": sale}
        | {column: v.as_text(sale.get(key)) for column, key in field_by_column.items()}
        for response in responses(sample)
        if response["feed"] == "petrol"
        for sale_no, sale in enumerate(response["sales"], 1)
    ]


def failed_responses(sample):
    return [response for response in responses(sample) if response["failure"]]


def shell_api_sync(sample):
    return get_new_events(sample, get_valid_events(sample, "shell_sales"))


def petrol_api_sync(sample):
    return get_new_events(sample, get_valid_events(sample, "petrol"))


def turpak_api_sync(sample):
    return get_new_events(sample, get_valid_events(sample, "turpak"))


def stream_ingest(sample):
    return get_new_events(sample, get_valid_events(sample, *SOURCE_BY_FEED))


def rejected_sales(sample):
    ingested = [
        response for response in responses(sample) if response["feed"] in SOURCE_BY_FEED
    ]
    failed = [
        response | {"sale_no": 0, "reason": "failed_response"}
        for response in ingested
        if response["failure"]
    ]
    return failed + [
        row for response in ingested for row in response["events"] if row["reason"]
    ]


def import_run_ledger(sample):
    liters_by_response = {}
    for row in stream_ingest(sample):
        liters_by_response.setdefault(row["response_id"], []).append(row["liters"])
    runs = []
    for response in responses(sample):
        status = (
            "skipped"
            if response["feed"] not in SOURCE_BY_FEED
            else "error" if response["failure"] else "ok"
        )
        events = response["events"] if status == "ok" else []
        liters = liters_by_response.get(response["response_id"], [])
        runs.append(
            {
                "response_id": response["response_id"],
                "source": SOURCE_BY_FEED.get(response["feed"], response["feed"]),
                "status": status,
                "received": len(events),
                "invalid": len(events) - len(filter_valid(events)),
                "duplicates": len(filter_valid(events)) - len(liters),
                "rows_loaded": len(liters),
                "liters_loaded": float(sum(liters)),
            }
        )
    return runs


def incremental_slice(sample):
    current_month_sources = {
        row["source"]
        for row in sample.rows("fuel_events")
        if row["year_month"] == "2026-05"
    }
    rows = [
        row
        | {
            "reload_from": (
                NOW - timedelta(days=2)
                if row["source"] in current_month_sources
                else MONTH_START
            )
        }
        for row in get_valid_events(sample, *SOURCE_BY_FEED)
    ]
    return [row for row in rows if row["reload_from"] <= row["event_dt"] <= NOW]


def petrol_day_slices(sample):
    new_events, slices = petrol_api_sync(sample), []
    for day in range(1, NOW.day + 1):
        start = MONTH_START.replace(day=day)
        events = [
            row
            for row in new_events
            if row["event_dt"].date() == start.date() and row["event_dt"] <= NOW
        ]
        slices.append(
            {
                "slice_no": day,
                "slice_start": start,
                "slice_end": min(start + timedelta(days=1), NOW),
                "new_events": len(events),
                "vehicles": len({row["plate"] for row in events}),
                "liters": float(sum(row["liters"] for row in events)),
                "amount_try": float(sum(row["amount_try"] for row in events)),
            }
        )
    return slices


def _get_current_month_events(sample, feed):
    if feed == "stored":
        events = [
            row for row in sample.rows("fuel_events") if row["source"] == "shell_excel"
        ]
    else:
        events = v.first_per_key(
            get_valid_events(sample, feed),
            lambda row: row["event_key"],
            lambda row: (row["response_id"], row["sale_no"]),
        )
    return [row for row in events if MONTH_START <= row["event_dt"] <= NOW]


def reconcile_feeds(sample):
    rows = []
    for feed in ("shell_sales", "shell_online", "stored"):
        events = _get_current_month_events(sample, feed)
        timestamps = [row["event_dt"] for row in events]
        received_count = sum(
            len(response["sales"])
            for response in responses(sample)
            if response["feed"] == feed
        )
        rows.append(
            {
                "feed": feed,
                "raw_rows": len(events) if feed == "stored" else received_count,
                "valid_rows": len(events),
                "liters": float(sum(row["liters"] for row in events)),
                "first_event": min(timestamps, default=None),
                "last_event": max(timestamps, default=None),
                "with_external_id": sum(
                    bool(v.trim(row["external_id"])) for row in events
                ),
            }
        )
    return rows


def newest_feed_events(sample):
    def get_latest(feed):
        return sorted(
            _get_current_month_events(sample, feed),
            key=lambda row: (NOW - row["event_dt"], row["event_key"]),
        )[:15]

    return [
        row | {"rank_no": rank}
        for feed in ("shell_sales", "shell_online")
        for rank, row in enumerate(get_latest(feed), 1)
    ]


def shell_feed_gaps(sample):
    def build_match_keys(events):
        return {
            (
                v.plate(row["plate"]),
                row["event_dt"].replace(microsecond=0),
                row["liters"].quantize(Decimal("0.01"), ROUND_HALF_UP),
                row["amount_try"],
                v.lower(v.trim(row["fuel_type_raw"])),
            )
            for row in events
        }

    keys_by_flag = {
        "in_sales_feed": build_match_keys(get_valid_events(sample, "shell_sales")),
        "in_online_feed": build_match_keys(get_valid_events(sample, "shell_online")),
        "in_store": build_match_keys(
            row
            for row in sample.rows("fuel_events")
            if "shell" in row["source"].lower()
        ),
    }
    return [
        dict(zip(("plate", "event_dt", "liters", "amount_try", "fuel_name"), key))
        | {flag: key in keys for flag, keys in keys_by_flag.items()}
        for key in (keys_by_flag["in_sales_feed"] | keys_by_flag["in_online_feed"])
        - set.intersection(*keys_by_flag.values())
    ]


def sync_cycle(sample):
    stored = sample.rows("fuel_events")
    next_seq = max((row["ingest_seq"] for row in stored), default=0) + 1
    events = stored + [
        row | {"ingest_seq": seq}
        for seq, row in enumerate(stream_ingest(sample), next_seq)
    ]
    events = [
        row | {"amount_try": Decimal(0)} if row["source"] == "turpak" else row
        for row in events
    ]
    retained_seqs = {
        row["ingest_seq"]
        for row in sample.sql(maintenance_sql.DEDUPE_NATURAL_KEY, fuel_events=events)
    }
    events = [row for row in events if row["ingest_seq"] in retained_seqs]
    alert_counts = Counter(
        (row["year_month"], row["plate"])
        for row in sample.sql(alerts_sql.ALERT_DISPATCH, fuel_events=events)
    )
    summary = sample.sql(usage_sql.MONTHLY_VEHICLE_SUMMARY, fuel_events=events)
    return [
        row | {"new_alerts": alert_counts[row["year_month"], row["plate"]]}
        for row in summary
    ]


def archive_turpak_responses(sample):
    def coalesce_fields(sale, aliases):
        return next(filter(None, (v.as_text(sale.get(name)) for name in aliases)), None)

    sales = [
        {
            column: coalesce_fields(sale, aliases)
            for column, aliases in names.TURPAK_RAW.items()
        }
        | {"load_date": response["window_start"].date()}
        for response in sorted(
            responses(sample), key=lambda response: response["response_id"]
        )
        if response["feed"] == "turpak"
        for sale in response["sales"]
    ]
    sequenced_sales = [sale | {"ingest_seq": seq} for seq, sale in enumerate(sales)]
    return sample.sql(archive_sql.TURPAK_ARCHIVE_LOAD, turpak_sales=sequenced_sales)
