"""Parse the envelope, payload and sales of Petrol and Turpak JSON responses.

A small Arrow function parses each response and yields its sales as rows of strings. There is no response size
limit, and the sales of a large response are never all in memory at once. They are streamed in two passes: one to
count them and check field names, and one to emit rows. All downstream processing uses column expressions.
"""

import json
import re
import sys
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from fleetfuel.functions.text import WHITESPACE
from fleetfuel.sources.json_text import (
    as_text,
    is_list,
    objects_among,
    read_json_lazily,
    write_json,
)
from fleetfuel.sources.responses import JSON_FEEDS, PETROL, decode_sales

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Petrol reports success with this code, or with a message containing one of these stems.
SUCCESS_CODE = "0000"
SUCCESS_STEMS = ("başar", "basar")
# Keys that may hold the sales list in a Petrol payload, in priority order.
SALE_LIST_KEYS = (
    "purchaseInfoList",
    "salesList",
    "rows",
    "data",
    "items",
    "transactions",
)

_REPLY_SCHEMA = "provider_code string, provider_message string, shape string"


def _parse_turpak_envelope(envelope: dict) -> dict:
    payload = envelope.get("salesList")
    if payload is not None and not is_list(payload):
        return {"failure": "refused"}
    return {
        "payload": payload,
        "shape": "list",
        "sales": partial(objects_among, payload),
    }


def _parse_embedded_json(text: str) -> object:
    """Parse JSON embedded in a string, retrying with one level of escaping removed. Return None if blank."""
    text = text.strip(WHITESPACE) or "null"
    try:
        return read_json_lazily(text)
    except ValueError:
        escaped_text = re.sub(r'(?s)(\\.)|"', lambda match: match[1] or '\\"', text)
        return read_json_lazily(
            json.loads(f'"{escaped_text}"', strict=False)
            .encode(errors="replace")
            .decode()
        )


def _flatten_nested_sales(payload: dict) -> Iterator[dict]:
    """Yield every vehicle's transactions, filling in missing fields from the parent vehicle and fleet group."""
    for customer in objects_among(payload.get("customers")):
        for group in objects_among(customer.get("fleetGroups")):
            for vehicle in objects_among(group.get("viuList")):
                parent_fields = {
                    key: vehicle.get(key) for key in ("plate", "viuId", "cardNo")
                }
                parent_fields |= {
                    "fleetGroupName": group.get("name"),
                    "fleetId": group.get("fleetId"),
                }
                defaults = {
                    key: "" if value is None else value
                    for key, value in parent_fields.items()
                }
                yield from (
                    defaults | sale
                    for sale in objects_among(vehicle.get("transactions"))
                )


def _extract_petrol_sales(payload: object) -> dict:
    """Return the payload's ``shape`` and a ``sales`` callable that returns an iterator over its sales."""
    if is_list(payload):
        return {"shape": "list", "sales": partial(objects_among, payload)}
    members = payload if isinstance(payload, dict) else {}
    for key in SALE_LIST_KEYS:
        if is_list(members.get(key)):
            return {"shape": key, "sales": partial(objects_among, members[key])}
    return {"shape": "customers", "sales": partial(_flatten_nested_sales, members)}


def _parse_petrol_envelope(envelope: dict) -> dict:
    info = envelope.get("automaticResponseInfo") or envelope.get(
        "AutomaticResponseInfo"
    )
    info = info if isinstance(info, dict) else {}
    code, message = (
        (as_text(info.get(key)) or "").strip(WHITESPACE)
        for key in ("responseCode", "responseMessage")
    )
    response = {"provider_code": code or None, "provider_message": message or None}
    if code != SUCCESS_CODE and not any(
        stem in message.lower() for stem in SUCCESS_STEMS
    ):
        return response | {"failure": "refused"}
    payload = envelope.get("jsoN_ReturnData")
    try:
        payload = _parse_embedded_json(payload) if isinstance(payload, str) else payload
    except ValueError:
        return response | {"failure": "bad_payload"}
    return response | {"payload": payload} | _extract_petrol_sales(payload)


def _decode(feed: str, body: bytes) -> dict:
    try:
        envelope = read_json_lazily(body.decode())
    except ValueError:
        envelope = None
    if not isinstance(envelope, dict):
        return {"failure": "bad_json"}
    return (
        _parse_petrol_envelope(envelope)
        if feed == PETROL
        else _parse_turpak_envelope(envelope)
    )


def _get_sale_members(sale: dict) -> list[tuple[str, str | None]]:
    return list(zip(sale, map(as_text, sale.values())))


def _make_field_extractor(
    aliases: Sequence[Sequence[str]],
) -> Callable[[dict], list[str | None]]:
    reversed_aliases = [
        (index, name) for index, names in enumerate(aliases) for name in reversed(names)
    ]

    def extract_fields(sale: dict) -> list[str | None]:
        values = [None] * len(aliases)
        for index, name in reversed_aliases:
            if name in sale:
                values[index] = as_text(sale[name]) or values[index]
        return values

    return extract_fields


def _open(
    asked: Sequence[str],
    keep_json: bool,
    feed: str,
    body: bytes,
    read_members: Callable[[dict], list] = _get_sale_members,
) -> tuple:
    def read_sale(sale: dict) -> tuple:
        return read_members(sale), write_json(sale) if keep_json else None

    response = _decode(feed, body)
    iter_sales, count, missing_names = response.get("sales", tuple), 0, set(asked)
    for sale in iter_sales():
        count, missing_names = count + 1, missing_names.difference(sale)
    return (
        response
        | {"names_used": [name for name in asked if name not in missing_names]},
        count,
        map(read_sale, iter_sales()),
    )


def _parse_body_as_payload(feed: str, body: bytes) -> tuple:
    def read_payload(payload: object) -> tuple:
        return None if payload is None else write_json(payload), sum(
            1 for _ in response["sales"]()
        )

    response = _decode(feed, body)
    return response, 1, map(read_payload, [response.get("payload")])


def read_json_sales(
    responses: DataFrame,
    feeds: Collection[str] = JSON_FEEDS,
    keep_json: bool = False,
    asked: Sequence[str] = (),
    aliases: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Decode responses with ``decode_sales``, returning each sale's fields as a ``members`` string map.

    Failures are reported as 'bad_json', 'refused' or 'bad_payload'. ``names_used`` lists the field names from ``asked``
    that appear in any sale of the response. If ``aliases`` is given, ``texts`` replaces ``members`` and holds the first
    non-null, non-empty value for each alias list. Field names and other fields are then pruned in the decoder.

    Turpak's payload is its ``salesList``; a non-null value other than a list is reported as 'refused'. Petrol's payload
    is JSON, or a JSON string that may be double-escaped. ``shape`` records where the sales were found: in a top-level
    'list', under a known key, or nested under 'customers'. ``sale_json`` is populated only if ``keep_json`` is set.
    """
    fields_schema = "texts array<string>" if aliases else "members map<string, string>"
    parse_body = partial(
        _open,
        asked,
        keep_json,
        read_members=_make_field_extractor(aliases) if aliases else _get_sale_members,
    )
    return decode_sales(
        responses,
        feeds,
        parse_body,
        f"{_REPLY_SCHEMA}, names_used array<string>",
        f"{fields_schema}, sale_json string",
    )


def describe_payloads(responses: DataFrame) -> DataFrame:
    """Return each response's validation outcome and, if it is 'ok', the payload with its type and sale count."""
    kind_expr = """CASE WHEN payload IS NULL THEN 'empty' WHEN startswith(payload, '[') THEN 'list'
                   WHEN startswith(payload, '{') THEN 'object' ELSE 'scalar' END"""
    return decode_sales(
        responses,
        JSON_FEEDS,
        _parse_body_as_payload,
        _REPLY_SCHEMA,
        "payload string, sales bigint",
    ).selectExpr(
        "response_id",
        "feed",
        "coalesce(failure, 'ok') AS outcome",
        f"if(failure IS NULL, {kind_expr}, NULL) AS payload_kind",
        "sales AS sale_count",
        "payload",
    )


def extract_petrol_sale_rows(responses: DataFrame) -> DataFrame:
    """Return one row per Petrol sale in document order, with its vehicle and group fields and the full sale as JSON."""
    field_mapping = {
        "plate": "plate",
        "viu_id": "viuId",
        "card_no": "cardNo",
        "fleet_group_name": "fleetGroupName",
        "fleet_id": "fleetId",
    }
    sales = read_json_sales(responses, [PETROL], keep_json=True).filter("sale_no > 0")
    return sales.selectExpr(
        "response_id",
        "sale_no",
        "shape",
        *(f"members['{key}'] AS {column}" for column, key in field_mapping.items()),
        "sale_json",
    )
