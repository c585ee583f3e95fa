"""Test that streaming large responses yields the same rows as parsing them in memory. Malformed bodies are synthetic."""

import json
import tracemalloc
from functools import partial
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetfuel.operators.feeds import SHELL_ALIASES
from fleetfuel.sources import json_text, payloads, soap
from fleetfuel.sources.responses import XML_FEEDS
from fleetfuel.tables import API_RESPONSES
from tests.builders import make_df, make_response, values

EDGE_CASE_XML = [
    "<a><SalesTransactionInfo><x>1</x><SalesTransactionInfo><y>2</y></SalesTransactionInfo></SalesTransactionInfo></a>",
    "<SalesTransactionInfo><ProcessResult>inside</ProcessResult></SalesTransactionInfo>",
    "<a><SalesTransactionInfo/><Fault><faultcode>late</faultcode></Fault><Fault/></a>",
    "<a><Fault/><unclosed></a>",
    "<a><ProcessResult>first<ProcessResult>last</ProcessResult></ProcessResult><SalesTransactionInfo/></a>",
    "<aResult>&lt;SalesTransactionInfo/><bResult>second</bResult>tail</aResult>",
    "<a><SalesTransactionInfo/></a><more/>",
    "<a><SalesTransactionInfo/>",
]
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.floats() | st.text(max_size=3),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(st.text(max_size=2), children, max_size=4),
)


def decode_body(feed, body):
    """Decode a response body and return its metadata, sale count and sale rows."""
    decoder = (
        partial(soap._open, SHELL_ALIASES)
        if feed in XML_FEEDS
        else partial(payloads._open, ["PlakaNo"], True)
    )
    response, count, rows = decoder(feed, body)
    return (
        {
            name: value
            for name, value in response.items()
            if name not in ("payload", "sales")
        },
        count,
        rows,
    )


def make_large_body(feed, count):
    sales = [
        {"id": sale_id} | {f"field{field}": f"value {sale_id}" for field in range(8)}
        for sale_id in range(count)
    ]
    if feed == "turpak":
        return json.dumps({"salesList": sales})
    if feed == "petrol":
        payload = {
            "customers": [
                {
                    "fleetGroups": [
                        {"viuList": [{"transactions": sales, "plate": "06AB101"}]}
                    ]
                }
            ]
        }
        return json.dumps(
            {
                "jsoN_ReturnData": payload,
                "automaticResponseInfo": {"responseCode": "0000"},
            }
        )
    fragments = (
        "".join(f"<{name}>{value}</{name}>" for name, value in sale.items())
        for sale in sales
    )
    return "<a>{}</a>".format(
        "".join(
            f"<b><SalesTransactionInfo>{xml}</SalesTransactionInfo></b>"
            for xml in fragments
        )
    )


def test_streaming_matches_in_memory_parsing_for_sample_responses(
    data_root, monkeypatch
):
    def decode_all():
        return [
            (metadata, count, list(rows))
            for metadata, count, rows in (decode_body(*args) for args in bodies)
        ]

    responses = pq.read_table(
        data_root / "sf0.01" / "api_responses.parquet"
    ).to_pylist()
    bodies = [(row["feed"], (row["body"] or "").encode()) for row in responses]
    bodies += [("shell_sales", body.encode()) for body in EDGE_CASE_XML]
    expected = decode_all()
    for module, size_attr in ((soap, "_STEP"), (json_text, "_WHOLE_VALUE")):
        monkeypatch.setattr(module, "_WHOLE_DOCUMENT", 0)
        monkeypatch.setattr(module, size_attr, 23)
    assert decode_all() == expected


@settings(deadline=None, max_examples=500)
@given(
    JSON_VALUES,
    st.sampled_from([None, 1]),
    st.integers(0, 60),
    st.sampled_from(["", *' ,:"[]{}1']),
    st.booleans(),
)
def test_lazy_reader_matches_eager_reader_on_valid_and_invalid_json(
    value, indent, position, token, overwrite
):
    def try_round_trip(reader):
        try:
            return json_text.write_json(reader(text))
        except ValueError:
            return None

    text = json.dumps(value, indent=indent)
    text = text[:position] + token + text[position + overwrite :]
    with patch.multiple(json_text, _WHOLE_DOCUMENT=0, _WHOLE_VALUE=position % 9):
        assert try_round_trip(json_text.read_json_lazily) == try_round_trip(
            json_text.read_json
        )


@pytest.mark.parametrize("feed", ["shell_sales", "petrol", "turpak"])
def test_peak_decoding_memory_stays_close_to_body_size(feed):
    body = make_large_body(feed, 20_000).encode()
    tracemalloc.start()
    try:
        _, count, rows = decode_body(feed, body)
        assert count == sum(1 for _ in rows) == 20_000
        assert tracemalloc.get_traced_memory()[1] < 1.5 * len(body)
    finally:
        tracemalloc.stop()


def test_large_responses_yield_all_sales_and_fail_when_truncated(spark):
    bodies = {feed: make_large_body(feed, 6000) for feed in ("shell_sales", "petrol")}
    responses = (
        make_response(feed, body[:end])
        for feed, body in bodies.items()
        for end in (None, -1)
    )
    responses_df = make_df(spark, API_RESPONSES, *responses)
    sales = [(None, sale_id + 1, str(sale_id)) for sale_id in range(6000)]
    xml_rows = values(
        soap.read_soap_sales(responses_df), "failure", "sale_no", "field_values[0]"
    )
    json_rows = values(
        payloads.read_json_sales(responses_df),
        "failure",
        "sale_no",
        "members.id",
        "members.plate",
    )
    assert set(xml_rows) == {("bad_xml", 0, None), *sales}
    assert set(json_rows) == {
        ("bad_json", 0, None, None),
        *((*sale, "06AB101") for sale in sales),
    }
