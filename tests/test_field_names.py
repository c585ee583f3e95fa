"""Check the name lists shared by the library and its brute-force references against independent specifications."""

from pathlib import Path

from fleetfuel.functions import labels, text
from fleetfuel.sources import field_names as names
from tests.test_functions import assert_outputs

DOCUMENTED_FIELDS = [
    [cell.strip() for cell in line.split("|")[1:-1]]
    for line in (Path(__file__).parents[1] / "docs" / "field_names.md")
    .read_text("utf-8")
    .splitlines()
    if line.startswith("| ") and line[2].islower()
]


def test_provider_field_names_match_docs():
    def build_doc_row(column):
        petrol_flat_fields = [
            names.PETROL_FLAT.get(column),
            names.PETROL_INVOICE_TOTAL if column == "amount_try" else None,
        ]
        return [
            column,
            ", ".join(names.SHELL_XML.get(column, ())),
            "; ".join(
                filter(
                    None,
                    (names.SHELL_RUSSIAN.get(column), names.SHELL_TURKISH.get(column)),
                )
            ),
            ", ".join(filter(None, petrol_flat_fields)),
            ", ".join(names.PETROL_API.get(column, ())),
            names.TURPAK_API.get(column, ""),
        ]

    documented_rows = [row for row in DOCUMENTED_FIELDS if len(row) == 6]
    assert sorted(documented_rows) == sorted(
        map(build_doc_row, names.SHELL_XML | names.PETROL_FLAT)
    )


def test_upload_headers_match_docs():
    assert {
        row[0]: tuple(row[1].split(", ")) for row in DOCUMENTED_FIELDS if len(row) == 2
    } == names.SHELL_UPLOAD_ROLES


def test_maps_product_names_to_fuel_classes(spark):
    products_by_class = {
        "diesel": "Motorin|Motorin Ultra Force|Motorin EcoForce|Motorin - Shell VP Diesel|Diesel|EuroDiesel",
        "gasoline": "Benzin|Kurşunsuz Benzin|Kurşunsuz 95 - Shell VP|95 Oktan|98 Oktan",
        "lpg": "LPG|Otogaz",
    }
    assert_outputs(
        spark,
        labels.feed_fuel_class,
        {
            name: fuel_class
            for fuel_class, products in products_by_class.items()
            for name in products.split("|")
        },
    )


def test_normalizes_placeholders_to_empty_string(spark):
    placeholders = "-|--|---|-----|нет данных|Нет данных|N/A|n/a|None|none".split("|")
    assert_outputs(spark, text.metadata_text, dict.fromkeys(placeholders, ""))
