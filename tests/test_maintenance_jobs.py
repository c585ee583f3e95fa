"""Test that maintenance jobs report their changes, preserve unaffected rows and are idempotent."""

import pytest

from fleetfuel.jobs import maintenance
from fleetfuel.jobs.edits import migrate_limits
from fleetfuel.operators.duplicates import fingerprint_rule, natural_key_rule
from fleetfuel.tables import FUEL_EVENTS, VEHICLE_LIMITS
from tests.builders import make_event, make_df, limit, values


@pytest.mark.parametrize(
    ("rule", "kept"), [(natural_key_rule, [2]), (fingerprint_rule, [1, 2])]
)
def test_deduplicates_only_given_months(warehouse, stock, run, rule, kept):
    stock(
        FUEL_EVENTS,
        make_event(ingest_seq=1, liters="40.001"),
        make_event(ingest_seq=2, liters="40.004", station_name="North"),
        make_event(ingest_seq=3, liters="40.004", station_name=" NORTH "),
        *(make_event(ingest_seq=seq, time="2026-04-01") for seq in (4, 5)),
    )
    assert run(maintenance.remove_duplicates, rule(), ["2026-05"]).counts == {
        "removed": 3 - len(kept)
    }
    assert values(warehouse.read(FUEL_EVENTS), "ingest_seq") == [*kept, 4, 5]
    assert run(maintenance.remove_duplicates, rule(), ["2026-05"]).counts == {
        "removed": 0
    }


def test_clears_pump_amounts_and_counts_changed_rows(warehouse, stock, run):
    assert run(maintenance.clear_pump_money).counts == {"pump_rows": 0, "changed": 0}
    stock(
        FUEL_EVENTS,
        make_event(source="turpak", discount_try=1, card_no="7"),
        make_event(source="turpak"),
        make_event(discount_try=2),
    )
    assert run(maintenance.clear_pump_money).counts == {"pump_rows": 2, "changed": 1}
    assert values(warehouse.read(FUEL_EVENTS), "int(discount_try)", "card_no") == [
        (0, None),
        (0, "7"),
        (2, None),
    ]


def test_plate_repair_is_atomic_across_tables(warehouse, stock, run):
    stock(FUEL_EVENTS, make_event("1 a"), make_event("02B", time="2026-01-01"))
    stock(VEHICLE_LIMITS, limit("1a"), limit("01A"))
    assert not run(maintenance.repair_stored_plates).applied
    assert values(warehouse.read(FUEL_EVENTS), "plate") == ["02B", "1 a"]

    stock(VEHICLE_LIMITS, limit("1a"))
    result = run(maintenance.repair_stored_plates)
    assert (result.applied, result.changed_rows) == (True, 2)
    assert values(warehouse.read(FUEL_EVENTS), "plate") == ["01A", "02B"]
    assert values(warehouse.read(VEHICLE_LIMITS), "plate") == ["01A"]
    assert run(maintenance.repair_stored_plates).changed_rows == 0


@pytest.mark.parametrize(
    ("flag", "unlimited"),
    [("0 AS other", False), ("1 AS unlimited", True), ("'no' AS unlimited", False)],
)
def test_migrates_limit_table_with_legacy_schema(
    spark, warehouse, run, flag, unlimited
):
    legacy_df = spark.sql(
        f"SELECT 1 AS limit_id, 'A' AS plate, 250.5 AS monthly_limit_liters, {flag}"
    )
    assert run(migrate_limits, legacy_df).counts == {"backfilled": 1}
    migrated = values(
        warehouse.read(VEHICLE_LIMITS),
        "limit_mode",
        "unlimited",
        "combined_limit_liters",
        "cards_limit_liters",
    )
    assert migrated == [("combined", unlimited, 250.5, None)]


def test_check_tables_reports_every_rule_without_modifying_tables(
    warehouse, stock, run
):
    stock(
        FUEL_EVENTS,
        make_event(event_key="twice", ingest_seq=1),
        make_event("-", time="2026-01-01", event_key="twice"),
    )
    before = warehouse.snapshot().contents(FUEL_EVENTS)
    result = run(maintenance.check_tables)
    assert values(result.findings, "rule", "plate", "first_row_id") == [
        ("invalid_sale", "-", None),
        ("repeated_key", "-", 1),
    ]
    assert (
        values(result.totals, "rows_checked", "rows_at_fault")
        == [(0, 0)] * 4 + [(2, 0)] * 3 + [(2, 1)] * 2
    )
    assert warehouse.snapshot().contents(FUEL_EVENTS) == before

    input_tables = {
        VEHICLE_LIMITS: make_df(
            warehouse.spark, VEHICLE_LIMITS, limit("A", mode="SEPARATE")
        )
    }
    assert run(maintenance.check_tables, input_tables).findings.isEmpty()
