"""Test that deduplicating Shell sales in a cycle does not shuffle other rows. All sales are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetfuel.functions.times import moment
from fleetfuel.jobs import cycle
from fleetfuel.operators import schedule
from fleetfuel.tables import FUEL_EVENTS
from fleetfuel.warehouse import Warehouse
from tests.builders import make_event, make_df, values
from tests.support import NOW

EVENTS_WITH_BORN_AT = FUEL_EVENTS.with_notes("born_at timestamp_ntz")
MORNING = datetime(2026, 5, 27, 7)
EVENING = datetime(2026, 5, 27, 18)


def count_shuffled_rows(df):
    def sum_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_deduplication_shuffles_only_shell_rows_with_broadcast_disabled(
    cluster_like, warehouse, stock
):
    cluster_like.conf.set("spark.sql.adaptive.enabled", "false")
    non_shell_events = [
        make_event(source=source) for source in ("turpak", "petrol") * 100
    ]
    stock(
        FUEL_EVENTS,
        make_event(),
        make_event(),
        make_event(liters=41),
        *non_shell_events
    )
    with Warehouse(cluster_like, warehouse.root).transaction(NOW) as tx:
        merge = cycle._EventMerge(
            tx, EVENTS_WITH_BORN_AT.empty(cluster_like), [NOW], all_months=True
        )
    assert (len(merge.events.collect()), count_shuffled_rows(merge.events)) == (
        202,
        3 + 1,
    )
    assert (
        sum(row.sign for row in merge.moves.collect()),
        count_shuffled_rows(merge.moves),
    ) == (202, 0)


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_retains_event_until_cycle_with_preferred_duplicate(
    spark, warehouse, stock, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(
            schedule.F, "xxhash64", lambda sale_key: F.hash(sale_key) % 1
        )
    stock(FUEL_EVENTS, make_event(ingest_seq=1), make_event(liters=41, ingest_seq=2))
    new_events = [
        make_event(ingest_seq=3, born_at=MORNING),
        make_event(ingest_seq=4, born_at=EVENING, station_name="North"),
    ]
    with warehouse.transaction(NOW) as tx:
        merge = cycle._EventMerge(
            tx,
            make_df(spark, EVENTS_WITH_BORN_AT, *new_events),
            [MORNING, EVENING],
            all_months=True,
        )
    retained_per_cycle = [
        values(merge.held_after(moment(cycle_time), ["2026-05"]), "ingest_seq")
        for cycle_time in (MORNING, EVENING)
    ]
    assert retained_per_cycle == [[1, 2], [2, 4]]
    assert values(merge.moves.filter("sign = -1"), "born_at", "cycle_at") == [
        (None, EVENING),
        (MORNING, MORNING),
    ]
