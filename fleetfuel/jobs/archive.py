"""Jobs that load the pump archive and expose it to analysts alongside card sales."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct

from fleetfuel.functions.times import moment
from fleetfuel.jobs import JobRejectedError
from fleetfuel.jobs.keys import KeyIndex
from fleetfuel.jobs.loading import replace_changed, upsert
from fleetfuel.operators.archive import (
    union_refuellings,
    build_archive,
    daily_load_totals,
    parse_pump_sales,
    with_sale_keys,
)
from fleetfuel.operators.feeds import extract_raw_pump_sales
from fleetfuel.scaling.placement import sort_for_partitioned_write
from fleetfuel.scratch import materialize
from fleetfuel.session import run_concurrently
from fleetfuel.sources.field_names import TURPAK_RAW
from fleetfuel.tables import EVENT_FIELDS, FUEL_EVENTS, PUMP_ARCHIVE, Table
from fleetfuel.warehouse import Snapshot, Transaction

REFUELLINGS_VIEW = "all_refuellings"

# One JSON line per raw sale, with the parsed columns and the provider's original fields nested under ``raw``.
_RAW_FIELDS = ",".join(f"{column}:string" for column in TURPAK_RAW)
PUMP_EXTRACTS = Table(
    name="pump_extracts",
    schema=f"ingest_seq bigint, {EVENT_FIELDS}, raw struct<{_RAW_FIELDS}>, load_date date",
    partition="load_date",
    format="json",
)


def load_archive(tx: Transaction, sales: DataFrame) -> None:
    """Upsert raw pump sales. An archived row and its ``loaded_at`` are replaced only by a higher ``ingest_seq``."""
    updates = build_archive(sales).withColumn("loaded_at", moment(tx.as_of))
    latest_first = [desc("ingest_seq"), "loaded_at"]
    upsert(
        tx,
        PUMP_ARCHIVE,
        updates,
        ["event_key"],
        latest_first,
        locate=KeyIndex(tx, PUMP_ARCHIVE).among,
    )


def archive_responses(tx: Transaction, responses: DataFrame) -> None:
    """Upsert all sales from landed Turpak responses, sequencing them after all previously archived rows.

    This generates its own ``ingest_seq`` values, so do not also load pre-sequenced raw sales into the same archive.
    """
    sorted_sales = extract_raw_pump_sales(responses).orderBy("response_id", "sale_no")
    load_archive(
        tx,
        materialize(
            sorted_sales.withColumn(
                "ingest_seq", KeyIndex(tx, PUMP_ARCHIVE).next_ids()
            ),
            "sales",
        ),
    )


def list_days_in_period(
    today: date, first_day: date | None = None, last_day: date | None = None
) -> list[date]:
    """Return the dates from ``first_day`` to ``last_day`` inclusive, or only yesterday if neither is given."""
    if first_day is None and last_day is None:
        return [today - timedelta(days=1)]
    if first_day is None or last_day is None:
        raise JobRejectedError("a period needs both its first and its last day")
    if last_day < first_day:
        raise JobRejectedError(
            f"the period ends on {last_day}, before it begins on {first_day}"
        )
    return [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def backfill_archive(
    tx: Transaction,
    sales: DataFrame,
    first_day: date | None = None,
    last_day: date | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Extract and archive raw sales for a range of load dates, and return daily litres per group.

    All dates are processed in one batch. A dry run writes the extracts but leaves the archive unchanged.
    """
    days = list_days_in_period(tx.as_of.date(), first_day, last_day)
    period_sales = sales.filter(col("load_date").between(days[0], days[-1]))
    sorted_sales = sort_for_partitioned_write(
        period_sales, "load_date", "ingest_seq"
    ).withColumn("raw", struct(*TURPAK_RAW))

    steps = [
        lambda: replace_changed(
            tx, PUMP_EXTRACTS, parse_pump_sales(with_sale_keys(sorted_sales)), days
        )
    ]
    if not dry_run:
        steps.append(lambda: load_archive(tx, period_sales))
    run_concurrently(tx.spark, *steps)
    return daily_load_totals(sales, days[0], days[-1])


def register_refuellings_view(
    events: DataFrame, archive: DataFrame, name: str = REFUELLINGS_VIEW
) -> DataFrame:
    """Register and return a temporary view of refuellings from all three providers."""
    union_refuellings(events, archive).createOrReplaceTempView(name)
    return events.sparkSession.table(name)


def register_stored_refuellings_view(snapshot: Snapshot) -> DataFrame:
    """Register the refuellings view over a snapshot of the event and archive tables, without reading raw sales."""
    return register_refuellings_view(
        snapshot.read(FUEL_EVENTS), snapshot.read(PUMP_ARCHIVE)
    )
