"""Streaming loads into the event table and the pump archive.

No watermark is used by default: a sale may arrive months late, and a higher-priority duplicate must still be able to
replace the stored record. The target table serves as the state, and merging a micro-batch is idempotent.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    least,
    struct,
    timestamp_seconds,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from fleetfuel.functions.times import to_epoch_seconds, year_month
from fleetfuel.jobs.archive import load_archive
from fleetfuel.jobs.loading import append_new_events, upsert
from fleetfuel.operators.duplicates import natural_key_rule
from fleetfuel.operators.events import RESPONSE_ORDER, SALE_FIELDS, filter_valid_events
from fleetfuel.operators.feeds import parse_feed_events
from fleetfuel.scaling.ordering import first_per_key
from fleetfuel.scratch import materialize
from fleetfuel.streaming.deliveries import SinkConfig
from fleetfuel.tables import FUEL_EVENTS
from fleetfuel.warehouse import Transaction


def _deduplicate_valid_sales(responses: DataFrame, watermark: str) -> DataFrame:
    """Return valid sales, dropping late rows and exact duplicates within the watermark."""
    # Cap event time at fetch time so a future-dated sale cannot advance the watermark past subsequent sales.
    sold_at = timestamp_seconds(
        to_epoch_seconds(least("event_dt", "fetched_at"), "UTC")
    )
    content_hash = xxhash64(to_json(struct(*SALE_FIELDS)))
    sales = filter_valid_events(parse_feed_events(responses)).withColumns(
        {"sold_at": sold_at, "version": content_hash}
    )
    return sales.withWatermark("sold_at", watermark).dropDuplicatesWithinWatermark(
        ["event_key", "version"]
    )


def ingest_responses(
    responses: DataFrame, sink: SinkConfig, watermark: str | None = None
) -> StreamingQuery:
    """Ingest deduplicated sales from overlapping provider responses, skipping failed responses without stopping.

    Sales of any age are accepted unless a ``watermark`` such as '2 days' is set. With a watermark, Spark's state store
    drops duplicates from overlapping polls before the table lookup, and sales that lag the latest one by more than that
    delay are lost; ``monitor_late_sales`` reports how many. The two modes require separate checkpoints.
    """

    def append_sales(tx: Transaction, sales: DataFrame) -> None:
        append_new_events(tx, materialize(sales, "sales", tx.spark), RESPONSE_ORDER)

    if watermark:
        return sink.start(_deduplicate_valid_sales(responses, watermark), append_sales)
    return sink.start(
        responses,
        lambda tx, batch: append_sales(
            tx, filter_valid_events(parse_feed_events(batch))
        ),
    )


def monitor_late_sales(
    query: StreamingQuery, poll_seconds: int = 10
) -> Iterator[tuple[int, int]]:
    """Poll a query until it terminates, yielding (batch ID, count) for each micro-batch that dropped late rows."""
    last_reported_batch_id, is_terminated = -1, False
    while not is_terminated:
        is_terminated = query.awaitTermination(poll_seconds)
        for progress in query.recentProgress:
            dropped_count = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if dropped_count and progress.batchId > last_reported_batch_id:
                last_reported_batch_id = progress.batchId
                yield last_reported_batch_id, dropped_count


def keep_best_shell_copies(events: DataFrame, sink: SinkConfig) -> StreamingQuery:
    """Upsert Shell sales into the event table, keeping the most complete record received so far for each sale.

    Sales are partitioned by event month, and duplicates are only matched within the same partition.
    """
    rule = natural_key_rule()

    def upsert_batch(tx: Transaction, batch: DataFrame) -> None:
        deduplicated = first_per_key(batch, rule.identity, rule.preference)
        deduplicated = deduplicated.withColumn(
            "year_month", year_month(col("event_dt"))
        )
        upsert(
            tx,
            FUEL_EVENTS,
            deduplicated,
            rule.identity,
            rule.preference,
            among=rule.applies,
        )

    return sink.start(events.filter(rule.applies), upsert_batch)


def archive_pump_sales(sales: DataFrame, sink: SinkConfig) -> StreamingQuery:
    """Upsert daily loads of raw pump sales into the archive. Loads may arrive in any order."""
    return sink.start(sales, load_archive)
