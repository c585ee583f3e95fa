"""Loading and checking the providers' landed responses."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetfuel.functions.times import start_of_month
from fleetfuel.jobs import JobRejectedError
from fleetfuel.jobs.keys import KeyIndex
from fleetfuel.jobs.loading import (
    append_events,
    append_new_events,
    new_events,
    record_runs,
    with_run_times,
)
from fleetfuel.operators.audits import (
    response_outcomes,
    time_slice_outcomes,
    source_outcomes,
)
from fleetfuel.operators.events import (
    RESPONSE_ORDER,
    filter_events,
    filter_valid_events,
)
from fleetfuel.operators.failover import RoutingResult, route_polls
from fleetfuel.operators.feeds import parse_feed_events, rejected
from fleetfuel.operators.reconciliation import feed_totals, latest_events_per_feed
from fleetfuel.scratch import materialize
from fleetfuel.session import run_concurrently
from fleetfuel.sources.responses import LOADED_FEEDS, PETROL, XML_FEEDS
from fleetfuel.tables import FUEL_EVENTS, RESPONSE_RUNS, SALE_QUARANTINE
from fleetfuel.warehouse import Transaction


@dataclass(frozen=True)
class FeedCheckResult:
    """``totals`` compares both Shell feeds with the stored events; ``newest`` lists each feed's latest events."""

    totals: DataFrame
    newest: DataFrame


def decode_and_materialize(
    responses: DataFrame, feeds: Collection[str] = LOADED_FEEDS
) -> DataFrame:
    """The responses' ``feed_events`` as a scratch table, for jobs that read them more than once."""
    return materialize(parse_feed_events(responses, feeds), "sales")


def _get_unprocessed_responses(tx: Transaction, responses: DataFrame) -> DataFrame:
    """The responses that the ledger does not know. Their ids are listed first, so no finished body is shuffled."""
    if not tx.has(RESPONSE_RUNS):
        return responses
    ids = (
        responses.select("response_id")
        .distinct()
        .join(tx.read(RESPONSE_RUNS), "response_id", "left_anti")
    )
    return responses.join(
        materialize(ids, "unfinished-responses"), "response_id", "left_semi"
    )


def decode_new_responses(
    tx: Transaction,
    responses: DataFrame,
    feeds: Collection[str],
    fallback_files: DataFrame | None = None,
) -> RoutingResult:
    """Decode the feeds' unfinished responses. With ``fallback_files``, an export makes up for a failed Shell poll.

    Meanwhile the stored keys, which the sales will be looked up in, are brought up to date.
    """

    def decode() -> RoutingResult:
        return route_polls(
            decode_and_materialize(_get_unprocessed_responses(tx, responses), feeds),
            fallback_files,
        )

    return run_concurrently(tx.spark, decode, lambda: KeyIndex(tx, FUEL_EVENTS))[0]


def record_responses(tx: Transaction, polls: DataFrame, added: DataFrame) -> DataFrame:
    """Enter the polls in the response ledger, which marks them as finished, and return the entries."""
    return tx.append(
        RESPONSE_RUNS, with_run_times(tx, response_outcomes(polls, added))
    ).read()


def record_loads(
    tx: Transaction, polls: DataFrame, added: DataFrame, feeds: Collection[str]
) -> None:
    """Enter each poll in the response ledger, and one run per feed in the run ledger."""
    run_concurrently(
        tx.spark,
        lambda: record_responses(tx, polls, added),
        lambda: record_runs(tx, source_outcomes(polls, added, feeds)),
    )


def sync_feeds(
    tx: Transaction,
    responses: DataFrame,
    feeds: Collection[str] = LOADED_FEEDS,
    fallback_files: DataFrame | None = None,
) -> DataFrame:
    """Append the new events that the feeds have brought since the last sync, record the runs and return the events."""
    live = decode_new_responses(tx, responses, feeds, fallback_files)
    added = append_new_events(tx, live.events, RESPONSE_ORDER)
    record_loads(tx, live.polls, added, feeds)
    return added


def load_unseen_responses(tx: Transaction, responses: DataFrame) -> DataFrame:
    """Load the unfinished responses and return their ledger entries. Those of other feeds are entered as 'skipped'."""
    unseen = _get_unprocessed_responses(tx, responses)
    live = route_polls(decode_and_materialize(unseen))
    others = unseen.filter(~col("feed").isin(*LOADED_FEEDS)).selectExpr(
        "response_id",
        "feed",
        "feed AS source",
        "'skipped' AS status",
        "'this feed is not loaded' AS detail",
    )
    polls = live.polls.unionByName(others.distinct(), allowMissingColumns=True)
    return record_responses(
        tx, polls, append_new_events(tx, live.events, RESPONSE_ORDER)
    )


def quarantine_rejects(tx: Transaction, responses: DataFrame) -> DataFrame:
    """Keep failed responses and invalid sales, with their raw text, for inspection. Returns those not kept before."""
    unseen = responses.join(
        tx.read(SALE_QUARANTINE).select("response_id").distinct(),
        "response_id",
        "left_anti",
    )
    return tx.append(
        SALE_QUARANTINE, rejected(parse_feed_events(unseen, raw_text=True))
    ).read()


def catch_up_petrol(
    tx: Transaction, responses: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Append Petrol's new events of a period, and return what each 24-hour slice of it brought."""
    if end <= start:
        raise JobRejectedError(f"the period from {start} to {end} is empty")
    sales = decode_and_materialize(responses, [PETROL])
    new = new_events(tx, filter_valid_events(sales), RESPONSE_ORDER)
    added = append_events(tx, filter_events(new, between=(start, end)), "response_id")
    return time_slice_outcomes(added, start, end)


def check_shell_feeds(
    responses: DataFrame, events: DataFrame, as_of: datetime, days: int | None = None
) -> FeedCheckResult:
    """Compare Shell's feeds with the stored events over the month so far, or the last ``days``. Writes nothing."""
    interval = (
        start_of_month(as_of) if days is None else as_of - timedelta(days=days),
        as_of,
    )
    sales = parse_feed_events(responses, XML_FEEDS)
    return FeedCheckResult(
        feed_totals(sales, events, interval), latest_events_per_feed(sales, interval)
    )
