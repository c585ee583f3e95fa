"""Input fingerprints that let jobs detect stale derived data."""

import hashlib
from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.sql.functions import explode

from fleetfuel.functions.arrays import nested_string_array_literal
from fleetfuel.settings import Settings
from fleetfuel.tables import COMPUTED_FROM, FUEL_EVENTS, Table
from fleetfuel.warehouse import Snapshot, Transaction


def compute_fingerprint(*values: object) -> str:
    """Return a short hash of plain Python values that is stable across runs."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:24]


def get_recorded_fingerprints(snapshot: Snapshot) -> dict[str, str]:
    """Return the last recorded input fingerprint for each subject. Collects only about one row per month."""
    return (
        dict(snapshot.read(COMPUTED_FROM).collect())
        if snapshot.has(COMPUTED_FROM)
        else {}
    )


def note_inputs(tx: Transaction, inputs: Mapping[str, str]) -> None:
    """Overwrite the recorded input fingerprints."""
    fingerprints = tx.spark.range(1, numPartitions=1).select(
        explode(nested_string_array_literal(inputs.items())).alias("note")
    )
    tx.replace(
        COMPUTED_FROM,
        fingerprints.selectExpr("note[0] AS subject", "note[1] AS inputs"),
    )


def folders_by_month(snapshot: Snapshot, table: Table) -> dict[str, list[str]]:
    """Group the table's partition folders by month, excluding any adopted external dataset."""
    month_folders = {}
    for folder in snapshot.contents(table).folders:
        month_folders.setdefault(unquote(folder.rpartition("=")[2]), []).append(folder)
    return month_folders


def compute_usage_fingerprints(
    snapshot: Snapshot, months: Collection[str], settings: Settings
) -> dict[str, str]:
    """Fingerprint all inputs to the usage totals for each of ``months`` that may contain stored events."""
    contents = snapshot.contents(FUEL_EVENTS)
    folders = folders_by_month(snapshot, FUEL_EVENTS)
    inputs = {
        month: (folders.get(month), month not in contents.replaced and contents.adopted)
        for month in months
    }
    return {
        month: compute_fingerprint(*files, settings.passenger_group)
        for month, files in inputs.items()
        if any(files)
    }
