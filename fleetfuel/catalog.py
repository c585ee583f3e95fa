"""Registry of named queries, used by the CLI and by tests that cover every query."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetfuel.plans import (
    alerts,
    analytics,
    archive,
    cleaning,
    documents,
    edits,
    feeds,
    imports,
    maintenance,
    streams,
    tanks,
    usage,
)

_MODULES = (
    usage,
    alerts,
    cleaning,
    documents,
    edits,
    maintenance,
    archive,
    imports,
    feeds,
    tanks,
    analytics,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
