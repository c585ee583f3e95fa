"""Map each named query with an exact result to its non-Spark reference implementation."""

from functools import partial

from fleetfuel.catalog import QUERIES
from fleetfuel.plans import (
    alerts_sql,
    analytics_sql,
    archive_sql,
    cleaning_sql,
    edits_sql,
    maintenance_sql,
    streams_sql,
    tanks_sql,
    usage_sql,
)
from tests.brute_force import cards, cycles, edits, feeds, files, publishing, tanks
from tests.support import Sample

_SQL_MODULES = (alerts_sql, analytics_sql, archive_sql, cleaning_sql, edits_sql)
_SQL_MODULES += (maintenance_sql, streams_sql, tanks_sql, usage_sql)

STATEMENTS = {
    name: vars(module)[name.upper()]
    for module in _SQL_MODULES
    for name in QUERIES
    if name.upper() in vars(module)
}
EXPECTED_ROWS = {
    name: partial(Sample.sql, statement=statement)
    for name, statement in STATEMENTS.items()
} | {
    name: vars(module)[name]
    for module in (cards, cycles, edits, feeds, files, publishing, tanks)
    for name in QUERIES
    if name in vars(module)
}
