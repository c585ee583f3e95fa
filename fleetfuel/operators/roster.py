"""Look up a vehicle's driver at a given time from the roster with the nearest date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetfuel.scaling.ordering import join_asof_neighbours

ROSTER_COLUMNS = (
    "vehicle_model",
    "grade",
    "user_name",
    "job_position",
    "directorate",
    "roster_date",
    "driver_file_name",
    "driver_sheet_name",
)
PERSON_COLUMNS = ("user_name", "grade", "directorate")

# Sentinel day numbers far outside the valid date range, so an undated roster is farther from any event than
# every dated one, and a row without a timestamp sorts after the latest roster.
_MISSING_ROSTER_DATE_TICK = -(10**10)
_MISSING_EVENT_TIME_TICK = 10**10


def join_nearest_roster(
    df: DataFrame, roster: DataFrame, columns: Sequence[str] = ROSTER_COLUMNS
) -> DataFrame:
    """Add ``columns`` from the roster entry for each row's ``plate`` that is nearest to the date of ``last_event_dt``.

    Ties go to the earlier date, and within one date to the highest file name and sheet name,
    then the first line. A row without a timestamp gets the last line of the latest roster.
    The roster is first aggregated to one row per plate and date, so the number of dates bounds its rows per plate.
    """
    entry_struct = f"struct({', '.join(columns)})"
    source_order = "driver_file_name, driver_sheet_name"
    daily_roster = roster.groupBy(
        "plate",
        expr(f"coalesce(unix_date(roster_date), {_MISSING_ROSTER_DATE_TICK}) AS tick"),
    ).agg(
        expr(
            f"max_by({entry_struct}, struct({source_order}, -bigint(row_no))) AS first_line"
        ),
        expr(f"max_by({entry_struct}, struct({source_order}, row_no)) AS last_line"),
    )
    roster_lookup = daily_roster.selectExpr(
        "plate", "tick", "struct(tick, first_line, last_line) AS mark"
    )
    with_event_day = df.withColumn(
        "tick",
        expr(f"coalesce(unix_date(date(last_event_dt)), {_MISSING_EVENT_TIME_TICK})"),
    )
    joined = join_asof_neighbours(with_event_day, roster_lookup, ["plate"])
    nearest_sql = """CASE WHEN last_event_dt IS NULL THEN before.last_line
                      WHEN before IS NULL OR after.tick - tick < tick - before.tick THEN after.first_line
                      ELSE before.first_line END"""
    return joined.withColumn("nearest", expr(nearest_sql)).selectExpr(
        *df.columns, "nearest.*"
    )
