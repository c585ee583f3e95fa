"""Preview the normalization of stored plates and detect the unique key collisions it would cause."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fleetfuel.functions.identifiers import clean_plate
from fleetfuel.operators.alerts import ALERT_KEY, STATE_KEY
from fleetfuel.tables import ALERT_LOG, ALERT_STATE, FUEL_EVENTS, VEHICLE_LIMITS, Table

# Tables that store plates, mapped to their unique key if it includes the plate.
PLATE_TABLES = {
    FUEL_EVENTS: None,
    VEHICLE_LIMITS: ["plate"],
    ALERT_LOG: ALERT_KEY,
    ALERT_STATE: STATE_KEY,
}


def with_clean_plates(df: DataFrame) -> DataFrame:
    """Normalize the ``plate`` column as a repair would store it. Event keys are not recomputed."""
    return df.withColumn("plate", clean_plate("plate"))


def plate_changes(table: Table, df: DataFrame) -> DataFrame:
    """Return the rows whose plate would change. ``collides`` flags those whose unique key would be duplicated."""
    cleaned = with_clean_plates(df.withColumn("old_plate", col("plate")))
    changed = cleaned.filter("plate != old_plate")
    if key := PLATE_TABLES[table]:
        duplicate_keys = cleaned.groupBy(key).count().filter("count > 1")
        changed = changed.join(duplicate_keys, key, "left").withColumn(
            "collides", col("count").isNotNull()
        )
    else:
        changed = changed.withColumn("collides", lit(False))
    return changed.selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.columns[0]} AS row_id",
        "old_plate",
        "plate AS new_plate",
        "collides",
        f"string({table.partition or 'NULL'}) AS year_month",
    )
