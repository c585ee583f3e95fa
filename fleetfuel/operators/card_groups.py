"""Connected components of vehicles linked, directly or transitively, by a shared fuel card."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, count, expr, lit

from fleetfuel.functions.identifiers import clean_plate, has_plate, identifier
from fleetfuel.scaling.components import connected_components
from fleetfuel.scratch import materialize


def find_shared_card_groups(events: DataFrame) -> DataFrame:
    """Return one row per vehicle, with its group's minimum plate, vehicle count and card count."""
    plate_card_pairs = (
        events.filter(has_plate("plate")).select("plate", "card_no").distinct()
    )
    vehicle_node = concat(lit("v"), clean_plate("plate"))
    # A vehicle without a card gets a self-loop, so that it still forms a component.
    card_node = coalesce(concat(lit("c"), identifier("card_no")), vehicle_node)
    edges = materialize(
        plate_card_pairs.select(vehicle_node.alias("node"), card_node.alias("other")),
        "card-uses",
    )
    members = connected_components(edges).selectExpr(
        "component", "if(startswith(node, 'v'), substr(node, 2), NULL) AS plate"
    )
    groups = members.groupBy("component").agg(
        F.min("plate").alias("group_plate"),
        count("plate").alias("group_vehicles"),
        expr("count_if(plate IS NULL) AS group_cards"),
    )
    # Materialize the groups so that Spark can split the skewed join of one very large group across many tasks.
    return (
        members.filter("plate IS NOT NULL")
        .join(materialize(groups, "card-groups"), "component")
        .drop("component")
    )
