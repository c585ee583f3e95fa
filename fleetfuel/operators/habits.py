"""Anomaly scoring of fills against each vehicle's profile of fill size, time of day, station and card.

Each deviation is measured as a surprisal, the natural log of the odds against it, so the four scores
are additive. Scores are relative to the vehicle: a new station scores low for a vehicle that often changes
stations, and high for one that has used the same station for months. The card score also uses the card's
own history, based on how rarely the card is used by this vehicle.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from fleetfuel.functions.identifiers import clean_plate, has_plate, identifier
from fleetfuel.functions.text import canonical_text, null_if_empty
from fleetfuel.operators.duplicates import natural_key_rule, deduplicate_events
from fleetfuel.scratch import materialize
from fleetfuel.session import run_concurrently

PROFILE_FEATURES = ("time", "station", "card")
REVIEW_SCORE_THRESHOLD = 6.0

_HOURS_PER_TIME_SLOT = 6
# Prior variance of a vehicle's log fill size, and the weight of that prior as a number of fills.
_PRIOR_LOG_SIZE_VARIANCE = 0.1
_PRIOR_FILLS = 3
# A value is rare for a vehicle if it accounts for less than this share of the vehicle's fills.
_RARE_SHARE_THRESHOLD = 0.05
# Cards are issued to vehicles, so using another vehicle's card has baseline odds of about 1 in 50.
_BORROWING_SURPRISAL = 4.0


@dataclass(frozen=True)
class VehicleProfiles:
    """Fitted profiles: ``sizes`` has one row per vehicle, ``rare_values`` one per vehicle, feature and rare value."""

    sizes: DataFrame
    rare_values: DataFrame


def extract_fill_features(events: DataFrame) -> DataFrame:
    """Extract profile features from valid fills, deduplicated so that duplicates cannot make an anomaly look normal."""
    fills = deduplicate_events(
        events.filter(expr("liters > 0") & has_plate("plate")), natural_key_rule()
    )
    return fills.select(
        "ingest_seq",
        clean_plate("plate").alias("plate"),
        "event_dt",
        "source",
        "liters",
        expr(f"string(hour(event_dt) div {_HOURS_PER_TIME_SLOT}) AS time"),
        coalesce(
            identifier("station_code"), null_if_empty(canonical_text("station_name"))
        ).alias("station"),
        identifier("card_no").alias("card"),
    )


def _find_rare_values(counts: DataFrame) -> DataFrame:
    """Return rare values, scored by how much less frequent they are than the value of a typical fill."""
    totals = counts.groupBy("subject", "habit").agg(
        F.sum("uses").alias("total"),
        expr("sum(uses * ln(uses)) / sum(uses) AS usual_log_uses"),
    )
    rare_values = (
        counts.join(materialize(totals, "habit-totals"), ["subject", "habit"])
        .withColumn("surprise", expr("round(usual_log_uses - ln(uses), 4)"))
        .filter(
            f"surprise > 0 AND (uses = 1 OR uses < {_RARE_SHARE_THRESHOLD} * total)"
        )
    )
    per_vehicle = rare_values.selectExpr(f"""if(habit = 'holder',
               struct(value AS plate, 'card' AS habit, subject AS value, surprise + {_BORROWING_SURPRISAL} AS surprise),
               struct(subject AS plate, habit, value, surprise)) AS entry""")
    return (
        per_vehicle.select("entry.*")
        .groupBy("plate", "habit", "value")
        .agg(F.sum("surprise").alias("surprise"))
    )


def fit_vehicle_profiles(fills: DataFrame) -> VehicleProfiles:
    """Fit a profile per vehicle. Results are materialized so joins can split skewed keys (pool vehicles) across tasks."""
    sizes = fills.groupBy("plate").agg(
        count("*").alias("fills"),
        expr("avg(ln(liters)) AS mean"),
        expr("var_pop(ln(liters)) AS variance"),
    )
    feature_structs = [
        f"struct(plate AS subject, '{feature}' AS habit, {feature} AS value)"
        for feature in PROFILE_FEATURES
    ]
    feature_structs.append("struct(card AS subject, 'holder' AS habit, plate AS value)")
    counts = (
        fills.selectExpr(f"inline(array({', '.join(feature_structs)}))")
        .dropna()
        .groupBy("subject", "habit", "value")
        .agg(count("*").alias("uses"))
    )
    sizes, counts = run_concurrently(
        fills.sparkSession,
        lambda: materialize(sizes, "fill-sizes"),
        lambda: materialize(counts, "habit-counts"),
    )
    return VehicleProfiles(sizes, materialize(_find_rare_values(counts), "rare-values"))


def score_fills(fills: DataFrame, profiles: VehicleProfiles) -> DataFrame:
    """Score the fills that the profiles were fitted on. Size scores use the vehicle's leave-one-out statistics."""
    scored = fills.join(profiles.sizes, "plate").selectExpr(
        "*",
        "coalesce(try_divide(fills * pow(ln(liters) - mean, 2), fills - 1), 0) AS own_spread",
        "greatest(fills * variance - own_spread, 0) AS others_spread",
        f"(others_spread + {_PRIOR_FILLS * _PRIOR_LOG_SIZE_VARIANCE}) / (fills - 1 + {_PRIOR_FILLS}) AS usual_spread",
        "own_spread / usual_spread / 2 AS size_score",
    )
    for feature in PROFILE_FEATURES:
        rare_values = profiles.rare_values.filter(f"habit = '{feature}'")
        feature_scores = rare_values.selectExpr(
            "plate", f"value AS {feature}", f"surprise AS {feature}_score"
        )
        scored = scored.join(feature_scores, ["plate", feature], "left")
    score_columns = [f"{feature}_score" for feature in ("size", *PROFILE_FEATURES)]
    reason_cases = " ".join(
        f"WHEN {name} THEN '{name.removesuffix('_score')}'" for name in score_columns
    )
    return scored.withColumns(
        {name: expr(f"round(coalesce({name}, 0), 4)") for name in score_columns}
    ).selectExpr(
        "ingest_seq",
        "plate",
        "event_dt",
        "source",
        "liters",
        "station",
        "card AS card_no",
        *score_columns,
        f"round({' + '.join(score_columns)}, 4) AS score",
        f"CASE greatest({', '.join(score_columns)}) WHEN 0 THEN NULL {reason_cases} END AS main_reason",
        f"score >= {REVIEW_SCORE_THRESHOLD} AS needs_review",
    )
