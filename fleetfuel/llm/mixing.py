"""Sample a corpus to match target token proportions across multiple dimensions.

Documents are aggregated into cells, one per combination of values such as source, language and topic. Iterative
proportional fitting (raking) scales the cells' token weights to each dimension's targets in turn. A cell's sampling
probability is its fitted weight divided by its token count. All steps use built-in DataFrame functions.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    try_element_at,
    when,
    xxhash64,
)

from fleetfuel.llm.steps import run_and_checkpoint
from fleetfuel.scratch import materialize

# Maximum number of cells to rake in a single task, without shuffles. Larger inputs use joins, with the same result.
MOST_CELLS_IN_ONE_TASK = 200_000
_ITERATIONS_PER_CHECK = 4


@dataclass(frozen=True)
class TemperatureTarget:
    """Weights each value by its token count raised to ``power``: 1 preserves the proportions, 0 makes them uniform."""

    power: float


# A temperature target or explicit per-value weights. Explicit weights exclude nulls and unlisted values.
Target = TemperatureTarget | Mapping[str, float]


@dataclass(frozen=True)
class Mixture:
    """Per-dimension targets, keyed by column name, and the fraction of eligible tokens to sample.

    Raking stops when no probability changes by more than ``tolerance``, or after ``most_sweeps`` iterations.
    """

    targets: Mapping[str, Target]
    token_share: float
    tolerance: float = 1e-4
    most_sweeps: int = 40

    def cell(self) -> Column:
        return array(*(col(name).cast("string") for name in self.targets))


class _MarginalSums:
    """Adds a marginal sum to each cell: the total over all cells with the same value in a given dimension."""

    def __init__(self, cell_count: int):
        self._in_one_task = cell_count <= MOST_CELLS_IN_ONE_TASK

    def add(
        self, cells: DataFrame, dimension: int, sql_expr: str, name: str
    ) -> DataFrame:
        key = f"value_{dimension}"
        if self._in_one_task:
            return cells.coalesce(1).withColumn(
                name, F.sum(expr(sql_expr)).over(Window.partitionBy(key))
            )
        cells = materialize(cells.drop(name), "cells")
        return cells.join(
            materialize(
                cells.groupBy(key).agg(F.sum(expr(sql_expr)).alias(name)), "margins"
            ),
            key,
        )


def _lookup_weight(weights: Mapping[str, float], dimension: int) -> Column:
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return try_element_at(
        weight_map.cast("map<string, double>"), col("cell")[dimension]
    )


def _aggregate_eligible_cells(
    docs: DataFrame, mixture: Mixture, tokens_column: str
) -> DataFrame:
    cells = docs.select(
        mixture.cell().alias("cell"), col(tokens_column).cast("double").alias("tokens")
    )
    cells = (
        cells.groupBy("cell")
        .agg(expr("sum(greatest(tokens, 0)) AS tokens"))
        .filter("tokens > 0")
    )
    for dimension, target in enumerate(mixture.targets.values()):
        # Wrap the value in an array to make the join key null-safe.
        cells = cells.withColumn(
            f"value_{dimension}", F.slice("cell", dimension + 1, 1)
        )
        if not isinstance(target, TemperatureTarget):
            cells = cells.filter(_lookup_weight(target, dimension) > 0)
    return cells


def _with_target_tokens(
    cells: DataFrame,
    margins: _MarginalSums,
    dimension: int,
    target: Target,
    budget: float,
) -> DataFrame:
    """Add the target token count for each cell's value, capping it at the supply and redistributing any shortfall."""
    cells = margins.add(cells, dimension, "tokens", "supply")
    weight = (
        F.pow("supply", target.power)
        if isinstance(target, TemperatureTarget)
        else _lookup_weight(target, dimension)
    )
    scale, prev_exhausted_count = 0.0, None
    while True:
        is_exhausted = scale * weight >= col("supply")
        exhausted_count, exhausted_tokens, remaining_weight = cells.agg(
            count_if(is_exhausted),
            F.sum(when(is_exhausted, col("tokens")).otherwise(0)),
            F.sum(when(~is_exhausted, weight * expr("tokens / supply"))),
        ).first()
        if exhausted_count == prev_exhausted_count or not remaining_weight:
            break
        scale = max(scale, (budget - exhausted_tokens) / remaining_weight)
        prev_exhausted_count = exhausted_count
    target_tokens = least(scale * weight, col("supply"))
    return cells.withColumns(
        {f"goal_{dimension}": target_tokens, "is_whole": col("is_whole") | is_exhausted}
    )


def _rake(cells: DataFrame, mixture: Mixture) -> DataFrame:
    cell_count, n_tokens = cells.selectExpr(
        "count(*)", "coalesce(sum(tokens), 0)"
    ).first()
    margins = _MarginalSums(cell_count)
    cells = cells.withColumns(
        {"factor": lit(float(mixture.token_share)), "is_whole": lit(False)}
    )
    for dimension, target in enumerate(mixture.targets.values()):
        cells = materialize(
            _with_target_tokens(
                cells, margins, dimension, target, mixture.token_share * n_tokens
            ),
            "goals",
        )

    # Sampling is without replacement, so cap each cell's probability at 1.
    probability = "if(is_whole, 1, least(factor, 1))"
    for _ in range(0, mixture.most_sweeps, _ITERATIONS_PER_CHECK):
        for _ in range(_ITERATIONS_PER_CHECK):
            cells = cells.withColumn("before", expr(probability))
            for dimension in range(len(mixture.targets)):
                cells = margins.add(
                    cells, dimension, f"tokens * {probability}", "drawn"
                )
                cells = cells.withColumn(
                    "factor",
                    expr(f"factor * coalesce(try_divide(goal_{dimension}, drawn), 1)"),
                )
        cells = materialize(cells, "raked")
        if cells.filter(f"abs({probability} - before) > {mixture.tolerance}").isEmpty():
            break
    for dimension in range(len(mixture.targets)):
        cells = margins.add(
            cells, dimension, f"tokens * {probability}", f"drawn_{dimension}"
        )
    residuals = ", ".join(
        f"try_divide(drawn_{i}, goal_{i}) - 1" for i in range(len(mixture.targets))
    )
    return cells.selectExpr(
        "cell",
        "tokens",
        f"{probability} AS probability",
        f"array({residuals}) AS residuals",
    )


def fit_mixture(
    docs: DataFrame, mixture: Mixture, tokens_column: str = "n_tokens"
) -> DataFrame:
    """Return the fitted ``probability`` and ``tokens`` for each ``cell`` (its values as strings, in target order).

    Temperature targets treat null as a regular value. Null and negative token counts are treated as 0, and cells with
    no tokens are omitted. Duplicate rows are all counted. If the targets cannot all be met, the last dimension gets
    the closest fit. ``residuals`` holds the relative error of the expected token count against the target for each of
    the cell's values (positive if above target). Empty input returns an empty DataFrame.
    """

    def fit() -> DataFrame:
        return _rake(
            materialize(
                _aggregate_eligible_cells(docs, mixture, tokens_column), "cells"
            ),
            mixture,
        )

    return run_and_checkpoint(docs.sparkSession, "mixture", fit)


def sample_mixture(
    docs: DataFrame,
    mixture: Mixture,
    fitted_cells: DataFrame,
    seed: int = 0,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add each document's ``probability`` from ``fit_mixture`` (0 if no cell matches) and a ``sampled`` flag.

    Sampling hashes the seed and the id, so it is deterministic across runs and retries. Rows with the same id get the
    same random value, as do all rows with a null id. The cell's ``residuals`` are also added. Existing columns with
    these names are overwritten.
    """
    # Reuse an output column name for the join key to avoid colliding with other input columns.
    rates = fitted_cells.selectExpr("cell AS sampled", "probability", "residuals")
    joined = (
        docs.withColumn("sampled", mixture.cell())
        .drop("probability", "residuals")
        .join(rates, "sampled", "left")
    )
    random_value = shiftrightunsigned(xxhash64(lit(seed), col(id_column)), 11) / 2.0**53
    probability = coalesce("probability", lit(0.0))
    return joined.drop("sampled").withColumns(
        {"probability": probability, "sampled": random_value < probability}
    )
