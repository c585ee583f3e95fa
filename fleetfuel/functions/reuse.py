"""Caching of large column expressions.

Each expression node costs several Py4J calls to build. A document parser has hundreds of nodes,
which would otherwise be rebuilt for every micro-batch or job.
"""

from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import cache, reduce, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame

Built = TypeVar("Built")
# Groups of columns to add or replace. Each group may reference columns from earlier groups.
ColumnSteps = Iterable[Mapping[str, Column]]


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a function of hashable arguments per SparkContext."""

    @cache
    def build_cached(_context: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    return wraps(build)(lambda *args: build_cached(SparkContext.getOrCreate(), *args))


def derive_columns(df: DataFrame, steps: ColumnSteps) -> DataFrame:
    """Apply the column steps in order. A column reused by later steps is computed only once."""
    return reduce(lambda acc, step: acc.withColumns(dict(step)), steps, df)
