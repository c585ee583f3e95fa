"""Spark session setup."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

START_OPTIONS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load cycle overflows the default codegen cache, so a stream would recompile its classes every cycle.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
RUNTIME_OPTIONS = {
    # Split skewed join partitions even if this requires an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A duplicate key in a provider's JSON must not fail the whole response.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime options required by the jobs to an existing session."""
    for name, value in RUNTIME_OPTIONS.items():
        spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Cluster sizing is left to ``spark-submit`` and ``options``."""
    builder = SparkSession.builder.appName("fleetfuel").config(
        map={**START_OPTIONS, **(options or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
