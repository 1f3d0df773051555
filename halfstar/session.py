"""Spark session setup and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128MB",
    # Large enough to broadcast the movie effects for a full cross-validation grid.
    "spark.sql.autoBroadcastJoinThreshold": "32MB",
    # Write the few split partitions concurrently to avoid sorting by the partition column.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Metrics observed during a write arrive through this queue, which drops events when it is full.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "1000000",
    # Let a job's many similar stages reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for each column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "halfstar",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings; ``settings`` adds to or overrides them."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list:
    """Run independent callables concurrently and return their results in input order.

    Each callable submits its own Spark jobs, which can use executors left idle by the others.
    """
    inherit_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(funcs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_properties(func))
            for func in funcs
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Any], Any], items: Iterable
) -> list:
    """Apply ``func`` concurrently to each item in a small collection."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
