"""Spark session configuration for the CLI, and a helper to run independent jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One service run generates more classes than fit in Spark's default codegen cache of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Per-session class loaders cause generated code to be recompiled repeatedly.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark renders the plan as text on every AQE update, and the verbose format is slow to render.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "rollbook") -> SparkSession.Builder:
    """Return a builder with the recommended settings, leaving master and sizing to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for every item concurrently, so straggler tasks do not leave cores idle.

    Results are returned in input order. Waits for all jobs to finish before returning or raising.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
