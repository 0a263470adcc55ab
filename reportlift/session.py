"""Spark session configuration and a helper for running Spark jobs concurrently."""

import contextvars
import functools
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Static configs that must be set at session startup. A load generates more classes than the default codegen
# cache holds, and capturing the Python call site of every expression would slow down plan construction.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply performance defaults without overriding explicit settings. They do not affect query results."""
    num_cores = spark.sparkContext.defaultParallelism
    defaults = {
        # Optimize skewed joins even if that introduces an extra shuffle downstream.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Run partition discovery with one task per core instead of one per date directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
        # Reports are highly compressible, so even 1 MB of file or shuffle data is worth splitting.
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
        # Without this limit, codegen for record cleaning produces methods too large to JIT-compile.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    if is_local(spark):
        # Streams keep one state store per shuffle partition, and the default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = num_cores
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def entry_point(query: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate a public entry point to apply the session defaults to the caller's session before it runs."""

    @functools.wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> Result:
        return query(apply_defaults(spark), *args, **kwargs)

    return wrapper


def build_session(app_name: str = "reportlift") -> SparkSession:
    """Get or create a session and apply the defaults. The master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    return apply_defaults(SparkSession.getActiveSession() or builder.getOrCreate())


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item in a thread pool, so that small jobs share the cluster.

    Waits for all actions to finish before returning or raising the first error.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(action),
                item,
            )
            for item in items
        ]
    return [future.result() for future in futures]
