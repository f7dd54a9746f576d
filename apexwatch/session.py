"""Helpers for configuring Spark sessions and running independent actions concurrently."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Above 2,000 shuffle partitions Spark averages block sizes, which hides skew unless outliers are recorded.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Iterations and micro-batches repeat the same stages, so cache their generated code for reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's legacy INT96 timestamps do not support predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions at runtime, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # DNS data compresses to a few bytes per row, so file sizes underestimate both task and broadcast sizes.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.sources.fileCompressionFactor": "8",
}

# In local mode, parallelize even small inputs across all cores.
LOCAL_DEFAULT_CONFIG = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

# Feeds hold about 100,000 rows per megabyte. With Spark's default partition sizes, a single task would read all of
# a table's largest files, or write an entire high-volume day or TLD.
TASK_SIZE_CONFIG = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a Spark session tuned for these jobs. Job results do not depend on this tuning.

    ``settings``, ``spark-submit`` options and the cluster configuration override the defaults.
    """
    builder = SparkSession.builder.appName("apexwatch").config(
        map={**STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    context = spark.sparkContext
    defaults = DEFAULT_CONFIG
    if context.master.startswith("local"):
        defaults = {
            **DEFAULT_CONFIG,
            **LOCAL_DEFAULT_CONFIG,
            "spark.sql.shuffle.partitions": str(context.defaultParallelism),
        }
    for key, value in defaults.items():
        if not context.getConf().contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def under_settings(rows: DataFrame, settings: Mapping[str, str]) -> Iterator[DataFrame]:
    """Yield ``rows`` in a cloned session so that ``settings`` do not affect concurrent actions."""
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if isolated_session.conf.isModifiable(key) or not key.startswith("spark."):
            isolated_session.conf.set(key, value)
    rows.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def even_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``TASK_SIZE_CONFIG`` to balance tasks, preserving any values already set on the session."""
    unset_keys = [key for key in TASK_SIZE_CONFIG if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, TASK_SIZE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that straggler tasks do not leave executors idle.

    All actions finish before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
