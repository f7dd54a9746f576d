"""Materialize intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from apexwatch.storage.folder import PARQUET_OPTIONS, Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_app_scratch_dirs: dict[tuple[str, str], str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_paths: ContextVar[list[str]] = ContextVar("written_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). It may be unset only in local mode."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted when the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _app_scratch_dirs:
        _app_scratch_dirs[key] = (
            Folder(spark, checkpoint_dir).temporary_child("apexwatch").path
        )
    return f"{_app_scratch_dirs[key]}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, options: Mapping[str, str] = PARQUET_OPTIONS
) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to the scratch directory.

    Unlike an RDD checkpoint, Parquet allows downstream column pruning and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    _scoped_paths.get([]).append(path)
    df.write.options(**options).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames that are no longer needed. Accepts only results of ``materialize``."""
    for df in materialized_dfs:
        _delete_scratch_files(df.sparkSession, _materialized_paths.pop(df))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything materialized in this scope. Use for work that returns no DataFrame, such as a job."""
    token = _scoped_paths.set(paths := [])
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            _delete_scratch_files(spark, path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch files, even on failure."""
    with scratch_scope(spark):
        result_df = materialize(compute())
        _scoped_paths.get().remove(_materialized_paths[result_df])
    _scoped_paths.get([]).append(_materialized_paths[result_df])
    return result_df


def _delete_scratch_files(spark: SparkSession, scratch_path: str) -> None:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_path)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
