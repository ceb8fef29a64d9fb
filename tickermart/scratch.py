"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tickermart.session import use_default_settings
from tickermart.sources.filesystem import escape_glob

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory, creating it under `spark.checkpoint.dir` if needed.

    The setting is optional only in local mode, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or _get_local_temp_dir().name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    _register_cleanup(spark, path)
    return path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and truncate its lineage. The result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    checkpoint_df = rows.checkpoint()
    _register_cleanup(
        rows.sparkSession,
        checkpoint_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )
    return checkpoint_df


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame like `checkpoint`, but as Parquet, which is smaller and supports column pruning.

    Upstream shuffle files are cleaned up immediately, as nothing will read them again.
    """
    return _write_and_reload(new_scratch_path(rows.sparkSession, "rows"), rows)


def store_result(
    spark: SparkSession, prefix: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` like `store`, then delete the intermediate scratch data it created."""
    path = new_scratch_path(spark, prefix)
    with scratch_scope():
        return _write_and_reload(path, compute())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the checkpoints and scratch paths that this thread created within the scope.

    Can also be used as a decorator, for jobs whose return value does not depend on that data.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def _write_and_reload(path: str, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    with use_default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tickermart-", ignore_cleanup_errors=True)


def _register_cleanup(spark: SparkSession, new_path: str) -> None:
    if (cleanup_stack := _scope.get()) is not None:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(new_path)
        cleanup_stack.callback(
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete,
            hadoop_path,
            True,
        )
