"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import functools
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from reportlift.folders import NO_SIDECAR_FILE_OPTIONS, RunOwnedFolder, escape_glob
from reportlift.session import is_local

# Cap row groups by both row count and byte size, and check the size often enough to enforce the limit.
_SMALL_ROW_GROUPS = {
    "parquet.block.row.count.limit": 100_000,
    "parquet.block.size": 8 * 1024 * 1024,
    "parquet.page.size.row.check.max": 100,
}

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory; only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    folder = RunOwnedFolder(spark, f"file:{tempfile.gettempdir()}", "reportlift")
    folder.remove_at_exit()
    sc.setCheckpointDir(folder.path)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory, removed when the enclosing scope ends or otherwise at application exit."""
    folder = RunOwnedFolder(spark, checkpoint_root(spark), label)
    cleanup_stack = _cleanup.get()
    if cleanup_stack is None:
        folder.remove_at_exit()
    else:
        cleanup_stack.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch directories created in this block or decorated function on exit."""
    with ExitStack() as cleanup_stack:
        token = _cleanup.set(cleanup_stack)
        try:
            yield
        finally:
            _cleanup.reset(token)


def write_splittable(df: DataFrame, path: str, partition_by: str | None = None) -> int:
    """Append as Parquet with small row groups so that each file can be read in parallel; return the row count."""
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write.options(
        **_SMALL_ROW_GROUPS, **NO_SIDECAR_FILE_OPTIONS
    )
    writer.parquet(path, "append", partition_by, compression="zstd")
    return observation.get["rows"]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage like a checkpoint. The Parquet copy also supports column pruning
    and gives Spark accurate size statistics for planning broadcast joins.
    """
    return materialize_counted(df)[0]


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count without running an extra Spark job."""
    return _write_and_read_back(df, scratch_folder(df.sparkSession, "rows"))


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then remove its intermediate scratch tables."""

    @functools.wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        input_df = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        )
        path = scratch_folder(input_df.sparkSession, "rows")
        with scratch_scope():
            return _write_and_read_back(operator(*args, **kwargs), path)[0]

    return wrapper


def _write_and_read_back(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    row_count = write_splittable(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path)), row_count
