"""Scratch storage in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from orderwake.session import is_local
from orderwake.sources.filesystem import TemporaryFolder

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside this block or decorated function on exit.

    Jobs that persist their results use this so that long-running applications do not accumulate temporary data.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder shared by all executors. It lasts until its `scratch_scope` or the application exits."""
    folder = TemporaryFolder(spark, _get_shared_folder(spark))
    if stack := _cleanup_stack.get():
        stack.callback(folder.remove)
    return folder.uri


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once by writing it to Parquet in the shared folder and reading it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, Parquet supports column
    pruning and gives Spark a size estimate for choosing broadcast joins.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
