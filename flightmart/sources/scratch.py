"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from flightmart.sources.files import FileSystemClient, escape_glob
from flightmart.sources.store import Store

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_CLEANUP: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to the temp directory in local mode only."""
    configured = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage, kept until the application or :func:`scratch_scope` exits."""
    parent = get_checkpoint_folder(spark)
    folder, remove_folder = FileSystemClient(spark, parent).make_temporary_folder(
        parent, "flightmart"
    )
    if (cleanup := _CLEANUP.get()) is not None:
        cleanup.callback(remove_folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that the current thread created inside the block.

    Long-running applications need this cleanup. DataFrames backed by those folders are invalid after the block exits.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_CLEANUP.reset, _CLEANUP.set(cleanup))
        yield


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty temporary store for a single job run."""
    return Store(spark, create_scratch_folder(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once, write it to scratch storage and read it back.

    This truncates the lineage and gives Spark accurate size statistics. A join then broadcasts the
    result only if it is under ``spark.sql.autoBroadcastJoinThreshold``. Otherwise it shuffles both
    sides, which lets adaptive query execution split skewed partitions.
    """
    folder = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder))
