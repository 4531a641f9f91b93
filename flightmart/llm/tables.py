"""Input cleaning and checkpointing helpers for the corpus operators."""

from collections.abc import Callable
from contextlib import ExitStack
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.sources.files import escape_glob
from flightmart.sources.scratch import create_scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a compute-heavy stage whose input size understates its cost."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic value in [0, 1), so that a retried task samples the same rows."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / (1 << 52)


def deduplicate_by_id(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select ``key`` (cast to long) and ``columns``, dropping null ids and keeping the greatest row per id.

    The check for duplicates shuffles only the ids.
    """
    df = df.select(F.col(key).cast("long").alias(key), *columns).filter(
        F.isnotnull(key)
    )
    if df.groupBy(key).count().filter(F.col("count") > 1).count() == 0:
        return df
    return (
        df.groupBy(key)
        .agg(F.max(F.struct(*columns)).alias("kept"))
        .select(key, "kept.*")
    )


def checkpoint_to_scratch(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the DataFrame to shared scratch space and read it back to truncate its lineage.

    The upstream shuffle files are no longer needed after that, so they are deleted immediately to free disk space.
    """
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/rows"
    with ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP_KEY) != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
            stack.callback(spark.conf.set, _SHUFFLE_CLEANUP_KEY, "false")
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def with_scratch_cleanup(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to checkpoint its result and then delete its intermediate scratch tables."""

    @wraps(step)
    def wrapper(df: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        folder = create_scratch_folder(df.sparkSession)
        with scratch_scope():
            return checkpoint_to_scratch(step(df, *args, **kwargs), folder)

    return wrapper
