"""Key-based deduplication and merge operators for plain Parquet tables, which do not support MERGE."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return the row with the highest ``order_col`` for each key.

    Uses an aggregate instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    return _deduplicate_by_key(df, key, order_col, F.max_by)


def earliest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return the row with the lowest ``order_col`` for each key."""
    return _deduplicate_by_key(df, key, order_col, F.min_by)


def merge_insert_missing(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Insert the source rows whose key is not in the target, leaving existing rows unchanged.

    Unlike an anti join followed by a union, this evaluates the target only once.
    """
    combined = target.withColumn("is_target", F.lit(True)).unionByName(
        source.withColumn("is_target", F.lit(False))
    )
    key_in_target = F.max("is_target").over(Window.partitionBy(key))
    return (
        combined.withColumn("known", key_in_target)
        .filter("is_target OR NOT known")
        .drop("is_target", "known")
    )


def scd1_upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert into a dimension without keeping history (SCD Type 1). Expects at most one update per key.

    An update replaces all rows for its key, even with null values. The added ``action`` column is
    'inserted', 'updated' or 'unchanged'; replacing several rows with one counts as an update.
    """
    attributes = F.struct(*(column for column in target.columns if column != key))
    existing = target.groupBy(key).agg(
        F.count("*").alias("old_rows"), F.min(attributes).alias("old")
    )
    action = (
        F.when(F.isnull("old_rows"), "inserted")
        .when(
            (F.col("old_rows") == 1) & attributes.eqNullSafe(F.col("old")), "unchanged"
        )
        .otherwise("updated")
    )
    upserted = updates.join(existing, key, "left").select(
        *target.columns, action.alias("action")
    )
    return upserted.unionByName(
        target.join(updates, key, "left_anti").withColumn("action", F.lit("unchanged"))
    )


def _deduplicate_by_key(
    df: DataFrame, key: str, order_col: str, agg_func: Callable[[Column, str], Column]
) -> DataFrame:
    attributes = F.struct(*(column for column in df.columns if column != key))
    return (
        df.groupBy(key)
        .agg(agg_func(attributes, order_col).alias("picked"))
        .select(key, "picked.*")
    )
