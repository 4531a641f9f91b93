"""SCD Type 2 operators for building version histories and running point-in-time lookups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def scd2_history(
    observations: DataFrame,
    key: str,
    attributes: Sequence[str],
    date_col: str,
    weight_col: str,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and version. ``valid_to`` is exclusive.

    For each key and date, the value with the highest total weight is chosen, with ties going to the
    smallest. A new version starts when it differs from the value on the previous observed date. The
    window input has one row per key and date, so the date range bounds partition size even for hot keys.
    """
    daily_values = (
        observations.groupBy(key, date_col, *attributes)
        .agg(F.sum(weight_col).alias(weight_col))
        .groupBy(key, date_col)
        .agg(
            F.min(F.struct(-F.col(weight_col), F.struct(*attributes).alias("value")))[
                "value"
            ].alias("value")
        )
    )
    key_window = Window.partitionBy(key).orderBy(date_col)
    has_changed = ~F.col("value").eqNullSafe(F.lag("value").over(key_window))
    valid_to = F.lead(date_col).over(key_window)
    return (
        daily_values.withColumn("changed", has_changed)
        .filter("changed")
        .select(
            key,
            F.row_number().over(key_window).alias("version"),
            "value.*",
            F.col(date_col).alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def update_scd2_history(
    history: DataFrame,
    observations: DataFrame,
    key: str,
    attributes: Sequence[str],
    date_col: str,
    weight_col: str,
) -> DataFrame:
    """Extend a history with observations after each key's current ``valid_from``. Closed versions are unchanged."""
    current = history.filter("is_current")
    latest_versions = current.select(
        key,
        F.col("version").alias("latest_version"),
        F.col("valid_from").alias("latest_day"),
    )
    new_observations = observations.join(latest_versions, key, "left").filter(
        F.isnull("latest_day") | (F.col(date_col) > F.col("latest_day"))
    )
    seed_observations = current.select(key, "valid_from", *attributes, F.lit(1))
    combined = new_observations.select(key, date_col, *attributes, weight_col).union(
        seed_observations
    )
    updated_versions = scd2_history(
        combined, key, attributes, date_col, weight_col
    ).join(latest_versions, key, "left")
    renumbered = updated_versions.withColumn(
        "version", F.col("version") + F.zeroifnull(F.col("latest_version") - 1)
    )
    return history.filter("NOT is_current").union(renumbered.select(*history.columns))


def index_by_month(history: DataFrame) -> DataFrame:
    """Explode each closed version into one row per ``month`` it overlaps. Current versions get a null month."""
    start_month = F.trunc("valid_from", "month")
    end_date = F.date_sub("valid_to", 1)
    month_diff = (
        (F.year(end_date) - F.year(start_month)) * 12
        + F.month(end_date)
        - F.month(start_month)
    )
    return history.withColumn(
        "month", F.explode_outer(F.sequence(F.lit(0), month_diff))
    ).withColumn("month", F.add_months(start_month, "month"))


def join_as_of(
    df: DataFrame,
    index: DataFrame,
    on: tuple[str, str],
    date_col: str,
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Add the attributes in effect on each row's date, or nulls if none match. Never adds or drops rows.

    ``index`` comes from :func:`index_by_month`, ``on`` names the join key in ``df`` and in the index,
    and ``column_mapping`` maps output columns to attributes. Both joins are equi-joins: regardless of
    history length, a row is compared with its key's current version and at most 31 closed versions
    from its month.
    """
    left_key, right_key = on
    versions = index.select(
        F.col(right_key).alias("_key"),
        F.col("month").alias("_month"),
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
        F.struct(*column_mapping.values()).alias("_value"),
    )
    current = versions.filter(F.isnull("_to")).select(
        "_key", "_from", F.col("_value").alias("_current")
    )
    start_condition = (F.col(left_key) == F.col("_key")) & (
        F.col(date_col) >= F.col("_from")
    )
    end_condition = (F.trunc(date_col, "month") == F.col("_month")) & (
        F.col(date_col) < F.col("_to")
    )
    effective_values = F.coalesce("_current", "_value")
    return (
        df.join(current, start_condition, "left")
        .drop("_key", "_from")
        .join(versions, start_condition & end_condition, "left")
        .select(
            *df.columns,
            *(
                effective_values[attribute].alias(name)
                for name, attribute in column_mapping.items()
            )
        )
    )
