"""Profile staged flights before modelling to identify data quality issues."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.clock import parse_hhmm
from flightmart.functions.dates import staging_flight_date
from flightmart.functions.distance import distance_group, parse_distance
from flightmart.functions.names import (
    clean_airline_name,
    clean_airport_name,
    extract_airline_notes,
)
from flightmart.operators.reshape import concat_columns, union_all
from flightmart.quality.rules import is_missing
from flightmart.sources.scratch import materialize

# Lower bound for departure and arrival delays, in minutes. Negative values mean early.
MIN_VALID_DELAY = -150

CLOCK_COLUMNS = ["deptime", "arrtime", "crsdeptime", "crsarrtime"]

# An HLL sketch with 2^14 registers takes 8 kB and has a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_staging(staging: DataFrame) -> DataFrame:
    """Count missing critical fields, duplicate IDs, invalid delays, airline names and cancellations in one row."""
    cancelled = F.col("cancelled")
    missing_cols = [
        f"missing_{column}" for column in ("transactionid", "flightdate", "distance")
    ]
    counts = staging.agg(
        F.count("*").alias("total_rows"),
        *(
            F.count_if(is_missing(name.removeprefix("missing_"))).alias(name)
            for name in missing_cols
        ),
        F.count_if(_is_impossible(MIN_VALID_DELAY)).alias("impossible_rows"),
        F.count_if(cancelled).alias("cancelled_true"),
        F.count_if(~cancelled).alias("cancelled_false"),
        F.count_if(cancelled.isNull()).alias("cancelled_null"),
    )
    duplicate_count = duplicate_keys(staging, "transactionid").agg(
        F.count("*").alias("duplicate_ids")
    )
    airline_name_count = staging.agg(
        F.count_distinct("airlinename").alias("airline_names")
    )
    return concat_columns(counts, duplicate_count, airline_name_count).select(
        "total_rows",
        *missing_cols,
        "duplicate_ids",
        "impossible_rows",
        "airline_names",
        "cancelled_true",
        "cancelled_false",
        "cancelled_null",
    )


def value_counts(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the ``row_count`` of each distinct value, including null."""
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def duplicate_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return duplicate keys with their ``occurrences``. Nulls are grouped as a single key."""
    return (
        value_counts(df, *key_cols)
        .filter("row_count > 1")
        .withColumnRenamed("row_count", "occurrences")
    )


def duplicate_id_versions(staging: DataFrame) -> DataFrame:
    """Count the rows (``occurrences``) and distinct rows (``versions``) for each duplicate ID.

    Rows with a null ID are excluded because they are not versions of the same flight. Duplicates
    are detected on the ID column first, so only those flights need a full-row comparison.
    """
    duplicate_ids = materialize(duplicate_keys(staging, "transactionid"))
    versions = value_counts(
        staging.join(duplicate_ids, "transactionid", "left_semi"), *staging.columns
    )
    return versions.groupBy("transactionid").agg(
        F.sum("row_count").alias("occurrences"), F.count("*").alias("versions")
    )


def impossible_values(
    staging: DataFrame, min_delay: int = MIN_VALID_DELAY
) -> DataFrame:
    """Return the staging rows with a departure or arrival delay below ``min_delay``."""
    return staging.filter(_is_impossible(min_delay))


def date_format_profile(staging: DataFrame) -> DataFrame:
    """Return each raw flight date with its row count and parsed value."""
    return value_counts(staging, "flightdate").withColumn(
        "parsed_date", staging_flight_date()
    )


def time_format_profile(staging: DataFrame) -> DataFrame:
    """Return each raw value of the four time columns with its row count and parsed value."""
    values = staging.unpivot([], CLOCK_COLUMNS, "column_name", "raw_value")
    return value_counts(values, "column_name", "raw_value").withColumn(
        "parsed_time", parse_hhmm(F.col("raw_value"))
    )


def distance_format_profile(staging: DataFrame) -> DataFrame:
    """Return each raw distance string with its row count, parsed miles and distance bin."""
    raw = F.col("raw_distance")
    counts = value_counts(staging, F.col("distance").alias("raw_distance"))
    return counts.withColumns(
        {"distance": parse_distance(raw), "distancegroup": distance_group(raw)}
    )


def distinct_airline_names(staging: DataFrame) -> DataFrame:
    """Return the distinct raw airline names in ascending order."""
    return (
        staging.select("airlinename")
        .distinct()
        .orderBy(F.asc_nulls_last("airlinename"))
    )


def name_cleaning_profile(staging: DataFrame) -> DataFrame:
    """Return each raw airline and airport name with its row count, cleaned name and extracted notes."""
    raw = F.col("raw_name")
    airport_exprs = {"cleaned_name": clean_airport_name(raw)}
    exprs_by_column = {
        "airlinename": {
            "cleaned_name": clean_airline_name(raw),
            "notes": extract_airline_notes(raw),
        },
        "origairportname": airport_exprs,
        "destairportname": airport_exprs,
    }
    return union_all(
        value_counts(
            staging, F.lit(column).alias("column_name"), F.col(column).alias("raw_name")
        ).withColumns(exprs)
        for column, exprs in exprs_by_column.items()
    )


def approx_column_cardinality(df: DataFrame) -> DataFrame:
    """Compute non-null and approximate distinct counts per column in one pass, shuffling only HLL sketches.

    Values are hashed first because the sketches ignore empty strings and do not support booleans.
    """
    hashes = df.select(
        *(
            F.when(F.isnotnull(column), F.xxhash64(column)).alias(column)
            for column in df.columns
        )
    )
    non_null_counts = F.array(*map(F.count, df.columns))
    distinct_counts = F.array(
        *(
            F.hll_sketch_estimate(F.hll_sketch_agg(column, _SKETCH_BITS))
            for column in df.columns
        )
    )
    stats = hashes.agg(
        F.inline(F.arrays_zip(F.lit(df.columns), non_null_counts, distinct_counts))
    )
    return stats.toDF("column_name", "non_null", "approx_distinct")


def _is_impossible(min_delay: int) -> Column:
    return (F.col("depdelay") < min_delay) | (F.col("arrdelay") < min_delay)
