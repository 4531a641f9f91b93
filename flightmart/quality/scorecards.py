"""Score staged flights against data quality thresholds. Each scorecard scans staging once."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.dates import staging_flight_date
from flightmart.functions.distance import parse_distance
from flightmart.functions.measures import percent, sum_or_zero
from flightmart.operators.reshape import explode_rows, concat_columns
from flightmart.quality.rules import (
    DISTANCE_MILES,
    is_missing,
    is_outlier,
    is_parseable,
)

# The percentage of missing values in each critical column must stay below its threshold.
MISSING_THRESHOLDS = {
    "transactionid": 0,
    "flightdate": 1,
    "airlinecode": 0,
    "distance": 5,
    "depdelay": 10,
}

# The percentage of valid rows in a load must exceed each target, or equal it if the target is 100.
LOAD_TARGETS = {
    "load_success": 95,
    "complete_records": 90,
    "valid_dates": 98,
    "valid_times": 95,
    "valid_airlines": 100,
    "valid_airports": 100,
}


def completeness_scorecard(
    staging: DataFrame, thresholds: Mapping[str, int] = MISSING_THRESHOLDS
) -> DataFrame:
    """Check missing-value percentages against ``thresholds``. A column with no missing values always passes."""
    missing = F.col("missing")
    missing_pct = percent(F.col("missing"), F.col("total_rows"))
    counts = staging.agg(
        explode_rows(
            {
                "column_name": column,
                "total_rows": F.count("*"),
                "missing": F.count_if(is_missing(column)),
                "limit_pct": threshold,
            }
            for column, threshold in thresholds.items()
        )
    )
    return counts.select(
        "column_name",
        "total_rows",
        "missing",
        F.zeroifnull(missing_pct).alias("missing_pct"),
        "limit_pct",
        ((missing == 0) | (missing_pct < F.col("limit_pct"))).alias("passed"),
    )


def validity_scorecard(
    staging: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count rule violations per column. Flight dates must be between ``first_day`` and ``last_day``, inclusive.

    Nulls are covered by the completeness scorecard and ignored here, except that ``cancelled`` must be
    true or false. Negative distances count as violations, although the fact table ignores the sign.
    """
    distance = F.col("distance")
    rules = {
        "flightdate": staging_flight_date().between(first_day, last_day),
        "deptime": is_parseable("deptime"),
        "arrtime": is_parseable("arrtime"),
        "depdelay": ~is_outlier("depdelay"),
        "arrdelay": ~is_outlier("arrdelay"),
        "distance": ~distance.contains("-")
        & parse_distance(distance).between(*DISTANCE_MILES),
        "cancelled": is_parseable("cancelled"),
    }
    totals = {
        column: F.count("*" if column == "cancelled" else column) for column in rules
    }
    counts = staging.agg(
        explode_rows(
            {
                "column_name": column,
                "checked": totals[column],
                "violations": totals[column] - F.count_if(rule),
            }
            for column, rule in rules.items()
        )
    )
    return counts.withColumn(
        "violation_pct", percent(F.col("violations"), F.col("checked"))
    )


def quality_metrics(
    audit: DataFrame, staging: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Score a load against ``LOAD_TARGETS`` using its audit rows, staged flights and the dimensions."""
    keys = ["airlinecode", "originairportcode", "destairportcode"]
    routes = staging.groupBy(*keys).agg(
        F.count("*").alias("flights"),
        F.count_if(F.isnotnull("transactionid") & F.isnotnull("flightdate")).alias(
            "identified"
        ),
        F.count_if(is_parseable("flightdate")).alias("dated"),
        F.count_if(is_parseable("deptime") & is_parseable("arrtime")).alias("timed"),
    )
    for key, dim in zip(
        keys,
        [
            airlines.select("airline"),
            airports.select("airport"),
            airports.select("airport"),
        ],
    ):
        routes = routes.join(
            dim.distinct().toDF(key).withColumn(f"known_{key}", F.lit(True)),
            key,
            "left",
        )

    has_airline, has_origin, has_destination = map(F.isnotnull, keys)
    known_airline, known_origin, known_destination = (
        F.col(f"known_{key}") for key in keys
    )
    counts = routes.agg(
        sum_or_zero("flights").alias("load_success"),
        sum_or_zero(
            F.when(has_airline & has_origin & has_destination, F.col("identified"))
        ).alias("complete_records"),
        sum_or_zero("dated").alias("valid_dates"),
        sum_or_zero("timed").alias("valid_times"),
        sum_or_zero(F.when(known_airline, F.col("flights"))).alias("valid_airlines"),
        sum_or_zero(F.when(known_origin & known_destination, F.col("flights"))).alias(
            "valid_airports"
        ),
    )
    metrics = concat_columns(
        counts, audit.agg(sum_or_zero("rows_parsed").alias("lines"))
    ).select(
        explode_rows(
            {
                "metric": metric,
                "good": F.col(metric),
                "total": F.col("lines" if metric == "load_success" else "load_success"),
                "target_pct": target,
            }
            for metric, target in LOAD_TARGETS.items()
        )
    )
    pct = percent(F.col("good"), F.col("total"))
    passed = ((pct == 100) | (pct > F.col("target_pct"))).eqNullSafe(True)
    return metrics.select(
        "metric",
        "good",
        "total",
        pct.alias("pct"),
        "target_pct",
        passed.alias("passed"),
    )
