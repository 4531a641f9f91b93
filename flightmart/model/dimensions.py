"""The airline, airport and calendar dimensions, derived from staged flights.

Billions of flights share a few hundred name variants, so the raw values are always deduplicated
first and only the distinct values are cleaned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.dates import (
    calendar_attributes,
    full_day_name,
    staging_flight_date,
    weekend_flag,
)
from flightmart.functions.names import (
    clean_airline_name,
    clean_airport_name,
    extract_airline_notes,
)
from flightmart.operators.intervals import date_spine
from flightmart.operators.merge import merge_insert_missing

AIRLINE_ATTRIBUTES = ["airlinename", "notes"]
AIRPORT_ATTRIBUTES = ["airportname", "city", "state"]

# Staging columns for the code, name, city and state of the origin and destination airports.
ORIGIN = ("originairportcode", "origairportname", "origincityname", "originstatename")
DESTINATION = ("destairportcode", "destairportname", "destcityname", "deststatename")


def airline_observations(
    flights: DataFrame, agg_expr: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Return the cleaned attributes of each raw airline code and name, with ``agg_expr`` over its flights as ``seen``.

    ``per`` lists additional grouping columns. Flights with a null airline code or name are dropped.
    """
    raw_name = F.col("airlinename")
    return (
        flights.dropna(subset=["airlinecode", "airlinename"])
        .groupBy("airlinecode", "airlinename", *per)
        .agg(agg_expr.alias("seen"))
        .select(
            F.col("airlinecode").alias("airline"),
            clean_airline_name(raw_name).alias("airlinename"),
            extract_airline_notes(raw_name).alias("notes"),
            *per,
            "seen",
        )
    )


def airport_observations(
    flights: DataFrame,
    airport_columns: Sequence[str],
    agg_expr: Column,
    per: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`airline_observations`, for airports. ``airport_columns`` is ``ORIGIN`` or ``DESTINATION``."""
    return (
        flights.dropna(subset=airport_columns[0])
        .groupBy(*airport_columns, *per)
        .agg(agg_expr)
        .toDF("airport", *AIRPORT_ATTRIBUTES, *per, "seen")
        .withColumn("airportname", clean_airport_name(F.col("airportname")))
    )


def dim_airline(staging: DataFrame) -> DataFrame:
    """Return each distinct airline code, cleaned name and note. A renamed airline has several rows."""
    return _distinct_details(airline_observations(staging, F.count("*")))


def dim_airport(staging: DataFrame) -> DataFrame:
    """Return the distinct cleaned origin airports, plus destinations whose code never appears as an origin."""
    origins, destinations = (
        airport_observations(staging, airport_columns, F.count("*"))
        for airport_columns in (ORIGIN, DESTINATION)
    )
    return _distinct_details(merge_insert_missing(origins, destinations, "airport"))


def build_airline_and_airport_dims(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build :func:`dim_airline` and :func:`dim_airport` so that a query using both scans the flights only once."""
    roles = [
        ("nvl2(airlinename, airlinecode, NULL)", "airlinename", "NULL", "NULL"),
        ORIGIN,
        DESTINATION,
    ]
    stack_args = ", ".join(
        f"{role_id}, {', '.join(columns)}" for role_id, columns in enumerate(roles)
    )
    unpivoted = staging.selectExpr(
        f"stack({len(roles)}, {stack_args}) AS (number, code, name, city, state)"
    )
    # Derive the role from an aggregate. A filter on a grouping key would be pushed down, turning one scan into three.
    variants = (
        unpivoted.filter("code IS NOT NULL")
        .groupBy(*unpivoted.columns)
        .agg(F.max("number").alias("role"))
    )
    airlines, origins, destinations = (
        variants.filter(f"role = {role_id}") for role_id in range(len(roles))
    )
    raw_name = F.col("name")
    airlines = airlines.select(
        "code", clean_airline_name(raw_name), extract_airline_notes(raw_name)
    )
    airports = merge_insert_missing(origins, destinations, "code")
    airports = airports.select("code", clean_airport_name(raw_name), "city", "state")
    return (
        airlines.toDF("airline", *AIRLINE_ATTRIBUTES).distinct(),
        airports.toDF("airport", *AIRPORT_ATTRIBUTES).distinct(),
    )


def flight_days(staging: DataFrame) -> DataFrame:
    """Return every ``date`` from the first to the last valid flight date, including dates with no flights."""
    return date_spine(staging, staging_flight_date())


def build_calendar_rows(dates: DataFrame, full_names: bool = False) -> DataFrame:
    """Build the calendar dimension rows for the given dates."""
    return dates.withColumns(calendar_attributes("date", full_names))


def dim_date(staging: DataFrame, full_names: bool = False) -> DataFrame:
    """Build a calendar dimension without gaps, so that charts include days with no flights."""
    return build_calendar_rows(flight_days(staging), full_names)


def dim_date_compact(staging: DataFrame) -> DataFrame:
    """Build a calendar over the same dates as :func:`dim_date`, with fewer columns and full weekday names."""
    day = F.col("date")
    return flight_days(staging).select(
        day.alias("date_key"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        full_day_name(day).alias("day_of_week"),
        weekend_flag(day).alias("is_weekend"),
    )


def _distinct_details(observations: DataFrame) -> DataFrame:
    # Filtering on the count stops Spark from collapsing the two aggregates, which would clean every flight row.
    return observations.filter("seen > 0").drop("seen").distinct()
