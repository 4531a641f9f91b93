"""Transformations that build the flight facts and enrich them with durations and UTC times."""

import zoneinfo
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.clock import (
    MINUTES_PER_DAY,
    combine_date_time,
    clock_to_minutes,
    next_day_arrival,
    parse_hhmm,
)
from flightmart.functions.dates import staging_flight_date
from flightmart.functions.distance import distance_group, parse_distance
from flightmart.functions.flags import delay_flag, flag
from flightmart.schemas import MEASURE

# Fixed-offset IANA zones that Spark supports although the JVM does not list them as region IDs.
_FIXED_ZONES = ["EST", "HST", "MST"]


def fact_flights(staging: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one typed fact row per staging row with a transaction ID, passing through ``extra_columns``.

    Unparseable dates, times and distances become null and the row is kept. Duplicates are also
    kept, for the quality checks to report. This is a projection and needs no shuffle.
    """
    return staging.dropna(subset="transactionid").select(
        *_fact_columns(), *extra_columns
    )


def exclude_cancelled(flights: DataFrame) -> DataFrame:
    """Filter fact or view rows to flights that were not cancelled."""
    return flights.filter("cancelled = 0")


def with_duration(facts: DataFrame) -> DataFrame:
    """Add ``duration_minutes``, the difference between the local departure and arrival times."""
    diff_minutes = clock_to_minutes(F.col("arrtime")) - clock_to_minutes(
        F.col("deptime")
    )
    return facts.withColumn(
        "duration_minutes", diff_minutes + F.col("nextdayarr") * MINUTES_PER_DAY
    )


def with_utc_times(facts: DataFrame, airport_zones: DataFrame) -> DataFrame:
    """Add ``dep_local``, ``arr_local``, ``dep_utc`` and ``arr_utc``.

    Times in a DST gap shift forward, and ambiguous times resolve to the earlier instant. The UTC time
    is null if the airport is missing from the manually maintained lookup or has no valid IANA zone.
    """
    zones = filter_supported_zones(airport_zones)
    local_times = {
        "dep_local": combine_date_time(F.col("flightdate"), F.col("deptime")),
        "arr_local": combine_date_time(
            F.date_add("flightdate", "nextdayarr"), F.col("arrtime")
        ),
    }
    return (
        facts.withColumns(local_times)
        .join(zones.toDF("origairport", "dep_zone"), "origairport", "left")
        .join(zones.toDF("destairport", "arr_zone"), "destairport", "left")
        .select(
            *facts.columns,
            *local_times,
            F.convert_timezone(F.col("dep_zone"), F.lit("UTC"), "dep_local").alias(
                "dep_utc"
            ),
            F.convert_timezone(F.col("arr_zone"), F.lit("UTC"), "arr_local").alias(
                "arr_utc"
            ),
        )
    )


def filter_supported_zones(airport_zones: DataFrame) -> DataFrame:
    """Return the airports whose ``tz_name`` is an IANA zone supported by Spark.

    Spark on its own also accepts offsets and 'PST', and raises on zones newer than its JVM.
    """
    tz_name = F.col("tz_name")
    is_iana_zone = (
        F.find_in_set(tz_name, F.lit(",".join(sorted(zoneinfo.available_timezones()))))
        > 0
    )
    is_jvm_zone = F.try_reflect(
        F.lit("java.time.ZoneId"), F.lit("of"), tz_name
    ).isNotNull()
    return airport_zones.filter(
        is_iana_zone & (is_jvm_zone | tz_name.isin(_FIXED_ZONES))
    ).select("airport", "tz_name")


@cache
def _fact_columns() -> list[Column]:
    deptime, arrtime, depdelay, distance = map(
        F.col, ["deptime", "arrtime", "depdelay", "distance"]
    )
    columns = {
        "transactionid": F.col("transactionid").cast("string"),
        "flightdate": staging_flight_date(),
        "airline": F.col("airlinecode"),
        "origairport": F.col("originairportcode"),
        "destairport": F.col("destairportcode"),
        "deptime": parse_hhmm(deptime),
        "depdelay": depdelay.try_cast(MEASURE),
        "arrtime": parse_hhmm(arrtime),
        "arrdelay": F.col("arrdelay").try_cast(MEASURE),
        "cancelled": flag(F.col("cancelled")),
        "distance": parse_distance(distance),
        "distancegroup": distance_group(distance),
        "depdelaygt15": delay_flag(depdelay),
        "nextdayarr": next_day_arrival(deptime, arrtime),
    }
    return [column.alias(name) for name, column in columns.items()]
