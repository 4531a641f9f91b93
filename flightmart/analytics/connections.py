"""Count scheduled and failed connections per airline and airport.

Avoids joining individual arrivals to departures, which is quadratic in a busy hub's traffic. Instead, departures are
pre-aggregated per minute and range-joined to each distinct arrival minute. A running total over actual departure
times then gives the number of flights that had already left for each arrival.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.clock import (
    MINUTES_PER_DAY,
    hhmm_to_minutes,
    next_day_arrival,
)
from flightmart.functions.dates import staging_flight_date
from flightmart.functions.measures import sum_or_zero
from flightmart.operators.reshape import union_all
from flightmart.sources.scratch import materialize

_ROUTE_KEYS = ["airport", "airline", "far_end"]


def connection_reliability(
    staging: DataFrame, min_layover: int = 30, max_layover: int = 180
) -> DataFrame:
    """Count total, ``disrupted`` and ``missed`` ``connections`` per airport, airline and year.

    A connection pairs an arrival with a same-airline departure scheduled ``min_layover`` to ``max_layover`` minutes
    later, excluding return flights. It is disrupted if either leg is cancelled or the inbound leg is diverted, and
    otherwise missed if delays leave under ``min_layover`` minutes. The year is the inbound leg's departure year.
    """
    arrivals, departures = _count_arrivals_and_departures(staging, min_layover)
    scheduled_arrival = F.col("due")
    bin_size = max_layover + 1
    time_bins = F.explode(
        F.sequence(
            F.floor((scheduled_arrival + min_layover) / bin_size),
            F.floor((scheduled_arrival + max_layover) / bin_size),
        )
    )
    connecting_departures = (
        arrivals.select(*_ROUTE_KEYS, "due")
        .distinct()
        .withColumn("block", time_bins)
        .join(
            departures.withColumn("block", F.floor(F.col("leaves") / bin_size)),
            [*_ROUTE_KEYS, "block"],
        )
        .filter((F.col("leaves") - scheduled_arrival).between(min_layover, max_layover))
        .drop("block", "leaves")
    )
    window = Window.partitionBy(*_ROUTE_KEYS, "due")
    preceding_window = window.orderBy("actual").rangeBetween(
        Window.unboundedPreceding, -1
    )
    window_sums = {column: F.sum(column).over(window) for column in ("onward", "flown")}
    window_sums["gone"] = F.sum("flown").over(preceding_window)
    arrival_stats = (
        union_all([arrivals, connecting_departures])
        .withColumns(window_sums)
        .dropna(subset=["legs", "onward"])
    )

    # Exclude return flights by counting them again under the airport they return to, with a negative sign.
    signed_legs = F.when(F.col("far_end") == "", F.col("legs")).otherwise(
        -F.col("legs")
    )
    is_disrupted = F.col("broken")
    outbound_count = F.col("onward")
    return (
        arrival_stats.groupBy("airport", "airline", "year")
        .agg(
            sum_or_zero(signed_legs * outbound_count).alias("connections"),
            sum_or_zero(
                signed_legs
                * F.when(is_disrupted, outbound_count).otherwise(
                    outbound_count - F.col("flown")
                )
            ).alias("disrupted"),
            sum_or_zero(signed_legs * F.when(~is_disrupted, F.col("gone"))).alias(
                "missed"
            ),
        )
        .filter("connections > 0")
    )


def _count_arrivals_and_departures(
    staging: DataFrame, min_layover: int
) -> tuple[DataFrame, DataFrame]:
    """Pre-aggregate arrivals and departures. ``actual`` is the passenger-ready or departure time, respectively."""
    flight_date = F.col("flightdate")
    departure_hhmm = F.col("crsdeptime")
    arrival_hhmm = F.col("crsarrtime")
    midnight = F.unix_date(flight_date).cast("long") * MINUTES_PER_DAY
    scheduled_times = {
        "leaves": midnight + hhmm_to_minutes(departure_hhmm),
        "due": midnight
        + hhmm_to_minutes(arrival_hhmm)
        + next_day_arrival(departure_hhmm, arrival_hhmm) * MINUTES_PER_DAY,
    }
    legs = staging.withColumn("flightdate", staging_flight_date()).withColumns(
        scheduled_times
    )
    legs = legs.dropna(
        subset=[
            "transactionid",
            "airlinecode",
            "originairportcode",
            "destairportcode",
            *scheduled_times,
        ]
    )

    def with_route_keys(airport_col: str, other_airport_col: str) -> DataFrame:
        rollup_keys = F.explode(
            F.array(F.lit(""), F.concat(F.lit("to "), other_airport_col))
        )
        return legs.withColumns(
            {
                "airport": F.col(airport_col),
                "airline": F.col("airlinecode"),
                "far_end": rollup_keys,
            }
        )

    ready_time = (F.col("due") + F.zeroifnull("arrdelay") + min_layover).alias("actual")
    is_disrupted = (_is_true("cancelled") | _is_true("diverted")).alias("broken")
    year = F.year(flight_date).alias("year")
    arrivals = with_route_keys("destairportcode", "originairportcode").groupBy(
        *_ROUTE_KEYS, "due", ready_time, year, is_disrupted
    )
    actual_departure = (F.col("leaves") + F.zeroifnull("depdelay")).alias("actual")
    departures = with_route_keys("originairportcode", "destairportcode").groupBy(
        *_ROUTE_KEYS, "leaves", actual_departure
    )
    return (
        materialize(arrivals.agg(F.count("*").alias("legs"))),
        departures.agg(
            F.count("*").alias("onward"),
            F.count_if(~_is_true("cancelled")).alias("flown"),
        ),
    )


def _is_true(column: str) -> Column:
    return F.col(column).eqNullSafe(True)
