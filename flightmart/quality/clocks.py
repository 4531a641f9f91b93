"""Check that the clock times, delays and durations of staged flights are consistent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.clock import MINUTES_PER_DAY, hhmm_to_minutes
from flightmart.functions.measures import percent
from flightmart.operators.reshape import explode_rows

# Rule name -> (end time, start time, offset in minutes) columns, where end must equal start + offset.
CLOCK_RULES = {
    "departure": ("deptime", "crsdeptime", "depdelay"),
    "takeoff": ("wheelsoff", "deptime", "taxiout"),
    "landing": ("arrtime", "wheelson", "taxiin"),
    "arrival": ("arrtime", "crsarrtime", "arrdelay"),
}


def clock_consistency(staging: DataFrame) -> DataFrame:
    """Count checked flights and violations per airline code and rule, excluding cancelled flights.

    In addition to ``CLOCK_RULES``, which wrap at midnight, actual minus scheduled elapsed time must equal
    arrival delay minus departure delay. Each rule skips flights with a missing value or an invalid time.
    """
    violation_conditions = {
        rule: _is_inconsistent(*columns) for rule, columns in CLOCK_RULES.items()
    }
    violation_conditions["elapsed"] = F.expr(
        "bigint(actualelapsedtime) - crselapsedtime != bigint(arrdelay) - depdelay"
    )
    counts = explode_rows(
        {
            "rule": rule,
            "flights": F.count("*"),
            "checked": F.count(condition),
            "violations": F.count_if(condition),
        }
        for rule, condition in violation_conditions.items()
    )
    by_airline = staging.filter(~F.col("cancelled").eqNullSafe(True)).groupBy(
        F.col("airlinecode").alias("airline")
    )
    return by_airline.agg(counts).withColumn(
        "violation_pct", percent(F.col("violations"), F.col("checked"))
    )


def _is_inconsistent(end_col: str, start_col: str, offset_col: str) -> Column:
    expected = F.pmod(
        hhmm_to_minutes(F.col(start_col)) + F.col(offset_col).cast("long"),
        MINUTES_PER_DAY,
    )
    return hhmm_to_minutes(F.col(end_col)) != expected
