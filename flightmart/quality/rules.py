"""Validation rules for missing, unparseable and outlier values in staged flights."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.functions.clock import is_valid_hhmm
from flightmart.functions.dates import staging_flight_date
from flightmart.functions.distance import parse_distance
from flightmart.schemas import STAGING, TEXT

# Expected ranges, with inclusive bounds.
DELAY_MINUTES = (-60, 500)
DISTANCE_MILES = (0, 5000)


def is_missing(column: str) -> Column:
    """Check for null or an empty string. Whitespace and other text count as present, even if unparseable."""
    value = F.col(column)
    return (
        value.isNull() | (value == "")
        if STAGING[column].dataType == TEXT
        else value.isNull()
    )


def is_parseable(column: str) -> Column:
    """Check that the value is present and can be converted for the fact table. The result is never null."""
    value = F.col(column)
    if column == "flightdate":
        return staging_flight_date().isNotNull()
    if column in ("deptime", "arrtime"):
        return is_valid_hhmm(value).eqNullSafe(True)
    if column == "distance":
        return parse_distance(value).isNotNull()
    return ~is_missing(column)


def is_outlier(column: str) -> Column:
    """Check whether a parseable delay or distance is outside its expected range."""
    if column in ("depdelay", "arrdelay"):
        return ~F.col(column).between(*DELAY_MINUTES)
    if column == "distance":
        return parse_distance(F.col(column)) > DISTANCE_MILES[1]
    return F.lit(False)
