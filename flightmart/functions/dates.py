"""Flight date parsing and calendar attributes."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.functions.flags import flag
from flightmart.functions.text import label_at_index

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
MONTH_NAMES = "January February March April May June July August September October November December".split()


def parse_flight_date(yyyymmdd: Column) -> Column:
    """Parse an eight-digit YYYYMMDD integer as a date. Invalid values, such as 20230229, become null.

    Arithmetic is faster than string parsing and is independent of the session time zone. The two
    conditions are nested because ``make_date`` raises on an invalid month.
    """
    year = (yyyymmdd / 10000).cast("int")
    month = (yyyymmdd / 100).cast("int") % 100
    day = yyyymmdd % 100
    month_start = F.make_date(year, month, F.lit(1))
    return F.when(
        year.between(1000, 9999) & month.between(1, 12),
        F.when(
            day.between(1, F.dayofmonth(F.last_day(month_start))),
            F.date_add(month_start, day - 1),
        ),
    )


@cache
def staging_flight_date() -> Column:
    """Parse the staging table's numeric ``flightdate`` column as a date."""
    return parse_flight_date(F.col("flightdate"))


def weekend_flag(date_col: Column) -> Column:
    """Return 1 if the date is a Saturday or Sunday."""
    return flag(F.weekday(date_col) >= DAY_NAMES.index("Saturday"))


def iso_year(date_col: Column) -> Column:
    """Return the ISO week-numbering year, which is the year of the Thursday in the date's week."""
    return F.year(F.date_add(date_col, 3 - F.weekday(date_col)))


@cache
def calendar_attributes(column: str, full_names: bool = False) -> dict[str, Column]:
    """Return the calendar attributes of a date column. Names are abbreviated ('Jan') unless ``full_names`` is set.

    Weekday numbers start at 0 for Sunday, and week numbers follow ISO 8601.
    """
    date_col = F.col(column)
    names = full_month_name(F.month(date_col)), full_day_name(date_col)
    month_name, day_name = (
        names if full_names else (F.substring(name, 1, 3) for name in names)
    )
    return {
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "month": F.month(date_col),
        "monthname": month_name,
        "dayofmonth": F.dayofmonth(date_col),
        "dayofweek": F.dayofweek(date_col) - 1,
        "dayname": day_name,
        "weekofyear": F.weekofyear(date_col),
        "isweekend": weekend_flag(date_col),
    }


def full_day_name(date_col: Column) -> Column:
    """Return the full weekday name of a date, e.g. 'Monday'."""
    return label_at_index(DAY_NAMES, F.weekday(date_col))


def full_month_name(month: Column) -> Column:
    """Return the full name for a month number, e.g. 'January' for 1."""
    return label_at_index(MONTH_NAMES, month - 1)


def quarter_name(quarter: Column) -> Column:
    """Return the label for a quarter number, e.g. 'Q1' for 1."""
    return F.concat(F.lit("Q"), quarter.cast("string"))
