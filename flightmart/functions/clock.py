"""Helpers for local times, stored as HHMM integers in the feed and 'HH:mm:ss' strings in the warehouse."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.functions.flags import flag
from flightmart.functions.text import label_at_index

MINUTES_PER_DAY = 24 * 60


def is_valid_hhmm(hhmm: Column) -> Column:
    """Check whether the value is a valid time from 0000 to 2359. The feed's 2400 is treated as invalid."""
    return hhmm.between(0, 2359) & (hhmm % 100 < 60)


def parse_hhmm(hhmm: Column) -> Column:
    """Convert an HHMM integer to a time string (830 becomes '08:30:00'), or null if invalid."""
    hours = [f"{hour:02d}:" for hour in range(24)]
    minutes = [f"{minute:02d}:00" for minute in range(60)]
    return F.concat(
        label_at_index(hours, (hhmm / 100).cast("int")),
        label_at_index(minutes, hhmm % 100),
    )


def hhmm_to_minutes(hhmm: Column) -> Column:
    """Convert an HHMM integer to minutes since midnight, or null if invalid."""
    return F.when(is_valid_hhmm(hhmm), (hhmm / 100).cast("int") * 60 + hhmm % 100)


def next_day_arrival(departure_hhmm: Column, arrival_hhmm: Column) -> Column:
    """Return 1 if both times are valid and the arrival time is before the departure time. Ignores time zones."""
    return flag(
        is_valid_hhmm(departure_hhmm)
        & is_valid_hhmm(arrival_hhmm)
        & (arrival_hhmm < departure_hhmm)
    )


def clock_hour(time_str: Column) -> Column:
    """Extract the hour (0 to 23) from an 'HH:mm:ss' string."""
    return F.substring(time_str, 1, 2).cast("int")


def clock_to_minutes(time_str: Column) -> Column:
    """Convert an 'HH:mm:ss' string to minutes since midnight."""
    return clock_hour(time_str) * 60 + F.substring(time_str, 4, 2).cast("int")


def combine_date_time(date_col: Column, time_str: Column) -> Column:
    """Combine a date and a time string into a ``timestamp_ntz``, or null if either is null."""
    return date_col.cast("timestamp_ntz") + F.expr(
        "INTERVAL 1 MINUTE"
    ) * clock_to_minutes(time_str)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the log timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def log_timestamp_literal(moment: datetime) -> Column:
    """Build a UTC ``timestamp_ntz`` literal for writing or querying logs. Naive datetimes are assumed to be UTC."""
    if moment.tzinfo:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(moment.isoformat()).cast("timestamp_ntz")
