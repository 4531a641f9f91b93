"""Aggregates and ratios shared by the reports and scorecards."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(column: str | Column) -> Column:
    """Sum the column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def mean(column: str) -> Column:
    """Average the non-null values as doubles, since Spark would limit a decimal mean to six places."""
    return F.avg(F.col(column).cast("double"))


def percent(part: Column, whole: Column) -> Column:
    """Return the unrounded percentage, or null if ``whole`` is 0."""
    return F.try_divide(part * 100.0, whole)


def percent_two_places(part: Column, whole: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up once using integer arithmetic."""
    basis_points = F.call_function("div", part * 20000 + whole, whole * 2)
    return (basis_points.cast("decimal(5,0)") / 100).cast("decimal(5,2)")


def exact_ratio_sort_key(part: Column, whole: Column) -> Column:
    """Build a sort key that preserves the exact order of ratios up to 1.

    Distinct ratios can map to the same double once the counts exceed about 10^8. The key holds the
    first 36 decimal places, enough to distinguish any two ratios of counts up to 10^18.
    """
    scaled_part = part.cast("decimal(19,0)") * 10**18
    scaled_remainder = (scaled_part % whole).cast("decimal(19,0)") * 10**18
    return F.array(
        F.call_function("div", scaled_part, whole),
        F.call_function("div", scaled_remainder, whole),
    )
