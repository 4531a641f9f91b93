"""Aggregations over the flight view: the metric definitions shared by all reports.

Aggregating the view directly would need three dimension lookups per flight. Instead, the facts are
pre-aggregated by airline and route codes and then joined to the dimensions. The result is the same,
because a join drops or duplicates all flights in a group equally. Only partial aggregates are
shuffled, so a hot airport's flights cannot skew the joins, regardless of dimension size.

A route has only a few flights a day, so pre-aggregation would not shrink the data for daily or weekly
reports. Those join the dimensions first and aggregate once.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.clock import clock_hour
from flightmart.functions.dates import calendar_attributes, iso_year
from flightmart.functions.flags import delay_flag
from flightmart.functions.measures import percent
from flightmart.model.facts import exclude_cancelled
from flightmart.model.star import Star

_CODES = ["airline", "origairport", "destairport"]
_FINE_GRAINED_KEYS = {"flightdate", "weekofyear"}

# Maps each average to its source fact column. Nulls are excluded from the average.
_MEANS = {
    "avg_delay": "depdelay",
    "avg_arr_delay": "arrdelay",
    "avg_distance": "distance",
}


def aggregate_metrics(star: Star, *keys: str, flown_only: bool = False) -> DataFrame:
    """Aggregate flight metrics by any of the view's columns, ``iso_year`` or ``dep_hour``.

    The metrics are the counts ``flights``, ``delayed``, ``arrived_late``, ``cancellations`` and
    ``red_eyes``, the rates ``pct_delayed`` and ``pct_cancelled``, and the averages ``avg_delay``,
    ``avg_arr_delay`` and ``avg_distance``, with their underlying ``depdelay_sum``, ``depdelay_count``
    and so on. Spark prunes the metrics that a report does not select.
    """
    # The date dimension covers every non-null flight date, so its attributes can be derived without a join.
    facts = (exclude_cancelled(star.facts) if flown_only else star.facts).dropna(
        subset="flightdate"
    )
    facts = facts.withColumns(
        {key: column for key, column in _time_keys().items() if key in keys}
    )
    if not _FINE_GRAINED_KEYS.isdisjoint(keys):
        return roll_up_metrics(
            star.with_names(facts).groupBy(*keys).agg(*_base_aggregates().values()),
            *keys,
        )
    extra_keys = [key for key in keys if key in facts.columns and key not in _CODES]
    return roll_up_metrics(
        star.with_names(
            facts.groupBy(*_CODES, *extra_keys).agg(*_base_aggregates().values())
        ),
        *keys,
    )


def roll_up_metrics(metrics: DataFrame, *keys: str | Column) -> DataFrame:
    """Roll up metrics to a coarser grain, recomputing rates and averages from the underlying sums and counts."""
    return metrics.groupBy(*keys).agg(*_rollup_aggregates())


@cache
def _time_keys() -> dict[str, Column]:
    non_view_keys = {
        "iso_year": iso_year(F.col("flightdate")),
        "dep_hour": clock_hour(F.col("deptime")),
    }
    return calendar_attributes("flightdate") | non_view_keys


@cache
def _base_aggregates() -> dict[str, Column]:
    aggregates = {
        "flights": F.count("*"),
        "delayed": F.sum("depdelaygt15"),
        "arrived_late": F.sum(delay_flag(F.col("arrdelay"))),
        "cancellations": F.sum("cancelled"),
        "red_eyes": F.sum("nextdayarr"),
    }
    for column in _MEANS.values():
        aggregates |= {
            f"{column}_sum": F.sum(F.col(column).cast("double")),
            f"{column}_count": F.count(column),
        }
    return {name: aggregate.alias(name) for name, aggregate in aggregates.items()}


@cache
def _rollup_aggregates() -> list[Column]:
    sums = {name: F.sum(name) for name in _base_aggregates()}
    ratios = {
        "pct_delayed": percent(sums["delayed"], sums["flights"]),
        "pct_cancelled": percent(sums["cancellations"], sums["flights"]),
        **{
            name: F.try_divide(sums[f"{column}_sum"], sums[f"{column}_count"])
            for name, column in _MEANS.items()
        },
    }
    return [metric.alias(name) for name, metric in (sums | ratios).items()]
