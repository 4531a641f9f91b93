"""Detect delay propagation across an aircraft's consecutive legs within a day.

A leg continues the previous leg if it departs from that leg's destination, the previous leg arrived
late and it departs late itself. A chain is a maximal run of two or more such legs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.clock import is_valid_hhmm
from flightmart.functions.dates import staging_flight_date
from flightmart.functions.flags import ON_TIME_MINUTES

# Placeholder values the feed uses for an unknown aircraft.
UNKNOWN_TAIL_NUMBERS = ["", "NOTAIL"]

_AIRCRAFT_DAY_KEYS = ["tailnum", "flightdate"]
_LEG_ORDER = [
    "crsdeptime",
    "originairportcode",
    "destairportcode",
    "depdelay",
    "arrdelay",
]
_SLOT_KEYS = _LEG_ORDER[:2]
_NUM_BUCKETS = 2**16


def delay_chains(staging: DataFrame, legs_per_task: int = 200_000) -> DataFrame:
    """Return one row per chain with its first leg's number and origin, leg count, and total delay of later legs.

    A real aircraft flies a handful of legs a day, but a placeholder tail number can have millions.
    These skewed keys are split into smaller partitions, which does not change the result.
    """
    legs = (
        staging.filter(
            ~F.col("cancelled").eqNullSafe(True)
            & ~F.col("tailnum").isin(UNKNOWN_TAIL_NUMBERS)
        )
        .filter(is_valid_hhmm(F.col("crsdeptime")) & staging_flight_date().isNotNull())
        .dropna(subset=["originairportcode", "destairportcode"])
        .select(*_AIRCRAFT_DAY_KEYS, *_LEG_ORDER)
    )
    bucket = F.pmod(F.hash(*_AIRCRAFT_DAY_KEYS), _NUM_BUCKETS)
    if skewed_buckets := _find_skewed_buckets(legs, bucket, legs_per_task):
        is_skewed = bucket.isin(skewed_buckets)
        runs = _build_runs_by_day(legs.filter(~is_skewed)).unionByName(
            _build_runs_by_slot(legs.filter(is_skewed))
        )
    else:
        runs = _build_runs_by_day(legs)
    return runs.filter("legs > 1").select(
        "tailnum",
        staging_flight_date().alias("flightdate"),
        "first_leg",
        F.col("originairportcode").alias("root_airport"),
        "legs",
        "later_delay_minutes",
    )


def _find_skewed_buckets(
    legs: DataFrame, bucket: Column, legs_per_task: int
) -> list[int]:
    """Return buckets larger than both ``legs_per_task`` and twice the mean size. Much cheaper than per-key counts."""
    mean_size = F.sum("count").over(Window.partitionBy()) / _NUM_BUCKETS
    bucket_sizes = (
        legs.groupBy(bucket.alias("bucket")).count().withColumn("fair_share", mean_size)
    )
    skewed_buckets = bucket_sizes.filter(F.col("count") > legs_per_task).filter(
        "count > 2 * fair_share"
    )
    return [row.bucket for row in skewed_buckets.collect()]


def _build_runs_by_day(legs: DataFrame) -> DataFrame:
    """Build runs per aircraft and day. Ranking, deduplication and merging share a single shuffle."""
    return _merge_consecutive_runs(
        _build_single_leg_runs(legs, _AIRCRAFT_DAY_KEYS).distinct(), _AIRCRAFT_DAY_KEYS
    )


def _build_runs_by_slot(legs: DataFrame) -> DataFrame:
    """Build runs within each (departure time, origin) slot, then merge only the runs at slot boundaries."""
    legs = legs.distinct()
    partition_cols = [*_AIRCRAFT_DAY_KEYS, *_SLOT_KEYS]
    last_leg = (
        F.sum("count")
        .over(Window.partitionBy(*_AIRCRAFT_DAY_KEYS).orderBy(*_SLOT_KEYS))
        .cast("int")
    )
    slots = (
        legs.groupBy(*partition_cols)
        .count()
        .select(
            *partition_cols,
            (last_leg - F.col("count")).alias("skipped"),
            last_leg.alias("last"),
        )
    )
    first_leg = F.col("first_leg")
    rank_in_day = (first_leg + F.col("skipped")).cast("int")
    ranked = (
        _build_single_leg_runs(legs, partition_cols)
        .join(slots, partition_cols)
        .withColumn("first_leg", rank_in_day)
    )
    runs = _merge_consecutive_runs(ranked, [*_AIRCRAFT_DAY_KEYS, "skipped", "last"])
    is_boundary = (first_leg == F.col("skipped") + 1) | (
        first_leg + F.col("legs") == F.col("last") + 1
    )
    return _merge_consecutive_runs(
        runs.filter(is_boundary), _AIRCRAFT_DAY_KEYS
    ).unionByName(runs.filter(~is_boundary).drop("skipped", "last"))


def _build_single_leg_runs(legs: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rank all legs (duplicates share a rank) and return those that depart or arrive late as single-leg runs."""
    leg_rank = F.dense_rank().over(
        Window.partitionBy(*partition_cols).orderBy(*_LEG_ORDER)
    )
    runs = legs.withColumns(
        {"first_leg": leg_rank, "legs": F.lit(1), "later_delay_minutes": F.lit(0)}
    )
    return runs.filter(F.greatest("depdelay", "arrdelay") > ON_TIME_MINUTES)


def _merge_consecutive_runs(
    runs: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Merge each run into the one it continues, keeping the first leg's departure and the last leg's arrival."""
    window = Window.partitionBy(*partition_cols).orderBy("first_leg")
    continues_previous = (
        (F.lag(F.col("first_leg") + F.col("legs")).over(window) == F.col("first_leg"))
        & (F.lag("destairportcode").over(window) == F.col("originairportcode"))
        & (F.lag("arrdelay").over(window) > ON_TIME_MINUTES)
        & (F.col("depdelay") > ON_TIME_MINUTES)
    )
    propagated_delay = F.when(F.col("continues"), F.col("depdelay")).otherwise(0)
    return (
        runs.withColumn("continues", continues_previous.eqNullSafe(True))
        .withColumn("run", F.count_if(~F.col("continues")).over(window))
        .groupBy(*partition_cols, "run")
        .agg(
            F.min("first_leg").alias("first_leg"),
            F.sum("legs").cast("int").alias("legs"),
            F.sum(F.col("later_delay_minutes") + propagated_delay).alias(
                "later_delay_minutes"
            ),
            *(
                F.min_by(column, "first_leg").alias(column)
                for column in ("originairportcode", "depdelay")
            ),
            *(
                F.max_by(column, "first_leg").alias(column)
                for column in ("destairportcode", "arrdelay")
            ),
        )
        .drop("run")
    )
