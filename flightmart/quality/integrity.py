"""Validate the star schema. Parquet enforces no key or length constraints, so these checks count violations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmart.functions.flags import ON_TIME_MINUTES
from flightmart.functions.measures import sum_or_zero
from flightmart.model.facts import (
    fact_flights,
    exclude_cancelled,
    filter_supported_zones,
    with_utc_times,
)
from flightmart.model.figures import aggregate_metrics
from flightmart.model.star import Star
from flightmart.operators.reshape import explode_rows, concat_columns, union_all
from flightmart.quality.profile import duplicate_keys, value_counts
from flightmart.schemas import DIM_AIRLINE, DIM_AIRPORT, FACT_FLIGHTS, VIEW


@dataclass(frozen=True)
class Constraints:
    """A table's primary key, non-nullable columns and maximum string lengths."""

    key: str
    required: Sequence[str]
    max_lengths: Mapping[str, int]


CONSTRAINTS = {
    FACT_FLIGHTS: Constraints(
        key="transactionid",
        required=[
            "transactionid",
            "flightdate",
            "airline",
            "origairport",
            "destairport",
            "depdelaygt15",
            "nextdayarr",
        ],
        max_lengths={
            "transactionid": 50,
            "airline": 10,
            "origairport": 10,
            "destairport": 10,
            "distancegroup": 20,
        },
    ),
    DIM_AIRLINE: Constraints(
        key="airline",
        required=["airline", "airlinename"],
        max_lengths={"airline": 10, "airlinename": 100, "notes": 500},
    ),
    DIM_AIRPORT: Constraints(
        key="airport",
        required=["airport", "airportname"],
        max_lengths={"airport": 10, "airportname": 200, "city": 100, "state": 50},
    ),
}


def require_columns(df: DataFrame, expected_schema: StructType) -> None:
    """Raise ``ValueError`` unless column names, order and types exactly match ``expected_schema``."""
    if df.schema.simpleString() != expected_schema.simpleString():
        raise ValueError(
            f"expected {expected_schema.simpleString()}, found {df.schema.simpleString()}"
        )


def constraint_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Count ``violations`` per constraint. Uniqueness is aggregated separately so that only the key is shuffled."""
    column_checks = [
        (column, "not_null", F.count_if(F.isnull(column)))
        for column in constraints.required
    ] + [
        (column, "max_length", F.count_if(F.length(column) > limit))
        for column, limit in constraints.max_lengths.items()
    ]
    uniqueness_checks = [
        (constraints.key, "unique", F.count("*") - F.count_distinct(constraints.key))
    ]
    return union_all(
        df.agg(
            explode_rows(
                {"column_name": column, "rule": rule, "violations": count}
                for column, rule, count in checks
            )
        )
        for checks in (column_checks, uniqueness_checks)
    )


def check_table_contract(star: Star) -> DataFrame:
    """Count violations of ``CONSTRAINTS``. Raise ``ValueError`` if the view's schema does not match ``VIEW``."""
    require_columns(star.view(), VIEW)
    checks = union_all(
        constraint_violations(star.tables()[table], constraints).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, constraints in CONSTRAINTS.items()
    )
    return checks.withColumn("passed", F.col("violations") == 0)


def orphan_counts(star: Star) -> DataFrame:
    """For each of the four foreign keys, count facts that have no dimension row and are missing from the view.

    Facts are pre-aggregated by relation and key in one pass, so hot or null keys do not skew the join.
    """
    relations = {
        "airline": ("airline", star.airlines.select("airline")),
        "origin": ("origairport", star.airports.select("airport")),
        "destination": ("destairport", star.airports.select("airport")),
        "date": ("flightdate", star.calendar.select(F.col("date").cast("string"))),
    }
    keys = explode_rows(
        {"relation": relation, "key": F.col(key).cast("string")}
        for relation, (key, _) in relations.items()
    )
    dim_keys = union_all(
        dim.toDF("key").withColumn("relation", F.lit(name))
        for name, (_, dim) in relations.items()
    )
    fact_counts = value_counts(star.facts.select(keys), "relation", "key")
    joined = fact_counts.join(
        dim_keys.withColumn("found", F.lit(True)), ["relation", "key"], "left"
    )
    all_relations = star.facts.sparkSession.range(1).select(
        F.explode(F.lit(list(relations))).alias("relation")
    )
    return (
        union_all([joined.filter(F.isnull("found")), all_relations])
        .groupBy("relation")
        .agg(
            sum_or_zero("row_count").alias("orphans"),
            sum_or_zero(F.when(F.isnull("key"), F.col("row_count"))).alias("null_keys"),
            F.count("key").alias("unknown_keys"),
        )
    )


def dimension_key_conflicts(star: Star) -> DataFrame:
    """Find duplicate dimension keys and count the facts that each one fans out in the view."""
    route_airport = F.explode(
        F.array_distinct(F.array("origairport", "destairport"))
    ).alias("airport")
    route_counts = value_counts(star.facts, "origairport", "destairport")
    dimension_usage = {
        "airline": (star.airlines, value_counts(star.facts, "airline")),
        "airport": (star.airports, route_counts.select(route_airport, "row_count")),
    }
    return union_all(
        duplicate_keys(dimension, key)
        .join(fact_counts, key, "left")
        .groupBy(
            F.lit(key).alias("dimension"),
            F.col(key).alias("code"),
            F.col("occurrences").alias("versions"),
        )
        .agg(sum_or_zero("row_count").alias("flights"))
        for key, (dimension, fact_counts) in dimension_usage.items()
    )


def reconcile_layers(
    staging: DataFrame, facts: DataFrame, view: DataFrame, archived_count: int = 0
) -> DataFrame:
    """Return expected and actual values for six checks on row counts, ID uniqueness, derived flags and view columns.

    ``archived_count`` is the number of staged flights moved from the fact table to the archive.
    """
    metrics = concat_columns(
        staging.agg(F.count("*").alias("staged")),
        facts.agg(
            F.count("*").alias("facts"), F.count_distinct("transactionid").alias("ids")
        ),
        view.agg(
            F.count("*").alias("viewed"),
            F.count_if(F.col("depdelay") > ON_TIME_MINUTES).alias("late"),
            sum_or_zero("depdelaygt15").alias("flagged_late"),
            F.count_if(F.col("arrtime") < F.col("deptime")).alias("overnight"),
            sum_or_zero("nextdayarr").alias("flagged_overnight"),
        ),
    )
    checks = {
        "fact_count": (F.col("staged") - archived_count, F.col("facts")),
        "view_count": (F.col("facts"), F.col("viewed")),
        "unique_ids": (F.col("facts"), F.col("ids")),
        "delay_flag": (F.col("late"), F.col("flagged_late")),
        "next_day_flag": (F.col("overnight"), F.col("flagged_overnight")),
        "view_columns": (len(VIEW), len(set(VIEW.names) & set(view.columns))),
    }
    rows = (
        {"check_name": name, "expected": expected, "actual": actual}
        for name, (expected, actual) in checks.items()
    )
    return metrics.select(explode_rows(rows)).withColumn(
        "passed", F.col("expected") == F.col("actual")
    )


def verify_distance_bins(star: Star) -> DataFrame:
    """Return the view's flight count and mean distance per bin, shortest first. A mean outside its bin is an error."""
    bins = aggregate_metrics(star, "distancegroup").select(
        "distancegroup", "flights", "avg_distance"
    )
    return bins.orderBy(F.asc_nulls_last("avg_distance"), "distancegroup")


def next_day_flag_audit(staging: DataFrame, airport_zones: DataFrame) -> DataFrame:
    """Count false positives and false negatives of the ``nextdayarr`` flag per route.

    The flag only compares local departure and arrival times. The actual arrival date is derived from the
    departure, the gate-to-gate time and both time zones; flights missing any of these are excluded.
    """
    flights = with_utc_times(
        exclude_cancelled(fact_flights(staging, "actualelapsedtime")), airport_zones
    )
    arrival_utc = F.col("dep_utc") + F.make_dt_interval(mins="actualelapsedtime")
    arrival_date = F.to_date(
        F.convert_timezone(F.lit("UTC"), F.col("tz_name"), arrival_utc)
    )
    is_overnight = F.col("overnight")
    is_flagged = F.col("nextdayarr") == 1
    return (
        flights.join(
            filter_supported_zones(airport_zones).withColumnRenamed(
                "airport", "destairport"
            ),
            "destairport",
        )
        .withColumn("overnight", arrival_date > F.col("flightdate"))
        .groupBy("origairport", "destairport")
        .agg(
            F.count(is_overnight).alias("flights"),
            F.count_if(is_overnight).alias("overnight_flights"),
            F.count_if(is_flagged & ~is_overnight).alias("wrongly_flagged"),
            F.count_if(is_overnight & ~is_flagged).alias("wrongly_unflagged"),
        )
        .filter("flights > 0")
    )


def inspection_samples(star: Star, view: DataFrame) -> dict[str, DataFrame]:
    """Return small samples for manual review of derived columns and cleaned names."""
    derived_columns = [
        "distance",
        "distancegroup",
        "depdelay",
        "depdelaygt15",
        "deptime",
        "arrtime",
        "nextdayarr",
    ]
    return {
        "sample_derived_columns": view.select(*derived_columns).limit(100),
        "sample_red_eyes": view.filter("nextdayarr = 1").limit(20),
        "sample_airline_names": star.airlines.select("airlinename").orderBy(
            "airlinename"
        ),
        "sample_airport_names": star.airports.select("airportname").limit(50),
    }
