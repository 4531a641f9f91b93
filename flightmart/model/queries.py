"""Modelling jobs that run on the tables in a data directory. Each writes its table and reads it back."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.inputs import read_facts, read_input, read_staging
from flightmart.model import changes, dimensions, facts
from flightmart.model.fact_table import replace_facts
from flightmart.model.star import Star
from flightmart.schemas import DIM_AIRLINE, DIM_AIRPORT, DIM_DATE
from flightmart.sources.scratch import create_scratch_store


def dim_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airline dimension: each code with its cleaned name, and any bracketed note in its own column."""
    return create_scratch_store(spark).replace(
        DIM_AIRLINE, dimensions.dim_airline(read_staging(spark, data_dir))
    )


def dim_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport dimension from origin airports, plus those that appear only as destinations."""
    return create_scratch_store(spark).replace(
        DIM_AIRPORT, dimensions.dim_airport(read_staging(spark, data_dir))
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one row per day from the earliest to the latest flight date."""
    return create_scratch_store(spark).replace(
        DIM_DATE, dimensions.dim_date(read_staging(spark, data_dir))
    )


def dim_date_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six-column date dimension, for tools that need the weekday name."""
    return create_scratch_store(spark).replace(
        "dim_date_compact", dimensions.dim_date_compact(read_staging(spark, data_dir))
    )


def fact_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: typed dates, times and miles, with distance bins and delay and overnight flags."""
    return replace_facts(create_scratch_store(spark), read_facts(spark, data_dir))


def vw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and publish ``vw_flights``, so that analysts can query it without joins."""
    return (
        Star.derive(read_staging(spark, data_dir))
        .save(create_scratch_store(spark))
        .publish()
    )


def flight_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts with their local-time duration, so that reports need not handle midnight rollover."""
    stored_facts = create_scratch_store(spark).replace(
        "fact_flights_timed", facts.with_duration(read_facts(spark, data_dir))
    )
    return stored_facts.select(
        "transactionid",
        "flightdate",
        "deptime",
        "arrtime",
        "nextdayarr",
        "duration_minutes",
    )


def utc_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts with UTC times, so that flights can be compared across time zones."""
    utc_facts = facts.with_utc_times(
        read_facts(spark, data_dir), read_input(spark, data_dir, "airport_zones")
    )
    stored_facts = create_scratch_store(spark).replace("fact_flights_utc", utc_facts)
    return stored_facts.select(
        "transactionid",
        "origairport",
        "destairport",
        "dep_local",
        "arr_local",
        "dep_utc",
        "arr_utc",
    )


def scd1_upsert_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the airline dimension (SCD Type 1) and report the changes."""
    store = create_scratch_store(spark)
    store.replace(DIM_AIRLINE, dimensions.dim_airline(read_staging(spark, data_dir)))
    return changes.upsert_airlines(
        store, read_input(spark, data_dir, "flight_deliveries")
    )


def scd1_upsert_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the airport dimension (SCD Type 1) and report the changes."""
    store = create_scratch_store(spark)
    store.replace(DIM_AIRPORT, dimensions.dim_airport(read_staging(spark, data_dir)))
    return changes.upsert_airports(
        store, read_input(spark, data_dir, "flight_deliveries")
    )


def scd2_airline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each airline's name, with effective dates."""
    return create_scratch_store(spark).replace(
        changes.AIRLINE_HISTORY, changes.airline_history(read_staging(spark, data_dir))
    )


def scd2_airport_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each airport's name, city and state, with effective dates."""
    return create_scratch_store(spark).replace(
        changes.AIRPORT_HISTORY, changes.airport_history(read_staging(spark, data_dir))
    )


def flights_with_historical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight with the airline and airport names in effect on its flight date."""
    staging = read_staging(spark, data_dir)
    enriched = changes.with_historical_names(
        facts.fact_flights(staging),
        changes.airline_history(staging),
        changes.airport_history(staging),
    )
    return enriched.select(
        "transactionid",
        "flightdate",
        "airline",
        "airlinename",
        "airline_version",
        "origairport",
        "origairportname",
        "destairport",
        "destairportname",
    )
