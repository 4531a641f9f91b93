"""Slowly changing airline and airport dimensions: upserts (SCD type 1) and versioned history (SCD type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.concurrency import run_concurrently
from flightmart.functions.dates import staging_flight_date
from flightmart.model.dimensions import (
    AIRLINE_ATTRIBUTES,
    AIRPORT_ATTRIBUTES,
    DESTINATION,
    ORIGIN,
    airline_observations,
    airport_observations,
)
from flightmart.operators.history import index_by_month, join_as_of, scd2_history
from flightmart.operators.merge import merge_insert_missing, latest_per_key, scd1_upsert
from flightmart.schemas import DIM_AIRLINE, DIM_AIRPORT
from flightmart.sources.scratch import materialize
from flightmart.sources.store import Store

AIRLINE_HISTORY = "dim_airline_history"
AIRPORT_HISTORY = "dim_airport_history"


def upsert_airlines(store: Store, incoming_flights: DataFrame) -> DataFrame:
    """Upsert each incoming airline's latest name and notes, and return the dimension with each row's ``action``."""
    updates = latest_per_key(
        airline_observations(incoming_flights, F.max("receipt_id")), "airline", "seen"
    )
    return _upsert(store, DIM_AIRLINE, updates, "airline")


def upsert_airports(store: Store, incoming_flights: DataFrame) -> DataFrame:
    """Like :func:`upsert_airlines`, for airports. Origin attributes take precedence over destination attributes."""
    origins, destinations = (
        airport_observations(
            incoming_flights,
            airport_columns,
            F.struct(F.lit(airport_columns is ORIGIN), F.max("receipt_id")),
        )
        for airport_columns in (ORIGIN, DESTINATION)
    )
    return _upsert(
        store,
        DIM_AIRPORT,
        latest_per_key(origins.union(destinations), "airport", "seen"),
        "airport",
    )


def airline_history(staging: DataFrame) -> DataFrame:
    """Build the SCD type 2 history of each airline's name and notes, using each day's most frequent variant."""
    observations = _with_flight_date(
        airline_observations(staging, F.count("*"), per=["flightdate"])
    )
    return scd2_history(
        observations, "airline", AIRLINE_ATTRIBUTES, "flightdate", "seen"
    )


def airport_history(staging: DataFrame) -> DataFrame:
    """Build the SCD type 2 history of airport name, city and state. Origins take precedence, as in the dimension."""
    observations = (
        airport_observations(staging, airport_columns, F.count("*"), per=["flightdate"])
        for airport_columns in (ORIGIN, DESTINATION)
    )
    origins, destinations = (
        scd2_history(
            _with_flight_date(df), "airport", AIRPORT_ATTRIBUTES, "flightdate", "seen"
        )
        for df in observations
    )
    return merge_insert_missing(origins, destinations, "airport")


def with_historical_names(
    facts: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Join the airline and airport names effective on each flight's date, without dropping or duplicating flights."""
    airline_index, airport_index = run_concurrently(
        facts.sparkSession,
        lambda: materialize(index_by_month(airlines)),
        lambda: materialize(index_by_month(airports)),
    )
    airline_columns = {"airlinename": "airlinename", "airline_version": "version"}
    enriched_facts = join_as_of(
        facts, airline_index, ("airline", "airline"), "flightdate", airline_columns
    )
    for join_key in ("origairport", "destairport"):
        enriched_facts = join_as_of(
            enriched_facts,
            airport_index,
            (join_key, "airport"),
            "flightdate",
            {f"{join_key}name": "airportname"},
        )
    return enriched_facts


def _upsert(store: Store, table: str, updates: DataFrame, key: str) -> DataFrame:
    with store.edit() as transaction:
        target = transaction.read(table)
        return transaction.replace(
            table, scd1_upsert(target, updates, key), columns=target.columns
        )


def _with_flight_date(observations: DataFrame) -> DataFrame:
    return observations.withColumn("flightdate", staging_flight_date()).dropna(
        subset="flightdate"
    )
