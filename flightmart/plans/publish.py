"""Expose a stored warehouse to SQL through temporary views or persistent catalog views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.flags import delay_flag
from flightmart.model.dimensions import AIRPORT_ATTRIBUTES
from flightmart.model.star import Star
from flightmart.schemas import (
    DIM_AIRLINE,
    DIM_AIRPORT,
    DIM_DATE,
    FACT_FLIGHTS,
    FACTS,
    VIEW,
    VW_FLIGHTS,
)
from flightmart.sources.store import Store
from flightmart.sources.views import quote_identifier


def register_temp_views(store: Store) -> DataFrame:
    """Register every stored table and the flight view as temporary views, and return the flight view."""
    for table in store.tables():
        store.read(table).createOrReplaceTempView(table)
    return Star.read(store).publish()


def register_catalog_views(store: Store, database: str) -> DataFrame:
    """Register every stored table and the flight view as persistent catalog views, and return the flight view.

    This only needs to run once: the views reflect all later loads, streaming batches and refreshes.
    """
    store.keep_views(database, {VW_FLIGHTS: _flight_view_sql()})
    return store.spark.table(f"{quote_identifier(database)}.{VW_FLIGHTS}")


def yearly_airline_totals(view: DataFrame) -> DataFrame:
    """Aggregate the flight view by airline and year as a sanity check on the published data."""
    return view.groupBy("airline", "airlinename", "year").agg(
        F.count("*").alias("flights"),
        F.sum(delay_flag(F.col("depdelay"))).alias("delayed_flights"),
        F.sum("cancelled").alias("cancelled_flights"),
        F.max("flightdate").alias("latest_flightdate"),
    )


def _flight_view_sql() -> str:
    tables = (FACT_FLIGHTS, DIM_AIRLINE, DIM_AIRPORT, DIM_DATE)
    facts, airlines, airports, calendar = (f"({{{table}}})" for table in tables)
    origin_columns, dest_columns = (
        ", ".join(
            f"{column} AS {prefix}{column}"
            for column in ["airport", *AIRPORT_ATTRIBUTES]
        )
        for prefix in ("orig", "dest")
    )
    return f"""
        SELECT {", ".join(VIEW.names)}
        FROM (SELECT {", ".join(FACTS.names)} FROM {facts})
        JOIN {airlines} USING (airline)
        JOIN (SELECT {origin_columns} FROM {airports}) USING (origairport)
        JOIN (SELECT {dest_columns} FROM {airports}) USING (destairport)
        JOIN {calendar} ON date = flightdate
    """
