"""The four tables of the star schema and the denormalized flight view over them."""

from dataclasses import dataclass, replace
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.concurrency import run_concurrently
from flightmart.model.dimensions import (
    AIRPORT_ATTRIBUTES,
    build_airline_and_airport_dims,
    dim_airline,
    dim_airport,
    dim_date,
)
from flightmart.model.fact_table import PERIOD, replace_facts
from flightmart.model.facts import fact_flights
from flightmart.schemas import (
    ADDED_AIRLINES,
    ADDED_AIRPORTS,
    ADDED_FLIGHTS,
    DIM_AIRLINE,
    DIM_AIRPORT,
    DIM_DATE,
    FACT_FLIGHTS,
    FACTS,
    VIEW,
    VW_FLIGHTS,
)
from flightmart.sources.scratch import materialize
from flightmart.sources.store import Store

# Prevents concurrent publishes from leaving a session with temp views from different Star instances.
_PUBLISH_LOCK = Lock()


@dataclass(frozen=True)
class Star:
    """Star schema of flight facts with airline, airport and date dimensions."""

    facts: DataFrame
    airlines: DataFrame
    airports: DataFrame
    calendar: DataFrame

    @classmethod
    def derive(cls, staging: DataFrame) -> "Star":
        """Lazily build the star schema from staging data. Each table reads only the columns it needs."""
        return cls(
            fact_flights(staging),
            dim_airline(staging),
            dim_airport(staging),
            dim_date(staging),
        )

    @classmethod
    def over(cls, staging: DataFrame) -> "Star":
        """Build the star schema for read-only queries, deriving airlines and airports in a single pass."""
        return cls(
            fact_flights(staging),
            *build_airline_and_airport_dims(staging),
            dim_date(staging)
        )

    @classmethod
    def read(cls, store: Store, date_range: tuple[date, date] | None = None) -> "Star":
        """Read a consistent snapshot of all four tables.

        ``date_range`` filters the facts to an inclusive start and end date. If the fact table is
        partitioned, quarters outside the range are pruned.
        """
        with store.edit() as snapshot:
            facts = snapshot.read(FACT_FLIGHTS)
            dimensions = [
                snapshot.read(table) for table in (DIM_AIRLINE, DIM_AIRPORT, DIM_DATE)
            ]
        return cls(
            (_filter_date_range(facts, *date_range) if date_range else facts).select(
                *FACTS.names
            ),
            *dimensions
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the fact and dimension DataFrames keyed by table name."""
        dimensions = {
            DIM_AIRLINE: self.airlines,
            DIM_AIRPORT: self.airports,
            DIM_DATE: self.calendar,
        }
        return {FACT_FLIGHTS: self.facts.select(*FACTS.names)} | dimensions

    def save(self, store: Store, partitioned: bool = False) -> "Star":
        """Atomically create or replace the four tables and return them as stored, including archived flights."""
        with store.edit() as txn:
            txn.forget(ADDED_FLIGHTS, ADDED_AIRLINES, ADDED_AIRPORTS)
            airlines, airports, calendar, facts = run_concurrently(
                store.spark,
                lambda: txn.replace(DIM_AIRLINE, self.airlines),
                lambda: txn.replace(DIM_AIRPORT, self.airports),
                lambda: txn.replace(DIM_DATE, self.calendar),
                lambda: replace_facts(txn, self.facts, partitioned),
            )
        return Star(facts, airlines, airports, calendar)

    def with_stored_dimensions(self) -> "Star":
        """Return a copy with the dimensions materialized to scratch storage, so that Spark knows their sizes."""
        spark = self.facts.sparkSession
        star, calendar = run_concurrently(
            spark, self.with_stored_names, lambda: materialize(self.calendar)
        )
        return replace(star, calendar=calendar)

    def with_stored_names(self) -> "Star":
        """Return a copy with only the airline and airport dimensions materialized, in a single job."""
        combined = materialize(
            self.airlines.unionByName(self.airports, allowMissingColumns=True)
        )
        airlines = combined.dropna(subset="airline").select(*self.airlines.columns)
        return replace(
            self,
            airlines=airlines,
            airports=combined.dropna(subset="airport").select(*self.airports.columns),
        )

    def with_names(self, df: DataFrame) -> DataFrame:
        """Join ``df`` to the dimensions on its airline, origin and destination codes.

        No join hints are used, so Spark broadcasts a dimension only if its measured size is small enough.
        """
        enriched = df.join(self.airlines.select("airline", "airlinename"), "airline")
        for prefix in ("orig", "dest"):
            column_mapping = {
                column: prefix + column for column in ["airport", *AIRPORT_ATTRIBUTES]
            }
            enriched = enriched.join(
                self.airports.withColumnsRenamed(column_mapping),
                column_mapping["airport"],
            )
        return enriched

    def view(self) -> DataFrame:
        """Build the 30-column analyst view by joining the facts to the airline, airport and date dimensions.

        Facts with unmatched keys are dropped, and duplicate dimension keys fan out the matching
        facts. The integrity checks count both cases.
        """
        enriched = self.with_names(self.facts)
        return enriched.join(
            self.calendar.withColumnRenamed("date", "flightdate"), "flightdate"
        ).select(*VIEW.names)

    def publish(self) -> DataFrame:
        """Register the tables and flight view as temp views, and return the flight view from the catalog."""
        temp_views = self.tables() | {VW_FLIGHTS: self.view()}
        with _PUBLISH_LOCK:
            for name, df in temp_views.items():
                df.createOrReplaceTempView(name)
            return self.facts.sparkSession.table(VW_FLIGHTS)


def _filter_date_range(facts: DataFrame, start_date: date, end_date: date) -> DataFrame:
    if set(PERIOD) <= set(facts.columns):
        start_quarter, end_quarter = (
            day.year * 4 + (day.month + 2) // 3 for day in (start_date, end_date)
        )
        facts = facts.filter(
            (F.col("year") * 4 + F.col("quarter")).between(start_quarter, end_quarter)
        )
    return facts.filter(F.col("flightdate").between(start_date, end_date))
