"""Update the airline and airport SCD2 histories from the delivery feed without rescanning the staged flights.

Any batch can change a day's most frequent spelling, and batches can arrive late. The store therefore keeps the baseline
histories and spelling counts per code and delivery day, and every batch recomputes the later versions from them.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightmart.concurrency import run_concurrently
from flightmart.model.changes import (
    AIRLINE_HISTORY,
    AIRPORT_HISTORY,
    airline_history,
    airport_history,
)
from flightmart.model.dimensions import (
    AIRLINE_ATTRIBUTES,
    AIRPORT_ATTRIBUTES,
    DESTINATION,
    ORIGIN,
    airline_observations,
    airport_observations,
)
from flightmart.operators.history import update_scd2_history
from flightmart.operators.reshape import union_all
from flightmart.operators.totals import add_totals
from flightmart.sources.store import Store
from flightmart.streaming.sink import write_to_store

STAGED_ORIGINS = "staged_origins"


class _HistoryTable(NamedTuple):
    table: str
    key: str
    attributes: list[str]

    def start(self, txn: Store, baseline: DataFrame) -> None:
        txn.replace(f"{self.table}_start", txn.replace(self.table, baseline))

    def count(self, txn: Store, observations: DataFrame) -> DataFrame:
        """Merge a batch's observation counts into the stored totals and return the updated totals."""
        table = f"{self.table}_sightings"
        keys = [column for column in observations.columns if column != "seen"]
        return txn.replace(table, add_totals(txn.get(table), observations, keys))

    def advance(self, txn: Store, observations: DataFrame) -> None:
        baseline = txn.read(f"{self.table}_start")
        txn.replace(
            self.table,
            update_scd2_history(
                baseline, observations, self.key, self.attributes, "day", "seen"
            ),
        )


_AIRLINES = _HistoryTable(AIRLINE_HISTORY, "airline", AIRLINE_ATTRIBUTES)
_AIRPORTS = _HistoryTable(AIRPORT_HISTORY, "airport", AIRPORT_ATTRIBUTES)


def initialize_histories(store: Store, staging: DataFrame) -> None:
    """Build both histories from staged flights as the baseline for incremental updates."""
    with store.edit() as txn:
        run_concurrently(
            store.spark,
            lambda: _AIRLINES.start(txn, airline_history(staging)),
            lambda: _AIRPORTS.start(txn, airport_history(staging)),
            lambda: txn.replace(
                STAGED_ORIGINS,
                staging.select(F.col(ORIGIN[0]).alias("airport")).distinct(),
            ),
        )


def update_histories(store: Store, deliveries: DataFrame) -> None:
    """Apply deliveries as of their delivery date. Not idempotent: every row is counted, so pass each only once."""
    dated_df = deliveries.withColumn("day", F.to_date("delivered_at"))
    row_count = F.count("*")

    def update_airports(txn: Store) -> None:
        observations = union_all(
            airport_observations(dated_df, role, row_count, ["day"]).withColumn(
                "is_origin", F.lit(role is ORIGIN)
            )
            for role in (ORIGIN, DESTINATION)
        )
        _AIRPORTS.advance(
            txn,
            _prefer_origins(
                _AIRPORTS.count(txn, observations), txn.read(STAGED_ORIGINS)
            ),
        )

    with store.edit() as txn:
        run_concurrently(
            store.spark,
            lambda: _AIRLINES.advance(
                txn,
                _AIRLINES.count(
                    txn, airline_observations(dated_df, row_count, ["day"])
                ),
            ),
            lambda: update_airports(txn),
        )


def start_history_stream(
    deliveries: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stream that applies each micro-batch of deliveries to the already initialized histories."""
    return write_to_store(
        deliveries, store, "dimension_histories", update_histories, every
    )


def union_histories(store: Store) -> DataFrame:
    """Union all airline and airport versions into one DataFrame."""
    return union_all(
        store.read(table).withColumns(
            {"dimension": F.lit(key), "code": F.col(key), "name": F.col(attributes[0])}
        )
        for table, key, attributes in (_AIRLINES, _AIRPORTS)
    ).select(
        "dimension",
        "code",
        "version",
        "name",
        "notes",
        "city",
        "state",
        "valid_from",
        "valid_to",
        "is_current",
    )


def _prefer_origins(observations: DataFrame, staged_origins: DataFrame) -> DataFrame:
    """Keep all origin observations, and destination observations from before the airport first appears as an origin."""
    first_origin_day = F.min(F.when(F.col("is_origin"), F.col("day"))).over(
        Window.partitionBy("airport")
    )
    pre_origin_df = (
        observations.withColumn("until", first_origin_day)
        .filter("until IS NULL OR day < until")
        .drop("until")
    )
    return observations.filter("is_origin").unionByName(
        pre_origin_df.join(staged_origins, "airport", "left_anti")
    )
