"""Streaming jobs that load flights into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flightmart.ingest.load import LOAD_HISTORY_TABLE, load_staging
from flightmart.model.facts import fact_flights
from flightmart.plans.increment import add_new_flights, extend_star
from flightmart.schemas import FACT_FLIGHTS, FACTS, LINES
from flightmart.sources.landing import read_lines
from flightmart.sources.store import Store
from flightmart.streaming.sink import write_to_store

LANDED_FACTS = "fact_flights_landed"


def start_delivery_stream(
    deliveries: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stream that loads newly delivered flights into the star schema. File order does not matter."""
    return write_to_store(deliveries, store, "incremental_load", add_new_flights, every)


def start_landing_file_stream(
    arrivals: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stream that ingests landing files with the bulk load logic, skipping file names already in the load log.

    Facts are appended to ``LANDED_FACTS`` with their file_name, and also to the star schema if the
    store has one. This lets the stream take over the landing folder of a batch build.
    """

    def load_files(txn: Store, files: DataFrame) -> None:
        if LOAD_HISTORY_TABLE in txn:
            files = files.join(txn.read(LOAD_HISTORY_TABLE), "file_name", "left_anti")
        # Deduplicate by path: Spark repeats a batch's files if one of their names looks like a glob pattern.
        file_sizes = {file.path: file.length for file in files.collect()}
        if not file_sizes:
            return
        lines = read_lines(
            store.spark, *sorted(file_sizes), input_bytes=sum(file_sizes.values())
        )
        flights = load_staging(txn, lines, append=True).rows
        txn.append(LANDED_FACTS, fact_flights(flights, "file_name"))
        if FACT_FLIGHTS in txn:
            extend_star(txn, flights, F.struct("file_name", "line_no"))

    store.create(LANDED_FACTS, StructType([*FACTS, LINES["file_name"]]))
    return write_to_store(arrivals, store, "landing_files", load_files, every)
