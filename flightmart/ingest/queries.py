"""Ingest jobs that run on the archived lines (``flight_lines``) in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.ingest import explore, load
from flightmart.inputs import read_input, restore_landing_folder
from flightmart.schemas import STG_FLIGHTS
from flightmart.sources import landing, listing
from flightmart.sources.scratch import create_scratch_store


def list_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landing file with its line count, uncompressed size, stored size and timestamp."""
    return listing.list_files(spark, restore_landing_folder(spark, data_dir))


def preview_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the feed's first eleven records as untyped positional columns."""
    return explore.preview_positional(read_input(spark, data_dir, "flight_lines"))


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's columns, types and widths to detect schema drift."""
    return explore.infer_schema(read_input(spark, data_dir, "flight_lines"))


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gzip files, quarantine malformed lines, and return the stored staging table."""
    store = create_scratch_store(spark)
    load.load_staging(
        store, landing.read_lines(spark, restore_landing_folder(spark, data_dir))
    )
    return store.read(STG_FLIGHTS)


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each rejected line with its location and rejection reason so it can be repaired."""
    return load.quarantine_rejects(
        create_scratch_store(spark), read_input(spark, data_dir, "flight_lines")
    )


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines and return per-file counts showing that every data line was loaded or rejected."""
    audit = load.load_staging(
        create_scratch_store(spark), read_input(spark, data_dir, "flight_lines")
    ).audit
    return audit.select(
        "file_name",
        "rows_parsed",
        "rows_loaded",
        "error_count",
        "first_error_line",
        "status",
    )
