"""Readers for the query input tables, each a Parquet file or folder named ``<table>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from flightmart import schemas
from flightmart.model.facts import fact_flights
from flightmart.model.star import Star
from flightmart.sources.files import escape_glob
from flightmart.sources.landing import restore_files
from flightmart.sources.scratch import create_scratch_folder

INPUT_SCHEMAS = {
    "stg_flights": schemas.STAGING,
    "flight_lines": schemas.LINES,
    "flight_deliveries": schemas.DELIVERIES,
    "airport_zones": schemas.AIRPORT_ZONES,
    "load_log": schemas.LOAD_LOG,
    "query_log": schemas.QUERY_LOG,
}


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        escape_glob(input_path(data_dir, table))
    )


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flights staging table."""
    return read_input(spark, data_dir, "stg_flights")


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the fact table from the staged flights on read."""
    return fact_flights(read_staging(spark, data_dir))


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Derive the star schema from the staged flights on read."""
    return Star.over(read_staging(spark, data_dir))


def restore_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived lines as their original gzip files in a scratch landing folder and return its path."""
    folder = create_scratch_folder(spark)
    restore_files(read_input(spark, data_dir, "flight_lines"), folder)
    return folder
