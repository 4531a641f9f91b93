"""Monitoring jobs that run on the tables in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from flightmart.inputs import read_facts, read_input
from flightmart.monitoring import loads, statements
from flightmart.schemas import STG_FLIGHTS


def load_history(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 1, 31, 12)
) -> DataFrame:
    """Return the staging load attempts in the hour up to ``as_of``."""
    return loads.load_history(
        read_input(spark, data_dir, "load_log"), STG_FLIGHTS, as_of
    )


def daily_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether loads met the 95% success rate target for each day and table."""
    return loads.daily_load_monitor(read_input(spark, data_dir, "load_log"))


def load_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group load errors by kind to help prioritize fixes to the source feed."""
    return loads.load_error_summary(read_input(spark, data_dir, "load_log"))


def storage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's month-over-month growth for capacity planning."""
    return loads.storage_growth(read_input(spark, data_dir, "load_log"))


def data_freshness(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 2, 1)
) -> DataFrame:
    """Report the age of the latest flight on ``as_of`` to detect a stalled feed."""
    return loads.data_freshness(read_facts(spark, data_dir), as_of)


def search_recent_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent queries that reference the flight view, to track its usage."""
    return statements.search_recent(read_input(spark, data_dir, "query_log"))


def weekly_query_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each week's queries and identify the slowest as a starting point for tuning."""
    return statements.weekly_query_review(read_input(spark, data_dir, "query_log"))


def costly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten normalized statements by total runtime, as candidates for summary tables."""
    return statements.costly_statements(read_input(spark, data_dir, "query_log"))
