"""Entry points that run data quality checks on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightmart.ingest.load import load_staging
from flightmart.inputs import read_input, read_staging, read_star
from flightmart.model.dimensions import dim_airline, dim_airport
from flightmart.quality import clocks, corrections, gate, integrity, profile, scorecards
from flightmart.sources.scratch import create_scratch_store


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise missing, duplicate and invalid staging values in one row, ahead of modelling."""
    return profile.profile_staging(read_staging(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate flight IDs in staging, which would inflate report counts."""
    return profile.duplicate_keys(read_staging(spark, data_dir), "transactionid")


def duplicate_id_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish exact duplicates, which are safe to drop, from ID collisions between different flights."""
    return profile.duplicate_id_versions(read_staging(spark, data_dir))


def impossible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List flights recorded as more than 150 minutes early, for manual review."""
    return profile.impossible_values(read_staging(spark, data_dir))


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw flight date with its parsed value to identify parse failures."""
    return profile.date_format_profile(read_staging(spark, data_dir))


def time_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw scheduled and actual time with its parsed value to identify parse failures."""
    return profile.time_format_profile(read_staging(spark, data_dir))


def distance_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw distance with its parsed miles and bin to identify failed or incorrect parsing."""
    return profile.distance_format_profile(read_staging(spark, data_dir))


def distinct_airline_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw airline names to identify those that need cleaning."""
    return profile.distinct_airline_names(read_staging(spark, data_dir))


def name_cleaning_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw airline and airport name with its cleaned value to verify the cleaning rules."""
    return profile.name_cleaning_profile(read_staging(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each staging column in a single scan."""
    return profile.approx_column_cardinality(read_staging(spark, data_dir))


def completeness_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the five critical staging columns against their completeness thresholds."""
    return scorecards.completeness_scorecard(read_staging(spark, data_dir))


def validity_scorecard(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2018, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Count the staged dates, times, delays, distances and flags that fail validation."""
    return scorecards.validity_scorecard(
        read_staging(spark, data_dir), first_day, last_day
    )


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived lines and measure load success, completeness, validity and referential integrity."""
    load = load_staging(
        create_scratch_store(spark), read_input(spark, data_dir, "flight_lines")
    )
    return scorecards.quality_metrics(
        load.audit, load.rows, dim_airline(load.rows), dim_airport(load.rows)
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or hold each day's deliveries to keep bad data out of the reports."""
    return gate.quality_gate(
        create_scratch_store(spark), read_input(spark, data_dir, "flight_deliveries")
    )


def check_table_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count star schema rows that violate key, not-null or string length constraints."""
    return integrity.check_table_contract(read_star(spark, data_dir))


def orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows with no matching airline, airport or date, to diagnose rows missing from the view."""
    return integrity.orphan_counts(read_star(spark, data_dir))


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate dimension keys, to diagnose join fan-out in the view."""
    return integrity.dimension_key_conflicts(read_star(spark, data_dir))


def verify_distance_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distance bin's mean distance, which must fall within the bin's range."""
    return integrity.verify_distance_bins(read_star(spark, data_dir))


def next_day_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify routes where the next-day flag is unreliable, before it is used for crew planning."""
    return integrity.next_day_flag_audit(
        read_staging(spark, data_dir), read_input(spark, data_dir, "airport_zones")
    )


def clock_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile clock times, delays and taxi times per airline to verify that it reports actual times."""
    return clocks.clock_consistency(read_staging(spark, data_dir))


def flight_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the old and new fact values for each change in a delivery, for review before the monthly refresh."""
    deliveries = read_input(spark, data_dir, "flight_deliveries")
    return corrections.flight_change_log(read_staging(spark, data_dir), deliveries)
