"""Entry points that run each warehouse job on a data directory's tables, writing to a scratch warehouse."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.concurrency import run_concurrently
from flightmart.ingest.load import load_staging
from flightmart.inputs import (
    read_facts,
    read_input,
    read_staging,
    read_star,
    restore_landing_folder,
)
from flightmart.model.fact_table import PERIOD, append_facts, replace_facts
from flightmart.model.facts import fact_flights
from flightmart.model.star import Star
from flightmart.plans import build, cycle, layout, refresh
from flightmart.schemas import FACT_ARCHIVE, FACT_FLIGHTS, STG_FLIGHTS
from flightmart.sources.scratch import create_scratch_folder, create_scratch_store


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the warehouse end to end from gzip files, and return the published flight view."""
    return build.build_warehouse(
        spark, restore_landing_folder(spark, data_dir), create_scratch_folder(spark)
    )


def validate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the star schema, then reconcile staging, facts and view."""
    store = create_scratch_store(spark)
    staging = read_staging(spark, data_dir)
    star = Star.derive(staging).save(store)
    return build.validate_warehouse(store, staging, star, star.publish())


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse with the feed's corrections applied, and return each fact with its merge ``action``."""
    deliveries = read_input(spark, data_dir, "flight_deliveries")
    return refresh.full_refresh(
        create_scratch_store(spark), read_staging(spark, data_dir), deliveries
    )


def refresh_keeping_archive(
    spark: SparkSession,
    data_dir: str,
    archived_on: date = date(2025, 1, 1),
    as_of: date = date(2025, 2, 1),
) -> DataFrame:
    """Archive on ``archived_on``, refresh on ``as_of``, and return each fact's previous and current archive status."""
    store = create_scratch_store(spark)
    replace_facts(store, read_facts(spark, data_dir))
    layout.archive_old_rows(store, archived_on)
    deliveries = read_input(spark, data_dir, "flight_deliveries")
    return refresh.refresh_as_of(
        store, read_staging(spark, data_dir), deliveries, as_of
    )


def daily_load_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load for every date in the feed, and return the run log of daily row counts."""
    store = create_scratch_store(spark)
    Star.derive(read_staging(spark, data_dir)).save(store)
    return cycle.run_daily_loads(
        store, read_input(spark, data_dir, "flight_deliveries")
    )


def cluster_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the fact table by flight date, and return each fact with its ``data_file``."""
    store = create_scratch_store(spark)
    replace_facts(store, read_facts(spark, data_dir))
    return layout.cluster_by_date(store).withColumn(
        "data_file", F.col("_metadata.file_name")
    )


def clustering_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the facts by source file and report date overlap to show whether they need clustering."""
    store = create_scratch_store(spark)
    staging = load_staging(store, read_input(spark, data_dir, "flight_lines")).rows
    facts_by_file = store.replace(
        "facts_by_file", fact_flights(staging, "file_name"), partition_by=["file_name"]
    )
    return layout.clustering_report(facts_by_file, "file_name")


def partition_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the facts by year and quarter to enable partition pruning, and summarize each partition."""
    return layout.period_summary(
        layout.partition_by_period(
            create_scratch_store(spark), read_facts(spark, data_dir)
        )
    )


def point_lookup(
    spark: SparkSession,
    data_dir: str,
    ids: Sequence[str] = ("10000500", "10001234", "10001900", "77"),
    airlines: Sequence[str] = ("X5",),
) -> DataFrame:
    """Write the facts to a table optimized for point lookups, then query it by ID and by airline."""
    lookup_table = layout.write_lookup_table(
        create_scratch_store(spark), read_facts(spark, data_dir)
    )
    return layout.point_lookup(lookup_table, ids, airlines)


def archive_old_rows(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 2, 1)
) -> DataFrame:
    """Archive flights over five years old on ``as_of``, and return each fact with its ``store`` (live or archive)."""
    store = create_scratch_store(spark)
    replace_facts(store, read_facts(spark, data_dir), partitioned=True)
    layout.archive_old_rows(store, as_of)
    live_facts = (
        store.read(FACT_FLIGHTS).drop(*PERIOD).withColumn("store", F.lit("live"))
    )
    return live_facts.unionByName(
        store.read(FACT_ARCHIVE).withColumn("store", F.lit("archive"))
    )


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staging and the star schema, and report row counts and sizes for the five tables."""
    store = create_scratch_store(spark)
    staging = read_staging(spark, data_dir)
    with store.edit() as draft:
        run_concurrently(
            spark,
            lambda: draft.replace(STG_FLIGHTS, staging),
            lambda: Star.derive(staging).save(draft),
        )
    return layout.table_inventory(store)
