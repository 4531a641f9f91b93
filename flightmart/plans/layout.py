"""Optimize the fact table's physical layout for data skipping and report storage statistics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.measures import sum_or_zero
from flightmart.model.fact_table import (
    PERIOD,
    is_archivable,
    replace_live_facts,
    set_archive_rule,
)
from flightmart.operators.intervals import with_overlaps
from flightmart.operators.reshape import union_all
from flightmart.schemas import FACT_ARCHIVE, FACT_FLIGHTS
from flightmart.sources.scratch import materialize
from flightmart.sources.store import Store

FACT_LOOKUP = "fact_flights_search"

# Per-row-group Bloom filter on transactionid, sized adaptively by Parquet for up to about seven million IDs.
_ID_BLOOM_FILTER = {
    "parquet.bloom.filter.enabled#transactionid": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(8 * 2**20),
}


def compact(store: Store, table: str, *sort_cols: str) -> DataFrame:
    """Compact a table's small files into full-sized files, globally sorted by ``sort_cols``."""
    with store.edit() as draft:
        part_cols = draft.partitioning(table)
        return draft.replace(
            table,
            _sort_across_files(draft.read(table), *part_cols, *sort_cols),
            partition_by=part_cols,
        )


def cluster_by_date(store: Store) -> DataFrame:
    """Cluster the fact table by flight date, so that files overlap only on boundary dates."""
    return compact(store, FACT_FLIGHTS, "flightdate")


def clustering_report(
    facts: DataFrame, storage_unit: str | Column = "_metadata.file_path"
) -> DataFrame:
    """Report the date range of each storage unit (a file by default) and how much the ranges overlap.

    ``max_depth`` is the maximum number of units a single-day query may have to scan.
    """
    unit_stats = facts.groupBy(storage_unit).agg(
        F.count("*").alias("row_count"),
        F.min("flightdate").alias("min_date"),
        F.max("flightdate").alias("max_date"),
    )
    return with_overlaps(materialize(unit_stats), "min_date", "max_date")


def partition_by_period(store: Store, facts: DataFrame) -> DataFrame:
    """Write the fact table partitioned by year and quarter. Later loads and rebuilds preserve the partitioning."""
    return replace_live_facts(store, facts, PERIOD)


def period_summary(partitioned_facts: DataFrame) -> DataFrame:
    """Summarize each year and quarter partition. Facts without a date are in the null-year partition."""
    return partitioned_facts.groupBy(*PERIOD).agg(
        F.count("*").alias("flights"),
        F.min("flightdate").alias("first_date"),
        F.max("flightdate").alias("last_date"),
        F.sum("depdelaygt15").alias("delayed_flights"),
        F.sum("distance").alias("total_distance"),
    )


def write_lookup_table(store: Store, facts: DataFrame) -> DataFrame:
    """Write a copy of the facts optimized for :func:`point_lookup`.

    Sorting by airline and ID lets min/max statistics prune most row groups, and Bloom filters
    skip nearly all remaining row groups that do not contain the requested ID.
    """
    return store.replace(
        FACT_LOOKUP,
        _sort_across_files(facts, "airline", "transactionid"),
        options=_ID_BLOOM_FILTER,
    )


def point_lookup(
    facts: DataFrame, ids: Sequence[str] = (), airlines: Sequence[str] = ()
) -> DataFrame:
    """Union the facts matching ``ids`` with those matching ``airlines``; ``lookup`` names the matching filter."""
    filters = {
        "id": F.col("transactionid").isin(*ids),
        "airline": F.col("airline").isin(*airlines),
    }
    return union_all(
        facts.filter(cond).select(F.lit(name).alias("lookup"), "*")
        for name, cond in filters.items()
    )


def archive_old_rows(store: Store, as_of: date, retention_years: int = 5) -> None:
    """Archive facts dated more than ``retention_years`` before ``as_of``. Facts without a date stay live.

    Both tables are updated atomically, so each flight is always in exactly one. If the table is
    partitioned by period, only partitions with expired flights are rewritten. Later loads and
    refreshes apply the same retention rule to the live table.
    """
    with store.edit() as draft:
        set_archive_rule(draft, as_of, retention_years)
        draft.append(
            FACT_ARCHIVE,
            draft.extract(FACT_FLIGHTS, is_archivable(draft)).drop(*PERIOD),
        )


def table_inventory(store: Store) -> DataFrame:
    """Report row, column, file and byte counts for every stored table without reading column data."""
    tables = {name: store.read(name) for name in store.tables()}
    return union_all(
        table.groupBy("_metadata.file_path", "_metadata.file_size")
        .count()
        .agg(
            F.lit(name).alias("table_name"),
            sum_or_zero("count").alias("row_count"),
            F.lit(len(table.columns)).alias("column_count"),
            F.count("*").alias("file_count"),
            sum_or_zero("file_size").alias("total_bytes"),
        )
        for name, table in tables.items()
    )


def _sort_across_files(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort by ``columns``. A row ID breaks ties so that skewed keys are split across files."""
    sort_cols = [*columns, "_position"]
    indexed = df.withColumn("_position", F.monotonically_increasing_id())
    return (
        indexed.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("_position")
    )
