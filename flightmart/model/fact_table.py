"""Fact table storage. All writes go through this module to preserve the features enabled on the table:
year/quarter partitioning, archiving of old flights, and the duration and UTC columns.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.model.facts import with_duration, with_utc_times
from flightmart.operators.reshape import union_all
from flightmart.schemas import FACT_ARCHIVE, FACT_FLIGHTS, FACTS
from flightmart.sources.store import Store

PERIOD = ["year", "quarter"]
TIME_COLUMNS = ["duration_minutes", "dep_utc", "arr_utc"]
TIME_ZONES = "airport_zones"

_ARCHIVE_RULE = "archive rule"


def list_fact_tables(store: Store) -> list[str]:
    """Return the names of the fact tables (live and archive) that exist in the store."""
    return [table for table in (FACT_FLIGHTS, FACT_ARCHIVE) if table in store]


def read_all_facts(store: Store) -> DataFrame:
    """Read the 14 base fact columns for all live and archived flights."""
    return union_all(
        store.read(table).select(*FACTS.names) for table in list_fact_tables(store)
    )


def replace_facts(
    store: Store, facts: DataFrame, partitioned: bool = False
) -> DataFrame:
    """Overwrite the live table and any archive with the full set of facts, and return all stored rows.

    ``partitioned`` partitions the live table by year and quarter, at the cost of a shuffle. An
    already partitioned table keeps its partitioning regardless.
    """
    with store.edit() as txn:
        partition_columns = PERIOD if partitioned else txn.partitioning(FACT_FLIGHTS)
        txn.forget(FACT_FLIGHTS, FACT_ARCHIVE)
        return _write(txn, facts, partition_columns)


def append_facts(store: Store, facts: DataFrame) -> DataFrame:
    """Append facts and return them as stored. Rows before the archive cutoff go directly to the archive."""
    with store.edit() as txn:
        return _write(txn, facts, txn.partitioning(FACT_FLIGHTS))


def replace_live_facts(
    store: Store, facts: DataFrame, partition_columns: list[str]
) -> DataFrame:
    """Overwrite the live table, partitioned by ``partition_columns``. The archive is unchanged."""
    with store.edit() as txn:
        txn.forget(FACT_FLIGHTS)
        return _append(txn, FACT_FLIGHTS, facts, partition_columns)


def add_time_columns(store: Store, airport_zones: DataFrame) -> None:
    """Backfill ``TIME_COLUMNS`` for all stored facts. Later loads and refreshes populate them from the same zones.

    Rerun this when the airport time zones change.
    """
    with store.edit() as txn:
        txn.replace(TIME_ZONES, airport_zones)
        replace_facts(txn, read_all_facts(txn))


def set_archive_rule(store: Store, as_of: date, years: int | None = None) -> None:
    """Set the archive cutoff to ``years`` years before ``as_of``. This does not move any rows.

    If ``years`` is omitted, update only the date of the existing rule, or do nothing if there is none.
    """
    years = store.bookmark(_ARCHIVE_RULE, {}).get("years") if years is None else years
    if years is not None:
        store.set_bookmark(_ARCHIVE_RULE, {"as_of": as_of.isoformat(), "years": years})


def is_archivable(store: Store) -> Column:
    """Return a predicate for facts before the archive cutoff. Never null; a null flight date gives false."""
    if (rule := store.bookmark(_ARCHIVE_RULE)) is None:
        return F.lit(False)
    cutoff = F.add_months(F.lit(date.fromisoformat(rule["as_of"])), -12 * rule["years"])
    return F.isnotnull("flightdate") & (F.col("flightdate") < cutoff)


def _write(txn: Store, facts: DataFrame, partition_columns: list[str]) -> DataFrame:
    should_archive = is_archivable(txn)
    live_facts = _append(
        txn, FACT_FLIGHTS, facts.filter(~should_archive), partition_columns
    ).drop(*PERIOD)
    if txn.bookmark(_ARCHIVE_RULE) is None:
        return live_facts
    return live_facts.unionByName(
        _append(txn, FACT_ARCHIVE, facts.filter(should_archive), [])
    )


def _append(
    txn: Store, table: str, facts: DataFrame, partition_columns: list[str]
) -> DataFrame:
    columns = FACTS.names
    if TIME_ZONES in txn:
        facts = with_utc_times(with_duration(facts), txn.read(TIME_ZONES)).drop(
            "dep_local", "arr_local"
        )
        columns = [*columns, *TIME_COLUMNS]
    if partition_columns:
        # Rebalance to colocate each quarter's rows and split quarters that are too large for one task.
        partition_exprs = {
            "year": F.year("flightdate"),
            "quarter": F.quarter("flightdate"),
        }
        facts = facts.withColumns(partition_exprs).hint("rebalance", *PERIOD)
    return txn.append(
        table,
        facts,
        columns=[*columns, *partition_columns],
        partition_by=partition_columns,
    )
