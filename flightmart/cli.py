"""Run the warehouse jobs from a shell or a scheduler. The Spark configuration determines the cluster."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date
from inspect import getdoc

from pyspark.sql import DataFrame

from flightmart.catalog import all_queries, all_reports
from flightmart.functions.clock import utc_now
from flightmart.ingest.load import LOAD_HISTORY_TABLE
from flightmart.model import changes, fact_table
from flightmart.model.star import Star
from flightmart.monitoring import loads as load_checks
from flightmart.plans import (
    build,
    cycle,
    increment,
    layout,
    materialized,
    publish,
    refresh,
)
from flightmart.quality import clocks, corrections, gate, integrity, scorecards
from flightmart.schemas import AIRPORT_ZONES, DELIVERIES, STG_FLIGHTS
from flightmart.session import get_session
from flightmart.sources.store import Store
from flightmart.streaming import histories, loads, monitors
from flightmart.streaming.sources import delivery_stream, landing_stream

Options = argparse.Namespace

STREAMS = {
    "new-flights": (delivery_stream, loads.start_delivery_stream),
    "landing-files": (landing_stream, loads.start_landing_file_stream),
    "histories": (delivery_stream, histories.start_history_stream),
    "daily-stats": (delivery_stream, monitors.follow_airline_daily_stats),
    "compliance": (delivery_stream, monitors.follow_delay_compliance),
    "feed-health": (delivery_stream, monitors.follow_delivery_health),
}

CHECKS: dict[str, Callable[[Store], DataFrame]] = {
    "recent-loads": lambda store: load_checks.load_history(
        store.read(LOAD_HISTORY_TABLE), STG_FLIGHTS
    ),
    "daily-loads": lambda store: load_checks.daily_load_monitor(
        store.read(LOAD_HISTORY_TABLE)
    ),
    "load-errors": lambda store: load_checks.load_error_summary(
        store.read(LOAD_HISTORY_TABLE)
    ),
    "growth": lambda store: load_checks.storage_growth(store.read(LOAD_HISTORY_TABLE)),
    "freshness": lambda store: load_checks.data_freshness(Star.read(store).facts),
    "completeness": lambda store: scorecards.completeness_scorecard(
        store.read(STG_FLIGHTS)
    ),
    "clocks": lambda store: clocks.clock_consistency(store.read(STG_FLIGHTS)),
    "constraints": lambda store: integrity.check_table_contract(Star.read(store)),
    "orphans": lambda store: integrity.orphan_counts(Star.read(store)),
    "key-conflicts": lambda store: integrity.dimension_key_conflicts(Star.read(store)),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show the first rows of the result or write the full result to Parquet."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:31}{getdoc(query)}")
        return

    spark = get_session(options.command)
    if options.command == "query":
        result = all_queries()[options.name](spark, options.data_dir)
    else:
        store = Store(spark, options.warehouse)
        result = options.job(store, options)
        if options.database:
            publish.register_catalog_views(store, options.database)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)


def _cmd_build(store: Store, options: Options) -> DataFrame:
    """load a landing folder, then build and validate the star schema"""
    build.build_warehouse(store.spark, options.landing, store.root, options.partitioned)
    return store.read(build.VALIDATION)


def _cmd_validate(store: Store, options: Options) -> DataFrame:
    """check that the staging table, fact table and view are consistent"""
    star = Star.read(store)
    return build.validate_warehouse(
        store, store.read(STG_FLIGHTS), star, star.publish()
    )


def _check(store: Store, options: Options) -> DataFrame:
    """run a monitoring or data quality check"""
    return CHECKS[options.name](store)


def _cmd_gate(store: Store, options: Options) -> DataFrame:
    """accept or quarantine each day's deliveries, and show the columns that failed validation"""
    gate_results = gate.quality_gate(
        store, _read_deliveries(store, options), replace_days=options.replace_days
    )
    return gate_results.filter("NOT column_passed")


def _cmd_daily(store: Store, options: Options) -> DataFrame:
    """validate and load all unprocessed days, update the dimensions weekly, and show the run log"""
    return cycle.run_daily_loads(store, _read_deliveries(store, options)).orderBy(
        "load_date", ascending=False
    )


def _cmd_changes(store: Store, options: Options) -> DataFrame:
    """show the change log for the delivered corrections"""
    return corrections.flight_change_log(
        store.read(STG_FLIGHTS), _read_deliveries(store, options)
    )


def _cmd_add_times(store: Store, options: Options) -> DataFrame:
    """add duration and UTC time columns to the fact table; subsequent loads maintain them"""
    fact_table.add_time_columns(
        store, store.spark.read.schema(AIRPORT_ZONES).parquet(options.zones)
    )
    return layout.table_inventory(store)


def _cmd_append(store: Store, options: Options) -> DataFrame:
    """append new flights from the deliveries"""
    increment.add_new_flights(store, _read_deliveries(store, options))
    return layout.table_inventory(store)


def _cmd_update_dimensions(store: Store, options: Options) -> DataFrame:
    """upsert the latest delivered attributes into the airline and airport dimensions, and show the changes"""
    deliveries = _read_deliveries(store, options)
    with store.edit() as txn:
        airlines = changes.upsert_airlines(txn, deliveries)
        airports = changes.upsert_airports(txn, deliveries)
    return airlines.unionByName(airports, allowMissingColumns=True).filter(
        "action != 'unchanged'"
    )


def _cmd_history(store: Store, options: Options) -> DataFrame:
    """initialize the airline and airport history tables from staging, ready for streaming updates"""
    histories.initialize_histories(store, store.read(STG_FLIGHTS))
    return layout.table_inventory(store)


def _cmd_refresh(store: Store, options: Options) -> DataFrame:
    """apply the delivered corrections, rebuild the star schema and update the archive if one exists"""
    with store.edit() as txn:
        facts = refresh.refresh_as_of(
            txn, txn.read(STG_FLIGHTS), _read_deliveries(txn, options), options.as_of
        )
    return facts.groupBy("store", "action").count()


def _cmd_follow(store: Store, options: Options) -> DataFrame:
    """run a streaming query over the files in a folder"""
    read_stream, start_query = STREAMS[options.stream]
    if options.database and options.every:
        publish.register_catalog_views(store, options.database)
    start_query(
        read_stream(store.spark, options.folder), store, options.every
    ).awaitTermination()
    return layout.table_inventory(store)


def _cmd_materialize(store: Store, options: Options) -> DataFrame:
    """refresh the materialized view and the daily statistics"""
    materialized.refresh_flights_copy(store, Star.read(store).view())
    materialized.refresh_daily_stats(store)
    return materialized.refresh_status(store)


def _cmd_partition(store: Store, options: Options) -> DataFrame:
    """partition the fact table by year and quarter"""
    with store.edit() as txn:
        return layout.period_summary(
            layout.partition_by_period(txn, Star.read(txn).facts)
        )


def _cmd_cluster(store: Store, options: Options) -> DataFrame:
    """rewrite the fact table clustered by date"""
    return layout.clustering_report(layout.cluster_by_date(store))


def _cmd_compact(store: Store, options: Options) -> DataFrame:
    """compact the small files created by appends to a table"""
    layout.compact(store, options.table, *options.order_by)
    return layout.table_inventory(store)


def _cmd_archive(store: Store, options: Options) -> DataFrame:
    """move old flights from the fact table to the archive"""
    layout.archive_old_rows(store, options.as_of, options.years)
    return layout.table_inventory(store)


def _cmd_inventory(store: Store, options: Options) -> DataFrame:
    """list the stored tables with their sizes"""
    return layout.table_inventory(store)


def _cmd_report(store: Store, options: Options) -> DataFrame:
    """run a report on the stored star schema"""
    return all_reports()[options.name](Star.read(store, options.period))


def _cmd_sql(store: Store, options: Options) -> DataFrame:
    """run a SQL query on vw_flights and the stored tables"""
    publish.register_temp_views(store)
    return store.spark.sql(options.statement)


def _read_deliveries(store: Store, options: Options) -> DataFrame:
    if options.deliveries is None:
        return store.read(gate.ACCEPTED).select(*DELIVERIES.names)
    return store.spark.read.schema(DELIVERIES).parquet(options.deliveries)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flightmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of the result to show"
    )
    output_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )

    def add_job(
        name: str, handler: Callable[[Store, Options], DataFrame]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[output_parser],
            help=getdoc(handler),
            description=getdoc(handler),
        )
        subparser.add_argument("warehouse", help="the warehouse's root folder")
        subparser.add_argument(
            "--database",
            help="from now on, keep views of the warehouse in this catalog database",
        )
        subparser.set_defaults(job=handler)
        return subparser

    build_parser = add_job("build", _cmd_build)
    build_parser.add_argument("landing", help="a folder of gzip landing files")
    build_parser.add_argument(
        "--partitioned", action="store_true", help="store the facts by year and quarter"
    )
    add_job("validate", _cmd_validate)
    add_job("check", _check).add_argument("name", choices=CHECKS)
    add_job("history", _cmd_history)
    add_job("add-times", _cmd_add_times).add_argument(
        "zones", help="a Parquet table of airport and tz_name"
    )
    add_job("daily", _cmd_daily).add_argument(
        "deliveries", help="Parquet deliveries of whole days"
    )
    gate_parser = add_job("gate", _cmd_gate)
    gate_parser.add_argument(
        "deliveries", help="Parquet deliveries; a day may come in parts"
    )
    gate_parser.add_argument(
        "--replace-days",
        action="store_true",
        help="discard what is stored of these days",
    )
    refresh_parser = add_job("refresh", _cmd_refresh)
    refresh_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=utc_now().date(),
        help="for the age of flights",
    )
    delivery_parsers = [
        add_job("append", _cmd_append),
        add_job("update-dimensions", _cmd_update_dimensions),
        add_job("changes", _cmd_changes),
    ]
    for subparser in (*delivery_parsers, refresh_parser):
        subparser.add_argument(
            "deliveries",
            nargs="?",
            help="Parquet deliveries; by default the accepted ones",
        )
    follow_parser = add_job("follow", _cmd_follow)
    follow_parser.add_argument("stream", choices=STREAMS)
    follow_parser.add_argument("folder")
    follow_parser.add_argument(
        "--every",
        help="keep running, and look for files at this interval, such as '10 minutes'",
    )
    add_job("materialize", _cmd_materialize)
    add_job("partition", _cmd_partition)
    add_job("cluster", _cmd_cluster)
    compact_parser = add_job("compact", _cmd_compact)
    compact_parser.add_argument("table")
    compact_parser.add_argument("--order-by", nargs="+", default=[], metavar="COLUMN")
    archive_parser = add_job("archive", _cmd_archive)
    archive_parser.add_argument("--years", type=int, default=5)
    archive_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=utc_now().date()
    )
    add_job("inventory", _cmd_inventory)
    report_parser = add_job("report", _cmd_report)
    report_parser.add_argument(
        "name", choices=all_reports(), metavar="name", help=", ".join(all_reports())
    )
    report_parser.add_argument(
        "--period", nargs=2, type=date.fromisoformat, metavar=("FIRST_DAY", "LAST_DAY")
    )
    add_job("sql", _cmd_sql).add_argument("statement")

    subparsers.add_parser("list", help="list the queries that run on a data folder")
    query_parser = subparsers.add_parser(
        "query", parents=[output_parser], help="run one of those queries"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir", help="a folder of Parquet input tables")
    return parser
