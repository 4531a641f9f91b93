"""Tests for the warehouse jobs: stored output, failure recovery and idempotency."""

from datetime import date
from os.path import getsize

from flightmart.ingest.load import LOAD_HISTORY_TABLE, QUARANTINE_TABLE
from flightmart.inputs import read_facts
from flightmart.model.fact_table import add_time_columns, append_facts
from flightmart.model.facts import fact_flights
from flightmart.model.star import Star
from flightmart.plans import build, layout, publish, queries
from flightmart.plans.refresh import full_refresh, refresh_as_of
from flightmart.schemas import DIM_AIRLINE, FACT_ARCHIVE, FACT_FLIGHTS, STG_FLIGHTS
from tests.builders import (
    make_deliveries_df,
    make_delivery,
    make_flight,
    write_landing_file,
    make_landing_line,
    make_staging_df,
)
from tests.compare import assert_same_rows, rows
from tests.failures import fail_before_commit


def make_facts_for_dates(spark, *flight_dates, **overrides):
    return fact_flights(
        make_staging_df(
            spark,
            *(
                make_flight(n, flightdate=day, **overrides)
                for n, day in enumerate(flight_dates)
            ),
        )
    )


def test_rerun_after_failed_build_matches_clean_build(spark, store, tmp_path):
    landing_dir = write_landing_file(
        tmp_path / "landing",
        "a.gz",
        make_landing_line(1),
        make_landing_line(1),
        make_landing_line(None),
        "not a flight",
    )
    build.build_warehouse(spark, landing_dir, store.root)

    write_landing_file(
        landing_dir, "b.gz", make_landing_line(2, deptime=2300, arrtime=100)
    )
    with fail_before_commit():
        build.build_warehouse(spark, landing_dir, store.root)
    assert rows(Star.read(store).view(), "transactionid") == [("1",), ("1",)]

    build.build_warehouse(spark, landing_dir, store.root)
    assert rows(spark.table("vw_flights"), "transactionid") == [("1",), ("1",), ("2",)]
    assert rows(store.read(QUARANTINE_TABLE), "line") == [("not a flight",)]
    assert rows(store.read(LOAD_HISTORY_TABLE), "file_name", "rows_loaded") == [
        ("a.gz", 3),
        ("a.gz", 3),
        ("b.gz", 1),
    ]
    assert rows(store.read(build.STAGING_PROFILE), "total_rows", "duplicate_ids") == [
        (4, 1)
    ]
    assert rows(store.read(build.VALIDATION).filter("NOT passed"), "check_name") == [
        ("fact_count",),
        ("unique_ids",),
    ]
    assert rows(store.read("sample_red_eyes"), "transactionid") == [("2",)]


def test_full_refresh_from_stored_staging_can_be_rerun(spark, store):
    store.replace(
        STG_FLIGHTS,
        make_staging_df(
            spark,
            make_flight(1),
            make_flight(1),
            make_flight(2),
            make_flight(2),
            make_flight(None),
        ),
    )
    deliveries_df = make_deliveries_df(
        spark,
        make_delivery(9, 1, airline="K9"),
        make_delivery(8, 1),
        make_delivery(7, 3),
        make_delivery(6, None),
    )
    with fail_before_commit():
        full_refresh(store, store.read(STG_FLIGHTS), deliveries_df)
    for expected_action in ("inserted", "replaced"):
        facts_df = full_refresh(store, store.read(STG_FLIGHTS), deliveries_df)
        assert rows(facts_df, "transactionid", "action") == [
            ("1", "replaced"),
            ("2", "kept"),
            ("2", "kept"),
            ("3", expected_action),
        ]
    assert store.read(STG_FLIGHTS).count() == 5
    assert rows(store.read(DIM_AIRLINE), "airline") == [("K1",), ("K9",)]
    assert_same_rows(spark.table(FACT_FLIGHTS), store.read(FACT_FLIGHTS))
    assert spark.table("vw_flights").count() == 4


def test_archiving_moves_each_old_flight_exactly_once(spark, store):
    layout.partition_by_period(
        store, make_facts_for_dates(spark, 20190101, 20200131, 20200201, 20240101, None)
    )
    recent_files = {
        path for path in store.read(FACT_FLIGHTS).inputFiles() if "year=2024" in path
    }
    with fail_before_commit():
        layout.archive_old_rows(store, date(2025, 2, 1))
    assert (store.read(FACT_FLIGHTS).count(), FACT_ARCHIVE in store) == (5, False)
    for _ in range(2):
        layout.archive_old_rows(store, date(2025, 2, 1))
        assert rows(store.read(FACT_ARCHIVE), "transactionid") == [("0",), ("1",)]
        assert rows(store.read(FACT_FLIGHTS), "transactionid") == [
            ("2",),
            ("3",),
            ("4",),
        ]
    assert recent_files < set(store.read(FACT_FLIGHTS).inputFiles())


def test_compaction_merges_appended_batches(spark, store):
    for start in (4, 0, 2):
        store.append("numbers", spark.range(start, start + 2))
    layout.compact(store, "numbers", "id")
    assert len(store.read("numbers").inputFiles()) == 1
    assert [row.id for row in store.read("numbers").collect()] == list(range(6))


def test_clustered_files_overlap_only_on_boundary_dates(spark, sample_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    clustered_df = queries.cluster_by_date(spark, sample_dir)
    assert_same_rows(clustered_df.drop("data_file"), read_facts(spark, sample_dir))
    date_ranges = rows(
        layout.clustering_report(clustered_df, "data_file"), "min_date", "max_date"
    )
    assert len(date_ranges) == 8
    assert all(
        earlier[1] <= later[0] for earlier, later in zip(date_ranges, date_ranges[1:])
    )


def test_point_lookup_filters_by_given_ids_and_airlines(spark, store):
    flights_df = make_staging_df(
        spark,
        make_flight(1),
        make_flight(2, airline="K2"),
        make_flight(2, airline="k2"),
        make_flight(3, airline=None),
    )
    lookup_df = layout.write_lookup_table(store, fact_flights(flights_df))
    matches_df = layout.point_lookup(lookup_df, ids=["2", "9"], airlines=["K2"])
    assert rows(matches_df, "lookup", "airline") == [
        ("airline", "K2"),
        ("id", "K2"),
        ("id", "k2"),
    ]
    assert layout.point_lookup(lookup_df).isEmpty()


def test_table_inventory_matches_files_on_disk(spark, store):
    store.replace("numbers", spark.range(10, numPartitions=2))
    store.replace("nothing", spark.range(0))
    files = [
        path.removeprefix("file://") for path in store.read("numbers").inputFiles()
    ]
    total_bytes = sum(map(getsize, files))
    assert rows(layout.table_inventory(store)) == [
        ("nothing", 0, 1, 0, 0),
        ("numbers", 10, 1, 2, total_bytes),
    ]


def test_table_inventory_query_lists_staging_and_star_schema_tables(spark, awkward_dir):
    inventory_df = queries.table_inventory(spark, awkward_dir).filter(
        "least(row_count, file_count, total_bytes) > 0"
    )
    expected_column_counts = {
        "dim_airline": 3,
        "dim_airport": 4,
        "dim_date": 10,
        "fact_flights": 14,
        "stg_flights": 31,
    }
    assert (
        dict(rows(inventory_df, "table_name", "column_count")) == expected_column_counts
    )


def test_catalog_views_are_queryable_from_other_sessions(spark, store):
    star = Star.derive(
        make_staging_df(
            spark,
            make_flight(1),
            make_flight(2, origin="CCC"),
            make_flight(3, flightdate=0),
        )
    ).save(store)
    layout.partition_by_period(store, star.facts)
    append_facts(store, star.facts.limit(0))
    append_facts(store, make_facts_for_dates(spark, 20230615))
    store.create("still_empty", star.airlines.schema)
    assert_same_rows(
        publish.register_catalog_views(store, "mart"), Star.read(store).view()
    )
    other_session = spark.newSession()
    for name, count in {"vw_flights": 3, "fact_flights": 4, "still_empty": 0}.items():
        assert other_session.table(f"mart.{name}").count() == count
    store.forget("still_empty")
    assert not other_session.catalog.tableExists("mart.still_empty")
