"""Tests for data quality checks at their thresholds and the tables written by the quality gate."""

import pytest

from flightmart.model.star import Star
from flightmart.quality import (
    clocks,
    corrections,
    gate,
    integrity,
    profile,
    queries,
    scorecards,
)
from flightmart.schemas import STAGING, VIEW
from flightmart.sources.scratch import create_scratch_store
from tests.builders import (
    make_deliveries_df,
    make_delivery,
    make_flight,
    make_staging_df,
)
from tests.compare import assert_same_rows, rows, run_sql


def load(day, override_count=0, **overrides):
    """Build a daily load of 100 deliveries, applying `overrides` to the first `override_count`."""
    return [
        make_delivery(
            day * 100 + n, n, day, **(overrides if n < override_count else {})
        )
        for n in range(100)
    ]


def test_gate_holds_loads_at_exact_thresholds(spark):
    loads = [
        load(1, 4, airline=""),
        load(2, 5, airline=""),
        load(3, 1, deptime=2400),
        load(4, 2, deptime=2400),
        load(5, 50, depdelay=500),
        load(6, 1, depdelay=501),
    ]
    results_df = gate.evaluate_loads(
        make_deliveries_df(spark, *(row for daily_load in loads for row in daily_load))
    )
    failed_df = results_df.filter("NOT column_passed").selectExpr(
        "day(load_date)", "column_name"
    )
    assert rows(failed_df) == [(2, "airlinecode"), (4, "deptime"), (6, "depdelay")]
    assert results_df.filter("load_held").count() == 3 * len(gate.GATED_COLUMNS)


def test_corrected_load_is_accepted_without_affecting_other_days(spark, store):
    def count_rows_by_day(table_name):
        return rows(
            store.read(table_name)
            .selectExpr("day(load_date) AS day")
            .groupBy("day")
            .count()
        )

    gate.quality_gate(
        store,
        make_deliveries_df(
            spark, *load(1), *load(2, 9, distance="?"), *load(3, 9, cancelled=None)
        ),
    )
    assert (count_rows_by_day(gate.ACCEPTED), count_rows_by_day(gate.HELD)) == (
        [(1, 100)],
        [(2, 100), (3, 100)],
    )
    gate.quality_gate(store, make_deliveries_df(spark, *load(2)))
    assert (count_rows_by_day(gate.ACCEPTED), count_rows_by_day(gate.HELD)) == (
        [(1, 100), (2, 100)],
        [(3, 100)],
    )
    gate.quality_gate(
        store, make_deliveries_df(spark, *load(2)[:50]), replace_days=True
    )
    assert (count_rows_by_day(gate.ACCEPTED), count_rows_by_day(gate.HELD)) == (
        [(1, 100), (2, 50)],
        [(3, 100)],
    )
    assert count_rows_by_day(gate.GATE_RESULTS) == [(1, 11), (2, 11), (3, 11)]


def test_incremental_gating_with_replay_matches_single_batch(spark, store):
    passing_load = load(1, 4, airline="")
    failing_load = load(2, 5, airline="")[::-1]
    batches = [
        passing_load[start : start + 50] + failing_load[start : start + 50]
        for start in (0, 50)
    ]
    for batch in (*batches, batches[0]):
        gate.quality_gate(store, make_deliveries_df(spark, *batch))
    reference_store = create_scratch_store(spark)
    gate.quality_gate(
        reference_store, make_deliveries_df(spark, *passing_load, *failing_load)
    )
    assert (
        reference_store.read(gate.ACCEPTED).count(),
        reference_store.read(gate.HELD).count(),
    ) == (100, 100)
    for table_name in (gate.ACCEPTED, gate.HELD, gate.GATE_RESULTS):
        assert_same_rows(store.read(table_name), reference_store.read(table_name))


def test_clock_consistency_wraps_at_midnight_and_skips_invalid_times(spark):
    flights_df = make_staging_df(
        spark,
        make_flight(
            crsdeptime=2355, depdelay=10, deptime=5, wheelsoff=15, actualelapsedtime=80
        ),
        make_flight(crsdeptime=5, depdelay=-10, deptime=2355, wheelsoff=6),
        make_flight(deptime=2400, taxiin=None),
        make_flight(cancelled=True, depdelay=99),
    )
    assert rows(
        clocks.clock_consistency(flights_df), "rule", "flights", "checked", "violations"
    ) == [
        ("arrival", 3, 3, 0),
        ("departure", 3, 2, 0),
        ("elapsed", 3, 3, 1),
        ("landing", 3, 2, 0),
        ("takeoff", 3, 2, 1),
    ]


def test_change_log_compares_each_delivery_with_previous_version(spark):
    staging_df = make_staging_df(
        spark,
        make_flight(1, arrdelay=-3),
        make_flight(1, arrdelay=-3),
        make_flight(1, arrdelay=None),
    )
    deliveries = [make_delivery(1, 1), make_delivery(3, 1), make_delivery(4, 2)]
    deliveries += [
        make_delivery(25, 1, airline="k1"),
        make_delivery(40, 2, cancelled=True),
    ]
    change_log_df = corrections.flight_change_log(
        staging_df, make_deliveries_df(spark, *deliveries), receipts_per_task=10
    )
    assert rows(
        change_log_df, "receipt_id", "column_name", "old_value", "new_value"
    ) == [
        (1, "arrdelay", None, "0.00"),
        (1, "arrdelay", "-3.00", "0.00"),
        (25, "airline", "K1", "k1"),
        (40, "cancelled", "0", "1"),
    ]


def test_next_day_flag_audit_counts_false_positives_and_false_negatives(spark):
    timezones_df = spark.sql(
        "VALUES ('AAA', 'America/New_York'), ('BBB', 'America/Chicago'), ('CCC', 'Asia/Tokyo')"
    )
    flights_df = make_staging_df(
        spark,
        make_flight(deptime=1000, arrtime=950, actualelapsedtime=50),
        make_flight(deptime=2330, arrtime=30, actualelapsedtime=120),
        make_flight(dest="CCC", deptime=1000, arrtime=1300, actualelapsedtime=840),
        make_flight(dest="NO ZONE"),
    )
    audit_df = integrity.next_day_flag_audit(
        flights_df, timezones_df.toDF("airport", "tz_name")
    )
    assert rows(audit_df) == [("AAA", "BBB", 2, 1, 1, 0), ("AAA", "CCC", 1, 1, 0, 1)]


def test_profiles_report_duplicate_ids_distance_formats_and_cleaned_names(spark):
    overrides = {
        "distance": "1,100.5 mi",
        "airlinename": "Kite: K1 (Merged)",
        "origairportname": None,
    }
    null_id_flights = make_flight(None), make_flight(None, distance="far")
    flights_df = make_staging_df(
        spark,
        make_flight(1),
        make_flight(1),
        make_flight(2),
        make_flight(2, **overrides),
        *null_id_flights
    )
    assert rows(profile.duplicate_id_versions(flights_df)) == [(1, 2, 1), (2, 2, 2)]
    assert rows(profile.distance_format_profile(flights_df)) == [
        ("1,100.5 mi", 1, 1100.5, "1101-1200 miles"),
        ("415 miles", 4, 415, "401-500 miles"),
        ("far", 1, None, None),
    ]
    assert rows(profile.name_cleaning_profile(flights_df)) == [
        ("airlinename", "Kite K1: K1", 5, "Kite K1", None),
        ("airlinename", "Kite: K1 (Merged)", 1, "Kite", "Merged"),
        ("destairportname", "TownXX: BBB Field", 6, "BBB Field", None),
        ("origairportname", None, 1, None, None),
        ("origairportname", "TownXX: AAA Field", 5, "AAA Field", None),
    ]


def test_gate_is_idempotent_for_valid_load(spark, store):
    for _ in range(2):
        gate.quality_gate(store, make_deliveries_df(spark, *load(1)))
    assert (store.read(gate.ACCEPTED).count(), store.read(gate.HELD).count()) == (
        100,
        0,
    )


def test_completeness_threshold_is_exclusive_unless_no_values_are_missing(spark):
    flights_df = make_staging_df(
        spark,
        make_flight(flightdate=None, distance=""),
        *[make_flight(distance=" ")] * 99
    )
    scorecard_df = scorecards.completeness_scorecard(
        flights_df, {"transactionid": 0, "flightdate": 1, "distance": 2}
    )
    assert rows(scorecard_df, "column_name", "missing", "passed") == [
        ("distance", 1, True),
        ("flightdate", 1, False),
        ("transactionid", 0, True),
    ]


def test_quality_metric_must_exceed_target_unless_target_is_100_percent(spark):
    flights_df = make_staging_df(
        spark, make_flight(deptime=2400), *[make_flight()] * 19
    )
    star = Star.derive(flights_df)
    audit_df = spark.sql("SELECT 20L AS rows_parsed")
    metrics_df = scorecards.quality_metrics(
        audit_df, flights_df, star.airlines, star.airports
    )
    assert rows(metrics_df.filter("NOT passed"), "metric", "pct", "target_pct") == [
        ("valid_times", 95, 95)
    ]


def test_max_length_constraint_counts_characters_not_bytes(spark):
    flights_df = make_staging_df(
        spark, make_flight(1, tailnum="é\U0001d400"), make_flight(2, tailnum="ab ")
    )
    violations_df = integrity.constraint_violations(
        flights_df, integrity.Constraints("transactionid", [], {"tailnum": 2})
    )
    assert rows(violations_df, "rule", "violations") == [
        ("max_length", 1),
        ("unique", 0),
    ]


def test_reconciliation_detects_incorrect_flags_and_missing_columns(spark):
    flights_df = make_staging_df(spark, make_flight(1, depdelay=30), make_flight(2))
    star = Star.derive(flights_df)
    invalid_view_df = (
        star.view().drop("dayname", "depdelaygt15").selectExpr("*", "0 AS depdelaygt15")
    )
    failed_df = integrity.reconcile_layers(
        flights_df, star.facts, invalid_view_df
    ).filter("NOT passed")
    assert rows(failed_df, "check_name", "expected", "actual") == [
        ("delay_flag", 1, 0),
        ("view_columns", 30, 29),
    ]
    with pytest.raises(ValueError, match="dayname"):
        integrity.require_columns(invalid_view_df, VIEW)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_cardinality_is_within_tolerance_of_exact_count(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    (non_null_counts,) = run_sql(
        "SELECT count(COLUMNS(*)) FROM stg_flights", data_dir
    ).to_pylist()
    (distinct_counts,) = run_sql(
        "SELECT count(DISTINCT COLUMNS(*)) FROM stg_flights", data_dir
    ).to_pylist()
    results = queries.approx_column_cardinality(spark, data_dir).collect()
    assert [row.column_name for row in results] == STAGING.names
    for column, non_null_count, estimate in results:
        assert non_null_count == non_null_counts[column]
        assert estimate == pytest.approx(distinct_counts[column], rel=0.03)
