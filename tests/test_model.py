"""Test the star schema with synthetic flight records."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from flightmart.inputs import read_star
from flightmart.model import changes
from flightmart.model.dimensions import dim_airline, dim_airport
from flightmart.model.facts import fact_flights, with_duration, with_utc_times
from flightmart.model.figures import aggregate_metrics
from flightmart.model.star import Star
from flightmart.schemas import AIRPORT_ZONES, DIM_AIRLINE, DIM_AIRPORT, FACTS
from tests.builders import (
    make_deliveries_df,
    make_delivery,
    make_flight,
    make_df,
    make_staging_df,
)
from tests.compare import assert_same_rows, rows


def test_fact_flights_returns_expected_schema_and_rows(spark):
    overnight_flight = make_flight(
        7, deptime=2300, arrtime=200, depdelay=16, arrdelay=None, cancelled=None
    )
    facts_df = fact_flights(
        make_staging_df(spark, overnight_flight, overnight_flight, make_flight(None))
    )
    keys = ("7", date(2023, 6, 15), "K1", "AAA", "BBB")
    times = ("23:00:00", Decimal(16), "02:00:00", None)
    assert facts_df.schema.simpleString() == FACTS.simpleString()
    assert (
        rows(facts_df) == [(*keys, *times, 0, Decimal(415), "401-500 miles", 1, 1)] * 2
    )


def test_dim_airport_prefers_origin_names_and_includes_destination_only_airports(spark):
    staging_df = make_staging_df(
        spark,
        make_flight(None),
        make_flight(2, origin=None, dest="AAA", destairportname="X: Other"),
    )
    assert rows(dim_airport(staging_df), "airport", "airportname") == [
        ("AAA", "AAA Field"),
        ("BBB", "BBB Field"),
    ]


def test_view_drops_orphan_facts_and_fans_out_on_duplicate_dimension_keys(spark, store):
    staging_df = make_staging_df(
        spark,
        make_flight(1),
        make_flight(2, airlinename="Kite K1: K1 (a note)"),
        make_flight(3, airline="K2"),
        make_flight(4, airline="K3", airlinename=None),
        make_flight(5, flightdate=20230229),
    )
    Star.derive(staging_df).save(store).publish()
    assert rows(spark.sql("SELECT transactionid FROM vw_flights")) == [
        ("1",),
        ("1",),
        ("2",),
        ("2",),
        ("3",),
    ]


@pytest.mark.parametrize(
    "keys", [["origstate", "dayname"], ["airline", "destcity", "nextdayarr"]]
)
def test_aggregating_before_joins_matches_view_metrics(spark, awkward_dir, keys):
    star = read_star(spark, awkward_dir)
    metrics = {
        "flights": "count(*)",
        "pct_delayed": "100 * avg(depdelaygt15)",
        "avg_distance": "avg(double(distance))",
    }
    expected_df = (
        star.view()
        .groupBy(*keys)
        .agg(*(F.expr(sql).alias(name) for name, sql in metrics.items()))
    )
    assert_same_rows(
        aggregate_metrics(star, *keys).select(*keys, *metrics), expected_df
    )


def test_duration_handles_midnight_rollover(spark):
    times = [(830, 1000), (2300, 200), (5, 5), (900, 859), (2400, 100)]
    facts_df = fact_flights(
        make_staging_df(
            spark,
            *(
                make_flight(n, deptime=dep, arrtime=arr)
                for n, (dep, arr) in enumerate(times)
            )
        )
    )
    assert [row.duration_minutes for row in with_duration(facts_df).collect()] == [
        90,
        180,
        0,
        1439,
        None,
    ]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_utc_conversion_handles_dst_transitions(spark, configure, session_zone):
    configure({"spark.sql.session.timeZone": session_zone})
    cases = [
        ("America/New_York", 20230115, 830, datetime(2023, 1, 15, 13, 30)),
        ("America/New_York", 20230312, 230, datetime(2023, 3, 12, 7, 30)),
        ("America/New_York", 20231105, 130, datetime(2023, 11, 5, 5, 30)),
        ("HST", 20230615, 2000, datetime(2023, 6, 16, 6)),
        ("UTC", 20230615, 2400, None),
        *(
            (zone, 20230615, 830, None)
            for zone in ["PST", "+02:00", "Z", "Asia/Nowhere", "asia/tokyo", "", None]
        ),
    ]
    flights = [
        make_flight(n, origin=str(n), flightdate=day, deptime=time)
        for n, (_, day, time, _) in enumerate(cases)
    ]
    zones_df = make_df(
        spark,
        ({"airport": str(n), "tz_name": case[0]} for n, case in enumerate(cases)),
        AIRPORT_ZONES,
    )
    actual = rows(
        with_utc_times(fact_flights(make_staging_df(spark, *flights)), zones_df),
        "transactionid",
        "dep_utc",
    )
    assert dict(actual) == {str(n): case[-1] for n, case in enumerate(cases)}


def test_dimension_upserts_are_idempotent(spark, store):
    staging_df = make_staging_df(spark, make_flight())
    store.replace(DIM_AIRLINE, dim_airline(staging_df))
    store.replace(DIM_AIRPORT, dim_airport(staging_df))
    deliveries_df = make_deliveries_df(
        spark,
        make_delivery(
            1, None, airlinename="Renamed: K1", origairportname="X: As Origin"
        ),
        make_delivery(2, 5, airlinename=None, origin="CCC", dest="AAA"),
    )
    first_run = ("updated", ["updated", "unchanged", "inserted"])
    second_run = ("unchanged", ["unchanged"] * 3)
    for airline_action, airport_actions in (first_run, second_run):
        assert rows(changes.upsert_airlines(store, deliveries_df), "action") == [
            (airline_action,)
        ]
        assert [
            row[-1] for row in rows(changes.upsert_airports(store, deliveries_df))
        ] == airport_actions
        assert rows(store.read(DIM_AIRLINE)) == [("K1", "Renamed", None)]
        assert rows(store.read(DIM_AIRPORT), "airportname") == [
            ("As Origin",),
            ("BBB Field",),
            ("CCC Field",),
        ]
