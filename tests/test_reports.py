"""Tests for report thresholds and ties, which generated data rarely covers."""

from datetime import date

import pytest

from flightmart.model.star import Star
from flightmart.reports import airports, distances
from tests.builders import make_flight, make_staging_df
from tests.compare import rows


@pytest.fixture(scope="module")
def star(spark):
    def make_departures(code, on_time_count, delayed_count, cancelled_count, distance):
        on_time = make_flight(airline=code, origin=code, distance=distance)
        delayed = on_time | {"depdelay": 20}
        cancelled = on_time | {"cancelled": True}
        return (
            [on_time] * on_time_count
            + [delayed] * delayed_count
            + [cancelled] * cancelled_count
        )

    flights = [
        *make_departures("A", 68, 34, 0, "1500"),
        *make_departures("B", 136, 68, 51, "1501"),
        *make_departures("C", 101, 0, 1, "1500"),
        *make_departures("D", 0, 100, 25, "?"),
        *make_departures("E", 0, 0, 9, "?"),
    ]
    return Star.derive(make_staging_df(spark, *flights))


def test_equal_delay_rates_share_rank_and_skip_next_rank(star):
    assert rows(airports.airport_delay_ranking(star), "origairport", "delay_rank") == [
        ("A", 1),
        ("B", 1),
        ("C", 3),
    ]


def test_hub_selection_breaks_ties_by_lowest_airport_code(star):
    airport_classes = rows(
        airports.hub_vs_spoke(star, hubs=3), "airport_class", "airports", "pct_delayed"
    )
    assert airport_classes == [
        ("hub", 3, pytest.approx(100 * 202 / 482)),
        ("spoke", 2, 0),
    ]


def test_delay_by_distance_sorts_null_delay_first(spark):
    star = Star.derive(
        make_staging_df(
            spark, make_flight(depdelay=90), make_flight(distance="999", depdelay=None)
        )
    )
    assert [row.avg_delay for row in distances.delay_by_distance(star).collect()] == [
        None,
        90,
    ]


def test_peak_hours_use_earliest_tie_and_roll_overnight_arrival_into_next_year(spark):
    flights = [
        *(make_flight(deptime=dep_time) for dep_time in (900, 959, 800, 859)),
        make_flight(cancelled=True),
    ]
    red_eye = make_flight(flightdate=20231231, deptime=2330, arrtime=30)
    assert rows(
        airports.airport_peak_hours(
            Star.derive(make_staging_df(spark, *flights, red_eye))
        )
    ) == [
        ("AAA", 2023, 5, 3, date(2023, 6, 15), 8, 2),
        ("BBB", 2023, 4, 1, date(2023, 6, 15), 10, 4),
        ("BBB", 2024, 1, 1, date(2024, 1, 1), 0, 1),
    ]
