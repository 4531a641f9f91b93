"""Test the cleaning functions against known examples and Python reference calculations."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmart.functions import clock, dates, distance, flags, measures, names, text
from tests.builders import make_df


@pytest.fixture
def evaluate(spark):
    """Apply a column function to each input, given as a value or a tuple of values of one SQL type."""

    def run(function, inputs, sql_type):
        inputs = [value if isinstance(value, tuple) else (value,) for value in inputs]
        schema = StructType.fromDDL(
            ", ".join(f"c{i} {sql_type}" for i in range(len(inputs[0])))
        )
        df = make_df(
            spark, (dict(zip(schema.names, values)) for values in inputs), schema
        )
        return [
            row[0] for row in df.select(function(*map(F.col, schema.names))).collect()
        ]

    return run


@pytest.mark.parametrize(
    ("raw", "name", "notes"),
    [
        ("Red Kite Air Inc.: R1", "Red Kite Air Inc.", None),
        (
            "Red Kite: R1 (Summer only. Since 3/21.)",
            "Red Kite",
            "Summer only. Since 3/21.",
        ),
        ("Red Kite (1): 9E", "Red Kite", "1"),
        ("Blue (old) Sky: BS (new)", "BlueSky", "old"),
        ("Blue Sky: bs", "Blue Sky: bs", None),
        ("Blue: x: B1\nsecond line ()", "Blue: x", ""),
        ("  Blue (open\t", "Blue (open\t", None),
        ("Blue: B1", "Blue: B1", None),
        (None, None, None),
    ],
)
def test_cleans_airline_name_and_extracts_notes(evaluate, raw, name, notes):
    assert evaluate(names.clean_airline_name, [raw], "string") == [name]
    assert evaluate(names.extract_airline_notes, [raw], "string") == [notes]


def test_cleans_airport_name(evaluate):
    cases = {
        "ElmtonXY: Elm Field ": "Elm Field",
        "A: North: Field": "North: Field",
        ": A: B": ": A: B",
        None: None,
    }
    assert evaluate(names.clean_airport_name, cases, "string") == list(cases.values())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_flight_date_matches_python(evaluate, configure, ansi):
    def parse_date_reference(number):
        try:
            return (
                date(number // 10000, number // 100 % 100, number % 100)
                if number >= 10**7
                else None
            )
        except ValueError:
            return None

    configure({"spark.sql.ansi.enabled": ansi})
    years = [0, 202, 1000, 1582, 1900, 2000, 2023, 2024, 9999, 20230, -2023]
    numbers = [
        year * 10000 + month * 100 + day
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    assert evaluate(dates.parse_flight_date, numbers, "int") == [
        parse_date_reference(number) for number in numbers
    ]


def test_calendar_attributes_match_python(evaluate):
    days = [date(2019, 12, 20) + timedelta(days=n) for n in range(400)]
    actual = evaluate(
        lambda day: F.struct(
            *dates.calendar_attributes("c0").values(), dates.iso_year(day)
        ),
        days,
        "date",
    )
    for day, attributes in zip(days, actual):
        iso_year, week, weekday = day.isocalendar()
        date_parts = (day.year, (day.month + 2) // 3, day.month, f"{day:%b}", day.day)
        assert tuple(attributes) == (
            *date_parts,
            weekday % 7,
            f"{day:%a}",
            week,
            int(weekday > 5),
            iso_year,
        )


def test_parse_hhmm(evaluate):
    cases = {
        0: "00:00:00",
        5: "00:05:00",
        830: "08:30:00",
        2359: "23:59:00",
    } | dict.fromkeys([2400, 1260, -5, None])
    assert evaluate(clock.parse_hhmm, cases, "int") == list(cases.values())


def test_next_day_arrival_requires_two_valid_times(evaluate):
    cases = {
        (2300, 200): 1,
        (2359, 0): 1,
        (5, 5): 0,
        (830, 1945): 0,
        (2400, 100): 0,
        (900, -5): 0,
        (None, 900): 0,
    }
    assert evaluate(clock.next_day_arrival, cases, "int") == list(cases.values())


def test_log_timestamps_are_utc_regardless_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamps = [
        datetime(2025, 1, 31, 12),
        datetime(2025, 1, 31, 14, tzinfo=timezone(timedelta(hours=2))),
    ]
    assert (
        list(
            spark.range(1).select(*map(clock.log_timestamp_literal, timestamps)).first()
        )
        == [timestamps[0]] * 2
    )


@pytest.mark.parametrize(
    ("raw", "miles", "group"),
    [
        ("415 miles", "415", "401-500 miles"),
        ("0", "0", "0-100 miles"),
        ("100.495 miles", "100.50", "0-100 miles"),
        ("100.5 miles", "100.50", "101-200 miles"),
        ("1,200 miles", "1200", "1101-1200 miles"),
        ("3000", "3000", "2901-3000 miles"),
        ("3001", "3001", "3000+ miles"),
        ("-50 miles", "50", "0-100 miles"),
        (" 94 Mi.", "94", "0-100 miles"),
        ("999999999", None, "3000+ miles"),
        ("9" * 39, None, None),
        ("1.2.3", None, None),
        ("unknown", None, None),
    ],
)
def test_parses_and_buckets_distances(evaluate, raw, miles, group):
    assert evaluate(distance.parse_distance, [raw], "string") == [
        miles and Decimal(miles)
    ]
    assert evaluate(distance.distance_group, [raw], "string") == [group]


@pytest.mark.parametrize("width", [100, 500])
def test_integer_distances_fall_within_bucket_bounds(evaluate, width):
    labels = evaluate(
        lambda raw: distance.distance_group(raw, width), map(str, range(3001)), "string"
    )
    for miles, label in enumerate(labels):
        low, high = map(int, label.removesuffix(" miles").split("-"))
        assert low <= miles <= high <= low + width


def test_delay_flag_requires_more_than_15_minutes(evaluate):
    assert evaluate(flags.delay_flag, [15, 16, -10, None], "int") == [0, 1, 0, 0]


def test_percentages_round_half_up_without_double_rounding(evaluate):
    cases = {
        (1, 800): "0.13",
        (2, 3): "66.67",
        (7, 7): "100.00",
        (0, 9): "0.00",
        (5 * 10**8 - 1, 10**13): "0.00",
    }
    assert list(
        map(str, evaluate(measures.percent_two_places, cases, "bigint"))
    ) == list(cases.values())


def test_exact_ratio_sort_key_orders_ratios_beyond_double_precision(evaluate):
    large_count = 3 * 10**12
    ratios = [
        (large_count - 1, large_count),
        (large_count - 2, large_count - 1),
        (1, 3),
        (10**12, large_count),
        (0, 5),
        (5, 5),
    ]
    assert ratios[0][0] / ratios[0][1] == ratios[1][0] / ratios[1][1]
    sort_keys = dict(
        zip(ratios, evaluate(measures.exact_ratio_sort_key, ratios, "bigint"))
    )
    assert sorted(ratios, key=sort_keys.get) == sorted(
        ratios, key=lambda ratio: Fraction(*ratio)
    )
    assert sort_keys[1, 3] == sort_keys[10**12, large_count]


def test_ascii_lower_preserves_non_ascii_characters(evaluate):
    assert evaluate(text.ascii_lower, ["STG_ÉTÉ "], "string") == ["stg_ÉtÉ "]
