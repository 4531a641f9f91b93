"""Test analytics that cannot be expressed in SQL against brute-force results or holdout data."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flightmart.analytics import delay_risk, queries
from flightmart.analytics.chains import delay_chains
from flightmart.analytics.connections import connection_reliability
from flightmart.analytics.demand import forecast_departures
from flightmart.inputs import input_path, read_facts, read_staging
from flightmart.model.facts import fact_flights
from flightmart.specs import spec_sql
from tests.builders import make_flight, make_staging_df, write_tables
from tests.compare import (
    assert_matches_spec,
    assert_same_rows,
    assert_same_table,
    rows,
    run_sql,
)
from tests.test_operators import solve_pagerank

NEW_YEAR = date(2024, 1, 1)

# Holdout flights, with the historical delay rate for their airline and departure hour as a baseline.
HOLDOUT_SQL = f"""
    WITH eligible AS (
        SELECT transactionid, day, airlinecode, crsdeptime // 100 AS hour, (depdelay > 15)::INT AS delayed
        FROM ({spec_sql("cleaned_flights")})
        WHERE transactionid IS NOT NULL AND depdelay IS NOT NULL AND day IS NOT NULL AND cancelled IS NOT TRUE
    )
    SELECT transactionid, day AS flightdate, delayed, coalesce(
        avg(delayed) FILTER (day < '{NEW_YEAR}') OVER (PARTITION BY airlinecode, hour),
        avg(delayed) FILTER (day < '{NEW_YEAR}') OVER ()) AS probability
    FROM eligible QUALIFY day >= '{NEW_YEAR}'
"""

MONTHLY_DEPARTURES_SQL = f"""
    SELECT origairport, make_date(2024, month, 1) AS month_start,
        count(*) FILTER (date_trunc('month', flightdate) = make_date(2024, month, 1)) AS actual_flights,
        count(*) FILTER (date_trunc('month', flightdate) = make_date(2023, month, 1)) AS last_year_flights
    FROM (SELECT *, unnest(range(1, 13)) AS month FROM ({spec_sql("fact_flights")}))
    WHERE origairport IS NOT NULL
    GROUP BY origairport, month HAVING min(flightdate) < '{NEW_YEAR}'
"""


def test_delay_chains_detects_propagated_delay(spark):
    legs = [("A", "B", 0, 0), ("B", "C", 0, 20), ("C", "D", 25, 16), ("D", "E", 30, 15)]
    legs += [("E", "F", 40, 40), ("X", "A", 40, 0)]
    flights = [
        make_flight(
            n,
            origin=origin,
            dest=dest,
            crsdeptime=100 * n,
            depdelay=dep_delay,
            arrdelay=arr_delay,
        )
        for n, (origin, dest, dep_delay, arr_delay) in enumerate(legs)
    ]
    assert rows(delay_chains(make_staging_df(spark, *flights, *flights))) == [
        ("T1", date(2023, 6, 15), 2, "B", 3, 55)
    ]


def test_delay_chains_matches_spec_on_skewed_data(spark, tmp_path):
    rng = random.Random(5)
    flights = [
        make_flight(
            n,
            origin=rng.choice("AAAB"),
            dest=rng.choice("AAAB"),
            tailnum=rng.choice(["HOT", f"T{n % 50}"]),
            crsdeptime=rng.randrange(60),
            depdelay=rng.choice([None, *range(14, 40)]),
            arrdelay=rng.choice([None, *range(14, 40)]),
        )
        for n in range(900)
    ]
    data_dir = write_tables(tmp_path, stg_flights=flights)
    assert_matches_spec(
        delay_chains(read_staging(spark, data_dir), legs_per_task=100),
        "delay_chains",
        data_dir,
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_hub_centrality_matches_reference_pagerank(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    from_clause = f"FROM ({spec_sql('fact_flights')}) WHERE cancelled = 0 AND origairport <> destairport"
    routes = run_sql(
        f"SELECT origairport, destairport, count(*) {from_clause} GROUP BY ALL",
        data_dir,
    )
    edges = [tuple(route.values()) for route in routes.to_pylist()]
    actual = queries.hub_centrality(spark, data_dir).collect()
    assert {row.airport: row.score for row in actual} == pytest.approx(
        solve_pagerank(edges), rel=1e-8
    )
    for row in actual:
        assert row.departures == sum(
            flights for origin, _, flights in edges if origin == row.airport
        )
        assert row.arrivals == sum(
            flights for _, destination, flights in edges if destination == row.airport
        )


def compute_roc_auc(predictions):
    is_delayed = predictions.delayed == 1
    return (
        predictions.probability.rank()[is_delayed].mean() - (is_delayed.sum() + 1) / 2
    ) / (~is_delayed).sum()


def compute_brier_score(predictions):
    return ((predictions.probability - predictions.delayed) ** 2).mean()


def make_mostly_delayed_flights(flightdate, count):
    return [
        make_flight(
            n,
            airline="Q1",
            origin="QXH",
            flightdate=flightdate,
            depdelay=60 * (n % 10 > 0),
        )
        for n in range(count)
    ]


@pytest.mark.parametrize("copies", [0, 10_000])
def test_risk_model_beats_airline_hour_baseline_despite_duplicates(
    spark, sample_dir, copies
):
    duplicates_df = make_staging_df(
        spark, *[make_flight(airline="Q1", origin="QXH", depdelay=60)] * copies
    )
    predictions = delay_risk.backtest(
        read_staging(spark, sample_dir).union(duplicates_df), NEW_YEAR
    ).toPandas()
    baseline = run_sql(HOLDOUT_SQL, sample_dir).to_pandas()
    assert len(predictions) == len(baseline)
    assert compute_roc_auc(predictions) > compute_roc_auc(baseline)
    assert compute_brier_score(predictions) < compute_brier_score(baseline)


def test_risk_model_does_not_downweight_high_volume_service(
    spark, sample_dir, tmp_path
):
    sample = pq.read_table(input_path(sample_dir, "stg_flights")).to_pylist()
    data_dir = write_tables(
        tmp_path,
        stg_flights=sample
        + make_mostly_delayed_flights(20230615, 3000)
        + make_mostly_delayed_flights(20240613, 1000),
    )
    predictions = delay_risk.backtest(
        read_staging(spark, data_dir), NEW_YEAR
    ).toPandas()
    baseline = run_sql(HOLDOUT_SQL, data_dir).to_pandas()
    assert predictions.probability[
        predictions.transactionid < 1000
    ].mean() == pytest.approx(0.9, abs=0.01)
    assert compute_roc_auc(predictions) > compute_roc_auc(baseline)
    assert compute_brier_score(predictions) < compute_brier_score(baseline)


def test_risk_model_scores_edge_cases_without_label_leakage(spark, awkward_dir):
    staging_df = read_staging(spark, awkward_dir)
    predictions_df = delay_risk.backtest(staging_df, NEW_YEAR)
    in_range_df = predictions_df.where("probability BETWEEN 0 AND 1").drop(
        "probability"
    )
    assert_same_table(
        in_range_df.toArrow(),
        run_sql(HOLDOUT_SQL, awkward_dir).drop_columns("probability"),
    )

    delayed_holdout_df = staging_df.withColumn(
        "depdelay", F.expr("IF(flightdate >= 20240101, depdelay + 1000, depdelay)")
    )
    assert_same_rows(
        delay_risk.backtest(delayed_holdout_df, NEW_YEAR).drop("delayed"),
        predictions_df.drop("delayed"),
    )


def test_risk_model_predicts_one_half_without_training_data(spark):
    (prediction,) = delay_risk.backtest(
        make_staging_df(spark, make_flight(flightdate=20240301)), NEW_YEAR
    ).collect()
    assert prediction.probability == pytest.approx(0.5)


def compute_error_vs_seasonal_baseline(facts_df):
    error_ratio_sql = "sum(abs(forecast_flights - actual_flights)) / sum(abs(last_year_flights - actual_flights))"
    return (
        forecast_departures(facts_df, NEW_YEAR).selectExpr(error_ratio_sql).first()[0]
    )


@pytest.mark.parametrize("copies", [0, 400, 10_000])
def test_forecast_beats_seasonal_baseline_despite_duplicates(spark, sample_dir, copies):
    duplicates_df = fact_flights(
        make_staging_df(spark, *[make_flight(flightdate=20220615)] * copies)
    )
    assert (
        compute_error_vs_seasonal_baseline(
            read_facts(spark, sample_dir).union(duplicates_df)
        )
        < 0.9
    )


@pytest.mark.parametrize("since", [date(2021, 1, 1), date(2023, 9, 1)])
def test_forecast_distinguishes_level_shift_from_trend(spark, sample_dir, since):
    facts_df = read_facts(spark, sample_dir)
    assert (
        compute_error_vs_seasonal_baseline(
            facts_df.union(facts_df.where(F.col("flightdate") >= since))
        )
        < 0.95
    )


def test_forecast_uses_history_regardless_of_age(spark):
    def forecast_inactive_airport(first_year):
        days = [
            year * 10_000 + month * 100 + 1
            for year in (first_year, 2023)
            for month in range(1, 13)
        ]
        flights = [make_flight(flightdate=day) for day in days] + [
            make_flight(flightdate=days[0], origin="OLD")
        ]
        forecast_df = forecast_departures(
            fact_flights(make_staging_df(spark, *flights)), NEW_YEAR
        )
        return (
            forecast_df.where("origairport = 'OLD'")
            .agg(F.sum("forecast_flights"))
            .first()[0]
        )

    assert forecast_inactive_airport(2005) == pytest.approx(
        forecast_inactive_airport(2021), rel=0.05
    )
    assert forecast_inactive_airport(2005) > 0.1


def test_connection_reliability_returns_expected_counts(spark):
    def make_leg(origin, dest, dep_time, arr_time=1200, day=20240101, **overrides):
        return make_flight(
            origin=origin,
            dest=dest,
            crsdeptime=dep_time,
            crsarrtime=arr_time,
            flightdate=day,
            **overrides,
        )

    inbound = [
        make_leg("A", "HUB", 2200, 2350, 20231231, arrdelay=10),
        make_leg("B", "HUB", 2300, 10, 20231231, diverted=True),
    ]
    outbound = [
        make_leg("HUB", "C", 19),
        make_leg("HUB", "C", 20, depdelay=9),
        make_leg("HUB", "C", 20, depdelay=10),
    ]
    outbound += [
        make_leg("HUB", "A", 100),
        make_leg("HUB", "C", 250, cancelled=True),
        make_leg("HUB", "C", 251),
    ]
    actual_df = connection_reliability(
        make_staging_df(
            spark, *inbound, *outbound, make_leg("HUB", "C", 100, airline="K2")
        )
    )
    assert rows(actual_df) == [("HUB", "K1", 2023, 6, 4, 1)]


def test_connection_reliability_avoids_join_explosion_at_busy_hub(spark):
    inbound_df = make_staging_df(spark, make_flight(dest="HUB", arrdelay=45))
    outbound_df = make_staging_df(
        spark, make_flight(origin="HUB", crsdeptime=1100, crsarrtime=1300)
    )
    skewed_df = inbound_df.union(outbound_df).selectExpr(
        "*", "explode(sequence(1, 200000))"
    )
    assert rows(connection_reliability(skewed_df)) == [
        ("HUB", "K1", 2023, 200_000**2, 0, 200_000**2)
    ]


def test_forecast_covers_known_airports_without_data_leakage(spark, awkward_dir):
    facts_df = read_facts(spark, awkward_dir)
    forecast_df = forecast_departures(facts_df, NEW_YEAR)
    in_range_df = forecast_df.where("forecast_flights BETWEEN 0 AND 1e6").drop(
        "forecast_flights"
    )
    assert_same_table(
        in_range_df.toArrow(), run_sql(MONTHLY_DEPARTURES_SQL, awkward_dir)
    )
    history_only_forecast_df = forecast_departures(
        facts_df.where(F.col("flightdate") < NEW_YEAR), NEW_YEAR
    )
    assert_same_rows(
        history_only_forecast_df.drop("actual_flights"),
        forecast_df.drop("actual_flights"),
    )


def test_forecast_captures_seasonality_openings_and_closures(spark):
    dates_df = spark.sql(
        "SELECT explode(sequence(DATE '2021-01-01', DATE '2024-12-31')) AS flightdate"
    )
    daily_flights_sql = """
        'HUB', 200,
        'SKI', IF(month(flightdate) < 4, 8, 0),
        'NEW', IF(year(flightdate) > 2022, 5, 0),
        'SHUT', IF(year(flightdate) < 2023, 5, 0)
    """
    schedule_df = dates_df.selectExpr(
        "*", f"stack(4, {daily_flights_sql}) AS (origairport, n)"
    )
    facts_df = schedule_df.selectExpr("*", "explode(array_repeat(0, n))")
    for row in forecast_departures(facts_df, NEW_YEAR).collect():
        assert row.forecast_flights == pytest.approx(
            row.actual_flights, rel=0.05, abs=5
        ), row


@pytest.mark.parametrize(
    "query",
    [queries.hub_centrality, queries.delay_risk_model, queries.airport_demand_forecast],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
