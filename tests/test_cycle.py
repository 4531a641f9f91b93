"""Test the daily load cycle against a row-by-row Python reference implementation."""

from collections import defaultdict
from itertools import groupby
from operator import itemgetter

import pytest

from flightmart.inputs import read_input, read_staging
from flightmart.model.star import Star
from flightmart.plans import queries
from flightmart.plans.cycle import run_daily_loads
from flightmart.quality import gate
from flightmart.specs import spec_sql
from tests.builders import make_delivery, make_flight, write_tables
from tests.compare import rows, run_sql
from tests.failures import fail_after_commit

get_flight_codes = itemgetter("airlinecode", "originairportcode", "destairportcode")


def replay_load_cycles(data_dir):
    def run_spec(name):
        return run_sql(spec_sql(name), data_dir).to_pylist()

    def update_dimension_counts(row, update_count):
        airline, origin, destination = get_flight_codes(row)
        named_airline = airline if row["airlinename"] is not None else None
        for dimension, code in (
            (airlines, named_airline),
            (airports, origin),
            (airports, destination),
        ):
            if code is not None:
                dimension[code] = update_count(dimension[code])

    airlines = defaultdict(int)
    airports = defaultdict(int)
    for dimension, key in ((airlines, "airline"), (airports, "airport")):
        for row in run_spec(f"dim_{key}"):
            dimension[row[key]] += 1
    facts = [
        row for row in run_spec("cleaned_flights") if row["transactionid"] is not None
    ]
    seen_ids = {None, *(row["transactionid"] for row in facts)}
    calendar = {row["date"] for row in run_spec("flight_days")}
    held_dates = {
        row["load_date"] for row in run_spec("quality_gate") if row["load_held"]
    }
    deliveries = [
        row | {"load_date": row["delivered_at"].date()}
        for row in run_spec("cleaned_deliveries")
    ]

    log, week, accepted_this_week = [], None, []
    deliveries.sort(key=itemgetter("load_date", "receipt_id"))
    for load_date, batch in groupby(deliveries, itemgetter("load_date")):
        if load_date.isocalendar()[:2] != week:
            for row in accepted_this_week:
                update_dimension_counts(row, lambda _: 1)
            week = load_date.isocalendar()[:2]
            accepted_this_week = []
        batch, count_before = list(batch), len(facts)
        accepted = [] if load_date in held_dates else batch
        accepted_this_week += accepted
        for row in accepted:
            if row["transactionid"] not in seen_ids:
                seen_ids.add(row["transactionid"])
                facts.append(row)
                update_dimension_counts(row, lambda count: count or 1)
        dated_facts = [row for row in facts if row["day"]]
        calendar.update(row["day"] for row in dated_facts)
        view_count = sum(
            airlines[airline] * airports[origin] * airports[dest]
            for airline, origin, dest in map(get_flight_codes, dated_facts)
        )
        inserted_count = len(facts) - count_before
        day_count = (max(calendar) - min(calendar)).days + 1
        table_counts = (
            len(facts),
            sum(airlines.values()),
            sum(airports.values()),
            day_count,
            view_count,
        )
        load_counts = (
            len(batch),
            len(batch) - len(accepted),
            inserted_count,
            len(accepted) - inserted_count,
        )
        log.append(
            (
                load_date,
                *load_counts,
                *table_counts,
                max(row["day"] for row in dated_facts),
            )
        )
    return log


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_load_cycle_log_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert rows(queries.daily_load_cycle(spark, data_dir)) == replay_load_cycles(
        data_dir
    )


def test_daily_loads_are_idempotent_across_failures_and_reruns(spark, store, tmp_path):
    staging = [
        make_flight(1),
        make_flight(2, airlinename="Renamed: K1"),
        make_flight(3, airline="K2", airlinename=None),
    ]
    deliveries = [
        make_delivery(50, 4, day=2, airline="K3", airlinename=None),
        make_delivery(20, 5, day=3, deptime=2400),
        make_delivery(30, 4, day=4, airline="K2"),
        make_delivery(31, 5, day=4, airline="K3", dest="NEW", flightdate=20230701),
        make_delivery(40, 6, day=6, distance="?"),
    ]
    data_dir = write_tables(tmp_path, stg_flights=staging, flight_deliveries=deliveries)
    deliveries_df = read_input(spark, data_dir, "flight_deliveries")
    Star.derive(read_staging(spark, data_dir)).save(store)
    run_daily_loads(store, deliveries_df.filter("day(delivered_at) < 5"))
    with fail_after_commit():
        run_daily_loads(store, deliveries_df)
    for _ in range(2):
        log_df = run_daily_loads(store, deliveries_df)
        assert rows(log_df) == replay_load_cycles(data_dir)
    assert [row[1] for row in rows(log_df, "load_date", "view_rows")] == [4, 4, 6, 7]
    assert Star.read(store).view().count() == 7
    assert rows(store.read(gate.HELD), "receipt_id") == [(20,), (40,)]
