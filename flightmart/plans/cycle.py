"""Daily load cycle: apply the quality gate, insert new flights, upsert dimensions weekly and log row counts."""

from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.concurrency import run_concurrently
from flightmart.functions.measures import sum_or_zero
from flightmart.model.changes import upsert_airlines, upsert_airports
from flightmart.model.facts import fact_flights
from flightmart.model.star import Star
from flightmart.operators.reshape import union_all
from flightmart.plans.increment import extend_star, stage_new_flights
from flightmart.quality import gate
from flightmart.sources.scratch import materialize, scratch_scope
from flightmart.sources.store import Store

RUN_LOG = "daily_runs"


def run_daily_loads(store: Store, deliveries: DataFrame) -> DataFrame:
    """Load all unprocessed delivery dates into the stored star schema and return the run log.

    Quarantined loads add no rows. Each week's accepted rows are upserted into the dimensions before the next
    week's first load. Dates within a week are otherwise independent, so pending dates are processed in weekly
    batches, each committed atomically with its log rows. An interrupted run is safe to restart.
    """
    load_date = F.to_date("delivered_at")
    processed_dates = (
        _collect_dates(store.read(RUN_LOG), F.col("load_date"))
        if RUN_LOG in store
        else set()
    )
    pending_dates = sorted(_collect_dates(deliveries, load_date) - processed_dates)
    if pending_dates or RUN_LOG not in store:
        gate_results = gate.quality_gate(
            store, deliveries.filter(load_date.isin(pending_dates))
        )
        weekly_batches = [
            list(days) for _, days in groupby(pending_dates, _week_start)
        ] or [[]]
        for days in weekly_batches:
            with scratch_scope(), store.edit() as draft:
                if processed_dates and _week_start(max(processed_dates)) < _week_start(
                    days[0]
                ):
                    _update_dimensions(draft, _week_start(max(processed_dates)))
                draft.append(RUN_LOG, _load_days(draft, days, gate_results))
            processed_dates.update(days)
    return store.read(RUN_LOG)


def _collect_dates(df: DataFrame, day: Column) -> set[date]:
    return set(df.agg(F.collect_set(day)).first()[0])


def _week_start(day: date) -> date:
    return day - timedelta(days=day.weekday())


def _update_dimensions(draft: Store, week_start: date) -> None:
    accepted = draft.read(gate.ACCEPTED).filter(
        F.col("load_date").between(week_start, week_start + timedelta(days=6))
    )
    run_concurrently(
        draft.spark,
        lambda: upsert_airlines(draft, accepted),
        lambda: upsert_airports(draft, accepted),
    )


def _load_days(draft: Store, days: list[date], gate_results: DataFrame) -> DataFrame:
    """Insert new flights for the given load dates and return their run log rows."""
    in_batch = F.col("load_date").isin(days)
    delivery_order = F.struct("load_date", "receipt_id")
    before = Star.read(draft)
    flights = stage_new_flights(
        draft, draft.read(gate.ACCEPTED).filter(in_batch), delivery_order
    )
    after = extend_star(draft, flights, delivery_order)
    loads = gate_results.filter(
        in_batch & (F.col("column_name") == gate.GATED_COLUMNS[0])
    )
    loads = loads.select(
        "load_date",
        "total_rows",
        F.when(F.col("load_held"), F.col("total_rows")).alias("held_rows"),
    )
    return _running_counts(
        union_all(
            [
                loads,
                *_daily_row_increments(
                    before, after, fact_flights(flights, "load_date")
                ),
            ]
        )
    )


def _daily_row_increments(
    before: Star, after: Star, new_facts: DataFrame
) -> list[DataFrame]:
    """Return row count increments by ``load_date`` for each table and the view. Existing rows have a null date.

    A view row is counted from the date on which its fact, airline and both airport rows are all present.
    """
    fact_stats = materialize(
        union_all([before.facts, new_facts])
        .groupBy("load_date", "airline", "origairport", "destairport")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count("flightdate").alias("view_rows"),
            F.min("flightdate").alias("first_day"),
            F.max("flightdate").alias("last_day"),
        )
    )
    first_seen = F.col("seen.load_date").alias("since")
    airlines = after.airlines.select("airline", first_seen)
    airports = after.airports.select("airport", first_seen)
    view_stats = fact_stats
    for join_key, dimension in (
        ("airline", airlines),
        ("origairport", airports),
        ("destairport", airports),
    ):
        view_stats = view_stats.join(dimension.toDF(join_key, "since"), join_key)
        view_stats = view_stats.withColumn(
            "load_date", F.greatest("load_date", "since")
        ).drop("since")
    return [
        fact_stats.selectExpr(
            "load_date",
            "fact_rows",
            "first_day",
            "last_day",
            "last_day AS latest_flightdate",
        ),
        airlines.selectExpr("since AS load_date", "1 AS airline_rows"),
        airports.selectExpr("since AS load_date", "1 AS airport_rows"),
        before.calendar.selectExpr("date AS first_day", "date AS last_day"),
        view_stats.select("load_date", "view_rows"),
    ]


def _running_counts(increments: DataFrame) -> DataFrame:
    """Compute running totals. The unpartitioned window holds at most seven daily rows plus a baseline row."""
    count_columns = [
        "total_rows",
        "held_rows",
        "fact_rows",
        "airline_rows",
        "airport_rows",
        "view_rows",
    ]
    date_aggs = {"first_day": F.min, "last_day": F.max, "latest_flightdate": F.max}
    daily = increments.groupBy("load_date").agg(
        *(sum_or_zero(column).alias(column) for column in count_columns),
        *(agg_fn(column).alias(column) for column, agg_fn in date_aggs.items()),
    )
    window = Window.orderBy("load_date")
    first_day, last_day, latest_flight_date = (
        agg_fn(column).over(window) for column, agg_fn in date_aggs.items()
    )
    return daily.select(
        "load_date",
        "total_rows",
        "held_rows",
        F.col("fact_rows").alias("inserted_rows"),
        F.expr("total_rows - held_rows - fact_rows").alias("ignored_rows"),
        *(
            F.sum(column).over(window).alias(column)
            for column in ("fact_rows", "airline_rows", "airport_rows")
        ),
        F.zeroifnull(F.datediff(last_day, first_day) + 1)
        .cast("long")
        .alias("calendar_rows"),
        F.sum("view_rows").over(window).alias("view_rows"),
        latest_flight_date.alias("latest_flightdate"),
    ).dropna(subset="load_date")
