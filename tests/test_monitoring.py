"""Test load and query monitoring on synthetic logs with hand-calculated expected metrics."""

from datetime import date, datetime, timedelta

from flightmart.monitoring import loads, statements
from flightmart.schemas import LOAD_LOG, QUERY_LOG
from tests.builders import make_df
from tests.compare import rows

NOON = datetime(2025, 1, 31, 12)
TICK = timedelta(microseconds=1)


def load_log(spark, *attempts):
    defaults = {
        "table_name": "stg_flights",
        "file_name": "a.gz",
        "loaded_at": NOON,
        "status": "loaded",
    }
    return make_df(
        spark,
        [defaults | {"load_id": n} | attempt for n, attempt in enumerate(attempts)],
        LOAD_LOG,
    )


def query_log(spark, *entries):
    defaults = {"user_name": "ann", "start_time": NOON, "status": "success"}
    return make_df(
        spark,
        [defaults | {"query_id": n} | entry for n, entry in enumerate(entries)],
        QUERY_LOG,
    )


def test_load_history_one_hour_window_has_inclusive_bounds(spark):
    timestamps = [
        NOON - timedelta(hours=1) - TICK,
        NOON - timedelta(hours=1),
        NOON,
        NOON + TICK,
    ]
    log_df = load_log(
        spark,
        *({"loaded_at": timestamp} for timestamp in timestamps),
        {"table_name": "other"},
    )
    assert rows(loads.load_history(log_df, "STG_Flights", NOON), "load_id") == [
        (1,),
        (2,),
    ]


def test_success_rate_must_strictly_exceed_target(spark):
    log_df = load_log(
        spark,
        {"table_name": "a", "rows_parsed": 100, "rows_loaded": 95},
        {"table_name": "b", "rows_parsed": 1000, "rows_loaded": 951},
        {"table_name": "B", "status": "aborted"},
        {"table_name": "c", "status": "failed"},
    )
    actual = rows(
        loads.daily_load_monitor(log_df),
        "table_name",
        "failed_attempts",
        "success_rate",
        "meets_target",
    )
    assert actual == [("a", 0, 95, False), ("b", 1, 95.1, True), ("c", 1, None, False)]


def test_storage_growth_excludes_failed_loads_and_has_null_initial_rate(spark):
    log_df = load_log(
        spark,
        {"loaded_at": datetime(2024, 11, 30), "rows_loaded": 200, "file_bytes": 7},
        {"status": "partial", "rows_loaded": 50},
        {"status": "failed", "rows_loaded": 999, "file_bytes": 999},
    )
    assert rows(
        loads.storage_growth(log_df), "total_rows", "total_bytes", "growth_pct"
    ) == [(200, 7, None), (250, 7, 25)]


def test_error_summary_groups_by_normalized_message(spark):
    messages = [
        "field 7 can't be 'x'",
        "field 12 can't be 'n/a'",
        "too long: 1|a\n|b",
        "too long: c",
        "near «ñ»",
        None,
    ]
    summary_df = loads.load_error_summary(
        load_log(spark, *({"first_error": message} for message in messages))
    )
    assert rows(summary_df, "error_kind", "attempts") == [
        ("field # can't be #", 2),
        ("near #", 1),
        ("too long: #", 2),
    ]


def test_search_recent_orders_by_start_time_then_query_id_descending(spark):
    texts = ["from VW_Flights", "x\nvw flights", "vwflights", None, "vw_flights"]
    older_entry = {"query_text": "vw_flights", "start_time": NOON - TICK}
    log_df = query_log(spark, *({"query_text": text} for text in texts), older_entry)
    assert [
        row.query_id for row in statements.search_recent(log_df, top=3).collect()
    ] == [4, 1, 0]


def test_weekly_slowest_query_is_null_without_durations_and_breaks_ties_by_lowest_id(
    spark,
):
    monday = datetime(2025, 1, 27)
    log_df = query_log(
        spark,
        {"start_time": monday - TICK, "user_name": None, "status": "failed"},
        *(
            {"start_time": monday, "elapsed_ms": elapsed, "query_text": "vw_flights"}
            for elapsed in (3, 9, 9, None)
        ),
    )
    assert rows(statements.weekly_query_review(log_df)) == [
        (date(2025, 1, 20), False, 1, 1, 0, None, None, None, 0),
        (date(2025, 1, 27), True, 4, 0, 1, 7, 9, 2, 0),
    ]


def test_costly_statements_groups_queries_differing_only_in_literals(spark):
    elapsed_by_query = {
        "SELECT a FROM t2 WHERE b IN (1, 2.5)": 4,
        "select a\n from t2 where b in ('it''s')": 4,
        "z": 5,
        "y": 5,
    }
    log_df = query_log(
        spark,
        *(
            {"query_text": text, "elapsed_ms": elapsed}
            for text, elapsed in elapsed_by_query.items()
        ),
    )
    actual = rows(
        statements.costly_statements(log_df, top=2),
        "position",
        "statement",
        "runs",
        "total_elapsed_ms",
    )
    assert actual == [(1, "select a from t2 where b in (?)", 2, 8), (2, "y", 1, 5)]
