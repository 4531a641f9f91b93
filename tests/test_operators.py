"""Tests for the generic operators against brute-force reference implementations."""

from collections import Counter
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmart.operators.graph import shortest_path_lengths, pagerank
from flightmart.operators.history import index_by_month, join_as_of, scd2_history
from flightmart.operators.intervals import date_spine, with_overlaps
from flightmart.operators.merge import (
    merge_insert_missing,
    latest_per_key,
    earliest_per_key,
    scd1_upsert,
)
from flightmart.operators.ranking import with_share_rank
from tests.builders import make_df
from tests.compare import rows

few_examples = settings(max_examples=5, deadline=None, derandomize=True)


def table(spark, schema_ddl, records):
    schema = StructType.fromDDL(schema_ddl)
    return make_df(
        spark, (dict(zip(schema.names, record)) for record in records), schema
    )


def day(offset):
    """Return the date `offset` days after 1969-11-01, so tests cover negative and positive epoch days."""
    return date(1969, 11, 1) + timedelta(days=offset)


def test_insert_only_merge_is_idempotent(spark):
    source_df = table(spark, "key string, value int", [("a", 9), ("b", 2), ("b", 3)])
    merged_df = merge_insert_missing(
        table(spark, "key string, value int", [("a", 1)]), source_df, "key"
    )
    assert (
        rows(merged_df)
        == rows(merge_insert_missing(merged_df, source_df, "key"))
        == [("a", 1), ("b", 2), ("b", 3)]
    )


def test_scd1_upsert_reports_action_per_row(spark):
    schema_ddl = "key string, value int"
    target_df = table(
        spark,
        schema_ddl,
        [("a", None), ("b", 1), ("c", 1), ("c", 2), ("d", 1), ("d", 2)],
    )
    updates_df = table(
        spark, schema_ddl, [("a", None), ("b", None), ("c", 1), ("e", 5)]
    )
    assert rows(scd1_upsert(target_df, updates_df, "key")) == [
        ("a", None, "unchanged"),
        ("b", None, "updated"),
        ("c", 1, "updated"),
        ("d", 1, "unchanged"),
        ("d", 2, "unchanged"),
        ("e", 5, "inserted"),
    ]


def test_latest_and_earliest_per_key_preserve_nulls(spark):
    versions_df = table(
        spark,
        "key int, seen int, value string",
        [(1, 2, None), (1, 1, "old"), (None, 3, "x")],
    )
    assert rows(latest_per_key(versions_df, "key", "seen")) == [
        (None, 3, "x"),
        (1, 2, None),
    ]
    assert rows(earliest_per_key(versions_df, "key", "seen")) == [
        (None, 3, "x"),
        (1, 1, "old"),
    ]


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.sampled_from([4, 6, 10**6, 10**6 + 1])),
        min_size=20,
    )
)
def test_share_rank_matches_brute_force(spark, shares):
    ranked_df = with_share_rank(
        table(spark, "part bigint, whole bigint", shares),
        F.col("part"),
        F.col("whole"),
        "rank",
    )
    expected = [
        (*share, 1 + sum(Fraction(*other) > Fraction(*share) for other in shares))
        for share in shares
    ]
    assert rows(ranked_df) == sorted(expected)


def test_date_spine_covers_long_range_without_gaps(spark):
    start_date = date(1500, 1, 1)
    end_date = date(2030, 1, 1)
    spine_df = date_spine(
        table(spark, "day date", [(end_date,), (None,), (start_date,)]), F.col("day")
    )
    day_count = (end_date - start_date).days + 1
    summary_df = spine_df.selectExpr(
        "min(date)", "max(date)", "count(*)", "count(DISTINCT date)"
    )
    assert rows(summary_df) == [(start_date, end_date, day_count, day_count)]


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(0, 150), st.integers(0, 70)), min_size=15, max_size=40
    )
)
def test_overlaps_match_pairwise_comparison(spark, starts_and_lengths):
    spans = [
        set(range(start, start + length + 1)) for start, length in starts_and_lengths
    ]
    depth_by_day = Counter(offset for span in spans for offset in span)
    intervals = [
        (n, day(min(span)), day(max(span))) for n, span in enumerate(spans)
    ] + [(len(spans), None, None)]
    overlaps_df = with_overlaps(
        table(spark, "n int, lo date, hi date", intervals), "lo", "hi"
    )
    assert rows(overlaps_df, "n", "overlap_count", "max_depth") == [
        *(
            (
                n,
                sum(bool(span & other) for other in spans) - 1,
                max(map(depth_by_day.get, span)),
            )
            for n, span in enumerate(spans)
        ),
        (len(spans), 0, 0),
    ]


def test_scd2_history_uses_most_frequent_value_per_day(spark):
    records = [(0, "a", 1), (1, "a", 2), (1, "a", 2), (1, "b", 3), (5, "b", 1)]
    records += [(9, "b", 1), (9, None, 1), (10, None, 1), (20, "a", 1)]
    observations_df = table(
        spark,
        "key int, day date, name string, n int",
        [(1, day(d), name, n) for d, name, n in records],
    )
    assert rows(scd2_history(observations_df, "key", ["name"], "day", "n")) == [
        (1, 1, "a", day(0), day(5), False),
        (1, 2, "b", day(5), day(9), False),
        (1, 3, None, day(9), day(20), False),
        (1, 4, "a", day(20), None, True),
    ]


@few_examples
@given(st.sets(st.integers(5, 130), min_size=3, max_size=12))
def test_as_of_join_returns_effective_version_for_each_date(spark, change_days):
    observations_df = table(
        spark,
        "key int, day date, name int, n int",
        [(1, day(d), d, 1) for d in change_days],
    )
    monthly_index = index_by_month(
        scd2_history(observations_df, "key", ["name"], "day", "n")
    )
    events_df = table(
        spark,
        "code int, on date",
        [(1, None), *((1, day(d)) for d in range(140)), (2, day(139))],
    )
    joined_df = join_as_of(
        events_df, monthly_index, ("code", "key"), "on", {"since": "name"}
    )
    expected = [
        max((change_day for change_day in change_days if change_day <= d), default=None)
        for d in range(140)
    ]
    assert [since for _, _, since in rows(joined_df)] == [None, *expected, None]


def compute_shortest_path_lengths(edges):
    hops = {edge: 1 for edge in edges}
    nodes = {node for edge in edges for node in edge}
    for via in nodes:
        for a in nodes:
            for b in nodes:
                if (a, via) in hops and (via, b) in hops:
                    hops[a, b] = min(
                        hops.get((a, b), len(nodes)), hops[a, via] + hops[via, b]
                    )
    return [(a, b, count) for (a, b), count in sorted(hops.items()) if a != b]


def test_shortest_path_lengths_match_floyd_warshall(spark):
    rng = np.random.default_rng(1)
    graphs = {
        "chain": [(n, n + 1) for n in range(45)],
        "loop": [(1, 1)],
        "random": [tuple(edge) for edge in rng.integers(0, 30, (50, 2)).tolist()],
        "ring": [(n, (n + 1) % 25) for n in range(25)] + [(3, 11), (3, 11)],
    }
    edges_df = table(
        spark,
        "graph string, source int, target int",
        [(g, *edge) for g in graphs for edge in graphs[g]],
    )
    assert rows(shortest_path_lengths(edges_df, ["graph"])) == [
        (g, *path) for g in graphs for path in compute_shortest_path_lengths(graphs[g])
    ]


def solve_pagerank(edges, damping=0.85):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores))


@pytest.mark.parametrize(
    "links",
    [
        pytest.param([(0, n, n) for n in range(1, 30)], id="dead ends"),
        pytest.param(
            [
                (0, 1, 5),
                (1, 0, 1),
                (0, 2, 1),
                (2, 0, 9),
                (3, 4, 1),
                (4, 3, 1),
                (5, 3, 1),
                (5, 5, 2),
            ],
            id="islands",
        ),
    ],
)
def test_pagerank_matches_linear_system_solution(spark, links):
    scores = dict(
        rows(pagerank(table(spark, "source int, target int, weight bigint", links)))
    )
    assert scores == pytest.approx(solve_pagerank(links), rel=1e-8)


def test_pagerank_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="settled"):
        pagerank(
            table(
                spark, "source int, target int, weight bigint", [(0, 1, 1), (1, 2, 1)]
            ),
            max_steps=1,
        )
