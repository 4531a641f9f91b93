"""Tests for physical plan properties that determine whether jobs scale to a large cluster."""

import io
import re
from contextlib import redirect_stdout
from datetime import date
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from flightmart.ingest.explore import preview_positional
from flightmart.inputs import read_facts, read_input, read_staging, read_star
from flightmart.model.dimensions import dim_airline, dim_airport
from flightmart.model.fact_table import replace_facts
from flightmart.model.facts import fact_flights
from flightmart.model.star import Star
from flightmart.operators.graph import extend_paths
from flightmart.plans import layout
from flightmart.quality.integrity import orphan_counts
from flightmart.schemas import FACT_FLIGHTS
from flightmart.sources.delimited import parse_records
from flightmart.sources.landing import read_lines
from flightmart.sources.scratch import materialize, create_scratch_store
from tests.builders import (
    make_flight,
    write_landing_file,
    make_landing_line,
    make_staging_df,
)
from tests.compare import assert_same_rows

# HotSpot interprets methods above this many bytes instead of compiling them.
JIT_METHOD_SIZE_LIMIT = 8000

# Lower the size thresholds so that Spark treats the test data as large tables.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@pytest.fixture(scope="module")
def star(spark, sample_dir):
    return Star.derive(read_staging(spark, sample_dir)).save(
        create_scratch_store(spark)
    )


def test_fact_load_avoids_shuffles_and_python_udfs(spark, tmp_path):
    facts_df = fact_flights(
        parse_records(
            read_lines(spark, write_landing_file(tmp_path, "a.gz", make_landing_line()))
        )
    )
    assert not re.search("Exchange|Python", get_query_plan(facts_df))


def test_codegen_methods_stay_below_jit_size_limit(spark, sample_dir):
    for df in (
        parse_records(read_input(spark, sample_dir, "flight_lines")),
        read_facts(spark, sample_dir),
    ):
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
                    ),
                )
            )
            < JIT_METHOD_SIZE_LIMIT
        )


def test_view_uses_broadcast_joins_without_shuffling_facts(star):
    plan = get_query_plan(star.view())
    assert plan.count("BroadcastHashJoin") == 4
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(("report", "most"), [(orphan_counts, 3)])
def test_report_stays_within_file_scan_limit(spark, sample_dir, report, most):
    result_df = report(read_star(spark, sample_dir))
    result_df.collect()
    assert (
        get_query_plan(result_df).partition("Initial Plan")[0].count("FileScan") <= most
    )


def test_extend_paths_distributes_skewed_hub_across_partitions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spokes_df = spark.range(1, 2001)
    inbound_df = spokes_df.selectExpr("id AS source", "0L AS target")
    outbound_df = spokes_df.selectExpr("0L AS source", "id AS target", "1 AS hops")
    paths_df = extend_paths(
        materialize(inbound_df),
        materialize(outbound_df),
        [],
        spark.sql("SELECT 0L AS via, 2000 AS links"),
    )
    rows_per_partition = [
        row["count"]
        for row in paths_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 2000**2 and max(rows_per_partition) < 0.6 * sum(
        rows_per_partition
    )


@pytest.mark.parametrize("dimension", [dim_airline, dim_airport])
def test_dimension_names_are_cleaned_after_aggregation(spark, sample_dir, dimension):
    plan = get_query_plan(dimension(read_staging(spark, sample_dir)), "formatted")
    assert plan.index(") Exchange") < plan.index("regexp_replace")


def test_preview_avoids_global_sort(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_query_plan(
        preview_positional(read_input(spark, sample_dir, "flight_lines"))
    )


def test_date_range_read_prunes_quarter_partitions(store, star):
    star.save(store, partitioned=True)
    # Corrupt the files in all other quarters so the read fails unless they are pruned.
    for path in Path(store.root, FACT_FLIGHTS).rglob("*.parquet"):
        if not re.search("year=2020/quarter=4|year=2021/quarter=1", str(path)):
            path.write_text("not Parquet")
    date_range = date(2020, 12, 21), date(2021, 3, 20)
    assert_same_rows(
        Star.read(store, date_range).facts,
        star.facts.filter(F.col("flightdate").between(*date_range)),
    )


def test_lookup_table_supports_predicate_pushdown_and_bloom_filters(store, star):
    plan = get_query_plan(
        layout.point_lookup(
            layout.write_lookup_table(store, star.facts), ["1", "2"], ["X5"]
        ),
        "formatted",
    )
    assert "In(transactionid, [1,2])" in plan
    assert "EqualTo(airline,X5)" in plan
    metadata_source = (
        f"parquet_metadata('{store.root}/{layout.FACT_LOOKUP}/*/*.parquet')"
    )
    bloom_filter_columns = duckdb.sql(
        f"SELECT DISTINCT path_in_schema FROM {metadata_source} WHERE bloom_filter_offset IS NOT NULL"
    )
    assert bloom_filter_columns.fetchall() == [("transactionid",)]


def test_clustering_distributes_duplicate_rows_across_files(spark, store, configure):
    replace_facts(store, fact_flights(make_staging_df(spark, *[make_flight()] * 4000)))
    configure(LARGE_TABLE_CONF)
    rows_per_file_df = (
        layout.cluster_by_date(store).groupBy("_metadata.file_name").count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 1500
