"""Test landing file handling and the staging load. The malformed lines are synthetic."""

import csv
import gzip
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession

from flightmart.ingest import explore, queries
from flightmart.ingest.load import LOAD_HISTORY_TABLE, QUARANTINE_TABLE, load_staging
from flightmart.inputs import read_input, restore_landing_folder
from flightmart.monitoring.loads import load_history
from flightmart.schemas import STAGING, STG_FLIGHTS
from flightmart.sources import landing, listing
from flightmart.sources.delimited import parse_records
from tests.builders import (
    HEADER,
    make_archive_df,
    make_flight,
    write_landing_file,
    make_landing_line,
)
from tests.compare import (
    assert_matches_spec,
    assert_same_rows,
    assert_same_table,
    rows,
    run_sql,
)
from tests.failures import fail_first_task_attempt

ACCEPTED_CASES = [
    ("tailnum", '"a|b"', "a|b"),
    ("tailnum", '"say ""hi"""', 'say "hi"'),
    ("tailnum", 'a""b', 'a""b'),
    ("tailnum", ' "a" ', ' "a" '),
    ("tailnum", '"a\\"', "a\\"),
    ("tailnum", '""', None),
    ("tailnum", '"' + 'x""' * 100_000 + '"', 'x"' * 100_000),
    ("depdelay", "15.5", 16),
    ("depdelay", "-15.5", -16),
    ("depdelay", '"+007"', 7),
    ("depdelay", "9999.49", 9999),
    ("depdelay", "", None),
    ("cancelled", "yEs", True),
    ("cancelled", '"F"', False),
]

REJECTED_CASES = [
    ("", ("bad_shape", None, None)),
    (make_landing_line() + "|", ("bad_shape", None, None)),
    (make_landing_line() + '|"', ("bad_shape", None, None)),
    (make_landing_line(tailnum='"open'), ("bad_shape", None, None)),
    (make_landing_line(tailnum='"a"b'), ("bad_shape", None, None)),
    (make_landing_line(depdelay="1e2"), ("bad_number", "depdelay", "1e2")),
    (make_landing_line(depdelay=" 5"), ("bad_number", "depdelay", " 5")),
    (make_landing_line(depdelay="5."), ("bad_number", "depdelay", "5.")),
    (make_landing_line(depdelay="9999.5"), ("out_of_range", "depdelay", "9999.5")),
    (
        make_landing_line(crselapsedtime='"1000"'),
        ("out_of_range", "crselapsedtime", "1000"),
    ),
    (make_landing_line(diverted="maybe"), ("bad_boolean", "diverted", "maybe")),
    (
        make_landing_line(cancelled="2", flightnum="", deptime="x"),
        ("bad_number", "deptime", "x"),
    ),
    (HEADER, ("bad_number", "transactionid", "TRANSACTIONID")),
]


def parse_lines(spark, lines):
    return parse_records(make_archive_df(spark, {"a.gz": lines})).collect()


def test_parses_valid_field_formats(spark):
    records = parse_lines(
        spark,
        [make_landing_line(**{column: text}) for column, text, _ in ACCEPTED_CASES],
    )
    for record, (column, _, value) in zip(records, ACCEPTED_CASES, strict=True):
        assert (record.reason, record[column]) == (None, value)


def test_rejected_lines_report_leftmost_error(spark):
    records = parse_lines(spark, [text for text, _ in REJECTED_CASES])
    assert [
        (record.reason, record.column_name, record.bad_value) for record in records
    ] == [error for _, error in REJECTED_CASES]


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(st.text('a"|\\ é', max_size=6), min_size=20),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_writer_output_round_trips(spark, texts, quoting):
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter="|", quoting=quoting)
    writer.writerows(
        make_flight(tailnum=text, distance=text).values() for text in texts
    )
    records = parse_lines(spark, buffer.getvalue().splitlines())
    for record, text in zip(records, texts, strict=True):
        assert (record.reason, record.tailnum, record.distance) == (
            None,
            text or None,
            text or None,
        )


def split_fields_reference(line):
    """Split a line into fields one character at a time, returning None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == "|" and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain" if state == "start" else state
    return None if state == "quoted" else fields


def test_parser_matches_reference_on_random_quotes_and_delimiters(spark):
    rng = random.Random(11)
    fuzzed_columns = ["airlinename", "tailnum", "distance"]

    def generate_field():
        return "".join(rng.choices('"|a', weights=[5, 1, 3], k=rng.randrange(6)))

    lines = [
        make_landing_line(**{column: generate_field() for column in fuzzed_columns})
        for _ in range(5000)
    ]
    for record, line in zip(parse_lines(spark, lines), lines, strict=True):
        fields = split_fields_reference(line)
        if fields is None or len(fields) != len(STAGING):
            assert record.reason == "bad_shape", line
        else:
            assert [record[column] or "" for column in fuzzed_columns] == [
                fields[STAGING.names.index(c)] for c in fuzzed_columns
            ]


def test_archived_lines_round_trip_through_landing_files(spark, awkward_dir):
    restored_df = landing.read_lines(spark, restore_landing_folder(spark, awkward_dir))
    assert_same_rows(restored_df, read_input(spark, awkward_dir, "flight_lines"))


def test_file_restored_from_multiple_chunks_is_valid_gzip(spark, tmp_path):
    lines = [f"línea {n}" for n in range(3 * landing.LINES_PER_CHUNK)]
    landing.restore_files(
        make_archive_df(spark, {"big.gz": lines}).repartition(5), str(tmp_path)
    )
    assert (
        gzip.decompress((tmp_path / "big.gz").read_bytes()).decode()
        == "\n".join(lines) + "\n"
    )


def test_restore_does_not_overwrite_existing_files(spark, tmp_path):
    landing_dir = write_landing_file(tmp_path, "a.gz", make_landing_line())
    with pytest.raises(FileExistsError):
        landing.restore_files(make_archive_df(spark, {"a.gz": ["other"]}), landing_dir)
    assert rows(landing.read_lines(spark, landing_dir), "line_no", "line") == [
        (1, HEADER),
        (2, make_landing_line()),
    ]


def test_large_file_is_repartitioned_and_preserves_line_numbers(spark, tmp_path):
    write_landing_file(
        tmp_path, "big.gz", *map(str, range(2, 10 * landing.LINES_PER_CHUNK))
    )
    write_landing_file(tmp_path, "small.gz", "2", "3")
    lines_df = landing.read_lines(spark, str(tmp_path), large_file_bytes=1000)
    assert_same_rows(lines_df, landing.read_lines(spark, str(tmp_path)))
    assert lines_df.filter("line_no > 1 AND line != CAST(line_no AS STRING)").isEmpty()
    assert (
        lines_df.filter("file_name = 'big.gz'")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )


def test_lines_are_numbered_per_file_regardless_of_session_config(
    spark, tmp_path, configure
):
    SparkSession.builder.config("spark.executor.memory", "3g").getOrCreate()
    configure(
        {"spark.sql.files.maxPartitionNum": "1", "spark.sql.files.openCostInBytes": "0"}
    )
    for file_index in range(20):
        write_landing_file(tmp_path, f"{file_index}.gz", make_landing_line())
    landing.read_lines(spark, str(tmp_path)).createOrReplaceTempView("landed")
    assert rows(spark.sql("SELECT line_no, count(*) FROM landed GROUP BY 1")) == [
        (1, 20),
        (2, 20),
    ]


def test_load_accepts_crlf_and_rejects_invalid_utf8(spark, store, tmp_path):
    text = "\r\n".join(
        [
            HEADER,
            make_landing_line(1),
            make_landing_line(2, tailnum="é"),
            make_landing_line(3),
        ]
    )
    (tmp_path / "a.gz").write_bytes(gzip.compress(text.encode("latin-1")))
    result = load_staging(store, landing.read_lines(spark, str(tmp_path / "a.gz")))
    assert rows(result.rows, "transactionid", "distance") == [
        (1, "415 miles"),
        (3, "415 miles"),
    ]
    assert rows(result.rejects, "reason", "line") == [
        ("bad_encoding", make_landing_line(2, tailnum="\ufffd"))
    ]


def test_load_fails_on_truncated_file(spark, store, tmp_path):
    compressed = gzip.compress("\n".join(map(make_landing_line, range(500))).encode())
    (tmp_path / "a.gz").write_bytes(compressed[: len(compressed) // 2])
    with pytest.raises(Exception, match="a.gz"):
        load_staging(store, landing.read_lines(spark, str(tmp_path / "a.gz")))
    assert store.tables() == []


def test_listing_reports_metadata_for_each_restored_file(spark, awkward_dir):
    files_df = queries.list_landing_files(spark, awkward_dir)
    sizes_sql = "FROM flight_lines SELECT file_name, count() line_count, sum(strlen(line) + 1)::INT8 text_bytes GROUP BY 1"
    assert_same_table(
        files_df.select("file_name", "line_count", "text_bytes").toArrow(),
        run_sql(sizes_sql, awkward_dir),
    )
    assert all(file.file_bytes > 0 and file.modified_at for file in files_df.collect())


@pytest.mark.parametrize("whole_file_bytes", [listing.WHOLE_FILE_BYTES, 1])
def test_listing_counts_bom_bytes_and_includes_empty_files(
    spark, tmp_path, whole_file_bytes
):
    (tmp_path / "with mark.gz").write_bytes(gzip.compress("\ufeffA|B\n".encode()))
    (tmp_path / "no text.gz").write_bytes(gzip.compress(b""))
    (tmp_path / "no bytes.gz").touch()
    files_df = listing.list_files(spark, str(tmp_path), whole_file_bytes).dropna()
    expected = [
        ("no bytes.gz", 0, 0, 0),
        ("no text.gz", 0, 0, 20),
        ("with mark.gz", 1, 7, 27),
    ]
    assert (
        rows(files_df, "file_name", "line_count", "text_bytes", "file_bytes")
        == expected
    )


def test_load_compacts_small_files(spark, store, tmp_path):
    file_count = 5 * spark.sparkContext.defaultParallelism
    landing.restore_files(
        make_archive_df(
            spark,
            {f"{n}.gz": [HEADER, make_landing_line(n)] for n in range(file_count)},
        ),
        str(tmp_path / "in"),
    )
    result = load_staging(store, landing.read_lines(spark, str(tmp_path / "in")))
    assert rows(result.rows, "transactionid", "line_no") == [
        (n, 2) for n in range(file_count)
    ]
    assert (
        len(store.read(STG_FLIGHTS).inputFiles())
        <= spark.sparkContext.defaultParallelism
    )


def test_reload_overwrites_rows_and_appends_to_load_history(spark, store):
    files = {
        "a.gz": [
            make_landing_line(9),
            make_landing_line(1),
            make_landing_line(2, taxiin="x"),
            "",
        ],
        "b.gz": [HEADER],
        "c.gz": [HEADER, ""],
    }
    lines_df = make_archive_df(spark, files)
    for _ in range(2):
        result = load_staging(store, lines_df)
    assert rows(store.read(STG_FLIGHTS), "transactionid") == [(1,)]
    assert rows(store.read(QUARANTINE_TABLE), "file_name", "line_no") == [
        ("a.gz", 3),
        ("a.gz", 4),
        ("c.gz", 2),
    ]
    assert rows(
        result.audit, "file_name", "status", "rows_parsed", "rows_loaded", "first_error"
    ) == [
        ("a.gz", "partial", 3, 1, "bad_number in taxiin"),
        ("b.gz", "loaded", 0, 0, None),
        ("c.gz", "failed", 1, 0, "bad_shape"),
    ]
    assert (
        load_history(store.read(LOAD_HISTORY_TABLE), "STG_FLIGHTS")
        .select("load_id")
        .distinct()
        .count()
        == 6
    )


def test_write_task_retries_do_not_duplicate_rows(spark, store, sample_dir, configure):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
            "spark.sql.maxConcurrentOutputFileWriters": "4",
        }
    )
    load_staging(
        store,
        fail_first_task_attempt(
            read_input(spark, sample_dir, "flight_lines").repartition(3)
        ),
    )
    assert_matches_spec(store.read(STG_FLIGHTS), "load_staging", sample_dir)
    assert_matches_spec(store.read(QUARANTINE_TABLE), "load_rejects", sample_dir)


def test_infer_schema_detects_column_types(spark):
    lines_df = make_archive_df(
        spark,
        {
            "a.gz": ["N|B|T|E", "-007.50|1|1|", "+123|No|x|", "too|short"],
            "b.gz": ["ONLY"],
        },
    )
    assert rows(explore.infer_schema(lines_df)) == [
        ("a.gz", 1, "N", "number", 3, 2, False),
        ("a.gz", 2, "B", "boolean", None, None, False),
        ("a.gz", 3, "T", "text", None, None, False),
        ("a.gz", 4, "E", "text", None, None, True),
        ("b.gz", 1, "ONLY", "text", None, None, False),
    ]
