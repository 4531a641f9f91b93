"""Helpers for comparing Spark results against their SQL specs, executed in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from flightmart.inputs import INPUT_SCHEMAS, input_path
from flightmart.specs import spec_sql


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            path = Path(input_path(data_dir, table))
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return conn.sql(sql).to_arrow_table()


def assert_matches_spec(result: DataFrame, spec_name: str, data_dir: str) -> None:
    assert_same_table(result.toArrow(), run_sql(spec_sql(spec_name), data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert equal column names, types and rows, including duplicates. Floats are compared with a tolerance."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    if not ordered:
        sort_fields = sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        sort_keys = [(field.name, "ascending") for field in sort_fields]
        actual = actual.sort_by(sort_keys)
        expected = expected.sort_by(sort_keys)
    for column in actual.column_names:
        if not actual[column].equals(expected[column]):
            for i, pair in enumerate(
                zip(actual[column].to_pylist(), expected[column].to_pylist())
            ):
                assert _values_match(*pair), (
                    column,
                    actual.slice(i, 1).to_pylist(),
                    expected.slice(i, 1).to_pylist(),
                )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order with nulls first, optionally selecting only ``columns``."""
    records = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right
