"""Catalog views over Parquet folders, which any client of the same metastore can query without this library."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from flightmart.concurrency import run_concurrently
from flightmart.sources.files import escape_glob

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def replace_views(
    spark: SparkSession,
    database: str,
    tables: Mapping[str, str],
    queries: Mapping[str, str],
    dropped: Iterable[str],
) -> None:
    """Create or replace a view per table and query. Table SQL is inlined so each query view updates atomically."""
    views = {
        **tables,
        **{name: query.format_map(tables) for name, query in queries.items()},
    }
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    statements = [
        f"CREATE OR REPLACE VIEW {quote_identifier(database)}.{quote_identifier(name)} AS {sql}"
        for name, sql in views.items()
    ]
    statements += [
        f"DROP VIEW IF EXISTS {quote_identifier(database)}.{quote_identifier(name)}"
        for name in dropped
    ]
    run_concurrently(
        spark, *(partial(spark.sql, statement) for statement in statements)
    )


def table_sql(
    root: str, folders: Sequence[str], schema: StructType, partition_by: Sequence[str]
) -> str:
    """Build a query over the folders, with one scan per partition regardless of how many folders it spans.

    The first UNION ALL branch is empty; it pins the column types, even for a table with no files.
    """

    def build_select(literals: Mapping[str, str]) -> str:
        exprs = (
            (literals.get(field.name, quote_identifier(field.name)), field)
            for field in schema
        )
        casts = (
            f"CAST({expr} AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
            for expr, field in exprs
        )
        return f"SELECT {', '.join(casts)}"

    folders_by_partition = defaultdict(list)
    for folder in folders:
        partition_spec = dict(
            segment.split("=", 1) for segment in folder.split("/")[1:]
        )
        folders_by_partition[
            tuple(_partition_literal(partition_spec[column]) for column in partition_by)
        ].append(folder)
    branches = [f"{build_select(dict.fromkeys(schema.names, 'NULL'))} WHERE false"]
    for partition_values, partition_folders in folders_by_partition.items():
        glob_alternatives = ",".join(
            escape_glob(folder).replace(",", r"\,") for folder in partition_folders
        )
        quoted_path = quote_identifier(f"{escape_glob(root)}/{{{glob_alternatives}}}")
        branches.append(
            f"{build_select(dict(zip(partition_by, partition_values)))} FROM parquet.{quoted_path}"
        )
    return " UNION ALL ".join(branches)


def quote_identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _partition_literal(encoded_value: str) -> str:
    escaped = unquote(encoded_value).replace("\\", "\\\\").replace("'", "\\'")
    return "NULL" if encoded_value == _NULL_PARTITION else f"'{escaped}'"
