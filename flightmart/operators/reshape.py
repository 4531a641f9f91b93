"""Reshape aggregated metrics for reporting."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def concat_columns(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row without a cross join."""
    unioned = union_all(dfs)
    return unioned.agg(*(F.max(column).alias(column) for column in unioned.columns))


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Build an expression that explodes each input row into ``rows``, whose values are columns or literals."""
    return F.inline(
        F.array(
            *(
                F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )
