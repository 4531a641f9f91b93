"""Rank rows by the exact ratio of two counts without moving them to a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.measures import exact_ratio_sort_key

# The sort key's first element holds the ratio's first 18 decimal places; bucket on the first four.
_BUCKET_WIDTH = 10**14


def with_share_rank(
    df: DataFrame, numerator: Column, denominator: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the rank of each row by descending ``numerator / denominator``.

    Rows are ranked within narrow ratio buckets, so only the bucket counts (at most 10,001 rows)
    need a global sort. The input is scanned twice and should be materialized.
    """
    bucket = F.expr(f"share[0] div {_BUCKET_WIDTH}")
    bucketed = df.withColumn(
        "share", exact_ratio_sort_key(numerator, denominator)
    ).withColumn("band", bucket)
    bucket_offset = F.sum("count").over(Window.orderBy(F.desc("band"))) - F.col("count")
    offsets = (
        bucketed.groupBy("band").count().select("band", bucket_offset.alias("offset"))
    )
    rank = F.col("offset") + F.rank().over(
        Window.partitionBy("band").orderBy(F.desc("share"))
    )
    return bucketed.join(offsets, "band").select(
        *df.columns, rank.cast("int").alias(output_col)
    )
