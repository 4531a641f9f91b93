"""Monitoring checks on the analyst query log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.measures import sum_or_zero
from flightmart.functions.text import ascii_lower

# Matches the view name on any line, ignoring ASCII case. The underscore is treated as a single-character wildcard.
VIEW_REFERENCE_PATTERN = r"(?is)vw.flights"

# Applied in order: replace literals with placeholders, collapse whitespace, then collapse placeholder lists.
_NORMALIZATION_RULES = [
    (r"'(?:[^']++|'')*+'|\b[0-9]+(?:\.[0-9]+)?", "?"),
    (r"\s+", " "),
    (r"\?(?: ?, ?\?)++", "?"),
]


def search_recent(
    query_log: DataFrame, pattern: str = VIEW_REFERENCE_PATTERN, top: int = 10
) -> DataFrame:
    """Return the ``top`` most recent queries whose text matches a regular expression, newest first."""
    return (
        query_log.filter(F.col("query_text").rlike(pattern))
        .select(
            "query_id", "user_name", "query_text", "start_time", "elapsed_ms", "status"
        )
        .orderBy(F.desc("start_time"), F.desc("query_id"))
        .limit(top)
    )


def weekly_query_review(query_log: DataFrame) -> DataFrame:
    """Summarize weekly query volume, failures, users and cost, split by whether the query reads the flight view."""
    week_start = F.trunc(F.to_date("start_time"), "week")
    reads_view = F.col("query_text").rlike(VIEW_REFERENCE_PATTERN).eqNullSafe(True)
    slowest_sort_key = F.when(
        F.isnotnull("elapsed_ms"), F.struct(-F.col("elapsed_ms"), "query_id")
    )
    return query_log.groupBy(
        week_start.alias("week_start"), reads_view.alias("reads_view")
    ).agg(
        F.count("*").alias("queries"),
        F.count_if(F.col("status") == "failed").alias("failed_queries"),
        F.count_distinct("user_name").alias("users"),
        F.avg("elapsed_ms").alias("avg_elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
        F.min_by("query_id", slowest_sort_key).alias("slowest_query_id"),
        sum_or_zero("bytes_scanned").alias("bytes_scanned"),
    )


def costly_statements(query_log: DataFrame, top: int = 10) -> DataFrame:
    """Return each month's ``top`` statements by total runtime, grouping those that differ only in literals."""
    normalized_text = ascii_lower(F.col("query_text"))
    for pattern, replacement in _NORMALIZATION_RULES:
        normalized_text = F.regexp_replace(normalized_text, pattern, replacement)
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("total_elapsed_ms"), "statement"
    )
    return (
        query_log.dropna(subset="query_text")
        .groupBy(
            F.trunc(F.to_date("start_time"), "month").alias("month_start"),
            F.trim(normalized_text).alias("statement"),
        )
        .agg(
            F.count("*").alias("runs"),
            sum_or_zero("elapsed_ms").alias("total_elapsed_ms"),
            sum_or_zero("bytes_scanned").alias("bytes_scanned"),
        )
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
    )
