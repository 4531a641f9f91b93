"""Monitoring checks on the load log (one row per file load attempt) and the loaded data."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.clock import log_timestamp_literal, utc_now
from flightmart.functions.measures import percent, sum_or_zero
from flightmart.functions.text import ascii_lower
from flightmart.schemas import LOAD_LOG

LOAD_TARGET_PCT = 95

FAILED_STATUSES = ["failed", "aborted"]
STORED_STATUSES = ["loaded", "partial"]

# Matches literals in error messages: text after a colon (such as an echoed line), quoted values and numbers.
_ERROR_LITERAL_PATTERN = r"""(?s)(?<=: ).+|\B'[^']*'|"[^"]*"|«[^»]*»|[0-9]+"""


def load_history(
    load_log: DataFrame,
    table: str,
    as_of: datetime | None = None,
    lookback: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return load attempts for ``table`` (case-insensitive) in the lookback window ending at ``as_of`` or now."""
    end_time = as_of or utc_now()
    return (
        load_log.filter(
            F.col("loaded_at").between(
                log_timestamp_literal(end_time - lookback),
                log_timestamp_literal(end_time),
            )
        )
        .filter(ascii_lower(F.col("table_name")) == ascii_lower(F.lit(table)))
        .select(*(column for column in LOAD_LOG.names if column != "file_bytes"))
    )


def daily_load_monitor(
    load_log: DataFrame, target_pct: float = LOAD_TARGET_PCT
) -> DataFrame:
    """Count attempts, failures and rows per day and table, and flag whether over ``target_pct`` of rows loaded."""
    success_rate = percent(F.col("rows_loaded"), F.col("rows_parsed"))
    return (
        load_log.groupBy(
            F.to_date("loaded_at").alias("load_date"),
            ascii_lower(F.col("table_name")).alias("table_name"),
        )
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("status").isin(FAILED_STATUSES)).alias("failed_attempts"),
            *(
                sum_or_zero(column).alias(column)
                for column in ("rows_parsed", "rows_loaded", "error_count")
            ),
        )
        .withColumns(
            {
                "success_rate": success_rate,
                "meets_target": (success_rate > target_pct).eqNullSafe(True),
            }
        )
    )


def load_error_summary(load_log: DataFrame) -> DataFrame:
    """Summarize load attempts by table and error kind, which is the first error message with literals masked."""
    error_kind = F.regexp_replace("first_error", _ERROR_LITERAL_PATTERN, "#")
    return (
        load_log.dropna(subset="first_error")
        .groupBy(
            ascii_lower(F.col("table_name")).alias("table_name"),
            error_kind.alias("error_kind"),
        )
        .agg(
            F.count("*").alias("attempts"),
            F.count_distinct("file_name").alias("files"),
            sum_or_zero("error_count").alias("error_count"),
            F.min("loaded_at").alias("first_seen"),
            F.max("loaded_at").alias("last_seen"),
        )
    )


def storage_growth(load_log: DataFrame) -> DataFrame:
    """Return the rows and source bytes added per table and month, with running totals and the row growth rate."""
    month_start = F.trunc(F.to_date("loaded_at"), "month").alias("month_start")
    cumulative_window = Window.partitionBy("table_name").orderBy("month_start")
    rows_added = F.col("rows_added")
    return (
        load_log.filter(F.col("status").isin(STORED_STATUSES))
        .groupBy(ascii_lower(F.col("table_name")).alias("table_name"), month_start)
        .agg(
            sum_or_zero("rows_loaded").alias("rows_added"),
            sum_or_zero("file_bytes").alias("bytes_added"),
        )
        .withColumns(
            {
                "total_rows": F.sum(rows_added).over(cumulative_window),
                "total_bytes": F.sum("bytes_added").over(cumulative_window),
            }
        )
        .withColumn("growth_pct", percent(rows_added, F.col("total_rows") - rows_added))
    )


def data_freshness(facts: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return one row with the latest flight date and its age in days on ``as_of`` (default: today in UTC)."""
    latest_date = F.max("flightdate")
    age_days = F.datediff(F.lit(as_of or utc_now().date()), latest_date)
    return facts.agg(latest_date.alias("latest_flightdate"), age_days.alias("age_days"))
