"""Date interval operators for generating a date spine and measuring overlaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.reshape import explode_rows

# Block sizes range from 2^0 to 2^21 days. Two of the largest blocks span every date with a four-digit year.
_BLOCK_LEVELS = 22


def date_spine(df: DataFrame, date_col: Column) -> DataFrame:
    """Return one ``date`` row per day from the minimum to the maximum of ``date_col``; empty if there are no dates."""
    bounds = df.select(date_col.alias("day")).agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    offsets = bounds.select(
        "first",
        F.explode(F.sequence(F.lit(0), F.datediff("last", "first"))).alias("offset"),
    )
    return offsets.select(F.date_add("first", "offset").alias("date"))


def with_overlaps(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Add two overlap metrics to each inclusive date interval.

    ``overlap_count`` is the number of other intervals that overlap it, and ``max_depth`` is the peak
    number of concurrent intervals within it, including itself. Both are 0 if its bounds are null.

    No self-join is needed: the overlapping intervals are those started by its end date minus those
    ended before its start date, and both counts are running totals by date.
    """
    daily_totals = _running_totals(intervals, start_col, end_col)
    started_counts = daily_totals.select(F.col("day").alias(end_col), "started")
    ended_counts = daily_totals.select(F.col("day").alias(start_col), "ended_before")
    interval_stats = (
        _max_overlap_depth(
            intervals.select(start_col, end_col).dropna().distinct(),
            daily_totals,
            start_col,
            end_col,
        )
        .join(started_counts, end_col)
        .join(ended_counts, start_col)
    )
    return intervals.join(interval_stats, [start_col, end_col], "left").select(
        *intervals.columns,
        F.zeroifnull(F.col("started") - F.col("ended_before") - 1).alias(
            "overlap_count"
        ),
        F.zeroifnull("max_depth").alias("max_depth"),
    )


def _running_totals(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return cumulative start and end counts per boundary date. The date range bounds the unpartitioned window."""
    start_event = {"day": F.col(start_col), "starts": 1, "ends": 0}
    end_event = {"day": F.col(end_col), "starts": 0, "ends": 1}
    events = intervals.select(explode_rows([start_event, end_event])).dropna()
    daily_counts = events.groupBy("day").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends")
    )
    cumulative_window = Window.orderBy("day")
    return daily_counts.select(
        "day",
        F.sum("starts").over(cumulative_window).alias("started"),
        (F.sum("ends").over(cumulative_window) - F.col("ends")).alias("ended_before"),
    )


def _max_overlap_depth(
    intervals: DataFrame, daily_totals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Compute each interval's maximum overlap depth using an equi-join on aligned blocks of 2^level days.

    An interval is covered by the first and last fully contained block at each level, so it matches
    at most two rows per level regardless of its length.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_LEVELS - 1)))

    def get_block_index(date_col: Column) -> Column:
        return F.call_function("shiftright", F.unix_date(date_col), F.col("level"))

    block_depths = (
        daily_totals.withColumn("level", levels)
        .groupBy("level", get_block_index(F.col("day")).alias("block"))
        .agg(F.max(F.col("started") - F.col("ended_before")).alias("depth"))
    )
    first_block = get_block_index(F.date_sub(start_col, 1)) + 1
    last_block = get_block_index(F.date_add(end_col, 1)) - 1
    return (
        intervals.withColumn("level", levels)
        .filter(first_block <= last_block)
        .withColumn("block", F.explode(F.array(first_block, last_block)))
        .join(block_depths, ["level", "block"])
        .groupBy(start_col, end_col)
        .agg(F.max("depth").alias("max_depth"))
    )
