"""Airport reports: departure delay rankings, hub versus spoke comparison and peak traffic hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.clock import clock_hour
from flightmart.functions.measures import percent
from flightmart.model.facts import exclude_cancelled
from flightmart.model.figures import aggregate_metrics
from flightmart.model.star import Star
from flightmart.operators.ranking import with_share_rank
from flightmart.sources.scratch import materialize


def airport_delay_ranking(star: Star, flight_threshold: int = 100) -> DataFrame:
    """Rank origins with over ``flight_threshold`` operated flights by descending delay rate. Ties share a rank."""
    eligible = (
        aggregate_metrics(star, "origairport", flown_only=True)
        .filter(F.col("flights") > flight_threshold)
        .select("origairport", "flights", "pct_delayed", "avg_delay", "delayed")
    )
    return with_share_rank(
        materialize(eligible), F.col("delayed"), F.col("flights"), "delay_rank"
    ).drop("delayed")


def hub_vs_spoke(star: Star, hubs: int = 10) -> DataFrame:
    """Compare flight metrics for the ``hubs`` busiest origins with those for all other origins."""
    sum_cols = ["flights", "delayed", "cancellations", "depdelay_sum", "depdelay_count"]
    origins = materialize(
        aggregate_metrics(star, "origairport").select("origairport", *sum_cols)
    )
    hub_airports = origins.orderBy(F.desc("flights"), "origairport").limit(hubs)
    flights, delayed, cancellations, delay_sum, delay_count = map(F.sum, sum_cols)
    return (
        origins.join(
            hub_airports.select("origairport", F.lit("hub").alias("airport_class")),
            "origairport",
            "left",
        )
        .fillna({"airport_class": "spoke"})
        .groupBy("airport_class")
        .agg(
            F.count("*").alias("airports"),
            flights.alias("flights"),
            percent(delayed, flights).alias("pct_delayed"),
            F.try_divide(delay_sum, delay_count).alias("avg_delay"),
            percent(cancellations, flights).alias("pct_cancelled"),
        )
    )


def airport_peak_hours(star: Star) -> DataFrame:
    """Return each airport's yearly take-offs and landings and its peak local hour, using the earliest on ties.

    No dimension join is needed, so fact rows excluded from the view are also counted.
    """
    flights = exclude_cancelled(star.facts)
    departures = flights.select(
        "origairport", "flightdate", clock_hour(F.col("deptime"))
    )
    arrivals = flights.select(
        "destairport",
        F.date_add("flightdate", "nextdayarr"),
        clock_hour(F.col("arrtime")),
    )
    group_cols = ["airport", "day", "hour"]
    hourly_counts = (
        departures.union(arrivals)
        .toDF(*group_cols)
        .dropna()
        .groupBy(*group_cols)
        .count()
    )
    yearly_stats = hourly_counts.groupBy("airport", F.year("day").alias("year")).agg(
        F.sum("count").alias("movements"),
        F.count("*").alias("active_hours"),
        F.min(F.struct(-F.col("count"), "day", "hour")).alias("peak"),
        F.max("count").alias("peak_movements"),
    )
    peak_date = F.col("peak.day").alias("peak_date")
    peak_hour = F.col("peak.hour").alias("peak_hour")
    return yearly_stats.select(
        "airport",
        "year",
        "movements",
        "active_hours",
        peak_date,
        peak_hour,
        "peak_movements",
    )
