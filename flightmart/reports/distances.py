"""Reports by distance bin. Flights with an unknown distance are grouped under a null label."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.measures import percent_two_places
from flightmart.model.figures import aggregate_metrics
from flightmart.model.star import Star


def delay_by_distance(star: Star) -> DataFrame:
    """Return the mean departure delay per bin, highest first."""
    bins = aggregate_metrics(star, "distancegroup").select("distancegroup", "avg_delay")
    return bins.orderBy(F.desc_nulls_first("avg_delay"), "distancegroup")


def distance_distribution(star: Star) -> DataFrame:
    """Return each bin's percentage of all flights, ordered by ascending distance."""
    pct_of_total = percent_two_places(
        F.col("flights"), F.sum("flights").over(Window.partitionBy())
    )
    return (
        aggregate_metrics(star, "distancegroup")
        .withColumn("pct_of_total", pct_of_total)
        .orderBy(F.asc_nulls_last("avg_distance"), "distancegroup")
        .select("distancegroup", "flights", "pct_of_total")
    )


def distance_segmentation(star: Star) -> DataFrame:
    """Return flight volume, delays and cancellations per bin, sorted lexicographically by label."""
    return (
        aggregate_metrics(star, "distancegroup")
        .select("distancegroup", "flights", "avg_delay", "cancellations", "pct_delayed")
        .orderBy(F.asc_nulls_last("distancegroup"))
    )


def cancellation_by_distance(star: Star) -> DataFrame:
    """Return the cancellation rate per bin, highest first."""
    return (
        aggregate_metrics(star, "distancegroup")
        .selectExpr(
            "distancegroup", "flights AS total_flights", "cancellations AS cancelled"
        )
        .withColumn(
            "cancellation_rate",
            percent_two_places(F.col("cancelled"), F.col("total_flights")),
        )
        .orderBy(F.desc("cancellation_rate"), "distancegroup")
    )
