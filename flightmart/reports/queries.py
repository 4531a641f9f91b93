"""Entry points that run reports on the staged flights in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.inputs import read_star
from flightmart.reports import airports, distances


def airport_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by departure delay rate."""
    return airports.airport_delay_ranking(read_star(spark, data_dir))


def hub_vs_spoke(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the performance of the ten busiest airports with all other airports."""
    return airports.hub_vs_spoke(read_star(spark, data_dir))


def airport_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's yearly traffic and peak hour, for capacity planning."""
    return airports.airport_peak_hours(read_star(spark, data_dir))


def delay_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean departure delay per distance bin."""
    return distances.delay_by_distance(read_star(spark, data_dir))


def distance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of flights across distance bins."""
    return distances.distance_distribution(read_star(spark, data_dir))


def distance_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare flight volume, delays and cancellations across distance bins."""
    return distances.distance_segmentation(read_star(spark, data_dir))


def cancellation_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation rate per distance bin."""
    return distances.cancellation_by_distance(read_star(spark, data_dir))
