"""Query entry points that run the planning analytics on the staged flights in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightmart.analytics import (
    chains,
    connections,
    delay_risk,
    demand,
    network,
    percentiles,
)
from flightmart.inputs import read_facts, read_staging


def route_network_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum legs between airports in each airline's network to identify candidate direct routes."""
    return network.route_network_hops(read_facts(spark, data_dir))


def hub_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each airport's centrality in the route network using traffic-weighted PageRank."""
    return network.hub_centrality(read_facts(spark, data_dir))


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace propagated delays to their originating airport to identify where schedules need buffer time."""
    return chains.delay_chains(read_staging(spark, data_dir))


def connection_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled and failed connections per airline and airport to evaluate hubs and their schedules."""
    return connections.connection_reliability(read_staging(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50th, 90th and 99th delay percentiles per airline and year."""
    return percentiles.delay_percentiles(read_facts(spark, data_dir))


def delay_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Train on flights before ``cutoff`` and predict the departure delay probability of the remaining flights."""
    return delay_risk.backtest(read_staging(spark, data_dir), cutoff)


def airport_demand_forecast(
    spark: SparkSession, data_dir: str, first_month: date = date(2024, 1, 1)
) -> DataFrame:
    """Forecast twelve months of departures per airport for capacity planning, with actuals for comparison."""
    return demand.forecast_departures(read_facts(spark, data_dir), first_month)
