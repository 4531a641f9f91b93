"""Graph analytics on the route network. Non-cancelled flights are reduced to edges before any traversal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.model.facts import exclude_cancelled
from flightmart.operators.graph import shortest_path_lengths, pagerank
from flightmart.sources.scratch import materialize


def route_network_hops(facts: DataFrame) -> DataFrame:
    """Return the minimum number of ``legs`` between each pair of connected airports in an airline's own network."""
    edges = (
        exclude_cancelled(facts)
        .select("airline", "origairport", "destairport")
        .toDF("airline", "source", "target")
        .dropna()
    )
    return shortest_path_lengths(edges, per=["airline"]).toDF(
        "airline", "origairport", "destairport", "legs"
    )


def hub_centrality(facts: DataFrame) -> DataFrame:
    """Return each airport's departures, arrivals and PageRank ``score``, with routes weighted by flight count."""
    routes = (
        exclude_cancelled(facts)
        .filter("origairport != destairport")
        .groupBy("origairport", "destairport")
        .count()
    )
    edges = materialize(routes.toDF("source", "target", "weight"))
    airports = pagerank(edges).withColumnRenamed("node", "airport")
    for endpoint_col, count_col in (("source", "departures"), ("target", "arrivals")):
        flight_counts = edges.groupBy(F.col(endpoint_col).alias("airport")).agg(
            F.sum("weight").alias(count_col)
        )
        airports = airports.join(flight_counts, "airport", "left").fillna(0, count_col)
    return airports.select("airport", "departures", "arrivals", "score")
