"""Delay percentiles, which show the long tail that a mean hides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.model.facts import exclude_cancelled


def delay_percentiles(
    facts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute departure and arrival delay percentiles for non-cancelled flights, per airline and year.

    Delays are whole minutes of at most four digits, so a map-side count per value is as compact
    as a quantile sketch, runs faster, and yields exact percentiles.
    """
    group_cols = ["airline", "year", "measure"]
    counts = (
        exclude_cancelled(facts)
        .withColumn("year", F.year("flightdate"))
        .unpivot(["airline", "year"], ["depdelay", "arrdelay"], "measure", "minutes")
        .dropna()
        .groupBy(*group_cols, "minutes")
        .count()
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy("minutes")
    ranked = counts.withColumns(
        {
            "flights": F.sum("count").over(group_window),
            "rank": F.sum("count").over(cumulative_window),
        }
    )
    return ranked.groupBy(*group_cols, "flights").agg(
        *(
            F.min(
                F.when(
                    F.col("rank") * 100 >= F.col("flights") * percentile,
                    F.col("minutes"),
                )
            ).alias(f"p{percentile}")
            for percentile in percentiles
        )
    )
