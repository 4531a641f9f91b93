"""Build a column-level change log so that corrections can be reviewed before a refresh applies them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.model.facts import fact_flights
from flightmart.operators.id_lookup import IdLookup
from flightmart.schemas import FACTS
from flightmart.sources.scratch import materialize

ID = "transactionid"
COMPARED = [column for column in FACTS.names if column != ID]


def flight_change_log(
    staging: DataFrame, deliveries: DataFrame, receipts_per_task: int = 2**20
) -> DataFrame:
    """Return the old and new values, as strings, of each fact column changed by a delivery.

    Each delivery is compared with the flight's previous one by receipt ID, and the first with every staged
    row for that flight. New flights produce no changes. Identical changes across staged rows are deduplicated.
    """
    delivered = materialize(
        fact_flights(deliveries, "receipt_id", "delivered_at").select(
            "receipt_id", "delivered_at", ID, _compared_values_array("new")
        )
    )
    receipts = materialize(
        _with_previous_receipt(deliveries.dropna(subset=ID), receipts_per_task)
    )
    first_receipts = receipts.filter(F.isnull("previous"))
    staged = (
        fact_flights(IdLookup(first_receipts, ID).matching(staging))
        .select(ID, _compared_values_array("old"))
        .distinct()
    )
    old_staged = first_receipts.withColumn(ID, F.col(ID).cast("string")).join(
        staged, ID
    )
    old_delivered = receipts.join(
        delivered.selectExpr("receipt_id AS previous", "new AS old"), "previous"
    )
    old_versions = old_staged.select("receipt_id", "old").union(
        old_delivered.select("receipt_id", "old")
    )
    value_pairs = F.inline(F.arrays_zip(F.lit(COMPARED), "old", "new")).alias(
        "column_name", "old_value", "new_value"
    )
    comparisons = delivered.join(old_versions, "receipt_id").select(
        "receipt_id", "delivered_at", ID, value_pairs
    )
    return comparisons.filter("old_value IS DISTINCT FROM new_value").distinct()


def _compared_values_array(name: str) -> Column:
    return F.array(*(F.col(column).cast("string") for column in COMPARED)).alias(name)


def _with_previous_receipt(deliveries: DataFrame, receipts_per_task: int) -> DataFrame:
    """Pair each receipt with its flight's ``previous`` receipt, bucketing by receipt ID to limit skew from hot keys."""
    receipts = deliveries.select(
        ID, "receipt_id", F.expr(f"receipt_id DIV {receipts_per_task}").alias("stretch")
    )
    prev_in_bucket = F.lag("receipt_id").over(
        Window.partitionBy(ID, "stretch").orderBy("receipt_id")
    )
    bounds = F.min("receipt_id").alias("first"), F.max("receipt_id").alias("last")
    buckets = receipts.groupBy(ID, "stretch").agg(*bounds)
    prev_bucket_last = F.lag("last").over(Window.partitionBy(ID).orderBy("stretch"))
    in_bucket_pairs = receipts.select(
        ID, "receipt_id", prev_in_bucket.alias("previous")
    ).dropna(subset="previous")
    return in_bucket_pairs.union(buckets.select(ID, "first", prev_bucket_last))
