"""Quarantine a day's deliveries when any gated column fails its data quality thresholds."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.reshape import explode_rows
from flightmart.quality.rules import is_missing, is_outlier, is_parseable
from flightmart.sources.store import Store

ACCEPTED = "accepted_deliveries"
HELD = "held_deliveries"
GATE_RESULTS = "gate_verdicts"

GATED_COLUMNS = [
    "transactionid",
    "flightdate",
    "airlinecode",
    "originairportcode",
    "destairportcode",
    "deptime",
    "arrtime",
    "depdelay",
    "arrdelay",
    "cancelled",
    "distance",
]


@dataclass(frozen=True)
class GateThresholds:
    """Exclusive upper bounds on each column's error rates, as percentages of a load's rows."""

    missing: float = 5
    invalid: float = 2
    outliers: float = 1


def evaluate_loads(
    deliveries: DataFrame, thresholds: GateThresholds = GateThresholds()
) -> DataFrame:
    """Return one result per load date and gated column; ``load_held`` is true if any column fails on that date."""
    total_rows = F.count("*")
    counts = deliveries.groupBy(F.to_date("delivered_at").alias("load_date")).agg(
        explode_rows(
            {
                "column_name": column,
                "total_rows": total_rows,
                "missing": (missing_count := F.count_if(is_missing(column))),
                "invalid": total_rows
                - missing_count
                - F.count_if(is_parseable(column)),
                "outliers": F.count_if(is_outlier(column)),
            }
            for column in GATED_COLUMNS
        )
    )
    missing_ok, invalid_ok, outliers_ok = (
        F.col(metric) * 100 < F.col("total_rows") * threshold
        for metric, threshold in vars(thresholds).items()
    )
    passed = missing_ok & invalid_ok & outliers_ok
    load_held = F.bool_or(~passed).over(Window.partitionBy("load_date"))
    return counts.withColumns({"column_passed": passed, "load_held": load_held})


def quality_gate(
    store: Store,
    deliveries: DataFrame,
    thresholds: GateThresholds = GateThresholds(),
    replace_days: bool = False,
) -> DataFrame:
    """Route each day's entire load to the accepted or held table, and return the gate results for those dates.

    A load may arrive in several batches: new rows are upserted by receipt ID and the whole day is
    re-evaluated. With ``replace_days``, the stored rows for the incoming dates are overwritten
    instead, which is how a repaired load is released from quarantine. Other dates are unaffected.
    """
    loads = deliveries.withColumn("load_date", F.to_date("delivered_at"))
    with store.edit() as draft:
        if GATE_RESULTS in draft:
            date_filter = F.col("load_date").isin(
                loads.agg(F.collect_set("load_date")).first()[0]
            )
            _, accepted, held = (
                draft.extract(table, date_filter)
                for table in (GATE_RESULTS, ACCEPTED, HELD)
            )
            if not replace_days:
                loads = loads.unionByName(
                    accepted.union(held).join(loads, "receipt_id", "left_anti")
                )
        gate_results = draft.append(GATE_RESULTS, evaluate_loads(loads, thresholds))
        load_status = gate_results.filter(
            F.col("column_name") == GATED_COLUMNS[0]
        ).select("load_date", "load_held")
        target = F.when(F.col("load_held"), HELD).otherwise(ACCEPTED)
        draft.append_each(
            loads.join(load_status, "load_date"),
            target,
            {ACCEPTED: loads.columns, HELD: loads.columns},
        )
    return gate_results
