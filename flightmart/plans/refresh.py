"""Merge corrections from the delivery feed into staging and rebuild the star schema."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.model.fact_table import is_archivable, set_archive_rule
from flightmart.model.facts import fact_flights
from flightmart.model.star import Star
from flightmart.operators.id_lookup import IdLookup
from flightmart.schemas import FACT_ARCHIVE, STAGING, STG_FLIGHTS
from flightmart.sources.scratch import materialize
from flightmart.sources.store import Store

ID = "transactionid"


def merge_deliveries(staging: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert the latest delivery of each flight into staging, replacing all staged rows with the same ID.

    The added ``action`` column is 'kept', 'replaced' or 'inserted'. Deliveries with a null ID
    are dropped. Actions are computed from the ID columns alone, so the wide staging rows
    are only matched against the small set of updated IDs.
    """
    latest = materialize(
        deliveries.dropna(subset=ID)
        .groupBy(ID)
        .agg(F.max("receipt_id").alias("receipt_id"))
    )
    updated_ids = materialize(
        IdLookup(latest, ID).matching(staging.select(ID).distinct())
    )
    actions = latest.join(
        updated_ids.withColumn("action", F.lit("replaced")), ID, "left"
    ).fillna({"action": "inserted"})
    upserts = deliveries.join(actions.drop(ID), "receipt_id").select(
        *STAGING.names, "action"
    )
    return (
        IdLookup(updated_ids, ID)
        .others(staging)
        .withColumn("action", F.lit("kept"))
        .unionByName(upserts)
    )


def full_refresh(store: Store, staging: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Write merged staging, rebuild and publish the star schema, and return all facts with their ``action``.

    If the warehouse has an archive, old flights are corrected there and remain excluded from the view.
    """
    with store.edit() as draft:
        merged = draft.replace(
            STG_FLIGHTS, merge_deliveries(staging, deliveries), columns=STAGING.names
        )
        star = replace(Star.derive(merged), facts=fact_flights(merged, "action")).save(
            draft
        )
    Star.read(draft).publish()
    return star.facts


def refresh_as_of(
    store: Store, staging: DataFrame, deliveries: DataFrame, as_of: date
) -> DataFrame:
    """Run :func:`full_refresh` and archive flights that are past the retention period on ``as_of``.

    ``store`` is each fact's current location; ``was_archived`` is true if it, or a row it replaces, was archived before.
    """
    with store.edit() as draft:
        was_archivable = is_archivable(draft)
        archived = (
            draft.read(FACT_ARCHIVE)
            if FACT_ARCHIVE in draft
            else fact_flights(staging).limit(0)
        )
        set_archive_rule(draft, as_of)
        facts = full_refresh(draft, staging, deliveries)
    facts = facts.withColumn(
        "store", F.when(is_archivable(draft), "archive").otherwise("live")
    )
    upserts = facts.filter("action != 'kept'")
    archived_ids = (
        IdLookup(upserts, ID)
        .matching(archived.select(ID).distinct())
        .withColumn("was_archived", F.lit(True))
    )
    unchanged = facts.filter("action = 'kept'").withColumn(
        "was_archived", was_archivable
    )
    return unchanged.unionByName(
        upserts.join(archived_ids, ID, "left").fillna({"was_archived": False})
    )
