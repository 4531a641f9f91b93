"""Build the warehouse from a landing folder and record data quality results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flightmart.concurrency import run_concurrently
from flightmart.ingest.load import load_staging
from flightmart.model.star import Star
from flightmart.quality.integrity import inspection_samples, reconcile_layers
from flightmart.quality.profile import profile_staging
from flightmart.schemas import FACT_ARCHIVE, STG_FLIGHTS
from flightmart.sources.landing import read_lines
from flightmart.sources.store import Store

STAGING_PROFILE = "staging_profile"
VALIDATION = "validation_checks"


def build_warehouse(
    spark: SparkSession, landing_dir: str, warehouse_dir: str, partitioned: bool = False
) -> DataFrame:
    """Load ``landing_dir``, build and validate the star schema in ``warehouse_dir``, and return the flight view.

    Staging and star schema tables are overwritten atomically. Validation runs afterwards: results
    are stored, but never fail the build or drop rows. ``partitioned`` partitions the fact table
    by year and quarter, which pays off from tens of millions of flights.
    """
    store = Store(spark, warehouse_dir)
    with store.edit() as draft:
        load_staging(draft, read_lines(spark, landing_dir))
        staging = draft.read(STG_FLIGHTS)
        Star.derive(staging).save(draft, partitioned)
    star = Star.read(draft)
    view = star.publish()
    with store.edit() as draft:
        run_concurrently(
            spark,
            lambda: draft.replace(STAGING_PROFILE, profile_staging(staging)),
            lambda: validate_warehouse(draft, staging, star, view),
        )
    return view


def validate_warehouse(
    store: Store, staging: DataFrame, star: Star, view: DataFrame
) -> DataFrame:
    """Reconcile staging, facts and view, write the results and samples for manual review, and return the results."""
    archived_count = store.read(FACT_ARCHIVE).count() if FACT_ARCHIVE in store else 0
    outputs = {
        VALIDATION: reconcile_layers(staging, star.facts, view, archived_count)
    } | inspection_samples(star, view)
    with store.edit() as draft:
        run_concurrently(
            store.spark,
            *(partial(draft.replace, table, df) for table, df in outputs.items())
        )
        return draft.read(VALIDATION)
