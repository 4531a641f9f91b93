"""Queries that run each streaming job over all input in a data folder and return the resulting table."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.inputs import (
    input_path,
    read_facts,
    read_input,
    read_staging,
    restore_landing_folder,
)
from flightmart.model.fact_table import add_time_columns, replace_facts
from flightmart.model.star import Star
from flightmart.operators.reshape import union_all
from flightmart.plans.publish import register_catalog_views, yearly_airline_totals
from flightmart.plans.refresh import full_refresh
from flightmart.schemas import FACT_FLIGHTS, VW_FLIGHTS
from flightmart.sources.scratch import (
    materialize,
    create_scratch_folder,
    create_scratch_store,
)
from flightmart.streaming import histories, loads
