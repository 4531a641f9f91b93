"""Builders for small test inputs. All airlines, airports and flights are fictional."""

import gzip
import os
import time
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from flightmart.inputs import INPUT_SCHEMAS, input_path
from flightmart.schemas import DELIVERIES, LINES, STAGING

HEADER = "|".join(STAGING.names).upper()


def make_flight(transactionid=1, airline="K1", origin="AAA", dest="BBB", **overrides):
    """Build a staging record for an on-time flight, with names derived from its codes."""
    defaults = {
        "transactionid": transactionid,
        "flightdate": 20230615,
        "airlinecode": airline,
        "airlinename": f"Kite {airline}: K1",
        "tailnum": "T1",
        "flightnum": 100,
        "originairportcode": origin,
        "origairportname": f"TownXX: {origin} Field",
        "origincityname": f"{origin} Town",
        "originstate": "XX",
        "originstatename": "Exland",
        "destairportcode": dest,
        "destairportname": f"TownXX: {dest} Field",
        "destcityname": f"{dest} Town",
        "deststate": "XX",
        "deststatename": "Exland",
        "crsdeptime": 830,
        "deptime": 830,
        "depdelay": 0,
        "taxiout": 10,
        "wheelsoff": 840,
        "wheelson": 955,
        "taxiin": 5,
        "crsarrtime": 1000,
        "arrtime": 1000,
        "arrdelay": 0,
        "crselapsedtime": 90,
        "actualelapsedtime": 90,
        "cancelled": False,
        "diverted": False,
        "distance": "415 miles",
    }
    assert overrides.keys() <= defaults.keys()
    return defaults | overrides


def make_delivery(receipt_id, transactionid, day=2, **overrides):
    """Build a flight record delivered on the given day of January 2025."""
    return {
        "receipt_id": receipt_id,
        "delivered_at": datetime(2025, 1, day, 6),
    } | make_flight(transactionid, **overrides)


def make_landing_line(transactionid=1, **fields):
    """Build a pipe-delimited landing line. Field values are written verbatim, without quoting or escaping."""
    return "|".join(
        "" if value is None else str(value)
        for value in make_flight(transactionid, **fields).values()
    )


def make_archive_rows(lines_by_file):
    """Build line archive rows from a mapping of file name to lines."""
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def make_arrow_table(records, schema):
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(spark, records, schema):
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_staging_df(spark, *flights):
    return make_df(spark, flights, STAGING)


def make_deliveries_df(spark, *deliveries):
    return make_df(spark, deliveries, DELIVERIES)


def make_archive_df(spark, lines_by_file):
    return make_df(spark, make_archive_rows(lines_by_file), LINES)


def write_tables(folder, **tables):
    """Write all input tables to a data folder and return its path. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            input_path(str(folder), name),
        )
    return str(folder)


def write_landing_file(folder, file_name, *lines, days_old=0):
    """Write a gzip file containing a header and the given lines to a landing folder."""
    path = Path(folder, file_name)
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(
        gzip.compress("".join(f"{line}\n" for line in (HEADER, *lines)).encode())
    )
    _set_file_age(path, days_old * 86400)
    return str(folder)


def drop(folder, *deliveries):
    """Write deliveries to a new Parquet file in a feed folder, with a later modification time than earlier files."""
    Path(folder).mkdir(exist_ok=True)
    file_index = len(os.listdir(folder))
    path = Path(folder, f"drop-{file_index}.parquet")
    pq.write_table(make_arrow_table(deliveries, DELIVERIES), path)
    _set_file_age(path, 1000 - file_index)
    return str(folder)


def _set_file_age(path, seconds):
    timestamp = time.time() - seconds
    os.utime(path, (timestamp, timestamp))
