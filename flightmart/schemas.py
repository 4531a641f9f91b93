"""Table names and schemas for the warehouse's inputs and core tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STG_FLIGHTS = "stg_flights"
DIM_AIRLINE = "dim_airline"
DIM_AIRPORT = "dim_airport"
DIM_DATE = "dim_date"
FACT_FLIGHTS = "fact_flights"
FACT_ARCHIVE = "fact_flights_archive"
VW_FLIGHTS = "vw_flights"

# Incremental records added by the feed since the star schema was last built.
ADDED_FLIGHTS = "added_flights"
ADDED_AIRLINES = "added_airlines"
ADDED_AIRPORTS = "added_airports"

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
MEASURE = DecimalType(10, 2)
TEXT = StringType()
UTC_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Flight record schema. Field order matches the landing files.
STAGING = _build_schema(
    transactionid=BIGINT,
    flightdate=INT,
    airlinecode=TEXT,
    airlinename=TEXT,
    tailnum=TEXT,
    flightnum=INT,
    originairportcode=TEXT,
    origairportname=TEXT,
    origincityname=TEXT,
    originstate=TEXT,
    originstatename=TEXT,
    destairportcode=TEXT,
    destairportname=TEXT,
    destcityname=TEXT,
    deststate=TEXT,
    deststatename=TEXT,
    crsdeptime=INT,
    deptime=INT,
    depdelay=INT,
    taxiout=INT,
    wheelsoff=INT,
    wheelson=INT,
    taxiin=INT,
    crsarrtime=INT,
    arrtime=INT,
    arrdelay=INT,
    crselapsedtime=INT,
    actualelapsedtime=INT,
    cancelled=BOOLEAN,
    diverted=BOOLEAN,
    distance=TEXT,
)

# Maximum number of digits for each numeric landing field, after rounding to an integer.
STAGING_DIGITS = {field.name: 4 for field in STAGING if field.dataType == INT} | {
    "transactionid": 9,
    "flightdate": 8,
    "crselapsedtime": 3,
    "actualelapsedtime": 3,
}

LINES = _build_schema(file_name=TEXT, line_no=BIGINT, line=TEXT)

DELIVERIES = StructType(
    [*_build_schema(receipt_id=BIGINT, delivered_at=UTC_TIME), *STAGING]
)

AIRPORT_ZONES = _build_schema(airport=TEXT, tz_name=TEXT)

LOAD_LOG = _build_schema(
    load_id=BIGINT,
    table_name=TEXT,
    file_name=TEXT,
    loaded_at=UTC_TIME,
    status=TEXT,
    file_bytes=BIGINT,
    rows_parsed=BIGINT,
    rows_loaded=BIGINT,
    error_count=BIGINT,
    first_error=TEXT,
)

QUERY_LOG = _build_schema(
    query_id=BIGINT,
    user_name=TEXT,
    query_text=TEXT,
    start_time=UTC_TIME,
    elapsed_ms=BIGINT,
    bytes_scanned=BIGINT,
    status=TEXT,
)

# Times are local to the airport and stored as 'HH:mm:ss' strings, which sort chronologically.
FACTS = _build_schema(
    transactionid=TEXT,
    flightdate=DATE,
    airline=TEXT,
    origairport=TEXT,
    destairport=TEXT,
    deptime=TEXT,
    depdelay=MEASURE,
    arrtime=TEXT,
    arrdelay=MEASURE,
    cancelled=INT,
    distance=MEASURE,
    distancegroup=TEXT,
    depdelaygt15=INT,
    nextdayarr=INT,
)

VIEW = _build_schema(
    transactionid=TEXT,
    flightdate=DATE,
    deptime=TEXT,
    arrtime=TEXT,
    year=INT,
    quarter=INT,
    month=INT,
    monthname=TEXT,
    dayofmonth=INT,
    dayofweek=INT,
    dayname=TEXT,
    weekofyear=INT,
    isweekend=INT,
    airline=TEXT,
    airlinename=TEXT,
    origairport=TEXT,
    origairportname=TEXT,
    origcity=TEXT,
    origstate=TEXT,
    destairport=TEXT,
    destairportname=TEXT,
    destcity=TEXT,
    deststate=TEXT,
    depdelay=MEASURE,
    arrdelay=MEASURE,
    cancelled=INT,
    distance=MEASURE,
    distancegroup=TEXT,
    depdelaygt15=INT,
    nextdayarr=INT,
)
