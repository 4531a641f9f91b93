"""Preview and profile raw lines before loading. Quotes are treated as literal characters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.schemas import STAGING
from flightmart.sources.delimited import (
    HEADER_LINE,
    NUMBER_PATTERN,
    BOOLEAN_PATTERN,
    field_at,
    split_plain,
)


def preview_positional(
    lines: DataFrame, num_rows: int = 11, num_fields: int = len(STAGING)
) -> DataFrame:
    """Return the first data lines by file and line number, split into string columns c1, c2, ..."""
    head = (
        lines.filter(F.col("line_no") > HEADER_LINE)
        .orderBy("file_name", "line_no")
        .limit(num_rows)
    )
    fields = split_plain(F.col("line"))
    return head.select(
        "file_name",
        "line_no",
        *(field_at(fields, i).alias(f"c{i + 1}") for i in range(num_fields)),
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer each file's column names, types, digit counts and nullability from a full scan.

    Lines whose field count differs from the header's are ignored. Statistics are aggregated by field
    count before the join to the headers, which avoids joining or shuffling the raw lines.
    """
    is_header = F.col("line_no") == HEADER_LINE
    headers = _explode_fields(lines.filter(is_header)).withColumnRenamed(
        "value", "column_name"
    )

    value, numeric = F.col("value"), F.col("numeric")
    size = F.octet_length(value)
    dot = F.instr(value, ".")
    sign_length = (value.startswith("-") | value.startswith("+")).cast("int")
    column_stats = (
        _explode_fields(lines.filter(~is_header))
        .withColumn("numeric", value.rlike(NUMBER_PATTERN))
        .groupBy("file_name", "width", "index")
        .agg(
            F.count_if(value != "").alias("filled"),
            F.bool_or(value == "").alias("nullable"),
            F.count_if(numeric).alias("numbers"),
            F.count_if(value.rlike(BOOLEAN_PATTERN)).alias("booleans"),
            F.max(
                F.when(numeric, F.when(dot > 0, dot - 1).otherwise(size) - sign_length)
            ).alias("integer_digits"),
            F.max(F.when(numeric, F.when(dot > 0, size - dot).otherwise(0))).alias(
                "fraction_digits"
            ),
        )
    )
    non_empty_count = F.nullifzero("filled")
    is_number = F.col("numbers") == non_empty_count
    inferred_type = (
        F.when(is_number, "number")
        .when(F.col("booleans") == non_empty_count, "boolean")
        .otherwise("text")
    )
    return headers.join(column_stats, ["file_name", "width", "index"], "left").select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        "column_name",
        inferred_type.alias("inferred_type"),
        *(
            F.when(is_number, F.col(name)).alias(name)
            for name in ("integer_digits", "fraction_digits")
        ),
        F.col("nullable").eqNullSafe(True).alias("nullable"),
    )


def _explode_fields(lines: DataFrame) -> DataFrame:
    return (
        lines.select("file_name", split_plain(F.col("line")).alias("fields"))
        .withColumn("width", F.array_size("fields"))
        .select(
            "file_name", "width", F.posexplode_outer("fields").alias("index", "value")
        )
    )
