"""Column expressions for parsing pipe-delimited landing files.

A quoted field must end at its closing quote, may contain pipes, and escapes quotes by doubling
them. Whitespace is preserved, and empty fields are parsed as null.

Spark's CSV reader is too permissive for an audited load: it skips blank lines, repairs malformed
quoting and cannot report which line and field failed to parse.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from flightmart.functions.text import label_at_index
from flightmart.schemas import BOOLEAN, STAGING, STAGING_DIGITS, TEXT

HEADER_LINE = 1

# Accepted formats for numbers and booleans.
NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
BOOLEAN_PATTERN = r"(?i)\A(?:true|t|yes|y|1|false|f|no|n|0)\z"

# Matches a field and its trailing pipe. \G anchors each match to the end of the previous one, so matching
# stops at malformed quoting. Possessive quantifiers prevent a stack overflow on very long fields.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^|]*+)\|'


def split_plain(line: Column) -> Column:
    """Split a line on pipes, treating quotes as literal characters."""
    return F.split(line, r"\|")


def field_at(fields: Column, index: int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or absent."""
    text = F.get(fields, index)
    return F.when(text != "", text)


def parse_records(lines: DataFrame) -> DataFrame:
    """Add the typed staging columns to each line, with a rejection reason for invalid lines.

    ``reason`` is null for a valid line, 'bad_encoding' for invalid UTF-8, and 'bad_shape' for malformed
    quoting or an incorrect field count. Otherwise it is 'bad_boolean', 'bad_number' or
    'out_of_range', and ``column_name`` and ``bad_value`` identify the first invalid field.
    """
    for step in _parsing_steps():
        lines = lines.withColumns(step)
    return lines.drop("fields", "fault")


@cache
def _parsing_steps() -> list[dict[str, Column]]:
    """Build successive projections that compute each value once and keep generated code within JVM compile limits."""
    line, fields, bad_index, bad_value = map(
        F.col, ["line", "fields", "fault", "bad_value"]
    )
    string_cols = {
        index: column for index, column in enumerate(STAGING) if column.dataType == TEXT
    }
    cast_cols = {
        index: column for index, column in enumerate(STAGING) if column.dataType != TEXT
    }

    has_quotes = line.contains('"')
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit("|")), F.lit(_FIELD_PATTERN), 1
    )
    unquoted = F.when(~has_quotes, fields).when(
        F.array_join(fields, "|") == line, F.transform(fields, _unquote)
    )
    null_indices = F.array(
        *(F.when(F.isnull(column.name), index) for index, column in cast_cols.items())
    )
    reason = (
        F.when(~F.is_valid_utf8(line), "bad_encoding")
        .when(fields.isNull(), "bad_shape")
        .when(
            bad_index.isin(
                [i for i, column in cast_cols.items() if column.dataType == BOOLEAN]
            ),
            "bad_boolean",
        )
        .when(bad_value.rlike(NUMBER_PATTERN), "out_of_range")
        .when(bad_index.isNotNull(), "bad_number")
    )
    return [
        {"fields": F.when(has_quotes, quoted_fields).otherwise(split_plain(line))},
        {"fields": F.when(F.array_size(fields) == len(STAGING), unquoted)},
        {
            column.name: _cast_field(F.get(fields, index), column)
            for index, column in cast_cols.items()
        },
        {
            "fault": F.get(
                F.filter(null_indices, lambda index: F.get(fields, index) != ""), 0
            ),
            **{
                column.name: field_at(fields, index)
                for index, column in string_cols.items()
            },
        },
        {
            "column_name": label_at_index(STAGING.names, bad_index),
            "bad_value": F.get(fields, bad_index),
        },
        {"reason": reason, "line": F.make_valid_utf8(line)},
    ]


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _cast_field(text: Column, column: StructField) -> Column:
    """Cast a field to a boolean or an integer (rounded half away from zero), or null if it is empty or invalid."""
    if column.dataType == BOOLEAN:
        return F.when(text.rlike(BOOLEAN_PATTERN), text.try_cast(BOOLEAN))
    rounded = text.try_cast(f"decimal({STAGING_DIGITS[column.name]},0)")
    return F.when(text.rlike(NUMBER_PATTERN), rounded.cast(column.dataType))
