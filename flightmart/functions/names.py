"""Clean the feed's airline and airport names by stripping codes, notes and location prefixes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed formats airlines as 'Name: CODE (note)' and airports as 'CityST: Name'.
CODE_SUFFIX = r"(?s):\s*[A-Z0-9].*"
NOTE_WITH_SPACING = r"\s*\([^)]*\)\s*"
NOTE_TEXT = r"\(([^)]*)\)"
PLACE_PREFIX = r"^[^:]+:\s*"


def clean_airline_name(raw: Column) -> Column:
    """Strip the code suffix and notes: 'Red Kite Air (2): R1 (merged)' becomes 'Red Kite Air'."""
    return F.trim(
        F.regexp_replace(F.regexp_replace(raw, CODE_SUFFIX, ""), NOTE_WITH_SPACING, "")
    )


def extract_airline_notes(raw: Column) -> Column:
    """Extract the possibly empty text in the first pair of parentheses; return null if there is no pair."""
    return F.get(F.regexp_extract_all(raw, F.lit(NOTE_TEXT), 1), 0)


def clean_airport_name(raw: Column) -> Column:
    """Strip the location prefix: 'ElmtonXY: Elmton Field' becomes 'Elmton Field'."""
    return F.trim(F.regexp_replace(raw, PLACE_PREFIX, ""))
