"""Parse distances from free text such as '1,200 miles' and assign them to bins."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType

from flightmart.functions.text import label_at_index
from flightmart.schemas import MEASURE

BIN_WIDTH_MILES = 100
LAST_BIN_START_MILES = 3000

# Characters to strip before parsing. Includes the minus sign, since distances are never negative.
NON_NUMERIC_PATTERN = r"[^0-9.]+"

# Fast path for the feed's usual format, which parses several times faster than arbitrary text.
WHOLE_MILES_PATTERN = r"\A[0-9]{1,8}(?: miles)?\z"


def parse_distance(raw: Column) -> Column:
    """Parse miles to two decimal places; return null on overflow or if the text has no single valid number."""
    return _parse_number(raw, MEASURE, MEASURE)


def distance_labels(
    width: int = BIN_WIDTH_MILES, cap: int = LAST_BIN_START_MILES
) -> list[str]:
    """The bins from short to long: '0-100 miles', '101-200 miles', ... '3000+ miles'."""
    if cap % width or cap <= width:
        raise ValueError(f"{cap} miles is not two or more whole bins of {width}")
    middle_labels = [
        f"{upper - width + 1}-{upper} miles"
        for upper in range(2 * width, cap + 1, width)
    ]
    return [f"0-{width} miles", *middle_labels, f"{cap}+ miles"]


def distance_group(
    raw: Column, width: int = BIN_WIDTH_MILES, cap: int = LAST_BIN_START_MILES
) -> Column:
    """Return the bin label for the distance rounded to whole miles, or null if it cannot be parsed.

    Takes the raw text to avoid double rounding: rounding the two-decimal distance again would move
    100.495 miles into the next bin.
    """
    labels = distance_labels(width, cap)
    miles = _parse_number(raw, DecimalType(38, 0), DoubleType())
    bin_index = F.width_bucket(
        miles, F.lit(width + 0.5), F.lit(cap + 0.5), len(labels) - 2
    )
    return label_at_index(labels, bin_index.cast("int"))


def _parse_number(
    raw: Column, decimal_type: DecimalType, result_type: DataType
) -> Column:
    fast_path = F.when(
        raw.rlike(WHOLE_MILES_PATTERN), F.substring_index(raw, " ", 1).try_cast("int")
    )
    fallback = F.when(
        raw.rlike("[0-9]"),
        F.regexp_replace(raw, NON_NUMERIC_PATTERN, "").try_cast(decimal_type),
    )
    return F.coalesce(fast_path.cast(result_type), fallback.cast(result_type))
