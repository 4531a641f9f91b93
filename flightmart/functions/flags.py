"""0/1 flag columns for the fact table. Flags are never null, so they can be summed and averaged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ON_TIME_MINUTES = 15


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def delay_flag(minutes_late: Column, threshold: int = ON_TIME_MINUTES) -> Column:
    """Flag delays strictly above the threshold. A null delay counts as on time."""
    return flag(minutes_late > threshold)
