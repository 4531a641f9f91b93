"""Small text helpers."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so identifiers that differ in non-ASCII letters remain distinct."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def label_at_index(labels: Sequence[str], index: Column) -> Column:
    """Return the label at a 0-based index, or null. Labels are sent as one literal and must not contain newlines."""
    return F.get(F.split(F.lit("\n".join(labels)), "\n"), index)
