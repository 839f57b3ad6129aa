"""Text normalization expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (any Unicode space)."""
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def fold_text(c: Column) -> Column:
    """Trim, collapse inner white-space runs to one space and lower-case."""
    return F.lower(F.regexp_replace(strip_space(c), r"[\s\p{Z}]+", " "))
