"""Numeric column helpers: decimal rounding and vector text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, digits: int = 3) -> Column:
    """Round to ``digits`` places, halves away from zero.

    ``floor(|x| * 10^d + 0.5) / 10^d`` with the sign restored. It is written out
    rather than taken from ``round`` so that engines agree on half-way values.
    """
    scale = float(10 ** digits)
    mag = F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)
    return F.when(c.isNull() | F.isnan(c), c).otherwise(F.signum(c) * mag + F.lit(0.0))


def shortest_text(c: Column) -> Column:
    """Shortest decimal text that reads back to the same double, e.g. 0.0, 0.125, 1.0.

    Spark's double-to-string cast produces the shortest round-trip digits; values
    below 1e-3 or from 1e7 up come out in E notation, which is expanded here to
    plain decimals so every value keeps the ``digits.digits`` shape.
    """
    txt = c.cast("string")
    plain = F.when(
        F.instr(txt, "E") > 0,
        F.regexp_replace(F.format_number(c.cast("decimal(38,18)"), 18), ",", ""),
    ).otherwise(txt)
    trimmed = F.when(
        F.instr(txt, "E") > 0,
        F.regexp_replace(F.regexp_replace(plain, "0+$", ""), "\\.$", ".0"),
    ).otherwise(plain)
    return trimmed


def array_to_text(arr: Column, sep: str = ",") -> Column:
    """Join an array<double> into text, each element as ``shortest_text``."""
    return F.array_join(F.transform(arr, lambda x: shortest_text(x)), sep)
