"""Column expressions that decide whether a ranking cell is missing or invalid.

A cell is invalid when it is NULL, NaN (doubles) or the sentinel -1 (numbers), and
a score is also invalid outside the open interval (35, 65). NaN sorts above every
number in Spark, so NaN is tested before any range comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankwise.spec import DOUBLE_COLUMNS, INT_COLUMNS, SCORE_HIGH, SCORE_LOW, SENTINEL


def is_missing(name: str) -> Column:
    """NULL, or NaN for a double column."""
    c = F.col(name)
    if name in DOUBLE_COLUMNS:
        return c.isNull() | F.isnan(c)
    return c.isNull()


def in_open_range(c: Column, low: float = SCORE_LOW, high: float = SCORE_HIGH) -> Column:
    """True for a non-NULL, non-NaN value strictly inside (low, high); never NULL."""
    return F.coalesce(~F.isnan(c) & (c > F.lit(low)) & (c < F.lit(high)), F.lit(False))


def valid_score(name: str = "score") -> Column:
    return in_open_range(F.col(name))


def is_invalid(name: str, sentinel: float | None = SENTINEL,
               range_rules: dict | None = None) -> Column:
    """True when the cell of column ``name`` must be repaired; never NULL."""
    rules = {"score": (SCORE_LOW, SCORE_HIGH)} if range_rules is None else range_rules
    c = F.col(name)
    cond = is_missing(name)
    numeric = name in DOUBLE_COLUMNS or name in INT_COLUMNS
    if numeric and sentinel is not None:
        cond = cond | (c == F.lit(sentinel))
    if name in rules:
        low, high = rules[name]
        cond = cond | ~in_open_range(c, low, high)
    return F.coalesce(cond, F.lit(True))


def count_true(conds: list[Column]) -> Column:
    """Number of true conditions, as an int."""
    total = F.lit(0)
    for cond in conds:
        total = total + cond.cast("int")
    return total.cast("int")


def any_true(conds: list[Column]) -> Column:
    out = F.lit(False)
    for cond in conds:
        out = out | cond
    return out
