"""Joins with tables that are usually, but not always, small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A lookup table of at most so many rows is sent to every executor; a larger one is shuffled.
BROADCAST_ROWS = 20_000


def join_lookup(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join ``rows`` with a checkpointed ``table`` that has one row for each key; null keys match."""
    if table.count() <= BROADCAST_ROWS:
        table = F.broadcast(table)
    named = table.select(*(F.col(k).alias(f"__{k}") for k in keys), *(c for c in table.columns if c not in keys))
    same = [rows[k].eqNullSafe(named[f"__{k}"]) for k in keys]
    return rows.join(named, same, how).drop(*(f"__{k}" for k in keys))
