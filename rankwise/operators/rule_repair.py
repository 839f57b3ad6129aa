"""Repair of number columns by the caller's own validity rules.

A row with an invalid cell takes the values of its most similar fully valid row. Only the
columns that are valid in the row itself are compared, so rows are searched in groups by which
columns those are. Donors join each group with zeros in the other columns, which leaves the
cosine over the known ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.operators.donors import nearest_donor, vector_names
from rankwise.session import reliable_checkpoint
from rankwise.spec import KEY


@dataclass(frozen=True)
class ValidRange:
    """Valid numbers lie from ``low`` to ``high``, both ends included unless ``strict``."""

    low: float = -inf
    high: float = inf
    strict: bool = False

    def holds(self, name: str) -> Column:
        """Whether a cell is valid; NULL and NaN never are."""
        c = F.col(name).cast("double")
        inside = (c > self.low) & (c < self.high) if self.strict else (c >= self.low) & (c <= self.high)
        return F.coalesce(~F.isnan(c) & inside, F.lit(False))


def repair_by_rules(rows: DataFrame, rules: dict[str, ValidRange], keep: tuple[str, ...] = ()) -> DataFrame:
    """Repair the columns that ``rules`` names: row_id, those columns, ``keep``, was_imputed, donor_id.

    ``rows`` holds one row for each row_id. Similarity is the cosine over the columns that are
    valid in the row to repair, 0 for a zero vector or if there is none; within 1e-12 of the
    best the smallest row_id wins. Valid cells never change. Without donors invalid cells
    become NULL.
    """
    cols = list(rules)
    every = (1 << len(cols)) - 1
    known = F.lit(0)
    for i, c in enumerate(cols):
        known = known + F.when(rules[c].holds(c), 1 << i).otherwise(0)
    rows = reliable_checkpoint(rows.select(KEY, *cols, *keep, known.alias("_known")))
    dirty, donors = rows.where(F.col("_known") != every), rows.where(F.col("_known") == every)
    # At most one set of known columns for each row of 2 ** (number of columns).
    sets = [r[0] for r in dirty.select("_known").distinct().collect()]

    def vectors(df: DataFrame) -> DataFrame:
        alone = F.bit_count("_known") == 1  # all directions are alike, whatever the length
        values = [F.when(F.col("_known").bitwiseAND(1 << i) == 0, 0.0)
                  .when(alone, F.signum(F.col(c))).otherwise(F.col(c).cast("double")) for i, c in enumerate(cols)]
        return df.select(KEY, "_known", *[v.alias(n) for v, n in zip(values, vector_names(cols))])

    spread = donors.withColumn("_known", F.explode(F.array(*map(F.lit, sets)).cast("array<int>")))
    found = nearest_donor(vectors(dirty), vectors(spread), cols, block_by=["_known"])
    fills = donors.select(F.col(KEY).alias("donor_id"), *[F.col(c).alias(f"_d_{c}") for c in cols])
    matched = found.select(KEY, "donor_id").join(fills, "donor_id")
    kinds = dict(rows.dtypes)
    filled = [F.when(F.col("_known").bitwiseAND(1 << i) != 0, F.col(c)).otherwise(F.col(f"_d_{c}")).cast(kinds[c]).alias(c)
              for i, c in enumerate(cols)]
    return rows.join(matched, KEY, "left").select(
        KEY, *filled, *keep, (F.col("_known") != every).alias("was_imputed"), "donor_id")
