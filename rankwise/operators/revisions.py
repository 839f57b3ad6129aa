"""Latest-revision tables: the current row of each natural key.

The current row of an (institute_id, year) key has the highest revision, then
the latest loaded_at, then the largest row_id. Picking it is a max over a struct
ordered by those fields, an aggregate with a map-side partial step: it is
associative, commutative and idempotent, so merging batches in any number, in any
order, or twice gives the same table, and a hot key is reduced on every mapper
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NATURAL_KEY = ["institute_id", "year"]
CURRENT_COLUMNS = ["institute_id", "year", "row_id", "revision", "loaded_at", "name", "city",
                   "state", "pr_score", "pr_rank", "score", "overall_rank"]
_PAYLOAD = ["name", "city", "state", "pr_score", "pr_rank", "score", "overall_rank"]


def latest_revision(df: DataFrame) -> DataFrame:
    """One current row per natural key, in the CURRENT_COLUMNS layout."""
    best = F.max(F.struct("revision", "loaded_at", "row_id", *_PAYLOAD)).alias("_b")
    out = df.groupBy(*NATURAL_KEY).agg(best)
    return out.select(*NATURAL_KEY, *[F.col(f"_b.{c}").alias(c) for c in
                                      ["row_id", "revision", "loaded_at", *_PAYLOAD]])


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``current``: new keys inserted, older revisions replaced."""
    incoming = latest_revision(batch.select(*CURRENT_COLUMNS))
    if current is None:
        return incoming
    return latest_revision(current.select(*CURRENT_COLUMNS).unionByName(incoming))
