"""Order statistics within groups without gathering a group into one task.

Spark's ranking windows put a whole partition-by group into one task. Here the
rows are range-sorted across the cluster, each sorted partition counts its own
slice, and a group's running totals continue from the partitions before it, so
a group of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.session import reliable_checkpoint

_POS_BITS = 33


def running_count(df: DataFrame, group: list[str], order: str, weight: str) -> DataFrame:
    """Add ``_before``: the sum of ``weight`` over rows of the same group that come
    earlier in ``order``. ``df`` should hold one row per (group, order) value."""
    ranked = df.orderBy(*group, order).withColumn("_mid", F.monotonically_increasing_id())
    ranked = reliable_checkpoint(ranked).withColumn("_part", F.shiftright("_mid", _POS_BITS))
    # Inside a partition: a window over that partition's slice of the group only.
    w_in = (Window.partitionBy("_part", *group).orderBy("_mid")
            .rowsBetween(Window.unboundedPreceding, -1))
    ranked = ranked.withColumn("_in", F.coalesce(F.sum(weight).over(w_in), F.lit(0)))
    # Partition totals per group: one row per (partition, group) slice.
    slices = ranked.groupBy("_part", *group).agg(F.sum(weight).alias("_slice"))
    w_off = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_off", F.coalesce(F.sum("_slice").over(w_off), F.lit(0)))
    out = ranked.join(offsets.select("_part", *group, "_off"), ["_part", *group])
    return out.withColumn("_before", F.col("_off") + F.col("_in")).drop(
        "_mid", "_part", "_in", "_off")


def average_rank(df: DataFrame, group: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the 1-based rank of ``value`` within its group, ties sharing the
    average of the ranks they span."""
    counts = df.groupBy(*group, value).agg(F.count("*").alias("_cnt"))
    ranked = running_count(counts, group, value, "_cnt")
    ranked = ranked.select(*group, value,
                           (F.col("_before") + (F.col("_cnt") + 1) / 2.0).alias(out))
    return df.join(ranked, [*group, value])
