"""Frequency-ordered string dictionaries, fitted and applied as distributed joins.

A dictionary maps each non-NULL value of a text column to a double index: 0.0 for
the most frequent value, then by falling count, ties broken by code-point order.
Counting is a partially aggregated shuffle; numbering uses a range-partitioned sort
plus per-partition offsets, so no step gathers the values on one task or on the
driver. Only one number per sorted partition reaches the driver side.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.session import stored
from rankwise.spec import KEY

# Dictionaries up to this many entries are broadcast when applied; larger ones are hashed and
# joined by a shuffle that sorts neither side, where adaptive skew handling splits hot values.
BROADCAST_DICTIONARY_ROWS = 200_000

_POS_BITS = 33


def dense_positions(df: DataFrame, order: list, group: str | None = None,
                    out: str = "pos") -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` (restarting per ``group`` if given).

    The sort range-partitions the data; each row's position is its partition's
    offset plus its place inside the partition. The sorted result is stored
    so both passes see the same partitions.
    """
    sort_keys = ([F.col(group)] if group else []) + list(order)
    ranked = df.orderBy(*sort_keys).withColumn("_mid", F.monotonically_increasing_id())
    ranked = stored(ranked)
    ranked = ranked.withColumns({
        "_part": F.shiftright(F.col("_mid"), _POS_BITS),
        "_inpart": F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
    })
    gcols = [group] if group else []
    # One row per (partition, group): bounded by the partition count times the
    # number of groups that straddle partitions, so it is safe to broadcast.
    sizes = ranked.groupBy("_part", *gcols).agg(
        F.count("*").alias("_n"), F.min("_inpart").alias("_first"))
    w = Window.partitionBy(*gcols).orderBy("_part") if gcols else Window.orderBy("_part")
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.fillna({"_offset": 0})
    joined = ranked.join(F.broadcast(offsets), ["_part", *gcols])
    pos = F.col("_offset") + F.col("_inpart") - F.col("_first")
    return joined.withColumn(out, pos).drop("_mid", "_part", "_inpart", "_n", "_first", "_offset")


def fit_dictionaries(df: DataFrame, cols: list[str], key: str = KEY) -> DataFrame:
    """Fit one dictionary per column in a single pass.

    Returns (column_name, value, n_rows, idx). ``df`` must hold one row per key.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
    long = df.select(F.inline(pairs)).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count("*").alias("n_rows"))
    numbered = dense_positions(counts, [F.desc("n_rows"), F.asc("value")],
                               group="column_name", out="idx")
    return numbered.withColumn("idx", F.col("idx").cast("double"))


def string_index(df: DataFrame, col: str) -> DataFrame:
    """The dictionary of one column: (col, n_rows, idx)."""
    d = fit_dictionaries(df, [col])
    return d.select(F.col("value").alias(col), "n_rows", "idx")


def apply_dictionaries(df: DataFrame, dictionaries: DataFrame, cols: list[str],
                       suffix: str = "_idx", handle_invalid: str = "keep") -> DataFrame:
    """Add ``<col>_idx`` for each column; NULL text gives a NULL index.

    With ``handle_invalid="error"``, a NULL or unknown value fails the job; with ``"size"``
    an unknown value gets the size of its dictionary.
    """
    out = df
    # One small aggregate sizes every dictionary before choosing its join.
    sizes = {r["column_name"]: r["n"] for r in
             dictionaries.groupBy("column_name").agg(F.count("*").alias("n")).collect()}
    for c in cols:
        d = (dictionaries.where(F.col("column_name") == c)
             .select(F.col("value").alias(f"_v_{c}"), F.col("idx").alias(f"{c}{suffix}")))
        side = F.broadcast(d) if sizes.get(c, 0) <= BROADCAST_DICTIONARY_ROWS else d.hint("shuffle_hash")
        out = out.join(side, out[c].cast("string") == side[f"_v_{c}"], "left").drop(f"_v_{c}")
        if handle_invalid == "size":
            unknown = F.when(F.col(c).isNotNull(), F.lit(float(sizes.get(c, 0))))
            out = out.withColumn(f"{c}{suffix}", F.coalesce(f"{c}{suffix}", unknown))
        if handle_invalid == "error":
            out = out.withColumn(
                f"{c}{suffix}",
                F.when(F.col(f"{c}{suffix}").isNull(),
                       F.raise_error(F.lit(f"no index for a value of column {c}")).cast("double"))
                .otherwise(F.col(f"{c}{suffix}")))
    return out


def string_index_many(df: DataFrame, cols: list[str], key: str = KEY) -> DataFrame:
    """Encode several text columns with their own dictionaries, fitted together."""
    dictionaries = fit_dictionaries(df, cols, key)
    return apply_dictionaries(df, dictionaries, cols)
