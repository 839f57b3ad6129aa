"""Bounded, repeatable samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str, of: int) -> Column:
    """crc32 of the id's text modulo ``of``; it parts documents into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % of


def bounded_sample(rows: DataFrame, group: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``group``, or all where there are fewer.

    Rows are drawn by a hash of doc_id, so the same rows give the same sample. ``group``
    has few values; rows in which it is null are left out.
    """
    sizes = rows.where(F.col(group).isNotNull()).groupBy(group).count().collect()
    draw = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 40)) / (1 << 40)
    wanted = F.lit(False)
    for value, n in sizes:
        wanted = wanted | ((F.col(group) == value) & (draw < most / n))
    return rows.where(wanted)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int, folds: int) -> DataFrame:
    """Texts and labels (doc_id, text, label) to learn from: at most about ``most`` of each label.

    Documents whose remainder by ``folds`` is 0 are held out. The sample of labels has a
    fixed bound, so it is sent to where the texts are read.
    """
    chosen = labels.where(remainder("doc_id", folds) != 0).select("doc_id", F.col(label).alias("label"))
    chosen = bounded_sample(chosen, "label", most).select(F.col("doc_id").alias("__id"), "label")
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("__id"))
            .select("doc_id", "text", "label"))
