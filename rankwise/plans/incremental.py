"""Incremental, restartable loading of ranking rows into a target table.

Rows are taken in loaded_at order in batches spanning ``months`` calendar months
of loaded_at (six by default). Each run first compares the row_ids of the input with
those of the target, so it finds every row that is not loaded yet, one delivered late
with an older loaded_at too. Batch ``n`` is written to ``target/batch=n`` (replacing any
partial earlier attempt), then the progress log gets a new snapshot naming ``n``. Each
batch skips rows that the target already holds, so nothing is lost or doubled after a crash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.sources import store

PROGRESS = "_progress"


def batch_spans(rows: DataFrame, months: int = 6) -> list[tuple[int, int]]:
    """First and last microsecond since the epoch of each batch: one for each non-empty
    span of ``months`` calendar months. One small row per span reaches Spark's driver."""
    first = F.floor((F.year("loaded_at") * 12 + F.month("loaded_at") - 1) / months) * months

    def start_of(month: Column) -> Column:
        return F.unix_micros(F.to_timestamp(F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))))

    return sorted((r[0], r[1] - 1) for r in rows.select(start_of(first), start_of(first + months)).distinct().collect())


def committed(spark: SparkSession, target: str) -> int:
    """The last committed batch number, or 0."""
    log = store.read_current(spark, f"{target}/{PROGRESS}")
    return log.first()["batch"] if log else 0


def load_incrementally(spark: SparkSession, rows: DataFrame, target: str,
                       max_batches: int | None = None) -> DataFrame:
    """Run (or resume) the load; stop after ``max_batches`` batches if given.

    ``rows`` needs row_id and loaded_at; rows that share a row_id are copies of each other.
    """
    done = committed(spark, target)

    def not_loaded(df: DataFrame, within: Column) -> DataFrame:
        if not done:
            return df.where(within)
        loaded = spark.read.parquet(target).where(F.col("batch") <= done).where(within)
        return df.where(within).join(loaded.select("row_id"), "row_id", "left_anti")

    for low, high in batch_spans(not_loaded(rows.select("row_id", "loaded_at"), F.lit(True)))[:max_batches]:
        # A plain comparison with literals reaches both parquet scans.
        within = F.col("loaded_at").between(*(F.timestamp_micros(F.lit(t)) for t in (low, high)))
        batch = not_loaded(rows, within).dropDuplicates(["row_id"])
        batch.write.mode("overwrite").parquet(f"{target}/batch={done + 1}")
        done += 1
        store.commit(spark, f"{target}/{PROGRESS}", spark.createDataFrame([(done,)], "batch int"))
    return read_target(spark, target, rows.columns)


def read_target(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    done = committed(spark, target)
    if done == 0:
        return spark.read.parquet(target).limit(0).select(*columns)
    data = spark.read.parquet(target).where(F.col("batch") <= done)
    return data.select(*columns)
