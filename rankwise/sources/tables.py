"""Parquet table access for the ranking data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.session import stored
from rankwise.spec import KEY, RANKING_COLUMNS

# Repeated keys that are sent to every executor at most; with more, all rows are shuffled by key.
BROADCAST_KEYS = 2_000_000


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def raw_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """ranking_rows as stored, replayed copies included."""
    return read_table(spark, base_dir, "ranking_rows")


def distinct_rows(df: DataFrame, key: str = KEY) -> DataFrame:
    """Keep one row per key.

    Replayed loads repeat whole rows, so any copy will do. Copies are dropped before and
    after one shuffle on the key. Jobs that keep few rows or columns filter first and use
    ``distinct`` on what is left.
    """
    return df.dropDuplicates([key])


def rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """ranking_rows with one row per row_id."""
    return distinct_rows(raw_rankings(spark, base_dir))


def distinct_wide_rows(df: DataFrame, key: str = KEY) -> DataFrame:
    """Like ``distinct_rows``, for wide tables with few copies that are read more than once.

    The keys that repeat are found first, at once. Then only their rows are shuffled, sorted
    and stored, and all others are read where they are.
    """
    repeated = stored(df.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1").select(F.col(key).alias("_key")))
    if repeated.count() > BROADCAST_KEYS:
        return stored(distinct_rows(df, key))
    same = F.col(key).eqNullSafe(F.col("_key"))
    copies = df.join(F.broadcast(repeated), same, "left_semi")
    return df.join(F.broadcast(repeated), same, "left_anti").unionByName(stored(distinct_rows(copies, key)))


def wide_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The submitted columns of ``rankings``, for jobs that encode or repair whole rows."""
    return distinct_wide_rows(raw_rankings(spark, base_dir).select(KEY, *RANKING_COLUMNS))
