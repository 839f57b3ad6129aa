"""Repeatable train/test split by a hash of the key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.spec import KEY, SPLIT_SEED, TRAIN_PER_10000


def key_hash(key: str = KEY, seed: int = SPLIT_SEED) -> Column:
    """Integer value of the first 8 hex digits of md5('<seed>:<key as text>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_train(key: str = KEY, seed: int = SPLIT_SEED, train_per_10000: int = TRAIN_PER_10000) -> Column:
    """Training membership depends only on the key, never on partitioning or order."""
    return (key_hash(key, seed) % 10000) < train_per_10000


def fold_of(key: str = KEY, seed: int = SPLIT_SEED, folds: int = 5) -> Column:
    return (key_hash(key, seed) % folds).cast("int")


def train_test_split(df: DataFrame, key: str = KEY, seed: int = SPLIT_SEED,
                     train_per_10000: int = TRAIN_PER_10000, method: str = "hash",
                     fraction: float = 0.7):
    """Split into (train, test). ``method="random"`` uses seeded ``randomSplit``."""
    if method == "random":
        train, test = df.randomSplit([fraction, 1 - fraction], seed)
        return train, test
    flag = is_train(key, seed, train_per_10000)
    return df.where(flag), df.where(~flag)


def with_split(df: DataFrame, key: str = KEY, seed: int = SPLIT_SEED) -> DataFrame:
    return df.withColumn("split", F.when(is_train(key, seed), F.lit("train")).otherwise(F.lit("test")))


def split_counts(train: DataFrame, test: DataFrame) -> DataFrame:
    tagged = (train.select(F.lit("train").alias("split"))
              .unionByName(test.select(F.lit("test").alias("split"))))
    return tagged.groupBy("split").agg(F.count("*").alias("n_rows"))
