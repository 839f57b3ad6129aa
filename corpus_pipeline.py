"""From raw documents to token ids: the corpus pipeline and its stages.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is written and
read again before the next stage. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.llm import credentials, language, mixing, near_duplicates, pieces, samples
from rankwise.llm.joins import join_lookup
from rankwise.session import reliable_checkpoint, run_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in which a learned language is recognised, or all if none could be learned."""
    model = language.learn_languages(docs.where(samples.remainder("doc_id", 4) != 2))
    if not model.languages:
        return docs
    return language.with_languages(docs, model).where("__lang != 'und'").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and of repeated rows.

    Different texts that share a doc_id count as different documents: all but one of them
    are told apart by a number made from id and text, beyond the ids in use.
    """
    text = F.xxhash64("text")
    shared = (docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("__one"), F.max(text).alias("__last"))
              .where("__one < __last").drop("__last"))
    made = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    rows = join_lookup(docs, reliable_checkpoint(shared), ["doc_id"]).withColumn(
        "__id", F.when(text != F.col("__one"), made).otherwise(F.col("doc_id").cast("long"))).drop("__one")
    groups = near_duplicates.near_duplicates(rows.select(F.col("__id").alias("doc_id"), "text"))
    dropped = groups.where("not kept").select(F.col("doc_id").alias("__dropped")).distinct()
    rest = rows.join(dropped, F.col("__id") == F.col("__dropped"), "left_anti")
    if not rest.groupBy("__id").count().where("count > 1 and __id is not null").isEmpty():
        rest = rest.where("__id is not null").dropDuplicates(["__id"]).unionByName(rest.where("__id is null"))
    return rest.select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a placeholder; every document stays."""
    return credentials.mask_secrets(docs)


def in_training_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat, cut and order documents as the training mix of their sources asks."""
    return mixing.training_documents(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts; adds piece_ids and piece_others, and training_position if ``docs`` were read from files.

    The mix is written in training order, but Spark reads files by size. The number of a
    row's file and its place therein keep the order.
    """
    if docs.inputFiles():
        file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
        docs = docs.select("*", (F.shiftleft(file, 40) + F.col("_metadata.row_index")).alias("training_position"))
    return pieces.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("mix", in_training_mix),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; rows come in training order."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs.orderBy("training_position")
