"""Delivered ranking CSV files: parsing lines into typed rows with a quarantine.

The input is one row per physical line (file_name, line_no, line, line_id) or the
files themselves, read through Spark's text source. Every line is parsed on its
own, so the work splits across tasks by line and never by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankwise.functions import csv_line as P

LINE_KEYS = ["line_id", "file_name", "line_no"]


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Classify every line: kind ('header', 'empty', 'data'), reason and values."""
    df = lines.withColumns(P.parse_columns(F.col("line")))
    kind = (F.when(F.col("line_no") == 1, F.lit("header"))
            .when(F.col("_body") == "", F.lit("empty"))
            .otherwise(F.lit("data")))
    df = df.withColumn("kind", kind)
    reason = F.when(F.col("kind") == "data",
                    P.reject_reason(F.col("_quotes_ok"), F.col("_n_fields"), F.col("_vals")))
    return df.withColumn("reason", reason)


def typed_records(parsed: DataFrame, keys: list[str] = LINE_KEYS) -> DataFrame:
    good = parsed.where((F.col("kind") == "data") & F.col("reason").isNull())
    return good.select(*keys, *P.typed_fields(F.col("_vals")))


def quarantine(parsed: DataFrame, keys: list[str] = LINE_KEYS) -> DataFrame:
    bad = parsed.where((F.col("kind") == "data") & F.col("reason").isNotNull())
    return bad.select(*keys, "reason")


def file_inventory(parsed: DataFrame) -> DataFrame:
    """Per file: BOM and header check on line 1, line, empty, good and rejected counts."""
    first = F.col("line_no") == 1
    data = F.col("kind") == "data"
    return parsed.groupBy("file_name").agg(
        F.coalesce(F.max(F.when(first, P.has_bom(F.col("line")))), F.lit(False)).alias("has_bom"),
        F.coalesce(F.max(F.when(first, P.header_ok(F.col("line")))), F.lit(False)).alias("header_ok"),
        F.count("*").alias("n_lines"),
        F.count_if(F.col("kind") == "empty").alias("n_empty"),
        F.count_if(data & F.col("reason").isNull()).alias("n_records"),
        F.count_if(data & F.col("reason").isNotNull()).alias("n_rejected"))


def read_ranking_files(spark: SparkSession, path: str, drop_malformed: bool = True) -> DataFrame:
    """Read delivered ranking files under the nine-column schema, without inference.

    Header lines (by content: the header, with or without a byte-order mark and
    spaces after commas) and empty lines give no row. With ``drop_malformed`` a
    record is kept exactly when its line is well-formed; otherwise malformed lines
    come back with NULL fields. Every row is parsed in full, so counts and
    projections always agree with the complete rows.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    df = lines.withColumns(P.parse_columns(F.col("line")))
    header_like = P.header_ok(F.col("line"))
    df = df.where(~header_like & (F.col("_body") != ""))
    reason = P.reject_reason(F.col("_quotes_ok"), F.col("_n_fields"), F.col("_vals"))
    if drop_malformed:
        df = df.where(reason.isNull())
        return df.select(*P.typed_fields(F.col("_vals")))
    return df.select(*[F.when(reason.isNull(), c) for c in P.typed_fields(F.col("_vals"))])

