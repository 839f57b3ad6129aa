"""Builders of small ranking tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

RAW_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("institute_id", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("pr_score", T.DoubleType()),
    T.StructField("pr_rank", T.DoubleType()), T.StructField("score", T.DoubleType()),
    T.StructField("year", T.IntegerType()), T.StructField("overall_rank", T.IntegerType()),
])

# Ten invented submissions covering ties, bounds, NULLs and duplicates.
GOLDEN = [
    (1, "U-01", "Alder Institute", "Northport", "East", 80.0, 5.0, 60.0, 2017, 3),
    (2, "U-01", "Alder Institute", "Northport", "East", 82.0, 4.0, 65.0, 2018, 2),
    (3, "U-02", "Birch College, Main", "Southby", "West", 20.0, 90.0, 40.0, 2017, 70),
    (4, "U-02", "Birch College, Main", "Southby", "West", 22.0, None, 41.5, 2018, 66),
    (5, "U-03", "Cedar University", "Northport", "East", 10.0, 150.0, 35.0, 2019, 98),
    (6, "U-04", "Dunmore Academy", "Lakeside", "North", 12.0, 140.0, 35.01, 2019, 95),
    (7, "U-05", "Elm Polytechnic", "Hillview", "West", 95.0, None, 80.0, 2020, 1),
    (8, "U-06", "Fir School", "Lakeside", "North", 50.0, 30.0, 50.0, 2021, 25),
    (9, "U-06", "Fir School", "Lakeside", "North", 50.0, 30.0, 50.0, 2021, 25),
    (10, "U-01", "Alder Institute", "Northport", "East", 85.0, 3.0, 64.99, 2021, 2),
]


def golden(spark):
    return spark.createDataFrame(GOLDEN, RAW_SCHEMA)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
