"""CSV reading and writing on Spark's built-in CSV source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             mode: str = "PERMISSIVE", encoding: str = "UTF-8", header: bool = True,
             materialize: bool = False, **options) -> DataFrame:
    """Read headed CSV files (any Hadoop path or folder).

    Without ``schema`` the types are inferred, which costs an extra scan. With
    ``mode="DROPMALFORMED"`` Spark only parses the columns a query needs, so a
    pruned count can keep records a full read drops; ``materialize=True`` parses
    every column once into a checkpoint, so every later count and projection
    agrees with the full rows.
    """
    reader = spark.read.option("header", header).option("mode", mode).option("encoding", encoding)
    for k, v in options.items():
        reader = reader.option(k, v)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if materialize:
        from rankwise.session import reliable_checkpoint
        df = reliable_checkpoint(df)
    return df


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False,
              header: bool = True) -> None:
    """Write headed CSV. ``single_file`` funnels the output through one writer task,
    which suits hand-off files of modest size; otherwise every partition writes."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", header).csv(path)
