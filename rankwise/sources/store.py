"""A target kept as numbered snapshots in a shared folder.

Each commit writes a complete new snapshot (``v=<n>``) and Spark marks it with
``_SUCCESS`` only when every task has finished, so a job stopped mid-write leaves
the previous snapshot current. A reader always sees the newest finished snapshot.
Nothing is deleted: earlier snapshots stay until the folder's owner removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, root, _ = _fs(spark, path)
    return fs.exists(root)


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Every snapshot number under ``path``, and whether that snapshot is finished."""
    fs, root, jvm = _fs(spark, path)
    if not fs.exists(root):
        return {}
    found = [st.getPath() for st in fs.listStatus(root) if st.isDirectory() and st.getPath().getName().startswith("v=")]
    return {int(p.getName()[2:]): fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")) for p in found}


def list_versions(spark: SparkSession, path: str) -> list[int]:
    """Finished snapshot numbers under ``path``, ascending."""
    return sorted(n for n, finished in _versions(spark, path).items() if finished)


def current_path(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest finished snapshot."""
    versions = list_versions(spark, path)
    return f"{path}/v={versions[-1]:06d}" if versions else None


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    current = current_path(spark, path)
    return spark.read.parquet(current) if current else None


def commit(spark: SparkSession, path: str, df: DataFrame,
           save: Callable[[DataFrame, str], None] = lambda df, folder: df.write.parquet(folder)) -> int:
    """Write ``df`` as the next snapshot with ``save``; returns its number.

    A number that an unfinished attempt has used is not used again.
    """
    number = max(_versions(spark, path), default=0) + 1
    save(df, f"{path}/v={number:06d}")
    return number
