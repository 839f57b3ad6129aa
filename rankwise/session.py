"""Session helpers: the shared work folder and run-scoped paths under it."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints, hand-off files and job targets live below it, so they survive the
    loss of any executor. A cluster names a shared file system in the setting. Where it
    is unset, a session on one machine gets a temporary folder; a cluster gets an error.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="rankwise-")
        spark.conf.set(CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the work folder, unique to this call."""
    return f"{work_dir(spark)}/rankwise-{name}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, name: str) -> str:
    """The lasting path of a job's output under the work folder, the same for every run."""
    return f"{work_dir(spark)}/rankwise-output/{name}"


def reliable_checkpoint(df):
    """Materialize ``df`` to the shared checkpoint folder and cut its lineage.

    Used where a result feeds several later stages, or where recomputing it after an
    executor loss would repeat an expensive or order-sensitive step.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Materialize ``df`` as Parquet under the work folder and read it back.

    Serves the same ends as ``reliable_checkpoint``. A later stage reads only the columns that it
    uses, which is far quicker on large tables; rows may come back in another order and layout.
    """
    path = run_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
