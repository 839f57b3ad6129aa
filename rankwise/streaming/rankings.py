"""Structured Streaming jobs over arriving ranking rows and CSV lines.

Every job reads a folder that receives parquet files (a landing zone), keeps its
progress in a checkpoint folder, and writes its target through ``foreachBatch``
keyed by the micro-batch id, so a batch replayed after a restart rewrites the same
output instead of adding to it. Runs use ``availableNow``: each run processes
whatever has landed and stops, and the next run resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankwise.functions.validity import any_true, is_invalid
from rankwise.operators.cleaning import null_counts
from rankwise.operators.revisions import CURRENT_COLUMNS, merge_latest
from rankwise.sources import ranking_csv as rc
from rankwise.sources import store
from rankwise.spec import RANKING_COLUMNS

# Rows submitted more than this before the newest submission seen are late.
LATE_ALLOWANCE = "7 days"


def _source(spark: SparkSession, landing: str, schema: StructType,
            max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_batches(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).drop("batch")


def ingest_rankings(spark: SparkSession, landing: str, target: str, checkpoint: str,
                    schema: StructType, max_files: int | None = 1) -> DataFrame:
    """Land arriving ranking rows into ``target``, dropping replayed copies.

    Copies share row_id and loaded_at. Each micro-batch is compared with the rows that
    earlier ones landed in its own range of loaded_at, so no row is too late to land and
    no state grows with the history.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        low, high = batch.agg(F.min("loaded_at"), F.max("loaded_at")).first()
        fresh = batch.dropDuplicates(["row_id"])
        if low is not None and store.exists(spark, target):
            landed = spark.read.parquet(target)
            seen = landed.where((F.col("batch") < batch_id) & F.col("loaded_at").between(F.lit(low), F.lit(high)))
            fresh = fresh.join(seen.select("row_id"), "row_id", "left_anti")
        fresh.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    _run(_source(spark, landing, schema, max_files).writeStream.foreachBatch(sink), checkpoint)
    return read_batches(spark, target).select(*schema.fieldNames())


def null_profile(spark: SparkSession, landing: str, target: str, checkpoint: str,
                 schema: StructType, max_files: int | None = 1) -> DataFrame:
    """Running NULL counts per column, every arriving row counted.

    A global streaming aggregate keeps one row of counts as state; each batch
    commits the updated row as a new snapshot of ``target``.
    """
    counts = null_counts(_source(spark, landing, schema, max_files))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/v={batch_id + 1:06d}")

    _run(counts.writeStream.outputMode("complete").foreachBatch(sink), checkpoint)
    return store.read_current(spark, target)


def daily_quality(spark: SparkSession, landing: str, target: str, checkpoint: str,
                  schema: StructType, max_files: int | None = 1) -> DataFrame:
    """Submissions and dirty rows per UTC day of reported_at, as they stream in.

    A seven-day watermark on reported_at bounds the state: once a day closes, later
    rows for it are left out. Counts are emitted in update mode and upserted into
    a small per-day target, so the target always holds each day's latest count.
    """
    rows = (_source(spark, landing, schema, max_files)
            .withWatermark("reported_at", LATE_ALLOWANCE)
            .dropDuplicatesWithinWatermark(["row_id"]))
    dirty = any_true([is_invalid(c) for c in RANKING_COLUMNS])
    per_day = (rows.groupBy(F.window("reported_at", "1 day").alias("w"))
               .agg(F.count("*").alias("n_rows"), F.count_if(dirty).alias("n_dirty"))
               .select(F.date_from_unix_date((F.unix_seconds("w.start") / 86_400).cast("int")).alias("day"),
                       "n_rows", "n_dirty"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        current = store.read_current(spark, target)
        fresh = batch.withColumn("_at", F.lit(batch_id))
        merged = fresh if current is None else current.unionByName(fresh)
        best = merged.groupBy("day").agg(F.max_by(F.struct("n_rows", "n_dirty", "_at"), "_at").alias("b"))
        store.commit(spark, target, best.select("day", "b.n_rows", "b.n_dirty", "b._at"))

    _run(per_day.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return store.read_current(spark, target).select("day", "n_rows", "n_dirty")


def latest_revision(spark: SparkSession, landing: str, target: str, checkpoint: str,
                    schema: StructType, max_files: int | None = 1) -> DataFrame:
    """Merge each micro-batch into the current table of latest revisions.

    The merge is idempotent and order-free, so a batch replayed after a restart
    leaves the target unchanged.
    """
    rows = _source(spark, landing, schema, max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.commit(spark, target, merge_latest(store.read_current(spark, target), batch))

    _run(rows.writeStream.foreachBatch(sink), checkpoint)
    return store.read_current(spark, target).select(*CURRENT_COLUMNS)


def ingest_files(spark: SparkSession, landing: str, target: str, checkpoint: str,
                 schema: StructType, max_files: int | None = 1) -> tuple[DataFrame, DataFrame]:
    """Parse arriving CSV lines (whole files per landed parquet file) into typed
    rows and a quarantine; returns (typed rows, quarantine)."""
    lines = _source(spark, landing, schema, max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = rc.parsed_lines(batch).persist()
        rc.typed_records(parsed).write.mode("overwrite").parquet(f"{target}/rows/batch={batch_id}")
        rc.quarantine(parsed).write.mode("overwrite").parquet(f"{target}/quarantine/batch={batch_id}")
        parsed.unpersist()

    _run(lines.writeStream.foreachBatch(sink), checkpoint)
    return read_batches(spark, f"{target}/rows"), read_batches(spark, f"{target}/quarantine")


def clean_rankings(spark: SparkSession, landing: str, target: str, checkpoint: str,
                   schema: StructType, max_files: int | None = 1) -> DataFrame:
    """Repair dirty rows as they arrive, using the donors seen so far.

    Every micro-batch adds its new rows (replays removed by row_id) to a snapshot
    of all rows seen, re-fits the text dictionaries over them, and repairs the
    batch's dirty rows from the donor rows seen up to and including this batch.
    The batch's rows, donors and repaired rows alike, land in
    ``target/rows/batch=<id>`` in the cleaned layout; indices are those of the
    dictionaries at the time of the batch. Each batch rereads the rows seen so far,
    so its cost grows with the history. Rows seen carry the id of their batch: a batch
    replayed after a restart leaves out its own earlier rows and writes the same output.
    """
    from rankwise.operators.donors import nearest_donor
    from rankwise.operators.repair import donor_fill, donor_rows, encode_rankings
    from rankwise.session import reliable_checkpoint
    from rankwise.spec import CLEAN_COLUMNS, KEY

    seen_path = f"{target}/seen"
    cols = [KEY, *RANKING_COLUMNS]

    def sink(batch: DataFrame, batch_id: int) -> None:
        seen = store.read_current(spark, seen_path)
        if seen is not None:
            seen = seen.where(F.col("batch_id") != batch_id)
        fresh = batch.select(*cols).dropDuplicates([KEY])
        if seen is not None:
            fresh = fresh.join(seen.select(KEY), KEY, "left_anti")
        fresh = reliable_checkpoint(fresh)
        everything = fresh.withColumn("batch_id", F.lit(batch_id))
        if seen is not None:
            everything = seen.unionByName(everything)
        encoded = reliable_checkpoint(
            encode_rankings(everything.select(*cols)).join(fresh.select(KEY, F.lit(True).alias("_new")), KEY, "left")
            .fillna({"_new": False}))
        donors = encoded.where(~F.col("dirty"))
        dirty_new = encoded.where(F.col("dirty") & F.col("_new"))
        matches = nearest_donor(dirty_new, donors)
        scope = encoded.where(F.col("_new") | ~F.col("dirty"))
        repaired = donor_fill(scope, matches)
        kept = donor_rows(encoded.where(F.col("_new")))
        kept.unionByName(repaired).select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(
            f"{target}/rows/batch={batch_id}")
        store.commit(spark, seen_path, everything)

    _run(_source(spark, landing, schema, max_files).writeStream.foreachBatch(sink), checkpoint)
    return read_batches(spark, f"{target}/rows")
