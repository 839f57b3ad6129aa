import datetime as dt
import glob
import os

from pyspark.sql import types as T

from rankwise.session import run_path
from rankwise.streaming import rankings as streams
from tests.helpers import GOLDEN, RAW_SCHEMA

SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("reported_at", T.TimestampType()),
                                           T.StructField("loaded_at", T.TimestampType())])


def _land(spark, folder, ids, at):
    rows = [(*r, at, at) for r in GOLDEN if r[0] in ids]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _paths(spark):
    return [run_path(spark, f"test-stream-{n}") for n in ("landing", "target", "checkpoint")]


def test_late_files_land_and_copies_do_not(spark):
    landing, target, checkpoint = _paths(spark)
    _land(spark, landing, {1, 2, 3}, dt.datetime(2020, 6, 1))
    streams.ingest_rankings(spark, landing, target, checkpoint, SCHEMA)
    _land(spark, landing, {4, 5}, dt.datetime(2020, 1, 1))
    _land(spark, landing, {2, 3}, dt.datetime(2020, 6, 1))
    rows = streams.ingest_rankings(spark, landing, target, checkpoint, SCHEMA)
    assert sorted(r.row_id for r in rows.collect()) == [1, 2, 3, 4, 5]


def test_replayed_cleaning_batch_keeps_its_rows(spark):
    landing, target, checkpoint = _paths(spark)
    _land(spark, landing, {1, 2, 3, 4, 5}, dt.datetime(2020, 1, 1))
    streams.clean_rankings(spark, landing, target, checkpoint, SCHEMA)
    _land(spark, landing, {6, 7, 8, 9, 10}, dt.datetime(2020, 1, 2))
    streams.clean_rankings(spark, landing, target, checkpoint, SCHEMA)
    last = max(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc"))
    os.remove(last)  # as if the job had stopped before it could note the batch as done
    rows = streams.clean_rankings(spark, landing, target, checkpoint, SCHEMA)
    assert sorted(r.row_id for r in rows.collect()) == list(range(1, 11))


def test_days_are_utc_in_any_session(spark):
    landing, target, checkpoint = _paths(spark)
    _land(spark, landing, {1, 2}, dt.datetime(2020, 3, 1, 2, tzinfo=dt.timezone.utc))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        days = streams.daily_quality(spark, landing, target, checkpoint, SCHEMA).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r.day, r.n_rows) for r in days] == [(dt.date(2020, 3, 1), 2)]
