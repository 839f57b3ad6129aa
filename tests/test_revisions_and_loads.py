import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankwise.operators.revisions import CURRENT_COLUMNS, latest_revision, merge_latest
from rankwise.plans.incremental import load_incrementally
from rankwise.session import run_path
from tests.helpers import RAW_SCHEMA

T0 = dt.datetime(2020, 1, 1)


def _rows(spark):
    base = [
        (1, "A", "n", "c", "s", 1.0, 1.0, 50.0, 2020, 5, 1, T0, T0 + dt.timedelta(days=1)),
        (2, "A", "n", "c", "s", 1.0, 1.0, 51.0, 2020, 4, 2, T0, T0 + dt.timedelta(days=40)),
        (3, "A", "n", "c", "s", 1.0, 1.0, 52.0, 2020, 3, 2, T0, T0 + dt.timedelta(days=80)),
        (4, "B", "m", "c", "s", 1.0, 1.0, 53.0, 2021, 2, 1, T0, T0 + dt.timedelta(days=200)),
        (4, "B", "m", "c", "s", 1.0, 1.0, 53.0, 2021, 2, 1, T0, T0 + dt.timedelta(days=200)),
        (5, "B", "m", "c", "s", 1.0, 1.0, 54.0, 2021, 1, 1, T0, T0 + dt.timedelta(days=100)),
    ]
    schema = T.StructType(RAW_SCHEMA.fields + [
        T.StructField("revision", T.IntegerType()), T.StructField("reported_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType())])
    return spark.createDataFrame(base, schema)


def test_latest_revision_rule(spark):
    cur = {(r.institute_id, r.year): r.row_id for r in latest_revision(_rows(spark)).collect()}
    # A/2020: revisions 2 tie, later loaded_at wins; B/2021: revision 1 tie, later load wins.
    assert cur == {("A", 2020): 3, ("B", 2021): 4}


def test_merge_is_order_free_and_idempotent(spark):
    rows = _rows(spark)
    a, b = rows.where("row_id <= 2"), rows.where("row_id > 2")
    one = merge_latest(merge_latest(None, a), b)
    two = merge_latest(merge_latest(merge_latest(None, b), a), a)
    key = lambda df: sorted(tuple(r) for r in df.select(*CURRENT_COLUMNS).collect())
    assert key(one) == key(two) == key(latest_revision(rows))


def test_incremental_load_takes_rows_that_arrive_within_a_loaded_span(spark):
    rows = _rows(spark)
    target = run_path(spark, "test-arrivals")
    early = load_incrementally(spark, rows.where("row_id in (1, 2)"), target)
    assert early.count() == 2
    full = load_incrementally(spark, rows, target)
    assert sorted(r.row_id for r in full.collect()) == [1, 2, 3, 4, 5]


def test_incremental_load_takes_late_rows_that_are_older_than_loaded_ones(spark):
    rows = _rows(spark)
    target = run_path(spark, "test-late-rows")
    load_incrementally(spark, rows.where("row_id in (2, 4)"), target)
    full = load_incrementally(spark, rows, target)
    assert sorted(r.row_id for r in full.collect()) == [1, 2, 3, 4, 5]


def test_incremental_load_resumes_without_duplicates(spark):
    rows = _rows(spark)
    target = run_path(spark, "test-incremental")
    first = load_incrementally(spark, rows, target, max_batches=1)
    assert first.count() == 4  # rows loaded in the first six months
    full = load_incrementally(spark, rows, target)
    again = load_incrementally(spark, rows, target)
    ids = sorted(r.row_id for r in again.collect())
    assert ids == [1, 2, 3, 4, 5] and full.count() == 5
    assert again.where(F.col("row_id") == 4).count() == 1
