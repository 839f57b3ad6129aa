from rankwise.plans.cleaning import encoded_rankings
from rankwise.session import stored
from rankwise.sources.tables import rankings


def test_stored_rows_are_read_by_column(spark):
    rows = spark.sql("select * from values (1L, 'a', double('nan')), (2L, null, null) as t(row_id, name, score)")
    kept = stored(rows)
    assert kept.dtypes == rows.dtypes
    assert sorted(map(str, kept.collect())) == sorted(map(str, rows.collect()))
    assert stored(rows.where("row_id > 2")).count() == 0


def test_encoded_rankings_are_stored_as_files(spark, small_dir):
    assert encoded_rankings(rankings(spark, small_dir)).inputFiles()
