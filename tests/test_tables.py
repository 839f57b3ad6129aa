import pytest

from rankwise.sources import tables


@pytest.mark.parametrize("most_keys", [tables.BROADCAST_KEYS, 0])
def test_only_rows_with_copies_are_shuffled(spark, monkeypatch, most_keys):
    monkeypatch.setattr(tables, "BROADCAST_KEYS", most_keys)
    rows = spark.sql("select * from values (1L, 'a'), (2L, 'b'), (2L, 'b'), (null, 'c'), (null, 'c'), (3L, null) as t(row_id, name)")
    once = tables.distinct_wide_rows(rows)
    assert sorted(map(str, once.collect())) == sorted(map(str, tables.distinct_rows(rows).collect()))
    assert once.count() == 4
    assert "hashpartitioning" not in once._jdf.queryExecution().toString()
