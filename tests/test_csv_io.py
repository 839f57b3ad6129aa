import pytest

from rankwise.sources.csv_io import read_csv, write_csv

# A small made-up file with one short and one long record.
MALFORMED = "a,b,c\n1,2,3\n4,5\n6,7,8,9\n10,,12\n"


def test_drop_malformed_counts_agree_with_rows(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text(MALFORMED, encoding="utf-8")
    full = read_csv(spark, str(path), schema="a int, b int, c int")
    assert sorted(tuple(r) for r in full.collect()) == [(1, 2, 3), (4, 5, None), (6, 7, 8), (10, None, 12)]
    kept = read_csv(spark, str(path), schema="a int, b int, c int", mode="DROPMALFORMED",
                    materialize=True)
    assert sorted(tuple(r) for r in kept.collect()) == [(1, 2, 3), (10, None, 12)]
    assert kept.count() == 2 and kept.select("a").count() == 2


def test_write_modes(spark, tmp_path):
    df = spark.createDataFrame([(1, 0.125, None), (2, 1.0, 7)], "id long, x double, d long")
    path = str(tmp_path / "out")
    write_csv(df, path, mode="overwrite", single_file=True)
    write_csv(df.where("id = 1"), path, mode="overwrite", single_file=True)
    back = read_csv(spark, path, schema="id long, x double, d long")
    assert [tuple(r) for r in back.collect()] == [(1, 0.125, None)]
    assert len([p for p in (tmp_path / "out").iterdir() if p.name.startswith("part-")]) == 1
    fresh = str(tmp_path / "fresh")
    write_csv(df, fresh, mode="errorifexists")
    with pytest.raises(Exception):
        write_csv(df, fresh, mode="errorifexists")
    assert read_csv(spark, fresh, schema="id long, x double, d long").count() == 2
