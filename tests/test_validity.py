import math

from rankwise.operators import cleaning as ops
from tests.helpers import RAW_SCHEMA


def _rows(spark):
    nan = float("nan")
    data = [
        (1, "A", "n", "c", "s", 10.0, 5.0, 50.0, 2019, 3),       # clean
        (2, "A", "n", None, "s", 10.0, 5.0, 35.0, 2019, 3),      # NULL city, score at bound
        (3, "A", "n", "c", "s", nan, nan, 65.0, 2019, -1),       # NaN, NaN, bound, -1
        (4, "A", "n", "c", "s", 10.0, -1.0, None, 2019, None),   # sentinel, NULL, NULL
        (5, "A", "n", "c", "s", 10.0, 5.0, nan, 2019, 3),        # NaN score
        (6, "A", "n", "c", "s", 10.0, 5.0, 64.999, 2019, 3),     # clean, inside bound
    ]
    return spark.createDataFrame(data, RAW_SCHEMA)


def test_invalidate_range(spark):
    out = {r.row_id: r.score for r in ops.invalidate_range(_rows(spark), "score").collect()}
    assert out[1] == 50.0 and out[2] == -1.0 and out[3] == -1.0 and out[4] is None
    assert math.isnan(out[5]) and out[6] == 64.999


def test_fill_missing(spark):
    out = {r.row_id: r.pr_rank for r in ops.fill_missing(_rows(spark)).collect()}
    assert out[3] == -1.0 and out[4] == -1.0 and out[1] == 5.0


def test_dirty_and_clean_rows_partition_the_table(spark):
    df = _rows(spark)
    dirty = {r.row_id: r.n_invalid for r in ops.dirty_rows(df).collect()}
    assert dirty == {2: 2, 3: 4, 4: 3, 5: 1}
    clean = {r.row_id for r in ops.clean_rows(df).collect()}
    assert clean == {1, 6}


def test_invalid_cells_names_each_cell(spark):
    cells = {(r.row_id, r.column_name) for r in ops.invalid_cells(_rows(spark)).collect()}
    assert (3, "pr_score") in cells and (3, "overall_rank") in cells and (2, "city") in cells
    assert (2, "score") in cells and (4, "pr_rank") in cells
    assert len(cells) == 10


def test_rows_with_nulls_counts_nan_but_not_sentinel(spark):
    out = {r.row_id: r.n_missing for r in ops.rows_with_nulls(_rows(spark)).collect()}
    assert out == {2: 1, 3: 2, 4: 2, 5: 1}


def test_null_counts_ignores_nan(spark):
    row = ops.null_counts(_rows(spark)).first().asDict()
    assert row["pr_score"] == 0 and row["score"] == 1 and row["city"] == 1
    assert row["overall_rank"] == 1


def test_invalid_cell_summary(spark):
    out = {(r.year, r.column_name): r.n_invalid
           for r in ops.invalid_cell_summary(_rows(spark)).collect()}
    assert out[(2019, "score")] == 4
    assert sum(out.values()) == 10
