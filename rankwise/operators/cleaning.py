"""Row- and cell-level validity operators over the raw ranking table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.functions.validity import any_true, count_true, in_open_range, is_invalid, is_missing
from rankwise.spec import KEY, RANKING_COLUMNS, SCORE_HIGH, SCORE_LOW, SENTINEL


def invalidate_range(df: DataFrame, col: str = "score", low: float = SCORE_LOW,
                     high: float = SCORE_HIGH, sentinel: float = SENTINEL) -> DataFrame:
    """Replace numbers outside the open interval (low, high) by ``sentinel``.

    Both bounds are invalid. NULL and NaN pass through unchanged.
    """
    c = F.col(col)
    out = (F.when(c.isNull() | F.isnan(c), c)
           .when(in_open_range(c, low, high), c)
           .otherwise(F.lit(float(sentinel))))
    return df.withColumn(col, out.cast("double"))


def fill_missing(df: DataFrame, cols: list[str] | None = None,
                 sentinel: float = SENTINEL) -> DataFrame:
    """Replace NULL and NaN by ``sentinel`` in ``cols`` (default: pr_rank)."""
    cols = cols or ["pr_rank"]
    return df.withColumns({
        c: F.when(is_missing(c), F.lit(float(sentinel))).otherwise(F.col(c)) for c in cols
    })


def rows_with_nulls(df: DataFrame, cols: list[str] | None = None, key: str = KEY) -> DataFrame:
    """Rows with a NULL (or NaN in a double column) among ``cols``: key and n_missing."""
    cols = cols or RANKING_COLUMNS
    n = count_true([is_missing(c) for c in cols])
    return df.select(F.col(key), n.alias("n_missing")).where(F.col("n_missing") > 0)


def invalid_flags(cols: list[str] | None = None, sentinel: float | None = SENTINEL):
    cols = cols or RANKING_COLUMNS
    return [is_invalid(c, sentinel) for c in cols]


def is_dirty(cols: list[str] | None = None, sentinel: float | None = SENTINEL):
    return any_true(invalid_flags(cols, sentinel))


def dirty_rows(df: DataFrame, cols: list[str] | None = None, key: str = KEY,
               sentinel: float | None = SENTINEL) -> DataFrame:
    """Rows holding at least one invalid cell: key and n_invalid."""
    n = count_true(invalid_flags(cols, sentinel))
    return df.select(F.col(key), n.alias("n_invalid")).where(F.col("n_invalid") > 0)


def clean_rows(df: DataFrame, cols: list[str] | None = None, key: str = KEY,
               sentinel: float | None = SENTINEL) -> DataFrame:
    """The donor pool: rows without any invalid cell, ranking columns unchanged.

    The complement of ``dirty_rows`` written as a negated filter, so it needs no join.
    """
    cols = cols or RANKING_COLUMNS
    return df.where(~is_dirty(cols, sentinel)).select(key, *cols)


def invalid_cells(df: DataFrame, cols: list[str] | None = None, key: str = KEY,
                  sentinel: float | None = SENTINEL, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per invalid cell: key and column_name (plus ``keep`` columns)."""
    cols = cols or RANKING_COLUMNS
    names = F.array(*[F.when(is_invalid(c, sentinel), F.lit(c)) for c in cols])
    bad = F.filter(names, lambda x: x.isNotNull())
    return (df.select(F.col(key), *[F.col(k) for k in keep], F.explode(bad).alias("column_name")))


def null_counts(df: DataFrame, include_nan: bool = False) -> DataFrame:
    """One row: for every column, the number of NULL cells (NaN counted only on request)."""
    aggs = []
    for name, dtype in df.dtypes:
        cond = F.col(name).isNull()
        if include_nan and dtype in ("double", "float"):
            cond = cond | F.isnan(F.col(name))
        aggs.append(F.count_if(cond).cast("bigint").alias(name))
    return df.agg(*aggs)


def invalid_cell_summary(df: DataFrame, cols: list[str] | None = None,
                         sentinel: float | None = SENTINEL) -> DataFrame:
    """Invalid cells per stored year and column."""
    cells = invalid_cells(df, cols, sentinel=sentinel, keep=("year",))
    return cells.groupBy("year", "column_name").agg(F.count("*").alias("n_invalid"))
