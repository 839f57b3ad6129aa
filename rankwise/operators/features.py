"""Feature operators: min-max and standard scaling, vector assembly and normalization.

Fitting a scaler is one global aggregate (partial per partition, one small row at
the end); applying it is a projection with the fitted numbers as literals, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.functions.numeric import array_to_text, round_half_up


def _finite(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def minmax_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Minimum and maximum of each column, NULL and NaN ignored."""
    aggs = []
    for c in cols:
        aggs += [F.min(_finite(c)).alias(f"lo_{c}"), F.max(_finite(c)).alias(f"hi_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def minmax_expr(c: str, lo, hi, digits: int | None = 3) -> Column:
    """(x - lo) / (hi - lo), 0.5 for a constant column, optionally rounded half up."""
    x = F.col(c).cast("double")
    if lo is None or hi is None:
        scaled = F.lit(None).cast("double")
    elif hi == lo:
        scaled = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.5))
    else:
        scaled = (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
    return round_half_up(scaled, digits) if digits is not None else scaled


def minmax_scale(df: DataFrame, cols: list[str], outs: list[str], digits: int | None = 3,
                 fit_on: DataFrame | None = None) -> DataFrame:
    """Append min-max scaled copies of ``cols`` named ``outs``.

    Statistics come from ``fit_on`` when given (e.g. training rows only), else from
    ``df`` itself.
    """
    stats = minmax_stats(fit_on if fit_on is not None else df, cols)
    return df.withColumns({o: minmax_expr(c, *stats[c], digits) for c, o in zip(cols, outs)})


def standard_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standard_expr(c: str, mean, sd) -> Column:
    """(x - mean) / sd, and 0 for a constant column."""
    x = F.col(c).cast("double")
    if mean is None:
        return F.lit(None).cast("double")
    if sd is None or sd == 0:
        return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
    return (x - F.lit(float(mean))) / F.lit(float(sd))


def standard_scale(df: DataFrame, cols: list[str], outs: list[str]) -> DataFrame:
    """Centre on the mean and divide by the sample standard deviation."""
    stats = standard_stats(df, cols)
    return df.withColumns({o: standard_expr(c, *stats[c]) for c, o in zip(cols, outs)})


def assemble(df: DataFrame, cols: list[str], out: str = "features",
             handle_invalid: str = "error") -> DataFrame:
    """Pack numeric columns, in order, into an array<double> column.

    ``handle_invalid="error"`` fails the job on a NULL or NaN; ``"skip"`` drops the row.
    """
    vals = [F.col(c).cast("double") for c in cols]
    bad = F.lit(False)
    for v in vals:
        bad = bad | v.isNull() | F.isnan(v)
    if handle_invalid == "skip":
        return df.where(~bad).withColumn(out, F.array(*vals))
    arr = F.when(bad, F.raise_error(F.lit(f"NULL or NaN in a column assembled into {out}"))
                 .cast("array<double>")).otherwise(F.array(*vals))
    return df.withColumn(out, arr)


def assemble_vector(df: DataFrame, cols: list[str], out: str = "features",
                    handle_invalid: str = "skip") -> DataFrame:
    """MLlib vector assembly, for model inputs."""
    return VectorAssembler(inputCols=cols, outputCol=out,
                           handleInvalid=handle_invalid).transform(df)


def l2_normalize(df: DataFrame, col: str = "features", out: str = "features_unit") -> DataFrame:
    """Divide an array<double> by its Euclidean norm; a zero vector stays zero."""
    norm = F.sqrt(F.aggregate(F.col(col), F.lit(0.0), lambda acc, x: acc + x * x))
    return df.withColumn(out, F.when(norm == 0, F.col(col))
                         .otherwise(F.transform(F.col(col), lambda x: x / norm)))


def vector_to_text(df: DataFrame, col: str = "features", out: str = "features_text",
                   sep: str = ",") -> DataFrame:
    """Comma-joined shortest round-trip text of an array or MLlib vector column."""
    arr = F.col(col)
    if dict(df.dtypes)[col] not in ("array<double>",):
        from pyspark.ml.functions import vector_to_array
        arr = vector_to_array(arr)
    return df.withColumn(out, array_to_text(arr, sep))


def vector_element(df: DataFrame, col: str = "features", index: int = 0,
                   digits: int = 3, out: str = "first_value") -> DataFrame:
    """One element of a vector column, rounded half up; no Python UDF involved."""
    arr = F.col(col)
    if dict(df.dtypes)[col] not in ("array<double>",):
        from pyspark.ml.functions import vector_to_array
        arr = vector_to_array(arr)
    return df.withColumn(out, round_half_up(F.get(arr, index), digits))


def select_features(df: DataFrame, cols: Sequence[str | int] | slice, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep feature columns, by name, by position or by a slice of positions, plus ``keep``.

    Everything else (temporaries, raw inputs) is dropped, so later scans read only
    what the model needs.
    """
    names = df.columns[cols] if isinstance(cols, slice) else [df.columns[c] if isinstance(c, int) else c for c in cols]
    extra = [k for k in keep if k not in names]
    return df.select(*extra, *names)
