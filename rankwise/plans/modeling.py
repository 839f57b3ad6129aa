"""Regression and PCA workflows over the cleaned ranking table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.functions.numeric import round_half_up
from rankwise.operators.features import assemble_vector, minmax_expr, minmax_scale, minmax_stats, standard_scale
from rankwise.operators.models import fit_forest, fit_linear, regression_metrics
from rankwise.operators.pca import fit_pca, projection
from rankwise.operators.split import is_train
from rankwise.spec import FEATURE_COLUMNS, FEATURE_SOURCES, KEY, LABEL, PCA_COLUMNS


def scaled_features(cleaned: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """The cleaned table plus the five min-max scaled, rounded regression features."""
    return minmax_scale(cleaned, FEATURE_SOURCES, FEATURE_COLUMNS, digits=3, fit_on=fit_on)


def model_frame(cleaned: DataFrame) -> DataFrame:
    """row_id, the scaled features, the ``features`` vector, label and is_train.

    Rows with a NULL feature are dropped by the assembler.
    """
    scaled = scaled_features(cleaned).select(
        KEY, LABEL, *FEATURE_COLUMNS,
        F.col(LABEL).cast("double").alias("label"), is_train().alias("is_train"))
    return assemble_vector(scaled, FEATURE_COLUMNS, "features", handle_invalid="skip")


def evaluate(frame: DataFrame, model: str = "linear", **forest_kw):
    """Fit on training rows, score test rows; returns (fitted model, test predictions)."""
    train = frame.where("is_train")
    test = frame.where("NOT is_train")
    fitted = fit_linear(train) if model == "linear" else fit_forest(train, **forest_kw)
    return fitted, fitted.transform(test)


def evaluation_row(frame: DataFrame, predictions: DataFrame) -> DataFrame:
    """n_train, n_test, rmse, r2 from a frame and its test predictions."""
    n_train = frame.where("is_train").count()
    m = regression_metrics(predictions)
    return m.select(F.lit(n_train).cast("bigint").alias("n_train"),
                    F.col("n").cast("bigint").alias("n_test"), "rmse", "r2")


def pca_inputs(cleaned: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Min-max scale (0.5 if constant), round half up to 3 places, then standardize
    perception score, perception rank and score: columns z_pr_score, z_pr_rank, z_score.

    With ``by``, every statistic is taken within each group and joined back on the group
    key. Groups are few, such as ranking years: their statistics are broadcast.
    """
    if not by:
        scaled = minmax_scale(cleaned, PCA_COLUMNS, [f"m_{c}" for c in PCA_COLUMNS], digits=3)
        return standard_scale(scaled, [f"m_{c}" for c in PCA_COLUMNS], [f"z_{c}" for c in PCA_COLUMNS])
    mm = cleaned.groupBy(*by).agg(*[F.min(c).alias(f"lo_{c}") for c in PCA_COLUMNS],
                                 *[F.max(c).alias(f"hi_{c}") for c in PCA_COLUMNS])
    scaled = cleaned.join(F.broadcast(mm), by).withColumns({
        f"m_{c}": round_half_up(
            F.when(F.col(f"hi_{c}") == F.col(f"lo_{c}"), F.lit(0.5))
            .otherwise((F.col(c) - F.col(f"lo_{c}")) / (F.col(f"hi_{c}") - F.col(f"lo_{c}"))), 3)
        for c in PCA_COLUMNS})
    st = scaled.groupBy(*by).agg(*[F.avg(f"m_{c}").alias(f"mu_{c}") for c in PCA_COLUMNS],
                                 *[F.stddev_samp(f"m_{c}").alias(f"sd_{c}") for c in PCA_COLUMNS])
    out = scaled.join(F.broadcast(st), by).withColumns({
        f"z_{c}": F.when(F.coalesce(F.col(f"sd_{c}"), F.lit(0.0)) == 0, F.lit(0.0))
        .otherwise((F.col(f"m_{c}") - F.col(f"mu_{c}")) / F.col(f"sd_{c}"))
        for c in PCA_COLUMNS})
    return out


def pca_fit(standardized: DataFrame):
    """(loadings 3 x 3 with signed columns, variance shares) of the standardized inputs."""
    return fit_pca(standardized, [f"z_{c}" for c in PCA_COLUMNS], k=len(PCA_COLUMNS))


def pca_project(standardized: DataFrame, loadings: np.ndarray, k: int = 3) -> DataFrame:
    cols = [f"z_{c}" for c in PCA_COLUMNS]
    return standardized.select(KEY, *projection(cols, loadings[:, :k]))


def minmax_train_only(cleaned: DataFrame) -> DataFrame:
    """Scale with minima and maxima of the training rows only."""
    train = cleaned.where(is_train())
    stats = minmax_stats(train, FEATURE_SOURCES)
    return cleaned.select(KEY, is_train().alias("is_train"), *[
        minmax_expr(c, *stats[c], 3).alias(o) for c, o in zip(FEATURE_SOURCES, FEATURE_COLUMNS)])
