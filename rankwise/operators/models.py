"""Regression models and their metrics, on MLlib.

Least squares uses MLlib's normal-equation solver: the Gram matrix is aggregated on
the executors and only the small (features x features) system is solved by Spark's
driver. The forest uses MLlib's distributed tree learner.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.spec import KEY

FOREST_TREES = 20
FOREST_DEPTH = 5
FOREST_BINS = 190
FOREST_SEED = 80
# Rows of one task of a forest fit, and the least number of tasks.
FOREST_TASK_ROWS, FOREST_TASKS = 50_000, 8


def linear_regression(label: str = "label", features: str = "features") -> LinearRegression:
    return LinearRegression(featuresCol=features, labelCol=label, predictionCol="prediction",
                            fitIntercept=True, regParam=0.0, elasticNetParam=0.0,
                            solver="normal", standardization=False)


def forest_regression(label: str = "label", features: str = "features",
                      max_bins: int = FOREST_BINS, max_depth: int = FOREST_DEPTH,
                      num_trees: int = FOREST_TREES, seed: int = FOREST_SEED) -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol=features, labelCol=label, predictionCol="prediction",
                                 numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins,
                                 impurity="variance", featureSubsetStrategy="onethird",
                                 subsamplingRate=1.0, bootstrap=True, seed=seed)


def fit_linear(train: DataFrame, label: str = "label", features: str = "features"):
    return linear_regression(label, features).fit(train)


def moments(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Means and population covariances of some columns, in one pass; 0 without rows."""
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    row = df.agg(*[F.coalesce(F.avg(c), F.lit(0.0)) for c in cols],
                 *[F.coalesce(F.covar_pop(cols[i], cols[j]), F.lit(0.0)) for i, j in pairs]).first()
    products = np.zeros((len(cols), len(cols)))
    for (i, j), value in zip(pairs, row[len(cols):]):
        products[i, j] = products[j, i] = value
    return np.array(row[:len(cols)]), products


def least_squares(means: np.ndarray, products: np.ndarray, used: list[int]) -> tuple[float, np.ndarray]:
    """Intercept and slopes of the last column on the ``used`` ones, from ``moments``."""
    slopes = np.linalg.lstsq(products[np.ix_(used, used)], products[used, -1], rcond=1e-12)[0]
    return float(means[-1] - slopes @ means[used]), slopes


def linear_value(intercept: float, slopes: Iterable[float], cols: list[str]) -> Column:
    """A linear model's value; NULL if a feature is NULL."""
    out = F.lit(float(intercept))
    for slope, c in zip(slopes, cols):
        out = out + F.lit(float(slope)) * F.col(c)
    return out


def stable_layout(df: DataFrame, key: str = KEY) -> DataFrame:
    """Hash-partition by key and sort within partitions: a seeded forest sees the
    same rows in the same places on every run, whatever the input layout. The number
    of partitions follows from the number of rows alone."""
    partitions = max(FOREST_TASKS, -(-df.count() // FOREST_TASK_ROWS))
    return df.repartition(partitions, key).sortWithinPartitions(key)


def fit_forest(train: DataFrame, label: str = "label", features: str = "features",
               key: str = KEY, laid_out: bool = False, **kw):
    """Fit a forest that a seed repeats; ``laid_out`` rows come from ``stable_layout``."""
    return forest_regression(label, features, **kw).fit(train if laid_out else stable_layout(train, key))


def regression_pipeline(input_cols: list[str], model: str = "linear", label: str = "label",
                        use_normalized: bool = False, **forest_kw) -> Pipeline:
    """Assembler, unit-length normalizer and a regressor as one reusable unit.

    The normalizer's output feeds the regressor only with ``use_normalized``.
    """
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features", handleInvalid="skip")
    normalizer = Normalizer(inputCol="features", outputCol="features_unit", p=2.0)
    feats = "features_unit" if use_normalized else "features"
    reg = (linear_regression(label, feats) if model == "linear"
           else forest_regression(label, feats, **forest_kw))
    return Pipeline(stages=[assembler, normalizer, reg])


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One pass: n, rmse = sqrt(mean(err^2)), r2 = 1 - mse / var_pop(label).

    r2 is NULL when the label is constant.
    """
    err2 = F.pow(F.col(label).cast("double") - F.col(prediction), 2)
    agg = df.agg(F.count("*").alias("n"), F.avg(err2).alias("_mse"),
                 F.var_pop(F.col(label).cast("double")).alias("_var"))
    return agg.select(
        F.col("n"), F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_mse") / F.col("_var")).alias("r2"))


def rmse(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: sqrt(mean((label - prediction)^2))."""
    return regression_metrics(df, label, prediction).select("rmse")


def r2(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: 1 - SSE / SST around the mean label; NULL for a constant label."""
    return regression_metrics(df, label, prediction).select("r2")


def coefficients(model, terms: list[str]) -> list[tuple[str, float]]:
    """('intercept', b0), then one (term, slope) per feature, in feature order."""
    return [("intercept", float(model.intercept))] + [
        (t, float(v)) for t, v in zip(terms, model.coefficients.toArray())]


def tree_summaries(model) -> list[tuple[int, int, int, float]]:
    """(tree, depth, nodes, weight) for every tree of a fitted forest."""
    return [(i, t.depth, t.numNodes, float(w))
            for i, (t, w) in enumerate(zip(model.trees, model.treeWeights))]
