"""Principal component analysis of a few standardized columns.

The covariance matrix is a global aggregate of pairwise co-moments (one partial
row per partition). Only that k x k matrix reaches Spark's driver, where MLlib's
PCA, or a k x k eigen-solve, turns it into loadings. Projection is a plain
projection with the loadings as literals.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankwise.operators.features import assemble_vector

SIGN_EPS = 1e-6


def orient(loadings: np.ndarray) -> np.ndarray:
    """Sign each component (a column) so its first entry above 1e-6 in size is positive."""
    out = loadings.copy()
    for k in range(out.shape[1]):
        for v in out[:, k]:
            if abs(v) > SIGN_EPS:
                if v < 0:
                    out[:, k] = -out[:, k]
                break
    return out


def fit_pca(df: DataFrame, cols: list[str], k: int | None = None):
    """Fit MLlib PCA on the given columns; returns (loadings d x k, variance shares)."""
    k = k or len(cols)
    vec = assemble_vector(df.select(*cols), cols, "pca_in", handle_invalid="error")
    model = PCA(k=k, inputCol="pca_in", outputCol="pca_out").fit(vec)
    loadings = orient(model.pc.toArray())
    return loadings, [float(v) for v in model.explainedVariance.toArray()]


def projection(cols: list[str], loadings: np.ndarray, prefix: str = "pc") -> list[Column]:
    """pc<k> = sum_i col_i * loading[i, k], summed in column order."""
    out = []
    for k in range(loadings.shape[1]):
        expr = None
        for i, c in enumerate(cols):
            term = F.col(c) * F.lit(float(loadings[i, k]))
            expr = term if expr is None else expr + term
        out.append(expr.alias(f"{prefix}{k + 1}"))
    return out


def covariance_eigen_shares(df: DataFrame, cov: dict[tuple[str, str], str], cols: list[str],
                            keep: list[str]) -> DataFrame:
    """Eigenvalue shares, largest first, of a symmetric 3 x 3 matrix held per row.

    ``cov`` names the column of each matrix entry. The closed-form trigonometric
    solution is evaluated row by row inside Spark in a few small projection steps,
    so per-group analyses need no Python and nothing leaves the executors.
    Adds share_1, share_2, share_3 to the ``keep`` columns.
    """
    a, b, c = cols
    col = F.col
    s1 = df.select(*keep, *[col(cov[(x, y)]).alias(n) for (x, y), n in
                            zip([(a, a), (b, b), (c, c), (a, b), (a, c), (b, c)],
                                ["a11", "a22", "a33", "a12", "a13", "a23"])])
    s2 = s1.withColumns({
        "q": (col("a11") + col("a22") + col("a33")) / 3,
        "p1": col("a12") * col("a12") + col("a13") * col("a13") + col("a23") * col("a23"),
    })
    s3 = s2.withColumn("p2", (col("a11") - col("q")) * (col("a11") - col("q"))
                       + (col("a22") - col("q")) * (col("a22") - col("q"))
                       + (col("a33") - col("q")) * (col("a33") - col("q")) + 2 * col("p1"))
    s4 = s3.withColumn("p", F.sqrt(col("p2") / 6))
    # p = 0 means a multiple of the identity: every eigenvalue equals q.
    s5 = s4.withColumns({
        "b11": F.try_divide(col("a11") - col("q"), col("p")),
        "b22": F.try_divide(col("a22") - col("q"), col("p")),
        "b33": F.try_divide(col("a33") - col("q"), col("p")),
        "b12": F.try_divide(col("a12"), col("p")),
        "b13": F.try_divide(col("a13"), col("p")),
        "b23": F.try_divide(col("a23"), col("p")),
    })
    det = (col("b11") * (col("b22") * col("b33") - col("b23") * col("b23"))
           - col("b12") * (col("b12") * col("b33") - col("b23") * col("b13"))
           + col("b13") * (col("b12") * col("b23") - col("b22") * col("b13")))
    s6 = s5.withColumn("phi", F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), det / 2))) / 3)
    s7 = s6.withColumns({
        "e1": col("q") + 2 * col("p") * F.cos(col("phi")),
        "e3": col("q") + 2 * col("p") * F.cos(col("phi") + F.lit(2 * np.pi / 3)),
    })
    s8 = s7.withColumn("e2", 3 * col("q") - col("e1") - col("e3"))
    flat = col("p2") <= F.lit(0.0)
    total = col("a11") + col("a22") + col("a33")
    return s8.select(*keep, *[
        F.when(total > 0, F.greatest(F.lit(0.0), F.when(flat, col("q")).otherwise(col(e))) / total)
        .alias(f"share_{k + 1}") for k, e in enumerate(["e1", "e2", "e3"])])
