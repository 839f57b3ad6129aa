import numpy as np
import pandas as pd

from rankwise.operators.pca import covariance_eigen_shares, fit_pca, orient
from rankwise.operators.ranks import average_rank


def test_closed_form_eigen_shares(spark):
    rng = np.random.default_rng(1)
    mats = []
    for _ in range(5):
        a = rng.normal(size=(3, 3))
        mats.append(a @ a.T)
    mats.append(np.eye(3))
    cols = ["x", "y", "z"]
    rows = [(i, *[float(m[p, q]) for p in range(3) for q in range(3)]) for i, m in enumerate(mats)]
    names = [f"m{p}{q}" for p in range(3) for q in range(3)]
    df = spark.createDataFrame(rows, "g int, " + ", ".join(f"{n} double" for n in names))
    cov = {(cols[p], cols[q]): f"m{p}{q}" for p in range(3) for q in range(3)}
    out = {r.g: [r.share_1, r.share_2, r.share_3] for r in
           covariance_eigen_shares(df, cov, cols, ["g"]).collect()}
    for i, m in enumerate(mats):
        ev = np.sort(np.linalg.eigvalsh(m))[::-1]
        assert np.allclose(out[i], ev / ev.sum(), atol=1e-9)


def test_pca_loadings_orthonormal_and_signed(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 3)) @ np.array([[2, 0.5, 0], [0, 1, 0.3], [0, 0, 0.2]])
    df = spark.createDataFrame(pd.DataFrame(x, columns=["a", "b", "c"]))
    loadings, shares = fit_pca(df, ["a", "b", "c"])
    assert np.allclose(loadings.T @ loadings, np.eye(3), atol=1e-9)
    assert all(shares[i] >= shares[i + 1] for i in range(2)) and abs(sum(shares) - 1) < 1e-9
    for k in range(3):
        first = next(v for v in loadings[:, k] if abs(v) > 1e-6)
        assert first > 0
    assert np.array_equal(orient(-loadings), loadings)


def test_average_rank_matches_pandas(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 3000), "v": rng.integers(0, 50, 3000).astype(float)})
    pdf["id"] = range(len(pdf))
    df = spark.createDataFrame(pdf).repartition(11)
    got = average_rank(df, ["g"], "v", "r").toPandas().set_index("id").sort_index()
    want = pdf.groupby("g")["v"].rank(method="average")
    assert np.allclose(got["r"].to_numpy(), want.to_numpy())
