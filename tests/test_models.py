import numpy as np
import pandas as pd

from rankwise.operators.features import assemble_vector
from rankwise.operators.models import fit_forest, fit_linear


def _frame(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 1, size=(400, 3))
    y = 2017 + np.round(4 * x[:, 0] + 0.3 * rng.normal(size=400)).clip(0, 4)
    pdf = pd.DataFrame(x, columns=["a", "b", "c"])
    pdf["label"] = y
    pdf["row_id"] = range(len(pdf))
    return assemble_vector(spark.createDataFrame(pdf), ["a", "b", "c"]), pdf


def test_forest_repeats_and_stays_in_label_range(spark):
    df, pdf = _frame(spark)
    p1 = sorted((r.row_id, r.prediction) for r in fit_forest(df).transform(df).collect())
    p2 = sorted((r.row_id, r.prediction) for r in fit_forest(df.repartition(3)).transform(df).collect())
    assert p1 == p2
    preds = np.array([p for _, p in p1])
    assert preds.min() >= pdf.label.min() and preds.max() <= pdf.label.max()


def test_least_squares_matches_numpy(spark):
    df, pdf = _frame(spark)
    model = fit_linear(df)
    x = np.column_stack([np.ones(len(pdf)), pdf[["a", "b", "c"]].to_numpy()])
    beta = np.linalg.lstsq(x, pdf.label.to_numpy(), rcond=None)[0]
    assert np.allclose([model.intercept, *model.coefficients.toArray()], beta, atol=1e-8)
