import hashlib
import math

import numpy as np
import pytest

from rankwise.functions.numeric import round_half_up, shortest_text
from rankwise.operators import features as fx
from rankwise.operators.models import regression_metrics
from rankwise.operators.split import is_train, key_hash
from pyspark.sql import functions as F


def test_minmax_constant_and_rounding(spark):
    df = spark.createDataFrame([(1, 0.0, 7.0), (2, 3.0, 7.0), (3, 1.0, 7.0), (4, None, 7.0)],
                               "row_id long, a double, b double")
    out = {r.row_id: (r.a_s, r.b_s) for r in
           fx.minmax_scale(df, ["a", "b"], ["a_s", "b_s"]).collect()}
    assert out[1] == (0.0, 0.5) and out[2] == (1.0, 0.5) and out[3] == (0.333, 0.5)
    assert out[4][0] is None


def test_round_half_up_and_text(spark):
    df = spark.createDataFrame([(0.0005,), (-2.5,), (0.125,), (1.0,), (0.0,), (1e-4,), (0.1,)], "x double")
    got = df.select(round_half_up(F.col("x"), 3).alias("r"), shortest_text(F.col("x")).alias("t")).collect()
    assert [g.r for g in got[:2]] == [0.001, -2.5]
    assert [g.t for g in got] == ["0.0005", "-2.5", "0.125", "1.0", "0.0",
                                  "0.0001", "0.1"]


def test_standard_scale_constant_column(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 2.0), (5.0, 2.0)], "a double, b double")
    out = fx.standard_scale(df, ["a", "b"], ["za", "zb"]).collect()
    assert [r.za for r in out] == [-1.0, 0.0, 1.0] and all(r.zb == 0.0 for r in out)


def test_l2_normalize_keeps_zero(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],)], "features array<double>")
    out = [r.u for r in fx.l2_normalize(df, "features", "u").collect()]
    assert out == [[0.6, 0.8], [0.0, 0.0]]


def test_assemble_strict_fails_and_skip_drops(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 1.0), (float("nan"), 1.0)], "a double, b double")
    assert fx.assemble(df, ["a", "b"], handle_invalid="skip").count() == 1
    with pytest.raises(Exception):
        fx.assemble(df, ["a", "b"]).collect()


def test_metrics_known_values(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "label double, prediction double")
    m = regression_metrics(df).first()
    assert m.n == 3 and math.isclose(m.rmse, math.sqrt(4 / 3)) and math.isclose(m.r2, -1.0)
    const = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "label double, prediction double")
    assert regression_metrics(const).first().r2 is None


def test_split_hash_matches_md5(spark):
    ids = list(range(0, 2000, 7)) + [10 ** 12 + 3]
    df = spark.createDataFrame([(i,) for i in ids], "row_id long")
    got = {r.row_id: (r.h, r.t) for r in df.select("row_id", key_hash().alias("h"),
                                                      is_train().alias("t")).collect()}
    for i in ids:
        h = int(hashlib.md5(f"80:{i}".encode()).hexdigest()[:8], 16)
        assert got[i] == (h, h % 10000 < 7000)
    share = np.mean([v[1] for v in got.values()])
    assert 0.6 < share < 0.8


def test_select_features_by_name_and_position(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0, "t")], "row_id long, a double, b double, tmp string")
    assert fx.select_features(df, ["b", "a"], keep=("row_id",)).columns == ["row_id", "b", "a"]
    assert fx.select_features(df, slice(1, 3)).columns == ["a", "b"]


def test_rmse_and_r2_alone(spark):
    from rankwise.operators.models import r2, rmse
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "label double, prediction double")
    assert math.isclose(rmse(df).first()[0], math.sqrt(4 / 3))
    assert math.isclose(r2(df).first()[0], -1.0)
