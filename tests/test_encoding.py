import random

import pandas as pd

from rankwise.operators import encoding
from rankwise.operators.encoding import apply_dictionaries, fit_dictionaries, string_index


def test_frequency_order_with_code_point_ties(spark):
    vals = ["b", "a", "b", "c", "a", "B", None, "é", "c", "c"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "row_id long, v string")
    d = {r.v: (r.n_rows, r.idx) for r in string_index(df, "v").collect()}
    # c:3, then a and b tie at 2 (a first), then B, é (code points)
    assert d == {"c": (3, 0.0), "a": (2, 1.0), "b": (2, 2.0), "B": (1, 3.0), "é": (1, 4.0)}


def test_dense_indices_across_many_partitions(spark):
    rng = random.Random(7)
    rows = [(i, f"k{rng.randint(0, 400)}", f"m{rng.randint(0, 30)}") for i in range(5000)]
    df = spark.createDataFrame(rows, "row_id long, a string, b string").repartition(13)
    d = fit_dictionaries(df, ["a", "b"]).toPandas()
    pdf = pd.DataFrame(rows, columns=["row_id", "a", "b"])
    for col in ["a", "b"]:
        counts = pdf[col].value_counts().reset_index()
        counts.columns = ["value", "n"]
        counts = counts.sort_values(["n", "value"], ascending=[False, True]).reset_index(drop=True)
        got = d[d.column_name == col].sort_values("idx")
        assert got.idx.tolist() == [float(i) for i in range(len(counts))]
        assert got.value.tolist() == counts.value.tolist()


def test_apply_keeps_null_and_case(spark):
    df = spark.createDataFrame([(1, "X"), (2, "x"), (3, None), (4, "X")], "row_id long, t string")
    d = fit_dictionaries(df, ["t"])
    out = {r.row_id: r.t_idx for r in apply_dictionaries(df, d, ["t"]).collect()}
    assert out == {1: 0.0, 4: 0.0, 2: 1.0, 3: None}


def test_large_dictionaries_are_joined_without_sorting(spark, monkeypatch):
    monkeypatch.setattr(encoding, "BROADCAST_DICTIONARY_ROWS", 1)
    rows = spark.createDataFrame([(1, "b"), (2, "a"), (3, "b"), (4, None)], "row_id long, city string")
    coded = encoding.string_index_many(rows, ["city"])
    assert {r.row_id: r.city_idx for r in coded.collect()} == {1: 0.0, 2: 1.0, 3: 0.0, 4: None}
    assert "ShuffledHashJoin" in coded._jdf.queryExecution().toString()
