from pyspark.sql import functions as F

from rankwise.functions.text import fold_text, strip_space
from rankwise.plans.profile_jobs import with_state_code


def test_fold_text(spark):
    df = spark.createDataFrame([("  New   Vale ",), ("NV",), (None,)], "s string")
    got = [r.f for r in df.select(fold_text(F.col("s")).alias("f")).collect()]
    assert got == ["new vale", "nv", None]
    assert df.select(strip_space(F.col("s")).alias("t")).first().t == "New   Vale"


def test_state_matching_by_name_or_code(spark):
    lookup = spark.createDataFrame([("new vale", "NV"), ("nv", "NV"), ("old hill", "OH"), ("oh", "OH")],
                                   "state_key string, state_code string")
    rows = spark.createDataFrame([(1, " new  VALE"), (2, "nv "), (3, "Oh"), (4, "Nowhere"), (5, None)],
                                 "row_id long, state string")
    got = {r.row_id: r.state_code for r in with_state_code(rows, lookup).collect()}
    assert got == {1: "NV", 2: "NV", 3: "OH", 4: None, 5: None}
