import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rankwise.operators import donor_cells
from rankwise.operators.donors import _tile_shortlist, cosine_pairs, nearest_donor, pick_best, task_count, vector_names
from rankwise.plans.cleaning import clean
from rankwise.spec import VECTOR_COLUMNS
from tests.helpers import golden

NAMES = vector_names(VECTOR_COLUMNS)


def brute_force(d: pd.DataFrame, c: pd.DataFrame, eps=1e-12):
    """Reference: every pair in Python floats, summed left to right."""
    out = {}
    for _, a in d.iterrows():
        best, best_id, scores = None, None, []
        for _, b in c.iterrows():
            dot = na = nb = 0.0
            for n in NAMES:
                dot += a[n] * b[n]
                na += a[n] * a[n]
                nb += b[n] * b[n]
            den = np.sqrt(na) * np.sqrt(nb)
            s = 0.0 if den == 0 else dot / den
            scores.append((int(b["row_id"]), s))
        top = max(s for _, s in scores)
        best_id = min(i for i, s in scores if s >= top - eps)
        out[int(a["row_id"])] = (best_id, dict(scores)[best_id])
    return out


def _frame(spark, rows):
    return spark.createDataFrame(pd.DataFrame(rows, columns=["row_id", *NAMES]))


def test_tiled_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    n_d, n_c = 40, 300
    vals = rng.integers(-1, 6, size=(n_d + n_c, len(NAMES))).astype(float)
    vals[n_d + 5] = vals[n_d + 6]          # duplicate donor vectors
    vals[n_d + 7] = 2 * vals[n_d + 8]      # proportional: exact tie in cosine
    vals[3] = 0.0                           # zero dirty vector
    vals[n_d + 9] = 0.0                     # zero donor vector
    ids = rng.permutation(10_000)[: n_d + n_c]
    rows = [(int(i), *v) for i, v in zip(ids, vals)]
    d = pd.DataFrame(rows[:n_d], columns=["row_id", *NAMES])
    c = pd.DataFrame(rows[n_d:], columns=["row_id", *NAMES])
    want = brute_force(d, c)
    for db, cb in [(7, 50), (4096, 32768)]:
        got = nearest_donor(_frame(spark, rows[:n_d]), _frame(spark, rows[n_d:]),
                            dirty_block=db, donor_block=cb).toPandas()
        assert len(got) == n_d
        for r in got.itertuples():
            assert r.donor_id == want[r.row_id][0]
            assert abs(r.similarity - want[r.row_id][1]) < 1e-15


@pytest.mark.parametrize("groups", [None, ["part"]])
def test_cells_find_the_same_donors(spark, groups):
    rng = np.random.default_rng(9)
    vals = np.round(rng.normal(size=(900, len(NAMES))) * rng.uniform(1, 50, len(NAMES)) + 20)
    vals[400:420] = vals[420] * np.arange(1, 21)[:, None]  # ties in cosine, in one cell and across its edge
    rows = spark.createDataFrame(pd.DataFrame(vals, columns=NAMES)).withColumn("row_id", F.monotonically_increasing_id())
    rows = rows.withColumn("part", (F.col("row_id") % 3).cast("int")).checkpoint()
    d, c = rows.where("row_id % 7 = 0"), rows.where("row_id % 7 <> 0")
    plain = nearest_donor(d.withColumn("all", F.lit(1)), c.withColumn("all", F.lit(1)), block_by=groups or ["all"])
    found = nearest_donor(d, c, block_by=groups, cell_donors=20)
    assert sorted(found.collect()) == sorted(plain.collect()) and found.count() == d.count()


def test_boxes_bound_every_donor():
    rng = np.random.default_rng(2)
    units = donor_cells.unit_vectors(rng.normal(size=(500, 4)))
    cells = donor_cells.split_cells(units, 4)
    sizes = np.bincount(cells.of(units), minlength=16)
    assert len(sizes) == 16 and sizes.min() > 20
    assert set(donor_cells.split_cells(np.ones((9, 4)), 3).of(np.ones((5, 4)))) == {0}


def test_pick_best_tie_rule(spark):
    cands = spark.createDataFrame(
        [(1, 9, 0.5), (1, 4, 0.5 - 5e-13), (1, 2, 0.5 - 2e-12), (2, 3, 0.1)],
        "row_id long, donor_id long, similarity double")
    out = {r.row_id: r.donor_id for r in pick_best(cands).collect()}
    assert out == {1: 4, 2: 3}


def test_golden_cleaning(spark):
    cleaned = clean(golden(spark)).cleaned
    rows = {r.row_id: r for r in cleaned.collect()}
    assert len(rows) == 10
    assert rows[2].donor_id == 1 and rows[2].score == 60.0 and rows[2].pr_rank == 4.0
    assert rows[4].donor_id == 8 and rows[4].pr_rank == 30.0 and rows[4].score == 41.5
    assert rows[5].donor_id == 6 and rows[5].score == 35.01
    assert rows[7].donor_id == 1 and rows[7].pr_rank == 5.0 and rows[7].score == 60.0
    assert {k for k, r in rows.items() if r.was_imputed} == {2, 4, 5, 7}
    assert rows[9].donor_id is None and rows[10].score == 64.99
    idx = {k: (r.institute_id_idx, r.name_idx, r.city_idx, r.state_idx) for k, r in rows.items()}
    assert idx[1] == (0.0, 0.0, 0.0, 0.0) and idx[3] == (1.0, 1.0, 2.0, 2.0)
    assert idx[8] == (2.0, 2.0, 1.0, 1.0) and idx[7] == (5.0, 5.0, 3.0, 2.0)


def test_no_donors_leaves_null(spark):
    df = golden(spark).withColumn("score", F.lit(None).cast("double"))
    cleaned = clean(df).cleaned.collect()
    assert len(cleaned) == 10
    assert all(r.score is None and r.was_imputed and r.donor_id is None for r in cleaned)


def test_within_group_search(spark):
    rows = [(1, 1.0, 0.0, "a"), (2, 0.0, 1.0, "b"), (3, 1.0, 0.1, "b"), (4, 0.9, 0.1, "a")]
    names = NAMES[:2]
    df = spark.createDataFrame(rows, f"row_id long, {names[0]} double, {names[1]} double, g string")
    dirty = df.where("row_id = 1")
    donors = df.where("row_id <> 1")
    out = nearest_donor(dirty, donors, cols=VECTOR_COLUMNS[:2], block_by=["g"]).collect()
    assert [(r.row_id, r.donor_id) for r in out] == [(1, 4)]
    # Without the group limit, row 3 (cosine 0.995) beats row 4 (0.994).
    out = nearest_donor(dirty, donors, cols=VECTOR_COLUMNS[:2]).collect()
    assert [(r.row_id, r.donor_id) for r in out] == [(1, 3)]


def test_approximate_search_is_close(spark):
    rng = np.random.default_rng(9)
    vals = rng.uniform(0, 50, size=(330, len(NAMES)))
    rows = [(i, *v) for i, v in enumerate(vals)]
    d = pd.DataFrame(rows[:30], columns=["row_id", *NAMES])
    c = pd.DataFrame(rows[30:], columns=["row_id", *NAMES])
    want = brute_force(d, c)
    got = nearest_donor(_frame(spark, rows[:30]), _frame(spark, rows[30:]), approximate=True).collect()
    assert sorted(r.row_id for r in got) == sorted(want)
    close = [r.similarity >= want[r.row_id][1] - 1e-3 for r in got]
    assert sum(close) >= 0.95 * len(close)


def test_all_pairs_write_no_row_twice(spark):
    rows = _frame(spark, [(i, *[float(i % 7 + k) for k in range(len(NAMES))]) for i in range(60)]).checkpoint()
    pairs = cosine_pairs(rows.where("row_id < 20"), rows.where("row_id >= 20"), dirty_block=5, donor_block=10)
    assert "Generate" not in pairs._jdf.queryExecution().toString()
    found = pairs.collect()
    assert len({(r.row_id, r.donor_id) for r in found}) == len(found) == 20 * 40
    assert all(r.similarity == pytest.approx(1) for r in found if (r.row_id - r.donor_id) % 7 == 0)


def test_groups_have_cells_of_their_own(spark):
    rng = np.random.default_rng(4)
    rows = pd.DataFrame(rng.uniform(1, 50, (3_000, len(NAMES))), columns=NAMES)
    rows["row_id"], rows["part"] = np.arange(3_000), np.where(np.arange(3_000) % 10, "large", "small")
    cells = donor_cells.learn_cells(spark.createDataFrame(rows), NAMES, ["part"], cell_donors=200)
    assert {group: c.depth for group, c in cells.items()} == {("large",): 3}


def test_donors_too_alike_for_single_precision(spark):
    # All cosines differ by less than 1e-7, and the nearest donor has the largest id.
    base = np.full(len(NAMES), 1e5)
    vals = [base + 10 * (40 - i) * np.eye(len(NAMES))[0] for i in range(40)]
    found = _tile_shortlist(NAMES)(pd.DataFrame([(99, *base)], columns=["row_id", *NAMES]),
                                   pd.DataFrame([(i, *v) for i, v in enumerate(vals)], columns=["row_id", *NAMES]))
    assert 39 in set(found.donor_id)


def test_branches_lead_to_all_near_cells():
    rng = np.random.default_rng(6)
    low = rng.normal(size=(7, 3))
    high = low + rng.uniform(0, 0.5, (7, 3))
    ids, units, reach = np.array([0, 1, 2, 4, 5, 6, 7]), rng.normal(size=(50, 3)), rng.uniform(0, 2, 50)
    gaps = np.maximum(np.maximum(low - units[:, None], units[:, None] - high), 0)
    want = {(i, ids[j]) for i, j in zip(*np.nonzero((gaps ** 2).sum(2) <= reach[:, None]))}
    assert set(zip(*donor_cells.Boxes(3, ids, low, high).within(units, reach))) == want


@pytest.mark.parametrize("tiles, pairs, tasks", [
    (1, 10, 1), (5, 10 ** 9, 5), (4000, 174_000_000, 11), (4000, 14_000_000_000, 88), (10 ** 6, 10 ** 13, 20_000)])
def test_large_searches_use_few_long_tasks(tiles, pairs, tasks):
    assert task_count(tiles, pairs, cores=8) == tasks


def test_ties_are_judged_by_the_best_of_all_cells(spark):
    # The first two donors share the row's cell and tie; the third, in the other cell, ties with the second only.
    names = NAMES[:2]
    schema = f"row_id long, {names[0]} double, {names[1]} double"
    sides = [(9, 0.0), (4, np.sqrt(1.6e-12)), (2, np.sqrt(3.2e-12)), (3, 0.5)]
    near = spark.createDataFrame([(i, 1.0, float(side)) for i, side in sides], schema)
    found = nearest_donor(spark.createDataFrame([(1, 1.0, 0.0)], schema), near, cols=VECTOR_COLUMNS[:2], cell_donors=2)
    assert [(r.row_id, r.donor_id) for r in found.collect()] == [(1, 4)]


def test_tiles_leave_out_what_cannot_match_the_best_known():
    near = pd.DataFrame([(i, *(np.eye(len(NAMES))[0] + i * np.eye(len(NAMES))[1])) for i in (1, 2)], columns=["row_id", *NAMES])
    asked = pd.DataFrame([(i, *np.eye(len(NAMES))[0]) for i in (7, 8)], columns=["row_id", *NAMES])
    found = _tile_shortlist(NAMES, known=True)(asked.assign(similarity=[0.5, 0.9]), near)
    assert found[["row_id", "donor_id"]].to_numpy().tolist() == [[7, 1]]
