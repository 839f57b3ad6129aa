import math
import random
from itertools import combinations

import numpy as np
import pytest

from rankwise.plans import cleaning_jobs, delivery_jobs, model_jobs, profile_jobs
from rankwise.session import output_path
from rankwise.sources import store
from tests import plain
from tests.helpers import RAW_SCHEMA

HEADER = "Institute ID,Name,City,State,PR Score,PR Rank,Score,Year,Rank"


def submissions(rng, n, gaps):
    """Made-up submissions by key; ``gaps`` columns may lack a value."""
    out = {}
    for k in range(n):
        i = rng.randrange(30)
        row = [f"U-{i}", f"Name {rng.randrange(20)}", f"City {i % 7}", f"State {i % 5}", round(rng.uniform(5, 95), 2),
               float(rng.randint(1, 300)), round(rng.uniform(33, 67), 2), rng.randint(2017, 2021), rng.randint(1, 300)]
        for c in gaps:
            if rng.random() < 0.04:
                row[c] = None
        out[k * 3 + 1] = row
    return out


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of small tables, and the same rows as plain Python values."""
    rng = random.Random(11)
    known, new = submissions(rng, 260, (2, 5, 6, 8)), submissions(rng, 90, range(9))
    new[1][0], new[4][1] = "U-new", "Name, new"
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(k, *r) for k, r in known.items()] + [(1, *known[1])], RAW_SCHEMA).repartition(3).write.parquet(
        f"{folder}/ranking_rows.parquet")
    text = {k: ",".join("" if v is None else f'"{v}"' if "," in str(v) else str(v) for v in r) for k, r in new.items()}
    lines = [(0, "f", 1, HEADER), *[(k, "f", k + 1, t) for k, t in text.items()], (5, "f", 6, "short,line"), (6, "f", 7, "")]
    spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string").write.parquet(
        f"{folder}/ranking_csv_lines.parquet")
    return folder, known, new


@pytest.fixture(scope="module")
def model(tables):
    """The linear model of the known rows, worked out without Spark."""
    cleaned = plain.clean(tables[1])
    features, limits = plain.scaled(cleaned)
    years = {k: r[7] for k, (r, _) in cleaned.items()}
    return plain.fit(features, years, [k for k in years if plain.trains(k)]), features, years, limits


def test_predictions_and_their_errors(spark, tables, model):
    terms, features, years, _ = model
    held_out = [k for k in years if not plain.trains(k)]
    n, rmse, r2 = plain.errors(terms, features, years, held_out)
    row = model_jobs.linreg_evaluate(spark, tables[0]).first()
    assert (row.n_train, row.n_test) == (len(years) - n, n)
    assert (row.rmse, row.r2) == pytest.approx((rmse, r2), abs=1e-9)
    for job in (model_jobs.linreg_predict, model_jobs.reusable_linear_model):
        found = {r.row_id: (r.prediction, r.year) for r in job(spark, tables[0]).collect()}
        assert set(found) == set(held_out)
        for k, (prediction, year) in found.items():
            assert year == years[k] and prediction == pytest.approx(terms @ [1, *features[k]], abs=1e-6)
    everyone = {r.row_id: (r.prediction, r.split) for r in model_jobs.score_all_rows(spark, tables[0]).collect()}
    assert everyone == {k: (pytest.approx(terms @ [1, *features[k]], abs=1e-6), "train" if plain.trains(k) else "test")
                        for k in years}
    for r in model_jobs.residuals_by_year(spark, tables[0]).collect():
        off = [terms @ [1, *features[k]] - years[k] for k in held_out if years[k] == r.year]
        assert (r.n, r.bias, r.rmse) == pytest.approx((len(off), np.mean(off), math.sqrt(np.mean(np.square(off)))), abs=1e-6)


def test_cross_validation_leaves_each_fold_out(spark, tables, model):
    _, features, years, _ = model
    for r in model_jobs.cross_validate_linear(spark, tables[0]).collect():
        fold = [k for k in years if plain.key_hash(k) % 5 == r.fold]
        terms = plain.fit(features, years, [k for k in years if k not in fold])
        assert (r.n_test, r.rmse, r.r2) == pytest.approx(plain.errors(terms, features, years, fold), abs=1e-8)


def test_every_feature_set_is_compared(spark, tables, model):
    _, features, years, _ = model
    names = ["name", "state", "score", "pr_rank", "institute_id"]
    got = {r.features: (r.n_features, r.rmse, r.r2) for r in model_jobs.compare_feature_sets(spark, tables[0]).collect()}
    assert len(got) == 31
    train, test = ([k for k in years if plain.trains(k) == side] for side in (True, False))
    for n in range(1, 6):
        for used in combinations(range(5), n):
            some = {k: x[list(used)] for k, x in features.items()}
            found = plain.errors(plain.fit(some, years, train), some, years, test)
            assert got[",".join(names[i] for i in used)] == pytest.approx((n, *found[1:]), abs=1e-8)


def test_forest_jobs_agree(spark, tables, model):
    years = model[2]
    first = {r.row_id: r.prediction for r in model_jobs.forest_predict(spark, tables[0]).collect()}
    off = [first[k] - years[k] for k in first]
    row = model_jobs.forest_evaluate(spark, tables[0]).first()
    assert row.rmse == pytest.approx(math.sqrt(np.mean(np.square(off))))
    exported = {r.row_id: r.prediction for r in model_jobs.forest_export(spark, tables[0]).collect()}
    assert exported == first and all(2017 <= p <= 2021 for p in first.values())
    both = {r.model: r for r in model_jobs.compare_models(spark, tables[0]).collect()}
    assert both["linear"].rmse == pytest.approx(plain.errors(*model[:3], first)[1], abs=1e-9)
    assert both["forest"].n_test == len(first) and 0 < both["forest"].rmse < 2


def test_a_second_export_is_what_readers_see(spark, tables, model):
    path = output_path(spark, "linear-predictions")
    seen = []
    for _ in range(2):
        out = model_jobs.linreg_export(spark, tables[0]).collect()
        seen.append(store.current_path(spark, path))
        read = spark.read.option("header", True).schema("row_id long, prediction double, year int, features string").csv(seen[-1])
        assert sorted(read.collect()) == sorted(out)
        for r in out:
            assert r.features == ",".join(map(str, model[1][r.row_id].tolist()))
    assert seen[0] < seen[1] and store.list_versions(spark, path)[-2:] == [int(p[-6:]) for p in seen]


def test_delivered_files_are_cleaned_like_the_table(spark, tables):
    want = plain.clean(tables[2])
    got = {r.line_id: r for r in delivery_jobs.clean_ranking_files(spark, tables[0]).collect()}
    assert set(got) == set(want)
    for k, (values, donor) in want.items():
        assert (list(got[k][1:10]), got[k].donor_id, got[k].was_imputed) == (values, donor, donor is not None)


def test_new_rows_are_scored_by_what_was_saved(spark, tables, model):
    terms, _, _, limits = model
    known = plain.clean(tables[1])
    donors = {k: r for k, (r, donor) in known.items() if donor is None}
    cleaned = plain.clean(tables[2], plain.dictionaries(tables[1]), donors)
    features, _ = plain.scaled(cleaned, limits)
    got = {r.line_id: r for r in delivery_jobs.score_new_submissions(spark, tables[0]).collect()}
    assert set(got) == set(cleaned)
    for k, r in got.items():
        assert (r.year, r.donor_id) == (tables[2][k][7], cleaned[k][1])
        assert r.prediction == pytest.approx(terms @ [1, *features[k]], abs=1e-6)

    years = {k: r[7] for k, r in tables[2].items() if r[7] is not None}
    test = [k for k in years if not plain.trains(k)]
    both = {**{("old", k): x for k, x in model[1].items()}, **features}
    labels = {**{("old", k): y for k, y in model[2].items()}, **years}
    train = [k for k in labels if plain.trains(k[1] if isinstance(k, tuple) else k)]
    rows = {r.model: r for r in delivery_jobs.retrain_with_deliveries(spark, tables[0]).collect()}
    for name, fitted in (("current", terms), ("retrained", plain.fit(both, labels, train))):
        assert (rows[name].n_test, rows[name].rmse, rows[name].r2) == pytest.approx(
            plain.errors(fitted, features, years, test), abs=1e-8)
    assert rows["retrained"].n_train == len(train)
    assert rows["retrained"].is_published == (rows["retrained"].rmse < rows["current"].rmse) != rows["current"].is_published


def test_figures_are_repaired_by_the_known_ones(spark, tables):
    rows = {k: [r[4], r[5], r[6], r[8]] for k, r in tables[1].items()}
    valid = [lambda v: 0 <= v <= 100, lambda v: v >= 1, lambda v: 35 < v < 65, lambda v: v >= 1]
    good = {k: [v is not None and ok(v) for v, ok in zip(r, valid)] for k, r in rows.items()}
    donors = {k: r for k, r in rows.items() if all(good[k])}
    got = {r.row_id: r for r in cleaning_jobs.clean_figures_by_rules(spark, tables[0]).collect()}
    assert set(got) == set(rows)
    for k, r in rows.items():
        donor = None
        if not all(good[k]):
            at = [i for i in range(4) if good[k][i]]
            donor = plain.most_similar([r[i] for i in at], {d: [v[i] for i in at] for d, v in donors.items()})
        fixed = [v if ok else donors[donor][i] for i, (v, ok) in enumerate(zip(r, good[k]))]
        assert (list(got[k][1:5]), got[k].donor_id, got[k].year) == (fixed, donor, tables[1][k][7])


def test_principal_components_of_the_cleaned_figures(spark, tables):
    cleaned = {k: r[4:7] for k, (r, _) in plain.clean(tables[1]).items()}
    x = np.array(list(cleaned.values()), float)
    x = np.floor((x - x.min(axis=0)) / np.ptp(x, axis=0) * 1000 + 0.5) / 1000
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    _, axes = np.linalg.eigh(np.cov(z.T))
    axes = axes[:, ::-1]
    axes = axes * np.sign([next(v for v in a if abs(v) > 1e-6) for a in axes.T])
    want = dict(zip(cleaned, z @ axes))
    for job, k in ((model_jobs.pca_rankings, 3), (model_jobs.pca_scores, 2)):
        got = {r.row_id: tuple(r)[1:] for r in job(spark, tables[0]).collect()}
        assert set(got) == set(want)
        for key, scores in got.items():
            assert scores == pytest.approx(want[key][:k], abs=1e-6)


def test_hidden_figures_are_repaired_from_the_other_rows(spark, tables):
    known = tables[1]
    whole = {k: r for k, (r, donor) in plain.clean(known).items() if donor is None}
    donors = {k: r for k, r in whole.items() if k % 10 not in (3, 7)}
    got = {r.column_name: tuple(r)[1:] for r in cleaning_jobs.imputation_holdout_error(spark, tables[0]).collect()}
    for column, place, digit in (("score", 6, 3), ("pr_rank", 5, 7)):
        hidden = {k: [-1.0 if i == place else v for i, v in enumerate(r)] for k, r in whole.items() if k % 10 == digit}
        off = np.array([donors[plain.most_similar(r, donors)][place] - whole[k][place] for k, r in hidden.items()])
        assert got.pop(column) == pytest.approx((len(off), np.abs(off).mean(), math.sqrt((off ** 2).mean())))
    assert not got


def test_estimates_keep_their_stated_errors(spark, tables):
    rows = tables[1].values()
    scores = {y: [r[6] for r in rows if r[7] == y and not plain.is_invalid(6, r[6])] for y in range(2017, 2022)}
    got = profile_jobs.approx_score_quantiles(spark, tables[0]).collect()
    assert sorted((r.year, r.p) for r in got) == [(y, p) for y in scores for p in (0.1, 0.25, 0.5, 0.75, 0.9)]
    for r in got:
        own = scores[r.year]
        assert r.score_q in own
        assert sum(s < r.score_q for s in own) <= (r.p + 0.01) * len(own)
        assert sum(s <= r.score_q for s in own) >= (r.p - 0.01) * len(own)
    groups = {}
    for r in rows:
        groups.setdefault((r[7], r[3]), set()).add(r[0])
    got = {(r.year, r.state): r.n_institutes for r in profile_jobs.approx_distinct_institutes(spark, tables[0]).collect()}
    assert set(got) == set(groups)
    assert sum(abs(got[g] - len(ids)) <= 0.02 * len(ids) for g, ids in groups.items()) >= 0.95 * len(groups)
