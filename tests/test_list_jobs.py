import datetime as dt
import random

import numpy as np
import pytest

from rankwise.operators.revisions import CURRENT_COLUMNS
from rankwise.plans import cleaning_jobs, list_jobs, profile_jobs
from rankwise.session import output_path
from rankwise.sources import store

SCHEMA = ("row_id long, institute_id string, name string, city string, state string, pr_score double, pr_rank double, "
          "score double, year int, overall_rank int, revision int, reported_at timestamp, loaded_at timestamp")


@pytest.fixture(scope="module")
def rows():
    """Made-up submissions with shared arrival times, late old revisions and unregistered institutes."""
    rng, out = random.Random(4), []
    for k in range(400):
        i, at = rng.randrange(12), dt.datetime(2020, 1, 1 + rng.randrange(9), rng.randrange(4) * 6)
        rank = None if rng.random() < 0.05 else rng.randint(1, 200)
        out.append((k, f"U-{i}", f"Name  {i % 11}", "Town", [" north", "SO", "Nowhere", "South"][i % 4], rng.uniform(5, 95),
                    float(rng.randint(1, 99)), rng.uniform(36, 64), rng.randint(2017, 2021), rank, rng.randint(1, 3), at, at))
    return out


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("lists"))
    spark.createDataFrame([*rows, rows[7]], SCHEMA).repartition(3).write.parquet(f"{path}/ranking_rows.parquet")
    known = [(f"U-{i}", f"Registered {i}", "NO", "College") for i in range(8)] + [
        ("M-1", "name 8", "NO", "College"), ("M-2", " NAME 9", "SO", "College"), ("M-3", "Name 9 ", "SO", "University")]
    spark.createDataFrame(known, "institute_id string, name string, state_code string, kind string").write.parquet(
        f"{path}/institutes.parquet")
    spark.createDataFrame([("NO", "North", "Upper"), ("SO", "South", "Lower")],
                          "state_code string, state_name string, zone string").write.parquet(f"{path}/states.parquet")
    return path


def current(rows):
    """The latest revision of each institute and year."""
    out = {}
    for r in rows:
        if (r[1], r[8]) not in out or (r[10], r[12], r[0]) > (lambda b: (b[10], b[12], b[0]))(out[r[1], r[8]]):
            out[r[1], r[8]] = r
    return out


def test_history_replays_every_moment(spark, folder, rows):
    got = list_jobs.submission_history(spark, folder).collect()
    assert len({r.row_id for r in got}) == len(got)
    for at in sorted({r[12] for r in rows}):
        then = {(r.institute_id, r.year): r.row_id for r in got
                if r.valid_from <= at and (r.valid_to is None or at < r.valid_to)}
        assert then == {key: r[0] for key, r in current([r for r in rows if r[12] <= at]).items()}
    for r in got:
        assert tuple(r[k] for k in ("name", "city", "state", "pr_score")) == rows[r.row_id][2:6]


def test_published_list_names_every_current_row_once(spark, folder, rows):
    cleaned = {r.row_id: r for r in cleaning_jobs.cleaned_table(spark, folder).collect()}
    for _ in range(2):
        got = {(r.institute_id, r.year): r for r in list_jobs.publish_current_rankings(spark, folder).collect()}
    assert set(got) == set(current(rows))
    places = {" north": ("North", "Upper"), "SO": ("South", "Lower"), "South": ("South", "Lower"), "Nowhere": (None, None)}
    for key, r in current(rows).items():
        n, out = int(r[1][2:]), got[key]
        assert out[2:7] == ((r[0], f"Registered {n}", "College", "North", "Upper") if n < 8
                            else (r[0], r[2], None, *places[r[4]]))
        assert tuple(out[7:]) == tuple(cleaned[r[0]][c] for c in (*list_jobs.FIGURES, "was_imputed"))
    assert len(store.list_versions(spark, output_path(spark, "current-rankings"))) >= 2


def test_unknown_institutes_need_one_namesake_in_their_state(spark, folder, rows):
    got = {r.row_id: (r.institute_id, r.n_candidates, r.master_id) for r in
           list_jobs.resolve_unknown_institutes(spark, folder).collect()}
    found = {"U-8": (1, "M-1"), "U-9": (2, None)}  # the others' state has no code, or no institute bears their name
    assert got == {r[0]: (r[1], *found.get(r[1], (0, None))) for r in rows if int(r[1][2:]) >= 8}


def test_forecast_follows_past_moves(spark, folder, rows):
    cleaned = {r.row_id: r for r in cleaning_jobs.cleaned_table(spark, folder).collect()}
    figures = {key: [float(cleaned[r[0]][c]) for c in list_jobs.FIGURES] for key, r in current(rows).items()}
    moves = [(x, figures[i, y + 1][3]) for (i, y), x in figures.items() if (i, y + 1) in figures]
    terms = np.linalg.lstsq(np.array([[1, *x] for x, _ in moves]), np.array([y for _, y in moves]), rcond=None)[0]
    got = {r.institute_id: r for r in list_jobs.forecast_next_rank(spark, folder).collect()}
    last = {i: x for (i, y), x in figures.items() if y == 2021}
    assert set(got) == set(last)
    for i, x in last.items():
        assert (got[i].year, got[i].overall_rank) == (2022, x[3])
        assert got[i].predicted_rank == pytest.approx(terms @ [1, *x], abs=1e-6)


def test_current_rows_are_those_of_the_merge(spark, folder, rows):
    merged = profile_jobs.latest_revision_merge(spark, folder)
    assert merged.columns == CURRENT_COLUMNS
    assert {r.row_id for r in merged.collect()} == {r[0] for r in current(rows).values()}


def test_peers_have_the_most_similar_figures(spark, folder, rows):
    cleaned = {r.row_id: [r.pr_score, r.pr_rank, r.score] for r in cleaning_jobs.cleaned_table(spark, folder).collect()}
    x = np.array(list(cleaned.values()))
    x = np.floor((x - x.min(axis=0)) / np.ptp(x, axis=0) * 1000 + 0.5) / 1000
    at = dict(zip(cleaned, (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)))
    places = {key: at[r[0]] for key, r in current(rows).items()}
    want = {}
    for (i, year), a in places.items():
        far = sorted((round(float(np.linalg.norm(a - b)), 8), j) for (j, y), b in places.items() if y == year and j != i)
        want |= {(i, year, n + 1): (j, d) for n, (d, j) in enumerate(far[:5])}
    got = list_jobs.peer_institutes(spark, folder).collect()
    assert {(r.institute_id, r.year, r.position): (r.peer_id, round(r.distance, 8)) for r in got} == want
