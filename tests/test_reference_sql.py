"""Each exactly defined job against its DuckDB restatement, on the smallest tables."""

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pytest

from rankwise.plans import cleaning_jobs, file_jobs, model_jobs, profile_jobs
from rankwise.plans.reference_sql import BY_QUERY

TABLES = ["ranking_rows", "institutes", "states", "ranking_csv_lines"]


def job(name):
    for module in (cleaning_jobs, profile_jobs, model_jobs, file_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(small_dir, t)}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (np.floating, float)):
        return round(float(v), 9)
    if isinstance(v, (int, np.integer)) and not isinstance(v, (bool, np.bool_)):
        return float(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_reference(spark, duck, small_dir, name):
    got = job(name)(spark, small_dir)
    want = duck.sql(BY_QUERY[name])
    assert got.columns == want.columns
    g, w = got.collect(), want.fetchall()
    assert len(g) == len(w)
    assert _rows(g) == _rows(w)
