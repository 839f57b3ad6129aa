import math
import random

import pytest

from rankwise.operators import neighbours
from rankwise.operators.drift import column_drift
from rankwise.spec import NUMBER_COLUMNS, RANKING_COLUMNS, TEXT_COLUMNS
from tests import plain
from tests.helpers import RAW_SCHEMA


def nearest(points, k):
    """The k nearest others of each point, ties by name, by comparing all pairs."""
    out = {}
    for (group, name), at in points.items():
        far = [(round(math.dist(at, b), 8), other) for (g, other), b in points.items() if g == group and other != name]
        out[group, name] = [(i + 1, other, d) for i, (d, other) in enumerate(sorted(far)[:k])]
    return out


def test_neighbours_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_PLACES", 6)
    rng = random.Random(3)
    points = {(g, f"n{i}"): (rng.randrange(12) / 4, rng.gauss(0, 1) if i % 3 else 0.5, float(rng.randrange(5)))
              for g, n in ((1, 420), (2, 60), (3, 4), (4, 1)) for i in range(n)}
    points.update({(1, f"same{i}"): (1.0, 1.0, 1.0) for i in range(90)})
    points[1, "far"] = (900.0, -900.0, 5.0)
    rows = [(g, n, *at) for (g, n), at in points.items()] + [
        (1, "null", None, 1.0, 1.0), (1, "nan", 1.0, float("nan"), 1.0), (1, None, 1.0, 1.0, 1.0), (None, "no group", 1.0, 1.0, 1.0)]
    table = spark.createDataFrame(rows, "g int, name string, x double, y double, z double")
    got = {}
    for r in neighbours.nearest_in_group(table, "g", "name", ["x", "y", "z"]).collect():
        got.setdefault((r.g, r.name), []).append((r.position, r.other, round(r.distance, 8)))
    assert {key: sorted(v) for key, v in got.items()} == {key: v for key, v in nearest(points, 5).items() if v}
    assert neighbours.nearest_in_group(table.limit(0), "g", "name", ["x"]).count() == 0


def shares(values):
    return {v: values.count(v) / len(values) for v in values}


def expected_drift(known, new):
    out = {}
    for i, column in enumerate(RANKING_COLUMNS):
        sides = [[r[i] for r in rows if not plain.is_invalid(i, r[i])] for rows in (known, new)]
        bad = [1 - len(v) / len(rows) if rows else None for v, rows in zip(sides, (known, new))]
        a, b = map(shares, sides)
        unseen = distance = None
        if column in TEXT_COLUMNS and b:
            unseen = sum(s for v, s in b.items() if v not in a)
        if a and b:
            steps = [[x] for x in {*a, *b}] if column in TEXT_COLUMNS else [[y for y in {*a, *b} if y <= x] for x in {*a, *b}]
            apart = [abs(sum(a.get(v, 0) for v in s) - sum(b.get(v, 0) for v in s)) for s in steps]
            distance = sum(apart) / 2 if column in TEXT_COLUMNS else max(apart)
        out[column] = (*bad, unseen, distance)
    return out


def test_drift_equals_its_definition(spark):
    rng = random.Random(5)

    def rows(n, shift):
        """Made-up submissions; a larger shift moves their figures and names."""
        return [(f"U-{rng.randrange(9)}", f"N{rng.randrange(4) + shift}", rng.choice(["A", "a", None]), "S",
                 rng.choice([50.0, rng.gauss(50 + 9 * shift, 9), float("nan")]), float(rng.randint(-1, 40)),
                 rng.uniform(30, 70), 2017 + rng.randrange(4) + (shift > 0), rng.choice([None, 3, 4 + shift])) for _ in range(n)]

    def table(rows):
        return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], RAW_SCHEMA).repartition(3)

    known, new = rows(400, 0), rows(150, 2)
    for a, b in ((known, new), (known, known + known), (known, []), ([], new), ([], [])):
        got = {r.column_name: tuple(r)[1:] for r in column_drift(table(a), table(b)).collect()}
        want = expected_drift(a, b)
        assert set(got) == set(want)
        for column, values in want.items():
            assert got[column] == pytest.approx(values, abs=1e-9), column
    same = column_drift(table(known), table(known + known)).collect()
    assert {r.distance for r in same} == {0.0} and {r.unseen for r in same if r.column_name in NUMBER_COLUMNS} == {None}
