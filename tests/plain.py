"""The cleaning and the linear model in plain Python, for comparison on small tables."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np

TEXTS, NUMBERS = 4, 5  # columns, in the order of a submission: id, name, city, state; score, rank, score, year, rank


def is_invalid(i, v):
    bad = v is None or v != v or (i >= TEXTS and v == -1)
    return bad or (i == 6 and not 35 < v < 65)


def dictionaries(rows):
    """For each text column, its values by falling count, then by code point."""
    out = []
    for i in range(TEXTS):
        counts = Counter(r[i] for r in rows.values() if r[i] is not None)
        out.append({v: float(n) for n, v in enumerate(sorted(counts, key=lambda v: (-counts[v], v)))})
    return out


def clean(rows, known=None, donors=None):
    """Rows by key: nine repaired numbers and the donor's key. ``known`` and ``donors`` come from an earlier table."""
    known = known or dictionaries(rows)
    encoded = {k: [known[i].get(v, float(len(known[i]))) if i < TEXTS and v is not None else v for i, v in enumerate(r)]
               for k, r in rows.items()}
    bad = {k: [is_invalid(i, v) for i, v in enumerate(r)] for k, r in rows.items()}
    if donors is None:
        donors = {k: v for k, v in encoded.items() if not any(bad[k])}
    out = {}
    for k, row in encoded.items():
        if not any(bad[k]):
            out[k] = (row, None)
            continue
        a = [-1.0 if b else v for v, b in zip(row, bad[k])]
        donor = most_similar(a, donors)
        out[k] = ([(donors[donor][i] if donors else None) if b else v for i, (v, b) in enumerate(zip(row, bad[k]))], donor)
    return out


def most_similar(a, donors):
    def cosine(b):
        size = math.hypot(*a) * math.hypot(*b)
        return sum(x * y for x, y in zip(a, b)) / size if size else 0.0

    scores = {k: cosine(b) for k, b in donors.items()}
    return min((k for k, s in scores.items() if s >= max(scores.values()) - 1e-12), default=None)


def scaled(cleaned, limits=None):
    """Name, state, score, perception rank and institute, each from 0 to 1 in steps of 0.001; and the limits."""
    x = np.array([[r[1], r[3], r[6], r[5], r[0]] for r, _ in cleaned.values()], float)
    low, high = limits or (x.min(axis=0), x.max(axis=0))
    x = (x - low) / (high - low)
    return dict(zip(cleaned, np.sign(x) * np.floor(np.abs(x) * 1000 + 0.5) / 1000)), (low, high)


def key_hash(key):
    return int(hashlib.md5(f"80:{key}".encode()).hexdigest()[:8], 16)


def trains(key):
    return key_hash(key) % 10000 < 7000


def fit(features, labels, keys):
    x = np.array([[1, *features[k]] for k in keys])
    return np.linalg.lstsq(x, np.array([labels[k] for k in keys], float), rcond=None)[0]


def errors(model, features, labels, keys):
    """n, RMSE and R² over some rows."""
    y = np.array([labels[k] for k in keys], float)
    mse = np.mean((np.array([[1, *features[k]] for k in keys]) @ model - y) ** 2)
    return len(y), math.sqrt(mse), 1 - mse / y.var()
