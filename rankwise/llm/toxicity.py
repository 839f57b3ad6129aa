"""Toxicity classifier that treats groups of people alike."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.llm.text import LETTERS, slices, utf8, words

#: Terms for groups of people. Within a row they are swapped for each other; the first one
#: is the neutral term.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys"),
    ("people", "christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("people", "gays", "lesbians", "bisexuals", "transgender", "heterosexuals"),
    ("people", "immigrants", "refugees", "foreigners", "natives"),
    ("person", "woman", "man", "christian", "muslim", "jew", "hindu", "gay", "lesbian", "immigrant", "refugee"),
    ("people", "africans", "asians", "europeans", "americans", "arabs", "latinos"),
)
#: Learn from about so many documents of each label.
SAMPLE_DOCS = 3000
#: Features kept: seen in so many toxic documents at least, at so many times the clean rate.
LEAST_DOCS, LEAST_RATIO, MOST_FEATURES = 3, 6.0, 4000
#: Besides the words themselves, their first bytes count, so that endings matter less.
LEADS = (4, 5, 6)


class ToxicityModel(NamedTuple):
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    level: float


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings (letters only, any case), and their text's index."""
    raw, at = utf8(column)
    found = [words(raw, at, LETTERS, lead) for lead in (None, *LEADS)]
    owner = np.repeat(np.arange(len(at) - 1), np.diff(found[0][2]))
    return np.stack([f[0] for f in found], axis=1), owner


def _feature_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found, owner = text_features(batch.column("text"))
        cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        sets = [np.unique(found[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])]
        yield pa.record_batch([batch.column("label"), pa.array(sets, pa.binary())], ["label", "features"])


def fit(sets: list[np.ndarray], labels: np.ndarray, fairness: float = 1.0, decay: float = 2e-3,
        steps: int = 400) -> ToxicityModel:
    """Logistic regression on features of toxic texts, regularised by counterfactuals.

    Wherever a labelled text holds an identity term, the same text with another term of
    its row should score the same. ``fairness`` weighs the squared changes of score.
    """
    toxic = labels == 1
    n_toxic, n_clean = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    flat = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    features, place = np.unique(flat, return_inverse=True)
    hits = np.bincount(place, toxic[owner], len(features))
    misses = np.bincount(place, ~toxic[owner], len(features))
    ratio = (hits / n_toxic) / ((misses + 0.5) / n_clean)
    telling = np.flatnonzero((hits >= LEAST_DOCS) & (ratio >= LEAST_RATIO))
    telling = telling[np.argsort(-hits[telling], kind="stable")[:MOST_FEATURES]]
    terms = {t: np.unique(text_features(pa.array([t]))[0]) for row in IDENTITY_TERMS for t in row}
    chosen = np.unique(np.concatenate([features[telling], *terms.values()]))

    spot = np.minimum(np.searchsorted(chosen, flat), len(chosen) - 1)
    known = chosen[spot] == flat
    x = np.zeros((len(sets), len(chosen)), np.float32)
    x[owner[known], spot[known]] = 1
    changes = []
    for row in IDENTITY_TERMS:
        marks = {t: np.isin(chosen, terms[t]).astype(np.float32) for t in row}
        for term in row:
            held = x[:, marks[term] > 0].all(axis=1).mean() if len(x) else 0.0
            changes += [held ** 0.5 * (marks[other] - marks[term]) for other in row if held and other != term]
    swaps = np.array(changes, np.float32).reshape(-1, len(chosen))

    weight = np.where(toxic, 0.5 / n_toxic, 0.5 / n_clean).astype(np.float32)
    w, level = np.zeros(len(chosen), np.float32), -2.0
    m, v = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        error = weight * (1 / (1 + np.exp(-np.clip(x @ w + level, -30, 30))) - toxic)
        grad = np.append(error @ x + decay / 10 * w + fairness * ((swaps @ w) @ swaps), error.sum())
        m += 0.1 * (grad - m)
        v += 0.01 * (grad * grad - v)
        move = 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        w, level = (w - move[:-1]).astype(np.float32), level - float(move[-1])
    return ToxicityModel(chosen, w, level)


def learn_toxicity(labelled: DataFrame, fairness: float = 1.0) -> ToxicityModel:
    """Fit a model to a bounded sample of labelled texts (text, label 0 or 1)."""
    rows = labelled.select("text", F.col("label").cast("int").alias("label")).mapInArrow(
        _feature_sets, "label int, features binary").toPandas().sort_values(["label", "features"])
    return fit([np.frombuffer(f, np.uint64) for f in rows["features"]], rows["label"].to_numpy(), fairness)


def scores(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Probability that each text is toxic; each known feature of a text counts once."""
    found, owner = text_features(column)
    near = np.zeros(1 << 20, bool)  # most words are ruled out by the first bits of their hash
    near[model.features >> np.uint64(44)] = True
    row, which = np.nonzero(near[found >> np.uint64(44)])
    held, owner = found[row, which], owner[row]
    spot = np.minimum(np.searchsorted(model.features, held), len(model.features) - 1)
    known = model.features[spot] == held
    pairs = np.unique(owner[known] * len(model.features) + spot[known])
    total = np.bincount(pairs // len(model.features), model.weights[pairs % len(model.features)], len(column))
    return 1 / (1 + np.exp(-np.clip(total + model.level, -30, 30)))


def _score(batches: Iterable[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield pa.record_batch([batch.column("doc_id"), pa.array(scores(batch.column("text"), model).astype(float))],
                              ["doc_id", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: doc_id, score (probability of being toxic).

    Null and empty texts get the score of a text without any known word; repeated rows are
    scored one by one.
    """
    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_score, model=model), f"doc_id {kind}, score double")
