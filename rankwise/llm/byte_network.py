"""A small byte-level convolutional network that scores the quality of whole texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.llm.text import mix, slices, utf8

#: Bytes in a chunk, bytes a filter sees, bytes between its places, and the network's sizes.
CHUNK, WIDTH, STRIDE, DEPTH, FILTERS = 512, 8, 2, 4, 24
PLACES = (CHUNK - WIDTH) // STRIDE + 1
#: Learn from this many chunks of about this many documents of each label.
SAMPLE_CHUNKS, SAMPLE_DOCS = 4, 1500

Network = dict[str, np.ndarray]


def cut_chunks(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chunks that cover every text, overlapping by a filter's width, and each text's first one.

    The end of a text's last chunk is filled with zeros; an empty text has one empty chunk.
    """
    step = CHUNK - WIDTH
    counts = np.maximum(1, -(-(np.diff(at) - WIDTH) // step))
    first = np.concatenate([[0], np.cumsum(counts)])
    begin = np.repeat(at[:-1] - first[:-1] * step, counts) + np.arange(first[-1]) * step
    place = begin[:, None] + np.arange(CHUNK)
    inside = place < np.repeat(at[1:], counts)[:, None]
    if not len(raw):
        return np.zeros(place.shape, np.uint8), first
    return raw[np.minimum(place, len(raw) - 1)] * inside, first


def _windows(chunks: np.ndarray, net: Network) -> np.ndarray:
    """What the filters see at each place of each chunk: the bytes' learned codes."""
    codes = net["codes"][chunks]
    n, size = len(chunks), codes.itemsize
    return np.lib.stride_tricks.as_strided(
        codes, (n, PLACES, WIDTH * DEPTH), (CHUNK * DEPTH * size, STRIDE * DEPTH * size, size)).reshape(-1, WIDTH * DEPTH)


def _pooled(chunks: np.ndarray, net: Network) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each filter's largest answer in each chunk, where it was, and what it saw."""
    seen = _windows(chunks, net)
    answers = (seen @ net["filters"]).reshape(len(chunks), PLACES, FILTERS)
    return answers.max(axis=1) + net["bias"], answers, seen


def scores(column: pa.Array, net: Network) -> np.ndarray:
    """Probability of label 1 for each text, from all of its chunks."""
    chunks, first = cut_chunks(*utf8(column))
    pooled = np.concatenate([np.maximum(_pooled(chunks[i:i + 256], net)[0], 0) for i in range(0, len(chunks), 256)])
    mean = np.add.reduceat(pooled, first[:-1]) / np.diff(first)[:, None]
    top = np.maximum.reduceat(pooled, first[:-1])
    return 1 / (1 + np.exp(-np.clip(mean @ net["mean"] + top @ net["top"] + net["level"], -30, 30)))


def fit(chunks: np.ndarray, labels: np.ndarray, steps: int = 500, batch: int = 48, rate: float = 0.01,
        seed: int = 5) -> Network:
    """Train on ``chunks`` (documents x chunks x bytes) and 0/1 labels, both labels weighing the same."""
    rng = np.random.default_rng(seed)

    def start(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    net = {"codes": start(256, DEPTH, scale=0.5), "filters": start(WIDTH * DEPTH, FILTERS, scale=0.2),
           "bias": np.zeros(FILTERS, np.float32), "mean": start(FILTERS, scale=0.1),
           "top": start(FILTERS, scale=0.1), "level": np.zeros(1, np.float32)}
    groups = [np.flatnonzero(labels == v) for v in (0, 1)]
    if not all(map(len, groups)):
        share = float(labels.mean()) if len(labels) else 0.5
        return net | {"mean": 0 * net["mean"], "top": 0 * net["top"],
                      "level": np.array([30 * (2 * share - 1)], np.float32)}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.items()}
    per_doc = chunks.shape[1]
    for step in range(1, steps + 1):
        picked = np.concatenate([rng.choice(g, batch // 2) for g in groups])
        x, y = chunks[picked].reshape(-1, CHUNK), labels[picked]
        pooled, answers, seen = _pooled(x, net)
        active = np.maximum(pooled, 0).reshape(-1, per_doc, FILTERS)
        mean, top = active.mean(axis=1), active.max(axis=1)
        error = (1 / (1 + np.exp(-(mean @ net["mean"] + top @ net["top"] + net["level"]))) - y)[:, None] / len(y)
        grad = {"mean": (mean * error).sum(0), "top": (top * error).sum(0), "level": error.sum(0)}
        best = np.arange(per_doc)[:, None] == active.argmax(axis=1)[:, None, :]
        back = (error * net["mean"])[:, None] / per_doc + best * (error * net["top"])[:, None]
        back = back.reshape(-1, FILTERS) * (pooled > 0)
        grad["bias"] = back.sum(0)
        place = answers.argmax(axis=1)
        rows = seen[np.arange(len(x))[:, None] * PLACES + place]
        grad["filters"] = np.einsum("cfd,cf->df", rows, back)
        by_code = (back[:, :, None] * net["filters"].T).reshape(-1, DEPTH)
        bytes_seen = x[np.arange(len(x))[:, None, None], place[:, :, None] * STRIDE + np.arange(WIDTH)].ravel()
        grad["codes"] = np.stack([np.bincount(bytes_seen, by_code[:, d], 256) for d in range(DEPTH)], axis=1)
        for k, g in grad.items():
            g = g.astype(np.float32) + 1e-4 * net[k]
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            net[k] = net[k] - rate * min(1.0, 2 - 2 * step / steps) * (m / (1 - 0.9 ** step)) / (
                np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return net


def _sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Some chunks of each text, spread over all of it by a hash."""
    for batch in slices(batches):
        chunks, first = cut_chunks(*utf8(batch.column("text")))
        draw = mix(np.arange(SAMPLE_CHUNKS * batch.num_rows, dtype=np.uint64)).reshape(-1, SAMPLE_CHUNKS)
        picked = first[:-1, None] + (draw % np.diff(first)[:, None].astype(np.uint64)).astype(np.int64)
        yield pa.record_batch([batch.column("label"), pa.array([chunks[p].tobytes() for p in picked], pa.binary())],
                              ["label", "chunks"])


def learn_quality(labelled: DataFrame) -> Network:
    """Fit a network to a bounded sample of labelled texts (text, label 0 or 1)."""
    rows = labelled.select("text", F.col("label").cast("int").alias("label")).mapInArrow(
        _sample, "label int, chunks binary").toPandas().sort_values(["label", "chunks"])
    chunks = np.frombuffer(b"".join(rows["chunks"]), np.uint8).reshape(-1, SAMPLE_CHUNKS, CHUNK)
    return fit(chunks, rows["label"].to_numpy())


def _score(batches: Iterable[pa.RecordBatch], net: Network) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=1 << 20):
        yield pa.record_batch([batch.column("doc_id"), pa.array(scores(batch.column("text"), net).astype(float))],
                              ["doc_id", "score"])


def score_quality(docs: DataFrame, net: Network) -> DataFrame:
    """Score every whole text: doc_id, score (probability of label 1).

    Learned filters run over overlapping chunks that cover the text. Their largest answers
    in each chunk, averaged over the chunks and at their highest, make one probability.
    Null texts count as empty, and an empty text has a score too; repeated rows are scored
    one by one.
    """
    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_score, net=net), f"doc_id {kind}, score double")
