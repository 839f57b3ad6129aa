"""Identify languages, word by word, in texts that may mix several."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.llm.samples import bounded_sample
from rankwise.llm.once import once
from rankwise.llm.text import mix, slices

#: Scores of letter runs are kept in this many hashed cells for each language.
CELLS = 1 << 14
#: Learn from about so many documents of each language.
SAMPLE_DOCS = 2000
#: What a change of language within a text costs, in units of log probability.
SWITCH = 12.0
#: A text whose words' labels have a lower mean probability is not recognised. On clean
#: documents in four languages the mean was 0.34 for a text of one letter and mostly over 0.85.
LEAST_SURE = 0.3
#: First code points of the script ranges; a letter's script is the range it falls in.
SCRIPTS = (0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0700, 0x0900, 0x0980, 0x0E00, 0x0E80, 0x10A0,
           0x1100, 0x1200, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x30A0, 0x3100, 0x3400, 0xA000, 0xAC00, 0xD7B0)
_SLICE = 2 << 20


class LanguageModel(NamedTuple):
    languages: list[str]
    scores: np.ndarray    # cells x languages: log probability of a letter run
    scripts: np.ndarray   # scripts x languages: 0 where the language is written in it, else a penalty


class Words(NamedTuple):
    cells: np.ndarray     # runs x letters of all words
    starts: np.ndarray    # first letter of each word
    scripts: np.ndarray   # script of each word's first letter
    first: np.ndarray     # first word of each text, and the number of words


def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def split_words(texts: list[str | None]) -> Words:
    """Words (runs of letters, in lower case) as hashed runs of one, two and three letters."""
    lowered = [(t or "").lower() for t in texts]
    at = np.concatenate([[0], np.cumsum([len(t) for t in lowered])]).astype(np.int64)
    code = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = once(_letters)[code]
    new = inside.copy()
    new[1:] &= ~inside[:-1]
    heads = at[:-1][at[:-1] < at[1:]]
    new[heads] = inside[heads]
    code, new = code[inside].astype(np.uint64), new[inside]
    starts = np.flatnonzero(new)
    before = np.concatenate([np.zeros(1, np.uint64), code[:-1]])[:len(code)]
    before[starts] = 1
    earlier = np.concatenate([np.zeros(1, np.uint64), before[:-1]])[:len(code)]
    earlier[starts] = 1
    cells = np.stack([mix(x) >> np.uint64(50) for x in (
        code, (code << np.uint64(21)) + before + np.uint64(1 << 60),
        (code << np.uint64(42)) + (before << np.uint64(21)) + earlier)])
    texts_at = np.concatenate([[0], np.cumsum(inside)])[at]
    return Words(cells.astype(np.int64), starts, np.searchsorted(SCRIPTS, code[starts], "right") - 1,
                 np.searchsorted(starts, texts_at))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums by language: how often each cell occurs, and, as cells beyond those, each script."""
    for batch in slices(batches, limit=_SLICE):
        for lang in pc.unique(batch.column("lang")).to_pylist():
            found = split_words(batch.filter(pc.equal(batch.column("lang"), lang)).column("text").to_pylist())
            counts = np.bincount(np.concatenate([found.cells.ravel(), CELLS + found.scripts]),
                                 minlength=CELLS + len(SCRIPTS))
            cells = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([lang] * len(cells), pa.string()), pa.array(cells), pa.array(counts[cells])],
                                  ["lang", "cell", "n"])


def learn_languages(docs: DataFrame, most: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from text and lang of about ``most`` documents of each language.

    What reaches Spark's driver is one row for each language and cell, whatever the size
    of the corpus. Rows without text or lang are left out.
    """
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = (bounded_sample(known, "lang", most).select("text", "lang")
              .mapInArrow(_count, "lang string, cell long, n long")
              .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((CELLS + len(SCRIPTS), len(languages)))
    table[counts["cell"], [languages.index(x) for x in counts["lang"]]] = counts["n"]
    cells, scripts = table[:CELLS], table[CELLS:]
    scores = np.log((cells + 0.5) / (cells.sum(axis=0) + 0.5 * CELLS))
    written = scripts >= 0.01 * scripts.sum(axis=0)
    return LanguageModel(languages, scores.astype(np.float32), np.where(written, 0, -50).astype(np.float32))


def _settled(scores: np.ndarray, switch: float) -> int | None:
    """The single best label, if no stretch of words gains as much by others as a change costs."""
    best = int(scores.sum(axis=0).argmax())
    if scores.shape[1] == 1:
        return best
    gain = np.concatenate([[0], np.cumsum(np.delete(scores, best, axis=1).max(axis=1) - scores[:, best])])
    return best if (gain - np.minimum.accumulate(gain)).max() < switch else None


def best_paths(scores: np.ndarray, first: np.ndarray, switch: float) -> np.ndarray:
    """The labels of highest total score for the words of each text, when each change costs ``switch``.

    ``first`` has each text's first word, and the number of words. Texts in which no change
    can pay get their one label; the others go through the Viterbi lattice side by side.
    """
    path = np.zeros(len(scores), np.int64)
    mixed = []
    for i in np.flatnonzero(np.diff(first)):
        label = _settled(scores[first[i]:first[i + 1]], switch)
        if label is None:
            mixed.append(i)
        else:
            path[first[i]:first[i + 1]] = label
    if not mixed:
        return path
    length = np.diff(first)[mixed]
    order = np.argsort(-length)
    begin, length = first[mixed][order], length[order]
    running = np.searchsorted(-length, -np.arange(length[0]))  # texts longer than each step
    back = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    total = scores[begin].astype(np.float64)
    for step in range(1, length[0]):
        live = total[:running[step]]
        top = live.argmax(axis=1)
        changed = (live.max(axis=1) - switch)[:, None]
        at = begin[:len(live)] + step
        back[at] = np.where(changed > live, top[:, None], own)
        total[:len(live)] = np.maximum(live, changed) + scores[at]
    label = total.argmax(axis=1)
    for step in range(length[0] - 1, -1, -1):
        at = begin[:running[step]] + step
        path[at] = label[:len(at)]
        label[:len(at)] = back[at, label[:len(at)]]
    return path


def label_words(texts: list[str | None], model: LanguageModel,
                switch: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text: each word's language, its letters, its probability of each language, and
    whether any language is written in its script."""
    found = split_words(texts)
    n = found.cells.shape[1]
    if len(found.starts) and model.languages:
        scores = model.scores[found.cells[0]] + model.scores[found.cells[1]] + model.scores[found.cells[2]]
        scores = np.add.reduceat(scores, found.starts, axis=0) / 3 + model.scripts[found.scripts]
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
    else:
        scores = chance = np.zeros((len(found.starts), len(model.languages)))
    letters = np.diff(np.append(found.starts, n))
    path = best_paths(scores, found.first if model.languages else np.zeros(1, np.int64), switch)
    written = (model.scripts == 0).any(axis=1)[found.scripts]
    for a, b in zip(found.first, found.first[1:]):
        part = slice(a, b) if model.languages else slice(0)
        yield path[part], letters[part], chance[part], written[part]


def _named(texts: list[str | None], model: LanguageModel,
           switch: float) -> tuple[list[str], list[float], list[list[dict]], list[float]]:
    """Each text's main language, its score, the spans, and how sure the words' labels are.

    The last is the mean probability of each word's own label over the letters, so a mix of
    known languages is as sure as its parts. It is 0 if most letters are in scripts of no language.
    """
    names, scores, spans, sure = [], [], [], []
    for path, letters, chance, written in label_words(texts, model, switch):
        if not len(path):
            names.append("und")
            scores.append(0.0)
            spans.append([])
            sure.append(0.0)
            continue
        share = np.bincount(path, letters, len(model.languages))
        top = int(share.argmax())
        names.append(model.languages[top])
        scores.append(float(min(1.0, np.average(chance[:, top], weights=letters))))
        known = letters * written
        sure.append(float(chance[np.arange(len(path)), path] @ known / known.sum())
                    if 2 * known.sum() >= letters.sum() else 0.0)
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(path)) + 1])
        spans.append([{"lang": model.languages[path[i]], "word": int(i)} for i in cuts])
    return names, scores, spans, sure


def _identify(batches: Iterable[pa.RecordBatch], model: LanguageModel, switch: float) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("lang", pa.string()), ("word", pa.int64())]))
    for batch in slices(batches, limit=_SLICE):
        names, scores, spans, _ = _named(batch.column("text").to_pylist(), model, switch)
        yield pa.record_batch([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                               pa.array(spans, kind)], ["doc_id", "lang_pred", "score", "spans"])


def _append_language(batches: Iterable[pa.RecordBatch], model: LanguageModel, switch: float) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=_SLICE):
        names, _, _, sure = _named(batch.column("text").to_pylist(), model, switch)
        names = [name if s >= LEAST_SURE else "und" for name, s in zip(names, sure)]
        yield pa.record_batch([*batch.columns, pa.array(names, pa.string())], [*batch.schema.names, "__lang"])


def with_languages(docs: DataFrame, model: LanguageModel, switch: float = SWITCH) -> DataFrame:
    """Add each text's main language to the rows of ``docs`` as ``__lang``.

    It is ``und`` where none is recognised: the text has no letter, most of it is in a script
    that no learned language uses, or the labels of its words are less sure than LEAST_SURE.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(partial(_append_language, model=model, switch=switch), f"{fields}, __lang string")


def identify_languages(docs: DataFrame, model: LanguageModel, switch: float = SWITCH) -> DataFrame:
    """Label the language spans of every whole text: doc_id, lang_pred, score, spans.

    Letters' script ranges rule out languages not written in them. The words' scores and
    the cost of a change then decide the most likely row of labels. ``spans`` holds each
    span's language and first word, ``lang_pred`` the language with the most letters and
    ``score`` the mean probability of that language over the letters. Null texts and texts
    without a letter give ``und`` with score 0; repeated rows are labelled one by one.
    """
    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_identify, model=model, switch=switch),
        f"doc_id {kind}, lang_pred string, score double, spans array<struct<lang:string,word:long>>")
