"""Exact ranked search for words: the best documents for each of some query texts.

Documents lie in segments. A segment keeps, for each word that a query asks for, the
documents that hold it in order, and a sparse table over their impacts that names the
highest one of any stretch in two steps. A query starts with all of a segment's documents
as one interval. No document in an interval can score above the sum of its words' highest
impacts there. The most promising intervals are split first, each at the document of its
highest impact, which is scored exactly, until no interval can reach the scores kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.llm.text import TERMS, slices, utf8, words
from rankwise.session import reliable_checkpoint

#: A segment is closed when it has about so many documents or entries.
SEGMENT_DOCS, SEGMENT_ENTRIES = 1 << 14, 1 << 20
#: Queries are searched in blocks of about so many, which bounds what travels to each task.
QUERIES_AT_ONCE = 2000
#: Intervals that are split at a time.
AT_ONCE = 256
_NO_ID = np.iinfo(np.int64).min
_SEGMENT = pa.schema([
    ("n_docs", pa.int64()), ("n_words", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
    ("terms", pa.list_(pa.int32())), ("held", pa.list_(pa.int32())), ("places", pa.list_(pa.int32())),
    ("times", pa.list_(pa.int32()))])


def _segment(n_docs: int, n_words: int, ids: list, sizes: list, docs: list, terms: list, times: list) -> pa.RecordBatch:
    """One row with the words' documents; those without a wanted word count in the totals only."""
    ids, sizes, docs, terms, times = (np.concatenate(x) if x else np.zeros(0, np.int64)
                                      for x in (ids, sizes, docs, terms, times))
    used = np.unique(docs)
    used = used[np.argsort(ids[used], kind="stable")]
    place = np.zeros(len(ids), np.int64)
    place[used] = np.arange(len(used))
    order = np.lexsort((place[docs], terms))
    found, held = np.unique(terms, return_counts=True)
    values = [n_docs, n_words, ids[used], sizes[used], found, held, place[docs][order], times[order]]
    return pa.record_batch([pa.array([v], f.type) for v, f in zip(values, _SEGMENT)], schema=_SEGMENT)


def _index(batches: Iterable[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Segments of the documents' wanted words, whose sorted hashes are given."""
    near = np.zeros(1 << 16, bool)
    near[wanted >> np.uint64(48)] = True
    n_docs, n_words, n_ids, n_found, parts = 0, 0, 0, 0, ([], [], [], [], [])
    for batch in slices(batches):
        hashes, _, first = words(*utf8(batch.column("text")), TERMS)
        sizes = np.diff(first)
        at = np.flatnonzero(near[hashes >> np.uint64(48)])
        term = np.minimum(np.searchsorted(wanted, hashes[at]), max(0, len(wanted) - 1))
        hit = wanted[term] == hashes[at]
        doc = np.searchsorted(first, at[hit], "right") - 1
        entry, times = np.unique(doc * len(wanted) + term[hit], return_counts=True)
        ids = pc.fill_null(batch.column("doc_id"), _NO_ID).to_numpy()
        for part, values in zip(parts, (ids, sizes, entry // max(1, len(wanted)) + n_ids, entry % max(1, len(wanted)), times)):
            part.append(values)
        n_docs, n_words = n_docs + int((sizes > 0).sum()), n_words + int(sizes.sum())
        n_ids, n_found = n_ids + len(ids), n_found + len(entry)
        if n_ids >= SEGMENT_DOCS or n_found >= SEGMENT_ENTRIES:
            yield _segment(n_docs, n_words, *parts)
            n_docs, n_words, n_ids, n_found, parts = 0, 0, 0, 0, ([], [], [], [], [])
    if n_ids:
        yield _segment(n_docs, n_words, *parts)


class Segment:
    """A segment's entries (one for each word and document) with their impacts, by word and document."""

    def __init__(self, row: dict, weights: np.ndarray, n_docs: int, n_words: int):
        self.doc_ids, self.terms = row["doc_ids"], row["terms"]
        self.ends = np.cumsum(row["held"], dtype=np.int64)
        self.width = len(self.doc_ids) + 1
        size, times = row["sizes"].astype(np.int64), row["times"].astype(np.int64)
        length = 50 + 50 * size * n_docs // max(1, n_words)
        self.impacts = (np.repeat(weights[self.terms], row["held"])
                        * (1_000_000_000 * times // (1000 * times + 20 * length[row["places"]])))
        self.places = row["places"].astype(np.int64)
        self.keys = np.repeat(np.arange(len(self.terms)), row["held"]) * self.width + self.places
        self.best = [np.arange(len(self.places), dtype=np.int32)]
        for level in range(int(np.max(row["held"], initial=1)).bit_length() - 1):
            last, step = self.best[-1], 1 << level
            ahead = last[:-step], last[step:]
            self.best.append(np.where(self.impacts[ahead[0]] >= self.impacts[ahead[1]], *ahead))
        self.levels = np.concatenate([b for b in self.best])
        self.level_at = np.cumsum([0, *map(len, self.best[:-1])])

    def highest(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry of highest impact in each stretch, and that impact; 0 for an empty one."""
        size = high - low
        level = np.frexp(np.maximum(size, 1).astype(np.float64))[1] - 1
        base = self.level_at[level]
        full = size > 0
        left = self.levels[np.where(full, base + low, 0)]
        right = self.levels[np.where(full, base + high - (1 << level), 0)]
        a, b = self.impacts[left], self.impacts[right]
        return np.where(a >= b, left, right), np.where(full, np.maximum(a, b), 0)

    def search(self, terms: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge the segment's best documents for some words into the ``k`` best so far."""
        spot = np.searchsorted(self.terms, terms)
        spot = spot[(spot < len(self.terms)) & (self.terms[np.minimum(spot, len(self.terms) - 1)] == terms)]
        if not len(spot):
            return scores, ids
        high = self.ends[spot][None]
        low = np.concatenate([[0], self.ends])[spot][None]
        top, impact = self.highest(low, high)
        bound = impact.sum(axis=1)
        while True:
            least = scores[-1] if len(scores) == k else 1
            live = bound >= least
            if not live.all():
                low, high, top, impact, bound = low[live], high[live], top[live], impact[live], bound[live]
            if not len(bound):
                return scores, ids
            if len(bound) > AT_ONCE:
                order = np.argpartition(-bound, AT_ONCE)
                now, rest = order[:AT_ONCE], order[AT_ONCE:]
            else:
                now, rest = np.arange(len(bound)), np.zeros(0, np.int64)
            doc = self.places[top[now, impact[now].argmax(axis=1)]]
            middle = np.searchsorted(self.keys, spot * self.width + doc[:, None])
            entry = np.minimum(middle, len(self.keys) - 1)
            held = self.keys[entry] == spot * self.width + doc[:, None]
            found = np.where(held, self.impacts[entry], 0).sum(axis=1)
            scores, ids = best_of(np.concatenate([scores, found]), np.concatenate([ids, self.doc_ids[doc]]), k)
            lows, highs = np.concatenate([low[now], middle + held]), np.concatenate([middle, high[now]])
            tops, impacts = self.highest(lows, highs)
            low, high = np.concatenate([low[rest], lows]), np.concatenate([high[rest], highs])
            top, impact = np.concatenate([top[rest], tops]), np.concatenate([impact[rest], impacts])
            bound = np.concatenate([bound[rest], impacts.sum(axis=1)])


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores above 0 and their documents; of equal ones the smaller id comes first."""
    order = np.lexsort((ids, -scores))[:k]
    order = order[scores[order] > 0]
    return scores[order], ids[order]


_FOUND = "query int, doc_id long, score long"


def _search(batches: Iterable[pa.RecordBatch], queries: list[np.ndarray], weights: np.ndarray, n_docs: int,
            n_words: int, k: int) -> Iterator[pa.RecordBatch]:
    none = np.zeros(0, np.int64)
    best = [(none, none)] * len(queries)
    for batch in batches:
        for i in range(batch.num_rows):
            row = {f.name: batch.column(f.name)[i].values.to_numpy() for f in _SEGMENT if pa.types.is_list(f.type)}
            segment = Segment(row, weights, n_docs, n_words)
            best = [segment.search(terms, *found, k) for terms, found in zip(queries, best)]
    ids = np.concatenate([ids for _, ids in best])
    yield pa.record_batch([pa.array(np.repeat(np.arange(len(best), dtype=np.int32), [len(s) for s, _ in best])),
                           pa.array(ids, mask=ids == _NO_ID), pa.array(np.concatenate([s for s, _ in best]))],
                          ["query", "doc_id", "score"])


def _search_block(docs: DataFrame, block: list, k: int) -> DataFrame:
    """Search for one block of queries, rows of (item_id, texts)."""
    hashes = [np.unique(words(*utf8(pa.array(r.texts, pa.string())), TERMS)[0]) for r in block]
    wanted = np.unique(np.concatenate(hashes))
    index = reliable_checkpoint(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        partial(_index, wanted=wanted), "n_docs long, n_words long, doc_ids array<long>, sizes array<int>, "
        "terms array<int>, held array<int>, places array<int>, times array<int>"))
    n_docs, n_words = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    held = np.zeros(len(wanted), np.int64)
    for term, n in (index.select(F.inline(F.arrays_zip("terms", "held"))).groupBy("terms")
                    .agg(F.sum("held").alias("n")).collect()):  # a row for each wanted word at most
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    found = index.mapInArrow(partial(_search, queries=[np.searchsorted(wanted, h) for h in hashes], weights=weights,
                                     n_docs=n_docs, n_words=n_words, k=k), _FOUND)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = F.broadcast(docs.sparkSession.createDataFrame(
        [(i, r.item_id) for i, r in enumerate(block)], "query int, item_id long"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(names, "query").select("item_id", "rank", "doc_id", "score"))


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each item (item_id, text): item_id, rank, doc_id, score.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z
    are folded. A word weighs w = floor(1000 ln((2N + 2) / (2 df + 1))), with N documents
    that have words, df of which hold it. A document in which it stands tf times gains
    w (10^9 tf div (1000 tf + 20 m)) for it, where m is 50 + 50 n N div L, n counts the document's
    words and L those of all. A word counts once however often the item has it.

    Only scores above 0 are returned, equal ones by ascending doc_id, null first. Null and empty
    texts have no words. Items that share an item_id are searched as one. Repeated documents
    are all returned.
    """
    items = items.groupBy("item_id").agg(F.collect_set("text").alias("texts"))
    blocks = -(-items.count() // QUERIES_AT_ONCE)
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for i in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).collect()
        if block:
            found = found.unionByName(_search_block(docs, block, k)) if i else _search_block(docs, block, k)
    return found
