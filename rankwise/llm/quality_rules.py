"""Quality rules whose thresholds follow each language and source."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwise.llm.joins import join_lookup
from rankwise.llm.text import LINES, WORDS, mix, slices, utf8, windows, words
from rankwise.session import reliable_checkpoint

WINDOW = 8
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))
#: Counts code points: bytes that continue a character and white space count 0.
_CHARACTER = (WORDS != 0) & ((np.arange(256) & 0xC0) != 0x80)
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines")
#: Shares that mark poor text when high, and how far each may always exceed its median. The
#: base rule removes repeats over 0.3, so half of that leaves the group a say. One repeated
#: line in five is common in short clean texts.
SLACK = {"word_length": 2.0, "symbols": 0.05, "capitals": 0.25, "repeats": 0.15, "dup_lines": 0.2}
#: A group of so many documents has as much say in its limits as its language, a larger one
#: more; likewise a language against all documents.
EVEN_DOCS = 200
#: Growth of the buckets in which shares are counted.
STEP = 0.02


def _share_of(table: np.ndarray, raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(table[raw], dtype=np.int64)])
    return total[at[1:]] - total[at[:-1]]


def count_features(column: pa.Array) -> list[np.ndarray]:
    """The counts named in COUNTS for each text; null counts as empty."""
    raw, at = utf8(column)
    hashes, _, first = words(raw, at)
    texts = np.arange(len(at) - 1)
    owner = np.repeat(texts, np.diff(first))
    spans = mix(windows(hashes, WINDOW) + mix(owner[:max(0, len(owner) - WINDOW + 1)].astype(np.uint64)))
    whole = np.flatnonzero(owner[:len(spans)] == owner[len(owner) - len(spans):])
    order = whole[np.argsort(spans[whole])]
    same = spans[order[1:]] == spans[order[:-1]]
    twice = np.union1d(order[1:][same], order[:-1][same])
    cover = np.zeros(len(owner) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + WINDOW, -1)
    repeats = np.bincount(owner[np.cumsum(cover)[:-1] > 0], minlength=len(texts))

    lines, starts, first_line = words(raw, at, LINES)
    inked = np.add.reduceat(WORDS[raw] != 0, starts, dtype=np.int64) > 0 if len(starts) else np.zeros(0, bool)
    line_owner = np.repeat(texts, np.diff(first_line))[inked]
    lines = lines[inked]
    pairs = np.lexsort((lines, line_owner))
    again = (np.diff(lines[pairs]) == 0) & (np.diff(line_owner[pairs]) == 0)
    dup_lines = np.bincount(line_owner[pairs[1:]][again], minlength=len(texts))
    return [np.diff(first), _share_of(_CHARACTER, raw, at), _share_of(_SYMBOL, raw, at), dup_lines, repeats,
            _share_of(_CAPITAL, raw, at), np.bincount(line_owner, minlength=len(texts))]


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts = [pa.array(c.astype(np.int64)) for c in count_features(batch.column("text"))]
        yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "lang", "source")), *counts],
                              ["doc_id", "lang", "source", *COUNTS])


def _shares() -> dict[str, Column]:
    def per(count: str, of: str) -> Column:
        return F.col(count) / F.greatest(F.col(of), F.lit(1))

    return {"word_length": per("word_chars", "n_words"), "symbols": per("n_symbols", "word_chars"),
            "capitals": per("n_capitals", "word_chars"), "repeats": per("n_repeat_words", "n_words"),
            "dup_lines": per("n_dup_lines", "n_lines")}


def _sketch(rows: DataFrame) -> DataFrame:
    """How many documents of each (lang, source) fall into each bucket of each share.

    Buckets grow by ``STEP``, so a quantile is off by half of that at most. Their counts add up to
    the same sums in any order. Bucket None holds zeros.
    """
    cells = F.array(*(F.struct(F.lit(name).alias("share"), F.when(share > 0, F.ceil(F.log(share) / np.log1p(STEP))).alias("bucket"))
                      for name, share in _shares().items()))
    return rows.select("lang", "source", F.inline(cells)).groupBy("lang", "source", "share", "bucket").agg(F.count("*").alias("n"))


def adaptive_limits(rows: DataFrame) -> DataFrame:
    """Upper limits of each share by (lang, source), from mergeable quantile sketches.

    Sketches of the groups are merged into those of the languages and of all documents.
    The limit is the upper quartile plus three times the distance between the quartiles,
    but at least the median plus the share's slack, so even groups reject no near-normal text.
    Small groups say little about themselves, so limits are means of a group's own and its
    language's, weighted by the group's size, and so are a language's with those of all.
    """
    def limits(sketches: DataFrame, keys: list[str]) -> DataFrame:
        within = Window.partitionBy(*keys, "share")
        upto = F.sum("n").over(within.orderBy(F.asc_nulls_first("bucket"))) / F.sum("n").over(within)
        value = F.coalesce(F.pow(F.lit(1 + STEP), F.col("bucket") - 0.5), F.lit(0.0))
        merged = sketches.groupBy(*keys, "share", "bucket").agg(F.sum("n").alias("n")).withColumns({"upto": upto, "value": value})
        low, middle, high = (F.min(F.when(F.col("upto") >= q, F.col("value"))) for q in (0.25, 0.5, 0.75))
        slack = F.create_map(*(F.lit(x) for pair in SLACK.items() for x in pair))[F.col("share")]
        found = merged.groupBy(*keys, "share").agg(F.sum("n").alias("n"), F.greatest(high + 3 * (high - low), middle + F.first(slack)).alias("limit"))
        return found.groupBy(*keys).agg(F.max("n").alias("n"), F.struct(*(
            F.max(F.when(F.col("share") == name, F.col("limit"))).alias(name) for name in SLACK)).alias("limits"))

    def blended(own: str, broader: str) -> Column:
        weight = F.col("n") / (F.col("n") + EVEN_DOCS)
        return F.struct(*((weight * F.col(f"{own}.{s}") + (1 - weight) * F.col(f"{broader}.{s}")).alias(s) for s in SLACK))

    groups = reliable_checkpoint(_sketch(rows))
    everything = limits(groups, []).select(F.col("limits").alias("of_all"))
    by_lang = limits(groups, ["lang"]).join(F.broadcast(everything)).select("lang", blended("limits", "of_all").alias("of_lang"))
    return (join_lookup(limits(groups, ["lang", "source"]), reliable_checkpoint(by_lang), ["lang"])
            .select("lang", "source", blended("limits", "of_lang").alias("limits")))


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Measure every document and keep those within the limits of their language and source.

    ``docs`` needs doc_id, text, lang and source. Returns these without text, the counts of
    COUNTS, base_failed (fewer than 20 words, or over 30 % of the words in repeated runs of
    eight) and kept. Limits come from the documents that pass the base rule; a group that
    has none keeps nothing. Null texts count as empty, null languages and sources form
    groups of their own, and repeated rows are measured one by one.
    """
    rows = docs.select("doc_id", F.col("lang").cast("string").alias("lang"),
                       F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))
    kind = rows.select("doc_id").schema[0].dataType.simpleString()
    measured = rows.mapInArrow(_measure, ", ".join(
        [f"doc_id {kind}", "lang string", "source string", *(f"{c} long" for c in COUNTS)]))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = reliable_checkpoint(measured.withColumn("base_failed", failed))
    table = reliable_checkpoint(adaptive_limits(measured.where("not base_failed")))
    within = F.lit(True)
    for name, share in _shares().items():
        within = within & (share <= F.col(f"limits.{name}"))
    return (join_lookup(measured, table, ["lang", "source"])
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False))).drop("limits"))
