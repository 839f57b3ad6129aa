"""Which tokens of two tokenizers cover the same text, and how common each pairing is.

Both tokenizers report where their tokens lie in a text. Where such a span stands apart from
its neighbours, its end is a sure cut. Tokens that hold only part of a character share its
span or have an empty one; the bytes that they stand for place them between the sure cuts.

No token of either vocabulary reaches from a word over to the white space after it. So texts
fall into words with their leading white space, and each distinct one is aligned once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankwise.llm.byte_pairs import ByteTokenizer
from rankwise.llm.once import once
from rankwise.llm.text import slices
from rankwise.llm.word_codes import gather
from rankwise.session import reliable_checkpoint, run_path

#: A pair of ids is one number, the first id times this plus the second.
PAIR = 1 << 20
#: Counts of pairs that make up more than one in so many of all links are sent to every executor.
COMMON_PAIRS = 1 << 18
#: Distinct words that a process remembers, new words that it aligns at a time, and those encoded as one text.
ROOM_WORDS, NEW_WORDS, WORDS_AT_ONCE = 400_000, 5000, 50

# White space, a carriage return, which may end a token, and all else.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_WORD = f"{_SPACE}+{_OTHER}*(?:\r{_SPACE}*{_OTHER}*)*"


class PieceSpans:
    """A SentencePiece model that leaves a text's start as it is, and its pieces' bytes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        model.normalizer_spec.add_dummy_prefix = False
        self.processor = SentencePieceProcessor(model_proto=model.SerializeToString())
        names = [p.piece.replace("▁", " ") for p in model.pieces]
        pieces = [bytes([int(n[3:5], 16)]) if self.processor.is_byte(i) else n.encode() for i, n in enumerate(names)]
        self.flat = np.frombuffer(b"".join(pieces), np.uint8)
        self.lengths = np.fromiter(map(len, pieces), np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.within_words = all(len(re.findall(_WORD, f" {n}")) == 1 for n in names)


def byte_ends(begins: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each token ends: at its span's end if that is a sure cut, else so many bytes after the last one."""
    total = np.cumsum(lengths)
    sure = ends > begins
    sure[:-1] &= begins[1:] >= ends[:-1]
    last = np.maximum.accumulate(np.where(sure, np.arange(len(ends)), -1))
    return total + np.where(last >= 0, (ends - total)[last], 0)


class Side:
    """One tokenizer's tokens of some words in a row: ids, words, and the bytes they cover."""

    def __init__(self, ids: np.ndarray, begins: np.ndarray, ends: np.ndarray, table: ByteTokenizer | PieceSpans,
                 raw: np.ndarray, word_ends: np.ndarray):
        self.ids, self.lengths = ids, table.lengths[ids]
        self.ends = byte_ends(begins, ends, self.lengths)
        starts = self.ends - self.lengths
        self.word = np.minimum(np.searchsorted(word_ends, starts, "right"), len(word_ends) - 1)
        # The joined bytes must be each word's own.
        first = np.diff(self.word, prepend=-1) != 0
        good = starts == np.where(first, np.concatenate([[0], word_ends])[self.word], np.concatenate([[0], self.ends[:-1]]))
        at = np.repeat(starts - np.cumsum(self.lengths) + self.lengths, self.lengths) + np.arange(self.lengths.sum())
        same = raw[np.clip(at, 0, len(raw) - 1)] == gather(table.flat, table.begins[ids], self.lengths)
        good[np.repeat(np.arange(len(good)), self.lengths)[~same]] = False
        last = np.zeros(len(word_ends), np.int64)
        last[self.word] = self.ends  # that of the last token stays
        self.spelled = last == word_ends
        self.spelled[self.word[~good]] = False

    def keep(self, words: np.ndarray) -> None:
        held = words[self.word]
        self.ids, self.word, self.lengths, self.ends = (
            x[held] for x in (self.ids, self.word, self.lengths, self.ends))


class Aligner:
    """Aligns words, each distinct one once.

    For each word it holds its groups as text, its links, and the number of tokens of both
    sides, of groups and of links.
    """

    def __init__(self, byte_path: str, piece_path: str):
        self.first, self.second = ByteTokenizer(byte_path, special=False), PieceSpans(piece_path)
        self.cut = re.compile(_WORD if self.second.within_words else r"(?s).+").findall
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = defaultdict(count().__next__)  # numbers new words itself
        self.groups: list[str | None] = []
        self.unspelled: set[int] = set()
        self.figures, self.begins = np.zeros((1024, 4), np.int32), np.zeros(1024, np.int64)
        self.links, self.used = np.zeros(1024, np.int64), 0

    def _encode(self, words: list[str]) -> tuple[Side, Side]:
        """Both sides' tokens. Many words make up one text, which ends where white space would join the next word's."""
        breaks = [i + 1 for i, w in enumerate(words)
                  if i % WORDS_AT_ONCE == WORDS_AT_ONCE - 1 or w[-1] == "▁" or w[-1].isspace()]
        texts = ["".join(words[s:e]) for s, e in zip([0, *breaks], [*breaks, len(words)]) if s < e]
        raw = np.frombuffer("".join(texts).encode(), np.uint8)
        char_at = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))
        word_ends = char_at[np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))]
        chars = np.cumsum([0, *map(len, texts)])

        found = self.first.tokenizer.encode_batch(texts, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), np.int64)
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(e.offsets for e in found)), np.int64).reshape(-1, 2)
        spans += np.repeat(chars[:-1], [len(e) for e in found])[:, None]
        a = Side(ids, *char_at[spans].T, self.first, raw, word_ends)
        found = [p.pieces for p in self.second.processor.encode(texts, return_type="proto", num_threads=1)]
        spans = np.array([v for p in found for x in p for v in (x.id, x.end)], np.int64).reshape(-1, 2)
        ends = spans[:, 1] + np.repeat(char_at[chars[:-1]], [len(p) for p in found])  # each begins where the last one ends
        return a, Side(spans[:, 0], np.concatenate([[0], ends[:-1]]), ends, self.second, raw, word_ends)

    def learn(self, words: list[str]) -> None:
        a, b = self._encode(words)
        good = a.spelled & b.spelled
        a.keep(good)
        b.keep(good)
        n, at = len(words), len(self.groups)
        cuts = np.intersect1d(a.ends, b.ends, assume_unique=True)
        low = np.searchsorted(b.ends, a.ends - a.lengths, "right")
        linked = np.searchsorted(b.ends - b.lengths, a.ends) - low
        pairs = np.repeat(a.ids, linked) * PAIR + gather(b.ids, low, linked)
        cut_word = a.word[np.searchsorted(a.ends, cuts)]
        figures = np.stack([np.bincount(w, minlength=n) for w in (a.word, b.word, cut_word, np.repeat(a.word, linked))], 1)
        self.groups += self._written(a, b, cuts, figures[:, 2], good)
        self.unspelled.update((at + np.flatnonzero(~good)).tolist())

        while at + n > len(self.begins):
            self.figures, self.begins = np.concatenate([self.figures] * 2), np.concatenate([self.begins] * 2)
        self.figures[at:at + n] = figures
        self.begins[at:at + n] = self.used + np.cumsum(figures[:, 3]) - figures[:, 3]
        while self.used + len(pairs) > len(self.links):
            self.links = np.concatenate([self.links] * 2)
        self.links[self.used:self.used + len(pairs)] = pairs
        self.used += len(pairs)

    @staticmethod
    def _written(a: Side, b: Side, cuts: np.ndarray, n_groups: np.ndarray, good: np.ndarray) -> list[str | None]:
        """The groups of each word, "a1,a2|b1;a3|b2,b3", or None for a word that isn't spelled."""
        left, right = list(map(str, a.ids.tolist())), list(map(str, b.ids.tolist()))
        i, j = np.searchsorted(a.ends, cuts, "right").tolist(), np.searchsorted(b.ends, cuts, "right").tolist()
        groups = [f"{','.join(left[i0:i1])}|{','.join(right[j0:j1])}"
                  for i0, i1, j0, j1 in zip([0, *i], i, [0, *j], j)]
        ends = np.cumsum(n_groups).tolist()
        return [";".join(groups[s:e]) if ok else None for s, e, ok in zip([0, *ends], ends, good.tolist())]

    def words(self, texts: list[str | None]) -> list[list[int]]:
        """The numbers of each text's words, with a space before the text; none if a word isn't spelled."""
        if len(self.known) > ROOM_WORDS:
            self.clear()
        before = len(self.groups)
        try:
            found = [list(map(self.known.__getitem__, self.cut(" " + t))) if t else [] for t in texts]
            if len(self.known) > before:
                new = list(islice(self.known, before, None))
                for start in range(0, len(new), NEW_WORDS):
                    self.learn(new[start:start + NEW_WORDS])
        except BaseException:
            self.clear()  # words that have a number but no groups yet
            raise
        return [w if self.unspelled.isdisjoint(w) else [] for w in found]

    def word_links(self, places: np.ndarray) -> np.ndarray:
        """The links of some words, in order."""
        return gather(self.links, self.begins[places], self.figures[places, 3].astype(np.int64))


ALIGNED = {"token_groups": "string", "n_a": "long", "n_b": "long", "n_groups": "long", "links": "array<long>"}


def _align(batches: Iterable[pa.RecordBatch], byte_path: str, piece_path: str) -> Iterator[pa.RecordBatch]:
    aligner = once(Aligner, byte_path, piece_path)
    for batch in slices(batches):
        words = aligner.words(batch.column("text").to_pylist())
        places = np.fromiter(chain.from_iterable(words), np.int64)
        at = np.cumsum([0, *map(len, words)])
        sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(aligner.figures[places], axis=0, dtype=np.int64)])[at]
        links = pa.ListArray.from_arrays(pa.array(sums[:, 3].astype(np.int32)), pa.array(aligner.word_links(places)))
        groups = pa.array([";".join(map(aligner.groups.__getitem__, w)) for w in words], pa.string())
        counts = [pa.array(c) for c in np.diff(sums[:, :3], axis=0).T]
        yield pa.record_batch([*batch.columns, groups, *counts, links], [*batch.schema.names, *ALIGNED])


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of a byte-level BPE file (a) and a SentencePiece BPE model (b) in every text.

    Both encode the text with a space before it; strings of special tokens count as plain
    text. A group is the shortest stretch that starts and ends with tokens of both sides. Two
    tokens are linked if they share a byte. Adds ``token_groups`` ("a1,a2|b1;a3|b2"), the
    numbers of tokens and groups, and ``links``, each the first id times ``PAIR`` plus the second.

    Texts that are null, empty, or not spelled byte for byte by both sides have no tokens.
    Columns of these names are replaced; all others stay. Repeated rows are aligned one by one.
    """
    docs = docs.drop(*ALIGNED)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [f"{c} {t}" for c, t in ALIGNED.items()]
    return docs.mapInArrow(partial(_align, byte_path=byte_path, piece_path=piece_path), ", ".join(fields))


def rate_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by n_links, n_best and count_sum, from counts over all rows.

    A pair's count is the number of rows that link it, repeated rows included. ``count_sum``
    adds up the counts of a row's links; ``n_best`` counts its links that no other pair of
    the same first id beats. Rows without links get zeros; columns of these names are replaced.
    """
    spark, path = aligned.sparkSession, run_path(aligned.sparkSession, "aligned")
    aligned.withColumn("__row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    counts = (rows.select(F.explode(F.array_distinct("links")).alias("pair")).groupBy("pair")
              .agg(F.count("*").alias("n")))
    # A first id has as many pairs as the second vocabulary has tokens, at most.
    highest = F.max("n").over(Window.partitionBy((F.col("pair") / PAIR).cast("int")))
    counts = reliable_checkpoint(counts.withColumn("best", (F.col("n") == highest).cast("int")))
    is_common = F.col("n") > (counts.agg(F.sum("n")).first()[0] or 0) // COMMON_PAIRS
    common, rare = F.broadcast(counts.where(is_common)), counts.where(~is_common)  # at most COMMON_PAIRS are common

    links = rows.select("__row", F.explode("links").alias("pair"))
    found = links.join(common, "pair").unionByName(links.join(common, "pair", "left_anti").join(rare, "pair"))
    rated = found.groupBy("__row").agg(F.sum("best").alias("n_best"), F.sum("n").alias("count_sum"))
    return (rows.withColumn("n_links", F.size("links").cast("long")).drop("links", "n_best", "count_sum")
            .join(rated, "__row", "left").fillna(0, ["n_best", "count_sum"]).drop("__row"))
