"""N-best SentencePiece segmentation of whole texts, and the way back."""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.llm.once import once
from rankwise.llm.text import mix, slices
from rankwise.llm.word_codes import WordCodes, gather
from rankwise.session import stored
from rankwise.sources.tables import BROADCAST_KEYS

SPACE = "▁"
#: Words up to this length are segmented many at a time, so many that their lattices fit a CPU's cache.
SHORT, AT_ONCE = 32, 1024
N_BEST = 4
#: Distinct words that a task counts before it passes them on.
WORDS_HELD = 500_000
_NEVER = -1e30


class PieceModel:
    """Pieces of a SentencePiece model file, with its scores or the given ones (doubles, by id)."""

    def __init__(self, path: str, scores: bytes | None = None):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=path)
        ids = range(self.processor.vocab_size())
        special = {i for i in ids if self.processor.is_control(i) or self.processor.is_unknown(i)}
        self.byte_ids = [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        names = [self.processor.id_to_piece(i) for i in ids]
        given = np.frombuffer(scores).tolist() if scores else [self.processor.get_score(i) for i in ids]
        self.pieces = {p: (i, given[i]) for i, p in enumerate(names)
                       if i not in special and not self.processor.is_byte(i)}
        self.longest = max(map(len, self.pieces))
        #: A character without a piece is spelled in bytes and costs more than any piece.
        self.spelled = min(s for _, s in self.pieces.values()) - 10.0
        texts = [b"" if i in special else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
        for b, i in enumerate(self.byte_ids):
            texts[i] = bytes([b])
        self.flat = np.frombuffer(b"".join(texts), np.uint8)
        self.lengths = np.fromiter(map(len, texts), np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths

        joined = any(re.search(f"[^{SPACE}]{SPACE}", p) or "\n" in p and len(p) > 1 for p in self.pieces)
        pattern = r"(?s).+" if joined else f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+"
        self.words = WordCodes(pattern, self.best, room=300_000)
        hashes = np.array([self._hash(np.array([list(map(ord, p))], np.uint64))[0] for p in self.pieces])
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.piece_ids = np.array([i for i, _ in self.pieces.values()])[order]
        self.piece_scores = np.array([s for _, s in self.pieces.values()])[order]
        #: For the first 20 bits of a hash, whether a piece has them, and the first such piece.
        self.near = np.zeros(1 << 20, bool)
        self.near[self.hashes >> np.uint64(44)] = True
        self.first = np.searchsorted(self.hashes >> np.uint64(44), np.arange(1 << 20, dtype=np.uint64)).astype(np.int32)
        self.crowded = int(np.bincount((self.hashes >> np.uint64(44)).astype(np.int64)).max())
        #: Words that leave a text open come back in others.
        self.choices = lru_cache(1 << 14)(self.n_best)

    @staticmethod
    def size(path: str) -> int:
        """The number of pieces in a model file."""
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_file=path).vocab_size()

    @staticmethod
    def _hash(codes: np.ndarray) -> np.ndarray:
        total = np.zeros(len(codes), np.uint64)
        for i in range(codes.shape[1]):
            total = total * np.uint64(0x9E3779B97F4A7C15) + codes[:, i] + np.uint64(1)
        return mix(total)

    def forward(self, word: str) -> tuple[list[float], list[list[tuple[int, int, float]]]]:
        """Best score up to each character, and the pieces (start, id, score) that end there."""
        best, ending = [0.0], [[]]
        for end in range(1, len(word) + 1):
            arcs = [(start, *self.pieces[word[start:end]]) for start in range(max(0, end - self.longest), end)
                    if word[start:end] in self.pieces]
            if word[end - 1] not in self.pieces:
                arcs.append((end - 1, -1, self.spelled))
            ending.append(arcs)
            best.append(max(best[start] + score for start, _, score in arcs))
        return best, ending

    def n_best(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` segmentations of highest score: (score, ids), best first.

        A* search from the end of the lattice to its start. What is still ahead of a
        partial path is known exactly from the forward pass, so paths come out in order.
        Of equal paths the one closest to the start goes on first, so ties cost no search.
        """
        best, ending = self.forward(word)
        found, count = [], 0
        heap = [(-best[-1], len(word), 0, 0.0, None)]
        while heap and len(found) < n:
            _, at, _, done, path = heapq.heappop(heap)
            if not at:
                ids = []
                while path:
                    (start, piece), path = path
                    ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in word[start].encode("utf-8", "replace")]
                found.append((done, ids))
                continue
            for start, piece, score in ending[at]:
                count += 1
                ahead = round(best[start] + score + done, 6)
                heapq.heappush(heap, (-ahead, start, count, done + score, ((start, piece), path)))
        return found

    def best(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of each word's best segmentation, and how far the second best falls behind."""
        ids: list[np.ndarray | None] = [None] * len(words)
        behind = np.zeros(len(words))
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes, kind="stable")
        short = order[sizes[order] <= SHORT]
        slow = list(order[len(short):])
        for i in range(0, len(short), AT_ONCE):
            slow += self._lattice([words[j] for j in short[i:i + AT_ONCE]], short[i:i + AT_ONCE], ids, behind)
        for j in slow:
            found = self.n_best(words[j], 2)
            ids[j] = np.array(found[0][1], np.uint32)
            behind[j] = found[0][0] - found[1][0] if len(found) > 1 else np.inf
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.concatenate(ids) if ids else np.zeros(0, np.uint32), lengths, behind

    def _lattice(self, words: list[str], at: np.ndarray, ids: list, behind: np.ndarray) -> list[int]:
        """Forward and backward passes over many words; returns those with characters to spell out.

        A path other than the best has a piece that the best lacks, so the second best is
        the best path through such a piece. Arrays have a column for each word.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        n, width = len(words), int(sizes.max())
        codes = np.zeros((n, width), np.uint64)
        codes[np.arange(width) < sizes[:, None]] = np.frombuffer(
            "".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.ascontiguousarray(codes.T)
        longest = min(width, self.longest)
        score = np.full((longest + 1, width, n), _NEVER)
        piece = np.zeros((longest + 1, width, n), np.int32)
        rolling = np.zeros((width, n), np.uint64)
        letter = np.arange(width)[:, None]
        for k in range(1, longest + 1):
            rolling = rolling[:width - k + 1] * np.uint64(0x9E3779B97F4A7C15) + codes[k - 1:] + np.uint64(1)
            h = mix(rolling)
            start, word = np.nonzero(self.near[h >> np.uint64(44)] & (letter[:width - k + 1] + k <= sizes))
            wanted = h[start, word]
            spot = self.first[wanted >> np.uint64(44)]
            for _ in range(1, self.crowded):
                low = np.flatnonzero(self.hashes[spot] < wanted)
                spot[low] = np.minimum(spot[low] + 1, len(self.hashes) - 1)
            hit = self.hashes[spot] == wanted
            score[k, start[hit], word[hit]] = self.piece_scores[spot[hit]]
            piece[k, start[hit], word[hit]] = self.piece_ids[spot[hit]]
        spelled = ((score[1] == _NEVER) & (letter < sizes)).any(axis=0)

        ahead, step = np.full((width + 1, n), _NEVER), np.zeros((width + 1, n), np.int64)
        ahead[0] = 0
        for end in range(1, width + 1):
            for k in range(1, min(longest, end) + 1):
                total = ahead[end - k] + score[k, end - k]
                better = total > ahead[end]
                np.copyto(ahead[end], total, where=better)
                np.copyto(step[end], k, where=better)
        after = np.full((width + 1, n), _NEVER)
        after[sizes, np.arange(n)] = 0
        for start in range(width - 1, -1, -1):
            for k in range(1, min(longest, width - start) + 1):
                np.maximum(after[start], score[k, start] + after[start + k], out=after[start])

        place, path, used = sizes.copy(), np.zeros((n, width), np.uint32), np.zeros(n, np.int64)
        while (live := np.flatnonzero((place > 0) & ~spelled)).size:
            k = step[place[live], live]
            place[live] -= k
            path[live, width - 1 - used[live]] = piece[k, place[live], live]
            used[live] += 1
            score[k, place[live], live] = _NEVER
        second = np.full(n, _NEVER)
        for k in range(1, longest + 1):
            through = ahead[:width - k + 1] + score[k, :width - k + 1] + after[k:]
            second = np.maximum(second, through.max(axis=0))
        gap = after[0] - second
        behind[at] = np.where(gap > 1e20, np.inf, gap)
        for i in np.flatnonzero(~spelled):
            ids[at[i]] = path[i, width - used[i]:]
        return list(at[spelled])

    def decode(self, ids: np.ndarray) -> str:
        """The text that some ids spell, without the space that encoding put in front."""
        text = gather(self.flat, self.begins[ids], self.lengths[ids]).tobytes().decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def piece_model(path: str, scores: bytes | None = None) -> PieceModel:
    """The model of a file, loaded once in each process."""
    return once(PieceModel, path, scores)


def _words(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Count the words of many texts; a word may come several times."""
    model = piece_model(path)
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in slices(batches):
        for text in batch.column("text").to_pylist():
            counts.update(model.words.cut(model.processor.normalize(text)))
        if len(counts) > WORDS_HELD:
            yield counted()
            counts.clear()
    yield counted()


def _word_processor(path: str) -> Any:
    """The model of a file for words that are normalized already."""
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    with open(path, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    rules = model.normalizer_spec
    rules.add_dummy_prefix = rules.remove_extra_whitespaces = False
    rules.precompiled_charsmap = b""
    return SentencePieceProcessor(model_proto=model.SerializeToString())


def _count(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Count the pieces of distinct words, each as often as the word occurs."""
    processor = once(_word_processor, path)
    counts = np.zeros(processor.vocab_size(), np.int64)
    for batch in slices(batches, "word"):
        found = processor.encode(batch.column("word").to_pylist(), num_threads=1)
        ids = np.fromiter(chain.from_iterable(found), np.int64)
        np.add.at(counts, ids, np.repeat(batch.column("n").to_numpy(), [len(f) for f in found]))
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["piece", "n"])


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Each text of ``docs`` once, without null.

    Only texts whose hash repeats are shuffled and compared; all others are read where they are.
    """
    texts = docs.select(F.col("text").cast("string").alias("text")).where("text is not null")
    hashed = texts.withColumn("_hash", F.xxhash64("text"))
    repeated = stored(hashed.groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1").select("_hash"))
    if repeated.count() > BROADCAST_KEYS:
        return texts.distinct()
    copies = hashed.join(F.broadcast(repeated), "_hash", "left_semi").select("text").distinct()
    return hashed.join(F.broadcast(repeated), "_hash", "left_anti").select("text").unionByName(copies)


def piece_scores(docs: DataFrame, path: str) -> bytes:
    """Log probability of each piece, as the model itself uses them in all texts of ``docs``.

    A BPE model's own scores only rank its merges. Copies of a text count once. Pieces do not
    cross words, so each distinct word is encoded once. Pieces that don't occur count a tenth.
    """
    words = distinct_texts(docs).mapInArrow(partial(_words, path=path), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = words.mapInArrow(partial(_count, path=path), "piece long, n long").groupBy(
        "piece").agg(F.sum("n").alias("n")).collect()  # a row for each piece at most
    counts = np.full(PieceModel.size(path), 0.1)
    counts[[r.piece for r in found]] += [r.n for r in found]
    return np.log(counts / counts.sum()).tobytes()


def encode_texts(texts: list[str], model: PieceModel, n: int) -> Iterator[tuple[np.ndarray, list[dict]]]:
    """For each text its best ids and the next ``n - 1`` segmentations.

    The latter are given by what they change: ``behind`` (score lost) and ``edits``, each
    with the place of the first id replaced, the number of ids replaced and the new ids.
    Pieces do not cross words, so only the n - 1 words that lose least by their second
    segmentation can differ in the n best ones of a text. Of a word's equally good
    segmentations any may be its best one, so that one is left out by its ids, not its rank.
    """
    for words, places in model.words.learn([model.processor.normalize(t) if t else "" for t in texts]):
        lengths, loss = model.words.lengths[places], model.words.figures[places]
        wanted = min(n - 1, len(words))
        open_words = np.argpartition(loss, wanted - 1)[:wanted] if wanted else []
        starts = np.cumsum(lengths) - lengths
        ranked: list[tuple[float, tuple]] = [(0.0, ())]
        for w in sorted(open_words):
            choices, best = model.choices(words[w], n), model.words.ids(places[w:w + 1]).tolist()
            top = choices[0][0]
            changes = [(0.0, ())] + [(max(0.0, top - score), ((w, ids),)) for score, ids in choices if ids != best]
            ranked = heapq.nsmallest(n, ((lost + more, edits + change) for lost, edits in ranked
                                         for more, change in changes), key=lambda x: x[0])
        yield model.words.ids(places), [
            {"behind": lost, "edits": [{"place": int(starts[w]), "replaced": int(lengths[w]), "ids": ids}
                                       for w, ids in edits]} for lost, edits in ranked[1:]]


_OTHERS = pa.list_(pa.struct([("behind", pa.float64()), ("edits", pa.list_(pa.struct([
    ("place", pa.int32()), ("replaced", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))


def _encode(batches: Iterable[pa.RecordBatch], path: str, n: int, scores: bytes) -> Iterator[pa.RecordBatch]:
    model = piece_model(path, scores)
    for batch in slices(batches):
        ids, others = zip(*encode_texts(batch.column("text").to_pylist(), model, n))
        ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
        yield pa.record_batch(
            [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).view(np.int32))),
             pa.array(others, _OTHERS)], [*batch.schema.names, "piece_ids", "piece_others"])


def encode_pieces(docs: DataFrame, path: str, n: int = N_BEST) -> DataFrame:
    """Add the ``n`` best segmentations of every whole text to ``docs``, which needs text.

    ``piece_ids`` has the best one's ids and ``piece_others`` the next ones, as changes to
    it with the log probability they lose (see ``piece_scores``). ``path`` names a SentencePiece model file that each
    executor reaches. Null and empty texts have no ids. Columns of these two names are
    replaced; all others stay, and repeated rows are encoded one by one.
    """
    docs = docs.drop("piece_ids", "piece_others")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(partial(_encode, path=path, n=n, scores=piece_scores(docs, path)), f"{fields}, piece_ids array<int>, piece_others array<"
                           "struct<behind:double,edits:array<struct<place:int,replaced:int,ids:array<int>>>>>")


def _decode(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    model = piece_model(path)
    for batch in batches:
        for i in range(0, batch.num_rows, 1000):
            part = batch.slice(i, 1000)
            texts = [None if not ids.is_valid else model.decode(ids.values.to_numpy()) for ids in part.column("piece_ids")]
            yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])


def decode_pieces(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``, the text that ``piece_ids`` spell, to rows made by ``encode_pieces``."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(partial(_decode, path=path), f"{fields}, decoded string")
