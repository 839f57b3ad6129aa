"""Byte-level BPE ids of whole texts, encoded in fragments between forced boundaries.

BPE only ever joins neighbouring bytes that stand side by side in some token. Where a pair
of bytes occurs inside no token at all, no token can span the two: the text can be cut there
for certain, and the fragments encoded apart from each other. Most fragments are words that
occur again and again, so each distinct one is encoded once.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankwise.llm.code_memory import CodeMemory
from rankwise.llm.once import once
from rankwise.llm.text import BYTES, run_hashes, slices, utf8
from rankwise.llm.word_codes import gather

#: White space beyond ASCII, by its UTF-8 bytes read as one number.
_WIDE_SPACES = [int.from_bytes(chr(c).encode(), "big") for c in (
    0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_ASCII_SPACES = [0x20, *range(0x09, 0x0E)]


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable bytes of Latin-1 stand for themselves, the others for 256, 257, ... in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """A byte-level BPE tokenizer file, its tokens' bytes, and the byte pairs inside them."""

    def __init__(self, path: str, special: bool = True):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = not special
        letters = byte_letters()
        added = {i: t.content.encode() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        names = {i: name for name, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        tokens = [added.get(i) or bytes(letters[c] for c in names.get(i, "")) for i in range(max(names) + 1)]
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.fromiter(map(len, tokens), np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.inside = np.zeros(1 << 16, bool)
        for token in tokens:
            pair = np.frombuffer(token, np.uint8).astype(np.int64)
            self.inside[pair[:-1] << 8 | pair[1:]] = True
        self.memory = CodeMemory(self._encode)

    def _encode(self, fragments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast([f.decode() for f in fragments],
                                                                 add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))

    def fragments(self, raw: np.ndarray, at: np.ndarray) -> np.ndarray:
        """First bytes of the fragments of texts that start at ``at``.

        Forced boundaries are used only where the tokenizer's split of a text into words
        goes on alike on both sides: between two characters, not after white space, whose
        last character joins the next word, and not before an apostrophe, which may open a
        word of its own.
        """
        if not len(raw):
            return np.zeros(0, np.int64)
        pair = raw[:-1].astype(np.uint16) << np.uint16(8) | raw[1:]
        cut = np.flatnonzero(~self.inside[pair]) + 1
        before, after = raw[cut - 1], raw[cut]
        cut = cut[(after & 0xC0 != 0x80) & (after != ord("'")) & ~np.isin(before, _ASCII_SPACES)]
        wide = np.flatnonzero((raw[cut - 1] >= 0x80) & (cut >= 3))
        tail = [raw[cut[wide] - i].astype(np.int64) for i in (1, 2, 3)]
        two, three = tail[1] << 8 | tail[0], tail[2] << 16 | tail[1] << 8 | tail[0]
        cut = np.delete(cut, wide[np.isin(two, _WIDE_SPACES) | np.isin(three, _WIDE_SPACES)])
        cut = cut[(cut != 2) | (int(raw[0]) << 8 | int(raw[min(1, len(raw) - 1)]) not in _WIDE_SPACES)]
        marks = np.zeros(len(raw), bool)
        marks[cut] = True
        marks[at[:-1][at[:-1] < at[1:]]] = True
        return np.flatnonzero(marks)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some texts in a row, and where each text's ids start; nulls have none."""
        raw, at = utf8(column)
        starts = self.fragments(raw, at)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(at), np.int64)
        begins, lengths = self.memory.find(raw.tobytes(), starts, np.append(starts[1:], len(raw)),
                                           run_hashes(BYTES[raw], starts))
        return (self.memory.codes(begins, lengths),
                np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, at)])

    def decode(self, ids: np.ndarray, at: np.ndarray) -> list[str]:
        """The texts whose ids start at ``at``; bytes that form no character become U+FFFD."""
        data = gather(self.flat, self.begins[ids], self.lengths[ids]).tobytes()
        ends = np.concatenate([[0], np.cumsum(self.lengths[ids])])[at].tolist()
        return [data[s:e].decode("utf-8", "replace") for s, e in zip(ends, ends[1:])]


def byte_tokenizer(path: str, special: bool = True) -> ByteTokenizer:
    """The tokenizer of a file, loaded once in each process."""
    return once(ByteTokenizer, path, special)


def _encode(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tokenizer = byte_tokenizer(path)
    for batch in slices(batches):
        ids, at = tokenizer.encode(batch.column("text"))
        found = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids))
        yield pa.record_batch([*batch.columns, found], [*batch.schema.names, "byte_ids"])


def encode_bytes(docs: DataFrame, path: str) -> DataFrame:
    """Add ``byte_ids``, the ids of every whole text, to ``docs``, which needs text.

    ``path`` names a byte-level BPE tokenizer file that each executor reaches. No special
    tokens are added, but those that a text spells out get their ids. Null and empty texts
    have no ids. A column of this name is replaced; all others stay, and repeated rows are
    encoded one by one.
    """
    docs = docs.drop("byte_ids")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(partial(_encode, path=path), f"{fields}, byte_ids array<int>")


def _decode(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tokenizer = byte_tokenizer(path)
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            part = batch.slice(i, 500)
            ids = part.column("byte_ids")
            at = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])
            yield pa.record_batch([*part.columns, pa.array(tokenizer.decode(ids.flatten().to_numpy(), at), pa.string())],
                                  [*part.schema.names, "decoded"])


def decode_bytes(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``, the text that ``byte_ids`` spell; no ids, or null, give an empty text.

    A column of this name is replaced; all others stay.
    """
    encoded = encoded.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(partial(_decode, path=path), f"{fields}, decoded string")
