"""Words of whole texts as numpy arrays, one Arrow batch at a time.

A word is a run of bytes other than ASCII white space (0x20, 0x09 to 0x0D). Words are
told apart by 64-bit hashes that are equal in every process.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankwise.llm.once import once

#: Texts are taken in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _codes(separators: Iterable[int], fold: bool) -> np.ndarray:
    codes = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
    if fold:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[list(separators)] = 0
    return codes


#: Code of each byte; bytes of code 0 part words. All bytes, words proper, the same with A-Z as a-z,
#: runs of letters (A-Z as a-z, all bytes beyond ASCII count), lines, and runs of letters and digits.
SPACE = (0x20, *range(0x09, 0x0E))
BYTES = _codes((), fold=False)
WORDS = _codes(SPACE, fold=False)
FOLDED = _codes(SPACE, fold=True)
LETTERS = _codes((b for b in range(128) if not chr(b).isalpha()), fold=True)
LINES = _codes((0x0A,), fold=False)
TERMS = _codes((b for b in range(128) if not chr(b).isalnum()), fold=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the input moves every bit of the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts; nulls count as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def _no_powers() -> dict[int, np.ndarray]:
    return {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    powers = once(_no_powers)
    if len(powers.get(int(base), ())) < n:
        steps = np.full(max(n, SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        powers[int(base)] = np.cumprod(steps)
    return powers[int(base)]


def run_hashes(terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash for each run of bytes, given the bytes' codes, which this changes, and the runs' starts."""
    terms *= _power(_BASE, len(terms))[:len(terms)]
    return mix(np.add.reduceat(terms, starts) * _power(_INVERSE, len(terms))[starts])


def words(raw: np.ndarray, at: np.ndarray, codes: np.ndarray = WORDS,
          lead: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, the byte it starts at, and the index of each text's first word.

    ``codes`` says which bytes make up words. With ``lead`` the hashes cover only that many
    leading bytes. The last array has one more entry than there are texts.
    """
    terms = codes[raw]
    inside = terms != 0
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    heads = at[:-1][at[:-1] < at[1:]]
    start[heads] = inside[heads]
    starts = np.flatnonzero(start)
    first = np.searchsorted(starts, at)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, first
    if lead is None:
        return run_hashes(terms, starts), starts, first
    terms *= _power(_BASE, len(raw))[:len(raw)]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    sums = total[np.minimum(starts + lead, np.append(starts[1:], len(raw)))] - total[starts]
    return mix(sums * _power(_INVERSE, len(raw))[starts]), starts, first


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words in a row, whatever texts they belong to."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = mix(out * _BASE + hashes[i:i + n])
    return out
