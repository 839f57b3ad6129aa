"""Sets of five-word shingles, and sketches that estimate how similar two sets are."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rankwise.llm.text import FOLDED, mix, utf8, windows, words

WIDTH = 5
#: 64-bit words in a set's marks.
MARK_WORDS = 16
_FREE = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after another, and their bounds.

    Letters A-Z count as a-z. A text of one to four words has one shingle, its whole
    word sequence; a text without words has none.
    """
    hashes, _, first = words(*utf8(column), FOLDED)
    counts = np.diff(first)
    sizes = np.where(counts >= WIDTH, counts - WIDTH + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    flat = np.zeros(bounds[-1], np.uint64)
    spans = windows(hashes, WIDTH)
    for i in np.flatnonzero(sizes):
        if counts[i] >= WIDTH:
            part = np.sort(spans[first[i]:first[i] + sizes[i]])
        else:
            own = hashes[first[i]:first[i + 1]]
            part = windows(own, len(own)) + np.uint64(len(own))
        flat[bounds[i]:bounds[i + 1]] = part
    fresh = np.ones(len(flat), bool)
    fresh[1:] = flat[1:] != flat[:-1]
    fresh[bounds[:-1][sizes > 0]] = True
    return flat[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]


def fingerprints(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums per set, equal for equal sets."""
    sums = []
    for salt in (1, 2):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(flat + np.uint64(salt)))])
        sums.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
    return sums[0], sums[1]


def similarity_sketches(flat: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketch of each set: a row of ``size`` coordinates per set.

    In turn i every element of a set lands in one hashed bin with a random value in
    [i, i + 1), and each bin keeps its least value. Sets whose bins are all filled leave.
    After ``size`` turns, turn ``size + j`` sends every element to bin j, so no bin of a
    set with elements stays free. The share of equal coordinates of two sets has the
    Jaccard similarity as its mean and concentrates around it as sharply as with
    independent hash functions, at O(size log size + elements) steps for a set.
    Sets without elements keep free bins.
    """
    n = len(bounds) - 1
    sketch = np.full(n * size, _FREE)
    base = np.repeat(np.arange(n) * size, np.diff(bounds))
    for turn in range(2 * size):
        if not len(flat):
            break
        h = mix(flat + mix(np.array([turn + 1], np.uint64)))
        value = (h & np.uint64(0xFFFFFFFF)) | np.uint64(turn << 32)
        bins = ((h >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) \
            if turn < size else turn - size
        np.minimum.at(sketch, base + bins, value)
        rows = np.unique(base) // size if turn else np.flatnonzero(np.diff(bounds))
        open_rows = np.zeros(n, bool)
        open_rows[rows] = (sketch.reshape(n, size)[rows] == _FREE).any(axis=1)
        keep = open_rows[base // size]
        flat, base = flat[keep], base[keep]
    return sketch.reshape(n, size)


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` coordinates; other bands give other keys."""
    bands = sketch.reshape(len(sketch), -1, rows)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for i in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
    return keys.view(np.int64)


def parity_marks(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """1,024 bits per set: each element flips the one that its hash names.

    Equal elements flip equal bits, so the marks of two sets differ in no more bits than
    there are elements in only one of them.
    """
    marks = np.zeros((len(bounds) - 1, MARK_WORDS), np.uint64)
    rows = np.repeat(np.arange(len(marks)), np.diff(bounds))
    place = mix(flat) >> np.uint64(54)
    np.bitwise_xor.at(marks, (rows, (place >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (place & np.uint64(63)))
    return marks.view(np.int64)
