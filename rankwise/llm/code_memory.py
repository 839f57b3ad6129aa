"""Token ids of text fragments, worked out once for each distinct fragment."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from rankwise.llm.word_codes import gather


class CodeMemory:
    """Remembers what ``encode`` gives for fragments, found again by their 64-bit hashes.

    ``encode`` maps a list of fragments (bytes) to all their codes in a row and the number
    of codes of each. A fragment has one place in a table of ``2 ** bits`` places and may
    lose it to another. Fragments of over ``longest`` bytes are encoded each time. When
    about ``room`` codes are held, the memory starts afresh, so its size has a bound.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
                 bits: int = 20, room: int = 1 << 23, longest: int = 64):
        self.encode, self.shift, self.room, self.longest = encode, np.uint64(64 - bits), room, longest
        self.keys = np.zeros(1 << bits, np.uint64)
        self.begins, self.lengths = np.zeros(1 << bits, np.int64), np.full(1 << bits, -1, np.int32)
        self.flat, self.used = np.zeros(1 << 16, np.int32), 0

    def _keep(self, codes: np.ndarray) -> None:
        if self.used + len(codes) > len(self.flat):
            grown = np.zeros(2 * (self.used + len(codes)), np.int32)
            grown[:self.used] = self.flat[:self.used]
            self.flat = grown
        self.flat[self.used:self.used + len(codes)] = codes
        self.used += len(codes)

    def find(self, data: bytes, starts: np.ndarray, ends: np.ndarray,
             hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each fragment's codes begin in ``flat``, valid until the next call, and their number."""
        if self.used > self.room:
            self.lengths[:] = -1
            self.flat, self.used = np.zeros(1 << 16, np.int32), 0
        place = (hashes >> self.shift).astype(np.int64)
        begins, lengths = self.begins[place], self.lengths[place].astype(np.int64)
        new = np.flatnonzero((self.keys[place] != hashes) | (lengths < 0))
        if not len(new):
            return begins, lengths
        short = ends[new] - starts[new] <= self.longest
        _, first, same = np.unique(hashes[new[short]], return_index=True, return_inverse=True)
        learned = np.concatenate([new[short][first], new[~short]])
        codes, sizes = self.encode([data[s:e] for s, e in zip(starts[learned].tolist(), ends[learned].tolist())])
        at = self.used + np.cumsum(sizes) - sizes
        self._keep(codes)
        for out, values in ((begins, at), (lengths, sizes)):
            out[new[short]] = values[:len(first)][same]
            out[new[~short]] = values[len(first):]
        kept, spot = learned[:len(first)], place[learned[:len(first)]]
        _, last = np.unique(spot, return_index=True)  # one fragment for each place
        self.keys[spot[last]], self.begins[spot[last]], self.lengths[spot[last]] = (
            hashes[kept[last]], at[last], sizes[last])
        return begins, lengths

    def codes(self, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The codes that ``find`` located, one fragment after another."""
        return gather(self.flat, begins, lengths)
