"""Hashes of words and word windows over many texts at once.

Words are what stands between ASCII white space (space and the characters 9 to 13).
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD1342543DE82EF95)
#: Bytes hashed at a time, so that memory follows the words and not the bytes.
_SEGMENT = 1 << 18


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE, _SEGMENT)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _SEGMENT)


class Words:
    """The words of texts whose words are joined by single spaces; texts may come joined by line feeds.

    `start` and `end` are byte positions in `buffer`, `text` is the index of each word's text, and
    `first` gives the index of each text's first word (with the total at the end).
    """

    def __init__(self, texts: list[bytes]):
        self.buffer = b"\n".join(texts) + b"\n"
        b = np.frombuffer(self.buffer, np.uint8)
        stops = np.flatnonzero((b == 10) | (b == 32))
        starts = np.concatenate([[0], stops[:-1] + 1]).astype(np.int64)
        text_ends = np.flatnonzero(b == 10)
        text = np.searchsorted(text_ends, stops)
        full = stops > starts
        self.start, self.end, self.text = starts[full], stops[full], text[full]
        self.first = np.searchsorted(self.text, np.arange(len(text_ends) + 1))
        self.hash = self._hashes(b)

    def _hashes(self, b: np.ndarray) -> np.ndarray:
        out = np.empty(len(self.start), np.uint64)
        k = 0
        while k < len(out):
            base = self.start[k]
            stop = max(k + 1, int(np.searchsorted(self.end, base + _SEGMENT)))
            if self.end[k] - base > _SEGMENT:  # one word longer than a segment
                out[k] = _long_hash(b[base : self.end[k]])
            else:
                part = b[base : self.end[stop - 1]].astype(np.uint64) + np.uint64(1)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(part * _UP[: len(part)], dtype=np.uint64)])
                s, e = self.start[k:stop] - base, self.end[k:stop] - base
                out[k:stop] = (sums[e] - sums[s]) * _DOWN[s]
            k = stop
        return mixed(out)

    def window_hashes(self, size: int, seed: int = 0) -> np.ndarray:
        """A hash of the `size` words from each word on; only windows inside one text mean anything."""
        n = max(0, len(self.hash) - size + 1)
        total = np.full(n, seed, np.uint64)
        for j in range(size):
            total = total * _STEP + self.hash[j : j + n]
            if seed:
                total ^= total >> np.uint64(29)
        return mixed(total)

    def inside(self, size: int) -> np.ndarray:
        """Whether the `size` words from each word on lie in one text."""
        n = max(0, len(self.text) - size + 1)
        return self.text[:n] == self.text[size - 1 : size - 1 + n]


def _long_hash(b: np.ndarray) -> np.uint64:
    total = np.zeros(1, np.uint64)
    for i in range(0, len(b), _SEGMENT):
        part = b[i : i + _SEGMENT].astype(np.uint64) + np.uint64(1)
        total = mixed(total + np.sum(part * _UP[: len(part)], dtype=np.uint64, keepdims=True))
    return total[0]
