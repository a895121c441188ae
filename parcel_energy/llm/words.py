"""Words of whole texts as 64-bit hashes, many texts at a time.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count as a-z.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_PIECE = 1 << 20
#: Words per run whose hashes are compared to pick a fingerprint.
GRAM = 5


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random odd number per word byte, 0 for separators."""
    code = np.arange(256)
    code[65:91] += 32
    letters = (code >= 128) | ((code >= 48) & (code < 58)) | ((code >= 97) & (code < 123))
    return np.where(letters, mix((code.astype(np.uint64) + np.uint64(1)) * _STEP) | np.uint64(1), np.uint64(0))


VALUES = _byte_values()
IS_WORD = VALUES != 0


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, extended when a longer stretch comes."""

    up = _powers(0, _BASE)
    down = up

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(n, _BASE), _powers(n, pow(_BASE, -1, 1 << 64))
        return cls.up, cls.down


class Words(NamedTuple):
    """Words of several texts in order; text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    data: np.ndarray

    def room(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(len(self.hashes))

    def joined(self, first: int, count: int) -> str:
        """``count`` words from ``first``, lower-cased and joined by a space."""
        data = self.data
        return b" ".join(data[s:e].tobytes() for s, e in zip(
            self.starts[first:first + count], self.ends[first:first + count])).lower().decode()


def prefix_hashes(words: Words, length: int) -> np.ndarray:
    """Hash of the first ``length`` bytes of each word (of the whole word if shorter)."""
    return _hashes(words.data, words.starts, np.minimum(words.ends, words.starts + length))


def hash_words(texts: pa.Array) -> Words:
    """Hash the words of a large_binary array of UTF-8 texts."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[bounds[0]:bounds[-1]] if buffer else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = IS_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, bounds), data)


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + _PIECE, "right")))
        up, down = _Powers.get(int(ends[last - 1] - origin) + 1)
        sums = np.zeros(ends[last - 1] - origin + 1, np.uint64)
        values = VALUES[data[origin:ends[last - 1]]]
        np.cumsum(values * up[:len(values)], out=sums[1:])
        s, e = starts[first:last] - origin, ends[first:last] - origin
        out[first:last] = (sums[e] - sums[s]) * down[s]
        first = last
    return mix(out)


def gram_hashes(hashes: np.ndarray, gram: int) -> np.ndarray:
    """One hash for each run of ``gram`` words."""
    grams = hashes[:max(0, len(hashes) - gram + 1)].copy()
    for shift in range(1, gram):
        grams = grams * _STEP + hashes[shift:shift + len(grams)]
    return mix(grams + np.uint64(gram))


def window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    least = values[:max(0, len(values) - width + 1)].copy()
    for shift in range(1, width):
        np.minimum(least, values[shift:shift + len(least)], out=least)
    return least


def fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each run of ``size`` words, the smallest hash of its runs of up to five words."""
    gram = min(GRAM, size)
    return window_least(gram_hashes(hashes, gram), size - gram + 1)
