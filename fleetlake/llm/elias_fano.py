"""Monotone integer sequences in little memory, and a two-level trie of word pairs built on them."""

from __future__ import annotations

import mmap

import numpy as np

_BYTE_ZEROS = 8 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1).astype(np.int64)
# Place of the k-th zero of each byte, lowest bit first; 8 where there is none.
_ZERO_PLACES = np.sort(
    np.where(np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little") == 0, np.arange(8), 8), axis=1
)


class MonotoneSequence:
    """Sorted numbers, each split into low bits kept as they are and high bits in unary.

    The numbers that share their high bits lie between two zeros of the unary
    part, so a search looks at a few neighbours only.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        top = int(values[-1]) if n else 0
        self.low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        self.length = n
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        ones = high + np.arange(n)
        bits = np.zeros((int(ones[-1]) + 9) // 8 * 8 if n else 8, np.uint8)
        bits[ones] = 1
        self.upper = np.packbits(bits, bitorder="little")
        self.zeros = np.concatenate([[0], np.cumsum(_BYTE_ZEROS[self.upper])[7::8]])  # before every 64 bits
        self.low = (values & np.uint64((1 << self.low_bits) - 1)).astype(np.uint32 if self.low_bits <= 32 else np.uint64)

    def _zero(self, k: np.ndarray) -> np.ndarray:
        """Place of the k-th zero (from 0) in the unary part; its length where there is none."""
        block = np.searchsorted(self.zeros, k, side="right") - 1
        left = k - self.zeros[block]
        at = block * 8
        last = len(self.upper)
        for _ in range(8):
            held = _BYTE_ZEROS[self.upper[np.minimum(at, last - 1)]]
            skip = (left >= held) & (at < last)
            left, at = np.where(skip, left - held, left), np.where(skip, at + 1, at)
        inside = at < last
        place = _ZERO_PLACES[self.upper[np.minimum(at, last - 1)], np.minimum(left, 7)]
        return np.where(inside, at * 8 + place, last * 8)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value, or -1 for one that is not in the sequence."""
        out = np.full(len(values), -1, np.int64)
        if not self.length:
            return out
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        low = (values & np.uint64((1 << self.low_bits) - 1)).astype(self.low.dtype)
        at = np.where(high > 0, self._zero(np.maximum(high - 1, 0)) + 1 - high, 0)
        end = np.minimum(self._zero(high) - high, self.length)
        going = np.flatnonzero(at < end)
        while len(going):
            here = self.low[at[going]]
            out[going[here == low[going]]] = at[going[here == low[going]]]
            at[going] += 1
            going = going[(here < low[going]) & (at[going] < end[going])]
        return out


def mapped(array: np.ndarray) -> np.ndarray:
    """The array in an anonymous memory map, outside the interpreter's heap."""
    if not array.nbytes:
        return array
    area = mmap.mmap(-1, array.nbytes)
    out = np.frombuffer(area, array.dtype).reshape(array.shape)
    out[...] = array
    return out


class PairTrie:
    """Words, and below each the words that came before it, with a quantised number for each pair.

    A pair is stored relative to its word: the word's place and the other word's
    32-bit hash form one number that grows along the level.
    """

    SCALE = 2048.0
    SHIFT = 16.0

    def __init__(self, words: np.ndarray, word: np.ndarray, before: np.ndarray, numbers: np.ndarray):
        """``words`` sorted; pairs sorted by ``word`` (its place) and then ``before``."""
        self.words = MonotoneSequence(words)
        self.pairs = MonotoneSequence(self.joined(word, before))
        self.codes = np.clip(np.round((numbers + self.SHIFT) * self.SCALE), 0, 65535).astype(np.uint16)
        for level in (self.words, self.pairs):
            level.low, level.upper = mapped(level.low), mapped(level.upper)
        self.codes = mapped(self.codes)

    @staticmethod
    def joined(word: np.ndarray, before: np.ndarray) -> np.ndarray:
        return word.astype(np.uint64) << np.uint64(32) | before.astype(np.uint64)

    def lookup(self, word: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The number of each pair; NaN for one that is not there. ``word`` is a place in the words."""
        found = self.pairs.find(self.joined(np.maximum(word, 0), before))
        found = np.where(word >= 0, found, -1)
        out = np.full(len(word), np.nan)
        there = found >= 0
        out[there] = self.codes[found[there]] / self.SCALE - self.SHIFT
        return out
