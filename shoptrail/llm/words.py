"""Words of many texts as 64-bit hashes, without a Python object per word.

A word's hash is a polynomial over its bytes in arithmetic modulo 2^64, so the
hashes of all words come from one running sum over the text; a final mix spreads
the bits.  Letters A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np

from shoptrail.llm.batches import worker_cache

_SPACES = bytes([0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def unmix(x: np.ndarray) -> np.ndarray:
    """The value that ``mix`` turns into ``x``."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(pow(0xC4CEB9FE1A85EC53, -1, 1 << 64))
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(pow(0xFF51AFD7ED558CCD, -1, 1 << 64))
    return x ^ (x >> np.uint64(33))


def _separators(punctuation: bool) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(_SPACES)] = True
    if punctuation:
        plain = np.zeros(256, bool)
        plain[128:] = True
        plain[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
        table |= ~plain
    return table


def _byte_values(separators: np.ndarray) -> np.ndarray:
    table = mix(np.arange(1, 257, dtype=np.uint64))
    table[65:91] = table[97:123]
    table[separators] = 0
    return table


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for positions up to ``length``."""
    size = 1 << max(16, int(length).bit_length())
    def build():
        up = np.full(size, _BASE, np.uint64)
        down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        return np.cumprod(up), np.cumprod(down)
    return worker_cache(("powers", size), build)


def word_spans(data: np.ndarray, offsets: np.ndarray, punctuation: bool = False):
    """Start and end byte of every word, and for each text the number of words before it.

    Words are runs of bytes other than white space (and, with ``punctuation``,
    other than ASCII punctuation); no word reaches over two texts.
    """
    gap = _separators(punctuation)[data]
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    first = ~gap
    first[1:] &= gap[:-1]
    last = ~gap
    last[:-1] &= gap[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = ~gap[edges]
    last[edges - 1] = ~gap[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, punctuation: bool = False):
    """Hash of every word of all texts in order, and for each text the number of words before it."""
    starts, ends, before = word_spans(data, offsets, punctuation)
    if not len(starts):
        return np.zeros(0, np.uint64), before
    up, down = _powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    values = _byte_values(_separators(punctuation))[data]
    values *= up[:len(data)]
    np.cumsum(values, out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), before
