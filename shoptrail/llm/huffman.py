"""Canonical Huffman codes of limited length, packed and read with numpy.

A canonical code is fixed by its code lengths alone.  Streams are cut into blocks
of equally many symbols whose bit offsets are kept, so all blocks of a stream are
decoded side by side, each symbol by one look into a table.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits by package merge; 0 for unused symbols."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols need codes of more than {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    items, levels = leaves, [np.ones(len(leaves), bool)]
    for _ in range(limit - 1):
        pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(1)
        items = np.concatenate([leaves, pairs])
        order = np.argsort(items, kind="stable")
        items = items[order]
        levels.append(order < len(leaves))
    need, depth = 2 * len(leaves) - 2, np.zeros(len(leaves), np.uint8)
    for is_leaf in reversed(levels):
        n = int(np.count_nonzero(is_leaf[:need]))
        depth[:n] += 1
        need = 2 * (need - n)
    lengths[used] = depth
    return lengths


class Code:
    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.limit = int(lengths.max(initial=1))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        steps = np.uint64(1) << (self.limit - lengths[order]).astype(np.uint64)
        firsts = np.cumsum(steps) - steps
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = firsts >> (self.limit - lengths[order]).astype(np.uint64)
        self.table = np.zeros(1 << self.limit, np.uint32)
        looks = np.repeat((order << 8 | lengths[order]).astype(np.uint32), steps.astype(np.int64))
        self.table[:len(looks)] = looks

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Bit offset of every block of ``BLOCK`` symbols, and the packed bits."""
        if not len(symbols):
            return np.zeros(0, np.int64), b""
        size = self.lengths[symbols].astype(np.int64)
        ends = np.cumsum(size)
        starts = ends - size
        word, codes = starts >> 6, self.codes[symbols]
        room = 64 - (starts & 63) - size  # free bits behind the code in its 64-bit word; negative: it runs over
        packed = np.zeros(int(ends[-1] >> 6) + 2, np.uint64)
        head = np.where(room >= 0, codes << np.maximum(room, 0).astype(np.uint64),
                        codes >> np.maximum(-room, 0).astype(np.uint64))
        firsts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        packed[word[firsts]] = np.bitwise_or.reduceat(head, firsts)
        over = np.flatnonzero(room < 0)
        packed[word[over] + 1] |= codes[over] << (64 + room[over]).astype(np.uint64)
        return starts[::BLOCK], packed.astype(">u8").tobytes()[:int(ends[-1] + 7) >> 3]

    def decode(self, offsets: np.ndarray, bits: bytes, count: int) -> np.ndarray:
        """The ``count`` symbols that ``encode`` packed."""
        if not count:
            return np.zeros(0, np.uint32)
        # Behind the last symbol the last block reads on into zeros, which the cut below removes.
        data = np.frombuffer(bits + bytes(BLOCK * self.limit // 8 + 8), np.uint8)
        windows = np.ndarray(len(data) - 3, ">u4", data, 0, (1,))
        at = offsets.astype(np.int64)
        out = np.empty((BLOCK, len(at)), np.uint32)
        drop = np.uint32(32 - self.limit)
        for step in range(BLOCK):
            window = windows[at >> 3].astype(np.uint32) << (at & 7).astype(np.uint32)
            look = self.table[window >> drop]
            out[step] = look >> np.uint32(8)
            at += look & np.uint32(255)
        return out.T.ravel()[:count]
