"""Digests of texts by their most improbable pieces, and how alike two digests are.

Every window of 64 bytes has an entropy, and over a corpus some entropies are rare.
Wherever a window is the rarest among enough of its neighbours it is selected, so a
text keeps its selection when other parts of it change.  Selected windows go into
Bloom filters, a new one following whenever one is full; the chain is the digest.  Two
filters are as alike as their common bits exceed what chance would give them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import map_batches, ship_by_value, text_bytes, text_slices
from shoptrail.llm.words import _powers, mix

WINDOW, NEIGHBOURS, WINS = 64, 64, 16
#: Bits, hashes and features of a filter, and the share of the possible overlap that chance may explain.
BITS, HASHES, FULL, CHANCE = 2048, 5, 160, 0.3
PIECE, TOGETHER, SCAN_BYTES, LEVELS = 1024, 1024, 2_000_000, 16

_part = np.arange(WINDOW + 1) / WINDOW
#: Entropy share of a byte by how often a window has it, in whole 2^-20 bits so that sums stay exact.
_SHARE = np.round(-_part * np.log2(np.maximum(_part, 1 / WINDOW)) * (1 << 20)).astype(np.int32)
_GAIN = np.diff(_SHARE)


def window_entropies(data: np.ndarray) -> np.ndarray:
    """Entropy of the window starting at each byte, in ``LEVELS`` steps a bit.

    The data is read in pieces side by side; each piece slides its window along, counting
    one byte in and one out.
    """
    n = len(data) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.uint8)
    padded = np.concatenate([data, np.zeros(PIECE + WINDOW, np.uint8)])
    pieces = np.lib.stride_tricks.sliding_window_view(padded, PIECE + WINDOW - 1)[:n:PIECE]
    return np.concatenate([_slide(pieces[i:i + TOGETHER]) for i in range(0, len(pieces), TOGETHER)])[:n]


def _slide(pieces: np.ndarray) -> np.ndarray:
    """``PIECE`` window entropies of each row of bytes, one row after the other."""
    rows = pieces.T.astype(np.intp)
    rows += np.arange(len(pieces)) * 256
    counts = np.zeros(len(pieces) * 256, np.uint8)
    entropy = np.zeros(len(pieces), np.int32)
    out = np.empty((PIECE, len(pieces)), np.int32)
    for t, new in enumerate(rows):
        if t >= WINDOW:
            old = rows[t - WINDOW]
            left = counts.take(old) - np.uint8(1)
            counts[old] = left
            entropy -= _GAIN.take(left)
        had = counts.take(new)
        counts[new] = had + np.uint8(1)
        entropy += _GAIN.take(had)
        if t >= WINDOW - 1:
            out[t - WINDOW + 1] = entropy
    return (out * LEVELS >> 20).astype(np.uint8).T.ravel()


def entropy_ranks(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Rank of every entropy level by how many windows of all texts have it, rarest first."""
    def run(batches):
        total = np.zeros(6 * LEVELS + 1, np.int64)
        for part in text_slices(batches, text, SCAN_BYTES):
            data, offsets = text_bytes(part.column(text))
            whole = _inside(len(data), offsets, WINDOW)
            total += np.bincount(window_entropies(data)[whole], minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["level", "n"])

    counts = np.zeros(6 * LEVELS + 1, np.int64)
    for r in map_batches(docs.select(text), run, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).collect():
        counts[r["level"]] = r["n"]
    ranks = np.empty(len(counts), np.uint8)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    return ranks


def _inside(size: int, offsets: np.ndarray, width: int) -> np.ndarray:
    """Places where a run of ``width`` bytes starts that lies within one text."""
    good = np.ones(max(0, size - width + 1), bool)
    for shift in range(1, width):
        cut = offsets[1:-1] - shift
        good[cut[(cut >= 0) & (cut < len(good))]] = False
    return np.flatnonzero(good)


def selected_windows(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Starts of the windows that are the rarest of ``NEIGHBOURS`` neighbours at least ``WINS`` times.

    A text without such a window gives its single rarest one.
    """
    level = window_entropies(data)
    keys = ranks[level].astype(np.uint64) << np.uint64(40) | np.arange(len(level), dtype=np.uint64)
    low, width = keys, 1
    while width < NEIGHBOURS:
        low = np.minimum(low[:-width], low[width:]) if len(low) > width else low[:0]
        width *= 2
    groups = _inside(len(data), offsets, WINDOW + NEIGHBOURS - 1)
    winners = (low[groups] & np.uint64((1 << 40) - 1)).astype(np.int64)
    chosen = np.flatnonzero(np.bincount(winners, minlength=1) >= WINS)
    without = np.flatnonzero((np.diff(offsets) >= WINDOW) & (np.diff(np.searchsorted(chosen, offsets)) == 0))
    best = [int(keys[a:b - WINDOW + 1].min()) & (1 << 40) - 1 for a, b in zip(offsets[without], offsets[without + 1])]
    return np.sort(np.append(chosen, np.array(best, np.int64)))


def digest_texts(texts: pa.Array, ranks: np.ndarray) -> list[bytes]:
    """Digest of each text: per filter its number of features (two bytes) and its bits.

    A text shorter than a window is one feature itself; an empty one has an empty digest.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return [b""] * len(texts)
    at = selected_windows(data, offsets, ranks)
    short = np.flatnonzero((np.diff(offsets) > 0) & (np.diff(offsets) < WINDOW))
    starts = np.concatenate([at, offsets[short]])
    ends = np.concatenate([at + WINDOW, offsets[short + 1]])
    up, down = _powers(len(data))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])])
    features = mix((total[ends] - total[starts]) * down[starts])
    owner = np.searchsorted(offsets, starts, "right") - 1
    # Each feature counts once per text, in the order of its first place.
    order = np.lexsort((starts, features, owner))
    first = np.append(True, (np.diff(features[order]) != 0) | (np.diff(owner[order]) != 0))
    kept = np.sort(starts[order[first]] * np.int64(1 << 22) + order[first]) & np.int64((1 << 22) - 1)
    features, owner = features[kept], owner[kept]
    before = np.searchsorted(owner, np.arange(len(texts) + 1))
    filters = -(-np.diff(before) // FULL)
    begin = np.concatenate([[0], np.cumsum(filters)])
    place = begin[owner] + (np.arange(len(owner)) - before[owner]) // FULL
    bits = np.zeros((begin[-1], BITS), bool)
    for i in range(HASHES):
        bits[place, (features >> np.uint64(11 * i)) % np.uint64(BITS)] = True
    counts = np.bincount(place, minlength=begin[-1]).astype("<u2")
    packed = np.column_stack([counts.view(np.uint8).reshape(-1, 2), np.packbits(bits, axis=1)])
    return [packed[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:])]


def digest_likeness(left: bytes | None, right: bytes | None) -> float:
    """0 to 1: each filter of the shorter chain with its best partner, averaged over its features.

    Two empty digests are alike (1), an empty and a filled one are not (0).
    """
    if not left or not right:
        return float(not left and not right)
    a, b = (np.frombuffer(x, np.uint8).reshape(-1, 2 + BITS // 8) for x in (left, right))
    if len(a) > len(b) or len(a) == len(b) and left > right:
        a, b = b, a
    weight = a[:, :2].copy().view("<u2").ravel()
    a, b = np.ascontiguousarray(a[:, 2:]).view(np.uint64), np.ascontiguousarray(b[:, 2:]).view(np.uint64)
    common = np.bitwise_count(a[:, None] & b[None]).sum(2, dtype=np.int64)
    ones, others = np.bitwise_count(a).sum(1, dtype=np.int64)[:, None], np.bitwise_count(b).sum(1, dtype=np.int64)
    most, chance = np.minimum(ones, others), ones * others / BITS
    floor = chance + CHANCE * (most - chance)
    score = np.clip((common - floor) / np.maximum(most - floor, 1e-9), 0, 1).max(1)
    return float(min(1.0, (score * weight).sum() / weight.sum()))


def add_digest(df: DataFrame, ranks: np.ndarray, text: str = "text", result: str = "digest") -> DataFrame:
    """``df`` with the digest of column ``text`` as binary column ``result``; a null text counts as empty.

    All other columns stay; one named like the result is replaced.
    """
    others = [c for c in df.columns if c != result]

    def run(batches):
        for part in text_slices(batches, text, SCAN_BYTES):
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in others), pa.array(digest_texts(part.column(text), ranks), pa.binary())],
                names=[*others, result])

    return map_batches(df.select(*others), run, df.select(*others).withColumn(result, F.lit(b"").cast("binary")).schema)


def likeness(left: Column, right: Column) -> Column:
    """``digest_likeness`` of two digest columns."""
    ship_by_value()

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([digest_likeness(x, y) for x, y in zip(a, b)], dtype=float)

    return compare(left, right)
