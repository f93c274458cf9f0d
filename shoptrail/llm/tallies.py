"""Summing counts by 64-bit key over a cluster, in sorted arrays instead of rows.

A task sums what it has seen, splits the sorted keys by part and sends each part
as a few arrays; the receiving task merges them.  Keys and sums travel as byte planes,
which compress well because neighbouring sorted keys share their upper bytes and most
sums are small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SCHEMA = "part int, size long, keys binary, sums binary"


def summed(keys: np.ndarray, sums: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and their sums, one row per key; without ``sums`` each key counts 1."""
    if not len(keys):
        return keys, np.zeros((0, 1 if sums is None else sums.shape[1]), np.int64)
    if sums is None:
        keys = np.sort(keys)
        starts = _run_starts(keys)
        return keys[starts], np.diff(np.append(starts, len(keys)))[:, None]
    order = np.argsort(keys)
    keys = keys[order]
    starts = _run_starts(keys)
    return keys[starts], np.add.reduceat(sums[order], starts, axis=0)


def summed_in_parts(keys: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys of each part, how often each occurs there, and its part."""
    order = _by_part(parts)
    keys, parts = keys[order], parts[order]
    starts = _run_starts(parts) if len(parts) else np.zeros(0, np.int64)
    found = [summed(k) for k in np.split(keys, starts[1:])]
    return (np.concatenate([k for k, _ in found]), np.concatenate([c for _, c in found]),
            np.repeat(parts[starts], [len(k) for k, _ in found][:len(starts)]))


def _by_part(parts: np.ndarray) -> np.ndarray:
    """An order that brings parts together; numbers of few bits are sorted in linear time."""
    return np.argsort(parts.astype(np.min_scalar_type(int(parts.max(initial=0)))), kind="stable")


def _run_starts(ordered: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))


def to_rows(keys: np.ndarray, sums: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    """Rows of ``SCHEMA`` for sorted keys, each key going to its entry in ``parts``."""
    order = _by_part(parts)
    keys, sums, parts = keys[order], sums[order], parts[order]
    starts = _run_starts(parts) if len(parts) else np.zeros(0, np.int64)
    ends = np.append(starts[1:], len(parts))
    return pa.RecordBatch.from_arrays(
        [pa.array(parts[starts].astype(np.int32)), pa.array((ends - starts).astype(np.int64)),
         pa.array([_planes(keys[a:b]) for a, b in zip(starts, ends)], pa.binary()),
         pa.array([_planes(_narrow(sums[a:b])) for a, b in zip(starts, ends)], pa.binary())],
        names=["part", "size", "keys", "sums"])


def _narrow(sums: np.ndarray) -> np.ndarray:
    return sums.astype(np.min_scalar_type(int(sums.max())))


def _planes(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _values(planes: pa.Scalar, size: int, kind) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes.as_buffer(), np.uint8).reshape(-1, size).T).view(kind)


def from_rows(table: pa.Table, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """The merged keys and sums of one part's rows."""
    keys, sums = [], []
    for size, k, s in zip(table["size"].to_pylist(), table["keys"], table["sums"]):
        keys.append(_values(k, size, np.uint64).ravel())
        sums.append(_values(s, size, f"u{len(s.as_buffer()) // (size * columns)}").astype(np.int64))
    return summed(np.concatenate(keys), np.concatenate(sums))
