"""Running numpy code over Arrow batches of documents.

Functions given to Spark travel by value, so executors need no installed copy of
this package.  ``worker_cache`` keeps what is costly to build (a tokenizer, a
mapped model) for the life of a Python worker, across the tasks it runs.
"""

from __future__ import annotations

import sys
import types

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

#: Text handled at once inside a task; keeps a worker's arrays small whatever a batch holds.
SLICE_BYTES = 1_000_000


def ship_by_value() -> None:
    import shoptrail

    cloudpickle.register_pickle_by_value(shoptrail)


def map_batches(df: DataFrame, function, schema) -> DataFrame:
    """``mapInArrow`` with ``function`` shipped by value."""
    ship_by_value()
    return df.mapInArrow(function, schema)


def map_groups(df: DataFrame, key: str, function, schema) -> DataFrame:
    """``function`` of the Arrow table of each value of the integer column ``key``, its result tables in a row.

    Groups follow each other in sorted partitions and one at a time is held, so a task
    may have several.
    """
    def run(batches):
        held, now = [], None
        for batch in batches:
            keys = batch.column(key).to_numpy()
            cuts = (np.flatnonzero(np.diff(keys)) + 1).tolist()
            for a, b in zip([0, *cuts], [*cuts, len(keys)]):
                if held and a < b and keys[a] != now:
                    yield from function(pa.Table.from_batches(held)).to_batches()
                    held = []
                if a < b:
                    now = keys[a]
                    held.append(batch.slice(a, b - a))
        if held:
            yield from function(pa.Table.from_batches(held)).to_batches()

    return map_batches(df.repartition(key).sortWithinPartitions(key), run, schema)


def worker_cache(key, build):
    """``build()`` once per Python worker and ``key``."""
    store = sys.modules.setdefault("_shoptrail_worker_cache", types.ModuleType("_shoptrail_worker_cache"))
    kept = store.__dict__.setdefault("kept", {})
    if key not in kept:
        kept[key] = build()
    return kept[key]


def text_slices(batches, column: str = "text", limit: int = SLICE_BYTES):
    """Parts of the batches with about ``limit`` bytes of text each, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(text_lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_lengths(texts: pa.Array) -> np.ndarray:
    """Bytes of each text; a null has none."""
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins and the last ends.

    A null counts as an empty text.
    """
    kind = pa.large_binary() if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else pa.binary()
    texts = texts.fill_null("" if not pa.types.is_binary(texts.type) and not pa.types.is_large_binary(texts.type) else b"").cast(kind)
    _, offsets, data = texts.buffers()
    width = np.int64 if kind == pa.large_binary() else np.int32
    at = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]
