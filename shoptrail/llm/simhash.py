"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Every distinct fingerprint is compared exactly, in tiles, with exclusive-or and
bit counts.  A tile holds fingerprints with the same population count in each of
four 16-bit sections.  Two fingerprints within the radius cannot differ by more
than the radius in those counts, added up, so only tiles that close meet and all
other tile pairs are skipped.  Copies share a fingerprint and count once, and a
tile pair reports no more links than it has fingerprints (enough to keep them
connected), so large groups of near copies do not multiply.
"""

from __future__ import annotations

from itertools import product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import map_batches, text_slices
from shoptrail.operators.graph import connected_components
from shoptrail.session import cut_lineage

SEED = 42
SECTIONS = 4
TILE = 4096
BLOCK = 1024


def text_fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the text's word shingles, as a signed number; 0 without words.

    Each bit is 1 when it is set in more than half of the shingles' XXH64 hashes.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles, n = [b" ".join(words)], 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(shingle)))), len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.dtype(">u8"), n)
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(n, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) for every row of ``docs`` (doc_id, text); a null text counts as empty."""
    def run(batches):
        for part in text_slices(batches):
            values = [text_fingerprint(t, shingle) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(values, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long"
    return map_batches(docs.select("doc_id", "text"), run, schema)


def _section_key(value):
    """Population counts of the fingerprint's sections, six bits each."""
    width = 64 // SECTIONS
    key = F.lit(0)
    for i in range(SECTIONS):
        part = F.shiftrightunsigned(value, i * width).bitwiseAND(F.lit((1 << width) - 1))
        key = key * 64 + F.bit_count(part) + 8
    return key.cast("int")


def _near_keys(radius: int) -> list[int]:
    """What to add to a tile's key to reach each tile within the radius, one direction only."""
    steps = [d for d in product(range(-radius, radius + 1), repeat=SECTIONS) if sum(map(abs, d)) <= radius]
    moves = [sum(x * 64 ** (SECTIONS - 1 - i) for i, x in enumerate(d)) for d in steps]
    return sorted(m for m in moves if m >= 0)


def _pack_tiles(batches):
    """Runs of one key in sorted rows as arrays of at most ``TILE`` fingerprints."""
    for batch in batches:
        keys = batch.column("key").to_numpy()
        prints = batch.column("fingerprint").to_numpy()
        if not len(keys):
            continue
        cuts = np.flatnonzero(np.diff(keys)) + 1
        runs = zip([0, *cuts], [*cuts, len(keys)])
        parts = [(a, min(a + TILE, stop)) for start, stop in runs for a in range(start, stop, TILE)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([keys[a] for a, _ in parts], pa.int32()),
             pa.array([prints[a] for a, _ in parts], pa.int64()),
             pa.array([prints[a:b].tobytes() for a, b in parts], pa.binary())], names=["key", "first", "tile"])


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same values: each value with the smallest it is linked to."""
    values, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[:len(left)], at[len(left):]
    label = np.arange(len(values))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    linked = label != np.arange(len(values))
    return values[linked], values[label[linked]]


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between all values of both arrays that differ in at most ``radius`` bits."""
    found_left, found_right = [], []
    for i in range(0, len(left), BLOCK):
        rows = left[i:i + BLOCK]
        for j in range(0, len(right), BLOCK):
            columns = right[j:j + BLOCK]
            a, b = np.nonzero(np.bitwise_count(rows[:, None] ^ columns[None, :]) <= radius)
            if len(a):
                a, b = spanning_links(rows[a], columns[b])
                found_left.append(a)
                found_right.append(b)
    if not found_left:
        return np.zeros(0, left.dtype), np.zeros(0, left.dtype)
    return np.concatenate(found_left), np.concatenate(found_right)


def close_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints differing in at most ``radius`` bits."""
    def compare(batches):
        for batch in batches:
            # Rows of one left tile follow each other: compare it with all its partners at once.
            firsts = batch.column("first").to_numpy()
            tiles, others = batch.column("tile"), batch.column("other")
            cuts = np.flatnonzero(np.diff(firsts)) + 1
            src, dst = [], []
            for a, b in zip([0, *cuts], [*cuts, len(firsts)]):
                if a == b:
                    continue
                left = np.frombuffer(tiles[a].as_py(), np.int64)
                right = np.frombuffer(b"".join(others.slice(a, b - a).to_pylist()), np.int64)
                x, y = close_pairs(left, right, radius)
                src.append(x)
                dst.append(y)
            if src:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(src)), pa.array(np.concatenate(dst))],
                                                 names=["src", "dst"])

    keyed = prints.select("fingerprint", _section_key(F.col("fingerprint")).alias("key"))
    tiles = cut_lineage(map_batches(keyed.repartitionByRange("key", "fingerprint")
                                    .sortWithinPartitions("key", "fingerprint"),
                                    _pack_tiles, "key int, first long, tile binary"))
    moves = F.array(*[F.lit(m) for m in _near_keys(radius)])
    others = tiles.select(F.explode(moves).alias("move"), "key", F.col("first").alias("other_first"),
                          F.col("tile").alias("other")).withColumn("key", F.col("key") - F.col("move"))
    met = tiles.join(others, "key").where((F.col("move") != 0) | (F.col("first") <= F.col("other_first")))
    return map_batches(met.select("first", "tile", "other"), compare, "src long, dst long").distinct()


def near_duplicate_classes(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id among all documents reachable over
    links of at most ``radius`` differing bits, the document itself included.
    Null and empty texts have fingerprint 0 and link like any other; rows without
    a doc_id get a component but never name one, unless no linked row has an id.
    """
    prints = cut_lineage(fingerprints(docs, shingle))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(close_fingerprints(distinct, radius)) \
        .select(F.col("node").alias("fingerprint"), F.col("component"))
    classes = distinct.join(linked, "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    names = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = cut_lineage(classes.join(names, "component").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
