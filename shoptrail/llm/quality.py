"""Document quality by a factorisation machine.

Inputs are the document's hashed words, statistics of its structure and its length.
Every input has a weight and a short vector; the products of all pairs of vectors
enter the score.  They cost no more than one pass over the words, since

    sum over pairs of (a_i . a_j)  =  ((sum of a_i)^2 - sum of a_i^2) / 2

for each component.  The model is fitted on a bounded sample of labelled documents
and travels with the tasks; scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import map_batches, text_bytes, text_slices
from shoptrail.llm.words import word_hashes

HASHED, COMPONENTS = 1 << 16, 4
#: Labelled documents per class that the fit uses, chosen by a hash of their ids.
SAMPLE = 1500
ROUNDS, BATCH, RATE, DECAY = 12, 32, 0.05, 1e-4

_CLASSES = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "line": [10], "space": [9, 13, 32],
            "wide": range(128, 256), "stop": b".,;:?", "mark": b"!#$%&*+=<>@^_~|\\/{}[]"}


def features(texts: pa.Array):
    """Hashed word inputs of all texts in a row, where each text's begin, and the structure inputs."""
    data, offsets = text_bytes(texts)
    words, before = word_hashes(data, offsets)
    n_words, size = np.diff(before), np.diff(offsets)
    kind = np.zeros(256, np.int64)
    for i, chars in enumerate(_CLASSES.values(), 1):
        kind[list(chars)] = i
    owner = np.repeat(np.arange(len(size)), size)
    width = len(_CLASSES) + 1
    counts = np.bincount(owner * width + kind[data], minlength=len(size) * width).reshape(-1, width)
    shares = np.sqrt(counts / np.maximum(size, 1)[:, None])
    own = np.repeat(np.arange(len(size)), n_words)
    order = np.lexsort((words, own))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (own[order][1:] != own[order][:-1])
    different = np.bincount(own[order][new], minlength=len(size))
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (own[1:] == own[:-1])
    repeated = np.bincount(own[again], minlength=len(size)) / np.maximum(n_words, 1)
    length = np.log1p(n_words) / 10
    dense = np.column_stack([shares, repeated, np.sqrt(repeated), different / np.maximum(n_words, 1), (size - n_words) / np.maximum(n_words, 1) / 10,
                             length, np.log1p(size) / 12, n_words == 0])
    return (words & np.uint64(HASHED - 1)).astype(np.int64), before, dense


def _sums(values: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Sum of the rows of ``values`` for each text; zero for texts without words."""
    total = np.zeros((len(before) - 1, values.shape[1]))
    full = np.flatnonzero(np.diff(before))
    if len(full):
        total[full] = np.add.reduceat(values, before[:-1][full], axis=0)
    return total


@dataclass
class Machine:
    """Weights and vectors: column 0 is the weight, the others are the components."""
    bias: float
    hashed: np.ndarray
    dense: np.ndarray

    def parts(self, words, before, dense):
        """The score (log odds), and the sums that the gradient needs."""
        scale = 1 / np.sqrt(np.maximum(np.diff(before), 1))[:, None]
        rows = self.hashed[words]
        total = _sums(rows, before) * scale + dense @ self.dense
        squares = _sums(rows[:, 1:] ** 2, before) * scale ** 2 + dense ** 2 @ self.dense[:, 1:] ** 2
        return self.bias + total[:, 0] + (total[:, 1:] ** 2 - squares).sum(1) / 2, total, scale[:, 0]

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-self.parts(*features(texts))[0]))


def _descend(table, seen, rows, slope) -> None:
    """A step whose size falls, for each entry, with the slopes it has seen."""
    slope = slope + DECAY * table[rows]
    seen[rows] += slope ** 2
    table[rows] -= RATE * slope / np.sqrt(seen[rows])


def fit(texts: list[str | None], labels: np.ndarray) -> Machine:
    """Fit by stochastic gradient steps of equal class weight, each input with its own step size."""
    rng = np.random.default_rng(0)
    words, before, dense = features(pa.array(texts, pa.string()))
    machine = Machine(0.0, rng.normal(0, 0.01, (HASHED, 1 + COMPONENTS)), rng.normal(0, 0.01, (dense.shape[1], 1 + COMPONENTS)))
    machine.hashed[:, 0] = machine.dense[:, 0] = 0
    share = labels.mean() if len(labels) else 0.5
    if share in (0, 1) or not len(labels):  # nothing to tell apart
        machine.bias = float(np.log((share + 0.01) / (1.01 - share)))
        return machine
    seen_hashed, seen_dense = np.full_like(machine.hashed, 1e-3), np.full_like(machine.dense, 1e-3)
    for _ in range(ROUNDS):
        for chosen in np.array_split(rng.permutation(len(labels)), -(-len(labels) // BATCH)):
            size = np.diff(before)[chosen]
            starts = np.concatenate([[0], np.cumsum(size)])
            own = np.repeat(np.arange(len(chosen)), size)
            picked = words[np.repeat(before[chosen] - starts[:-1], size) + np.arange(starts[-1])]
            x = dense[chosen]
            raw, total, scale = machine.parts(picked, starts, x)
            error = (1 / (1 + np.exp(-raw)) - labels[chosen]) / len(chosen)
            machine.bias -= RATE * error.sum()
            used, at = np.unique(picked, return_inverse=True)
            value = scale[own]
            step = np.column_stack([np.ones(len(picked)), total[own, 1:] - machine.hashed[picked, 1:] * value[:, None]])
            step *= (error[own] * value)[:, None]
            slope = np.column_stack([np.bincount(at, c, len(used)) for c in step.T])
            _descend(machine.hashed, seen_hashed, used, slope)
            slope = x.T @ (error[:, None] * np.column_stack([np.ones(len(x)), total[:, 1:]]))
            slope[:, 1:] -= machine.dense[:, 1:] * (x.T ** 2 @ error)[:, None]
            _descend(machine.dense, seen_dense, slice(None), slope)
    return machine


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Machine:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, quality), at most ``sample`` of each quality 0 and 1.

    The documents are chosen by a hash of their ids, from ids alone; only then are their
    texts looked up.  Other qualities are left out, and so are labels without a document.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct().join(docs.select("doc_id"), "doc_id", "left_semi")
    order = ["quality", F.xxhash64("doc_id"), "doc_id"]
    bad, good = (known.where(F.col("quality") == q).orderBy(*order).limit(sample) for q in (0, 1))
    rows = (docs.select("doc_id", "text").join(F.broadcast(bad.union(good)), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
            .orderBy(*order).collect())
    return fit([r["text"] for r in rows], np.array([r["quality"] for r in rows], float))


def score_quality(docs: DataFrame, machine: Machine) -> DataFrame:
    """(doc_id, score) of every row of ``docs`` (doc_id, text), 0 to 1; a null text counts as empty."""
    machine = Machine(machine.bias, machine.hashed.astype(np.float32), machine.dense)

    def run(batches):
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(machine.score(part.column("text")))],
                                             names=["doc_id", "score"])

    return map_batches(docs.select("doc_id", "text"), run,
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
