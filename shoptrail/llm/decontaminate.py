"""Benchmark items that leaked into training documents, also when edited.

The word n-grams of the test items are the seeds.  Wherever a document's text has
one, the item is aligned with the words around it by the Smith-Waterman algorithm, so
inserted, lost and replaced words only lower the score.  Places whose words cannot
reach the wanted score, in whatever order they stand, are passed over.  Items are
handed to the tasks in blocks of bounded size, however large the benchmark is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import map_batches, text_bytes, text_slices
from shoptrail.llm.words import mix, word_hashes
from shoptrail.session import cut_lineage

#: Words of test items that travel with the tasks at once (8 bytes each).
BLOCK_WORDS = 1_000_000
#: Pairs of a seed's place and an item that a task looks at together.
PAIRS = 1_000_000
MISMATCH, GAP = -0.5, -0.5


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for every run of ``n`` words; the last ``n - 1`` places start none."""
    size = max(0, len(words) - n + 1)
    total = np.zeros(size, np.uint64)
    for i in range(n):
        total = mix(total + words[i:i + size])
    return total


@dataclass(frozen=True)
class Items:
    """A block of test items: ids, words and weights in a row, and their n-grams sorted by hash.

    ``numbers`` has each word's place in ``distinct``, the sorted word hashes.

    A word's weight falls from 1 with the number of items of the whole benchmark that have
    it, so that shared function words do not make two texts alike.
    """
    ids: list
    words: np.ndarray
    distinct: np.ndarray
    numbers: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, rows: list, n: int, total: int, items_with) -> Items:
        """Items of ``rows``; of all ``total`` items, ``items_with(words)`` have each of the words."""
        words, starts = word_hashes(*text_bytes(pa.array([r["text"] for r in rows], pa.string())), punctuation=True)
        grams, item, offset = [], [], []
        for i in range(len(rows)):
            own = words[starts[i]:starts[i + 1]]
            found = gram_hashes(own, min(n, max(1, len(own))))
            grams.append(found)
            item.append(np.full(len(found), i))
            offset.append(np.arange(len(found)))
        grams, item, offset = map(np.concatenate, (grams, item, offset))
        order = np.argsort(grams, kind="stable")
        distinct, at = np.unique(words, return_inverse=True)
        weights = (np.log1p(total / items_with(distinct)) / np.log1p(total))[at]
        return cls([r["item_id"] for r in rows], words, distinct, at, weights, starts, grams[order], item[order], offset[order])


def _word_counter(items: DataFrame):
    """A function that tells in how many of all items each of some sorted words occurs."""
    def count(batches):
        for part in text_slices(batches):
            words, before = word_hashes(*text_bytes(part.column("text")), punctuation=True)
            owner = np.repeat(np.arange(part.num_rows), np.diff(before))
            order = np.lexsort((words, owner))
            words, owner = words[order], owner[order]
            first = np.append(True, (words[1:] != words[:-1]) | (owner[1:] != owner[:-1]))[:len(words)]
            found, times = np.unique(words[first], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["word", "items"])

    counts = cut_lineage(map_batches(items.select("text"), count, "word long, items long").groupBy("word").agg(F.sum("items").alias("items")))

    def items_with(words):
        wanted = items.sparkSession.createDataFrame(pa.table({"word": words.view(np.int64)}))
        found = counts.join(wanted, "word").toArrow()
        times = np.zeros(len(words), np.int64)
        times[np.searchsorted(words, found["word"].to_numpy().view(np.uint64))] = found["items"].to_numpy()
        return times

    return items_with


def _item_blocks(items: DataFrame):
    """The items in blocks of about ``BLOCK_WORDS`` words, one block at a time on the driver."""
    rows, size = [], 0
    for row in items.toLocalIterator():
        rows.append(row)
        size += len(row["text"].split())
        if size >= BLOCK_WORDS:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def _hits(words: np.ndarray, grams: np.ndarray, lengths: list[int]):
    """Places in ``words`` where one of the sorted ``grams`` starts, and which one (first of equals)."""
    maybe = np.zeros(1 << 20, bool)  # most n-grams of a text are ruled out by their top bits alone
    maybe[grams >> np.uint64(44)] = True
    places, found = [], []
    for n in lengths:
        own = gram_hashes(words, n)
        at = np.flatnonzero(maybe[own >> np.uint64(44)])
        k = np.minimum(np.searchsorted(grams, own[at]), len(grams) - 1)
        same = grams[k] == own[at]
        places.append(at[same])
        found.append(k[same])
    return np.concatenate(places), np.concatenate(found)


def align(items: np.ndarray, weights: np.ndarray, lengths: np.ndarray, passages: np.ndarray):
    """Best local alignment of each row of ``items`` with the same row of ``passages``.

    A shared word scores its weight, a replaced, missing or extra one ``MISMATCH`` or ``GAP``.
    Returns the score as a share of an exact copy's, and where in the passage it ends.
    Rows are padded: items and weights with 0, passages with 1.
    """
    width = passages.shape[1]
    slope = -GAP * np.arange(width + 1)
    above = np.zeros((len(items), width + 1))
    best, end = np.zeros(len(items)), np.zeros(len(items), np.int64)
    for i in range(items.shape[1]):
        row = np.zeros_like(above)
        np.maximum(above[:, :-1] + np.where(passages == items[:, i:i + 1], weights[:, i:i + 1], MISMATCH), above[:, 1:] + GAP, out=row[:, 1:])
        np.maximum(row, 0, out=row)
        row = np.maximum.accumulate(row + slope, axis=1) - slope  # gaps along the passage
        row[lengths <= i] = 0
        top = row.argmax(1)
        score = row[np.arange(len(row)), top]
        end = np.where(score > best, top, end)
        best = np.maximum(best, score)
        above = row
    return best / weights.sum(1), end


def _aligned(words, before, items: Items, lengths, least):
    """(text number, item number, similarity, end word) of every passage that aligns well enough."""
    places, seeds = _hits(words, items.grams, lengths)
    if not len(places):
        return
    times = np.searchsorted(items.grams, items.grams[seeds], "right") - seeds  # equal seeds of several items
    known = _known_words(words, items)
    total = np.cumsum(times)
    cuts = np.unique(np.searchsorted(total, np.arange(PAIRS, total[-1], PAIRS)))
    for hits in np.split(np.arange(len(places)), cuts):
        regions = _regions(places[hits], seeds[hits], times[hits], before, items)
        regions = np.concatenate([part[_can_reach(part, known, len(words), before, items, least)]
                                  for part in np.split(regions, range(4096, len(regions), 4096))])
        for a in range(0, len(regions), 512):
            size, text, item, _ = regions[a:a + 512].T
            start, stop = _bounds(regions[a:a + 512], before)
            own = items.starts[item], items.starts[item + 1], 0
            score, end = align(_padded(items.words, *own), _padded(items.weights, *own), size, _padded(words, start, stop, 1))
            good = score >= least
            yield from zip(text[good].tolist(), item[good].tolist(), score[good].tolist(), (start + end - before[text])[good].tolist())


def _regions(places, seeds, times, before, items: Items) -> np.ndarray:
    """Rows of item size, text, item and step: where in a text, in steps of the item's size, an item may lie."""
    places = np.repeat(places, times)
    seeds = np.repeat(seeds, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    text = np.searchsorted(before, places, "right") - 1
    item, size = items.item[seeds], np.diff(items.starts)[items.item[seeds]]
    begin = places - items.offset[seeds] - before[text]
    # Seeds on nearly the same diagonal belong to one passage.
    return np.unique(np.column_stack([size, text, item, begin // np.maximum(size, 1)]), axis=0)


def _bounds(regions, before):
    """First word of each region's passage and the one after its last."""
    size, text, _, step = regions.T
    return np.maximum(before[text] + (step - 1) * size, before[text]), np.minimum(before[text] + (step + 3) * size, before[text + 1])


def _known_words(words, items: Items) -> np.ndarray:
    """Sorted (word number, place) of the words that any item has, as one integer each."""
    number = np.minimum(np.searchsorted(items.distinct, words), len(items.distinct) - 1)
    place = np.flatnonzero(items.distinct[number] == words)
    return np.sort(number[place] * len(words) + place)


def _can_reach(regions, known, width, before, items: Items, least) -> np.ndarray:
    """Whether the item's words that the passage has weigh enough for ``least``; no alignment scores more."""
    item = regions[:, 2]
    start, stop = _bounds(regions, before)
    own = items.starts[item], items.starts[item + 1], 0
    number, weights = _padded(items.numbers, *own) * width, _padded(items.weights, *own)
    at = np.searchsorted(known, number + start[:, None])
    there = np.append(known, np.iinfo(np.int64).max)[at] < number + stop[:, None]
    return (weights * there).sum(1) >= least * weights.sum(1) - 1e-9


def _padded(words, starts, stops, fill) -> np.ndarray:
    size = stops - starts
    at = starts[:, None] + np.arange(size.max())
    return np.where(np.arange(size.max()) < size[:, None], words[np.minimum(at, len(words) - 1)], words.dtype.type(fill))


def find_leaks(docs: DataFrame, items: DataFrame, n: int = 3, least: float = 0.5) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that copy a test item of ``items`` (item_id, text).

    One row per document and item: doc_id, item_id, similarity (1: every word of the item in
    order; ``least`` or more; rarer words weigh more) and end_word, the number of words up to the passage's end in its
    best place.  A copy must share ``n`` words in a row with its item; items shorter than
    ``n`` words are one n-gram.  Case and ASCII punctuation do not count.
    Null and empty texts and items match nothing.
    """
    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}"
    texts, found = docs.select("doc_id", "text"), None
    items = items.where(F.col("text").isNotNull()).select("item_id", "text")
    total, items_with = items.count(), _word_counter(items)
    for rows in _item_blocks(items):
        block = Items.of(rows, n, total, items_with)
        if len(block.grams):
            leaks = _block_leaks(texts, block, n, least, columns)
            found = leaks if found is None else found.unionByName(leaks)
    if found is None:
        return docs.sparkSession.createDataFrame([], f"{columns}, similarity double, end_word long")
    best = F.max(F.struct("similarity", -F.col("end_word"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", F.col("best.similarity").alias("similarity"), (-F.col("best.col2")).alias("end_word"))


def _block_leaks(texts, block: Items, n, least, columns):
    lengths = sorted({min(n, int(s)) for s in np.diff(block.starts) if s})

    def search(batches):
        for part in text_slices(batches):
            words, before = word_hashes(*text_bytes(part.column("text")), punctuation=True)
            rows = list(_aligned(words, before, block, lengths, least)) if len(words) else []
            if rows:
                text, item, score, end = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text)), pa.array([block.ids[i] for i in item]), pa.array(score), pa.array(end)],
                    names=["doc_id", "item_id", "similarity", "end_word"])

    return map_batches(texts, search, f"{columns}, similarity double, end_word long")
