"""Language of every word, and so of a document, by a linear-chain random field.

Each word has evidence for each language: learned weights of its byte n-grams (those
that touch the word's ends are its affixes) and of the languages in which a learned
lexicon knows it.  Learned transition weights say how readily a text switches from one
language to another between two words.  The forward-backward algorithm joins both into
the probability of every word's language given the whole text; a document has the
language that most of its words are expected to have.

The field is fitted on a bounded sample of labelled documents, laid end to end in
mixed order so that it sees switches, and cut into chains of equal length.  It travels
with the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.batches import map_batches, text_bytes, text_slices
from shoptrail.llm.words import word_hashes, word_spans

HASHED, GRAMS = 1 << 16, (2, 3, 4)
#: Labelled documents per language that the fit uses, chosen by a hash of their ids.
SAMPLE = 80
#: Words per training chain, rounds of the fit, step size, and how often the lexicon must have met a word.
CHAIN, ROUNDS, RATE, KNOWN_FROM = 256, 20, 0.5, 3
UNKNOWN = "und"
#: Text read side by side; long enough that few steps serve many documents.
SCAN_BYTES = 2_000_000


def _distinct_words(texts: pa.Array):
    """Hashes and n-gram rows of the distinct words, each word's place among them, words before each text."""
    data, offsets = text_bytes(texts)
    hashes, before = word_hashes(data, offsets, punctuation=True)
    starts, ends, _ = word_spans(data, offsets, punctuation=True)
    order = np.argsort(hashes)
    new = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0)[:len(order)])
    distinct, first = hashes[order[new]], order[new]
    at = np.empty(len(order), np.int64)
    at[order] = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(order))))
    return distinct, _grams(data, starts[first], ends[first]), at, before


def _grams(data, starts, ends):
    """Where each word begins in a row of marked words, and the table row of every n-gram there.

    Words have a zero byte at both ends.  An n-gram that would leave its word gets row ``HASHED``.
    """
    size = ends - starts + 2
    stops = np.cumsum(size)
    begin = stops - size
    inside = np.repeat(starts - begin - 1, size) + np.arange(stops[-1] if len(stops) else 0)
    left = np.repeat(stops, size) - np.arange(len(inside))  # bytes up to the word's end mark
    letters = data[np.clip(inside, 0, max(len(data) - 1, 0))].astype(np.uint32) if len(data) else inside.astype(np.uint32)
    letters[(letters >= 65) & (letters <= 90)] += 32
    letters[begin] = letters[stops - 1] = 0
    rows, code = [], np.zeros(len(letters) + max(GRAMS), np.uint32)
    padded = np.concatenate([letters, np.zeros(max(GRAMS), np.uint32)])
    for n in range(1, max(GRAMS) + 1):
        code = code * np.uint32(0x01000193) + np.roll(padded, 1 - n) + np.uint32(1)
        if n in GRAMS:
            row = (code[:len(letters)] * np.uint32(0x9E3779B1)) >> np.uint32(16)
            rows.append(np.where(left >= n, row.astype(np.int64), HASHED))
    return begin, rows


@dataclass
class Field:
    """Weights per n-gram, per lexicon language and per pair of neighbouring languages."""
    languages: list
    grams: np.ndarray
    lexicon: np.ndarray
    shares: np.ndarray
    known: np.ndarray
    switch: np.ndarray

    def in_lexicon(self, distinct: np.ndarray) -> np.ndarray:
        """Per word its share in each language's training text; zeros when the lexicon lacks it."""
        if not len(self.lexicon):
            return np.zeros((len(distinct), len(self.languages)))
        k = np.minimum(np.searchsorted(self.lexicon, distinct), len(self.lexicon) - 1)
        return self.shares[k] * (self.lexicon[k] == distinct)[:, None]

    def evidence(self, begin, rows, shares) -> np.ndarray:
        if not len(begin):
            return np.zeros((0, len(self.languages)))
        total = sum(self.grams[r] for r in rows)
        return np.add.reduceat(total, begin, axis=0) + shares @ self.known

    def word_languages(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of all words in a row, and the number of words before each text."""
        distinct, (begin, rows), at, before = _distinct_words(texts)
        evidence = self.evidence(begin, rows, self.in_lexicon(distinct))
        return forward_backward(evidence[at], self.switch, before)[0], before


def forward_backward(evidence: np.ndarray, switch: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every label at every place, and the expected number of each label pair.

    Chain i covers the places ``before[i]`` to ``before[i + 1]``.  All chains advance together,
    place by place; the longest come first, so those still running are always the first ones.
    """
    size = np.diff(before)
    order = np.argsort(-size, kind="stable")
    start, size = before[:-1][order], size[order]
    running = len(size) - np.searchsorted(size[::-1], np.arange(size.max(initial=0)), "right")
    local = np.exp(evidence - evidence.max(1, keepdims=True)) if evidence.size else evidence
    move = np.exp(switch)
    ahead, back = np.empty_like(local), np.ones_like(local)
    for t, n in enumerate(running):
        at = start[:n] + t
        now = local[at] if not t else (last[:n] @ move) * local[at]
        last = now / now.sum(1, keepdims=True)
        ahead[at] = last
    pairs = np.zeros_like(move)
    for t in range(len(running) - 1, 0, -1):
        at = start[:running[t]] + t
        seen = local[at] * back[at]
        later = seen @ move.T
        scale = 1 / (ahead[at - 1] * later).sum(1, keepdims=True)
        pairs += (ahead[at - 1] * scale).T @ seen
        back[at - 1] = later / later.sum(1, keepdims=True)
    both = ahead * back
    return both / both.sum(1, keepdims=True) if len(both) else both, pairs * move


def fit(texts: list[str], languages: list[str]) -> Field:
    """Fit a field to texts of known languages by climbing the labels' conditional likelihood."""
    names = sorted(set(languages))
    k = len(names)
    if not k:
        return Field([], np.zeros((HASHED + 1, 0)), np.zeros(0, np.uint64), *(np.zeros((0, 0)) for _ in range(3)))
    distinct, (begin, rows), at, before = _distinct_words(pa.array(texts, pa.string()))
    label = np.repeat([names.index(x) for x in languages], np.diff(before)).astype(np.int64)
    counts = np.bincount(at * k + label, minlength=len(distinct) * k).reshape(-1, k)
    per_language = counts / np.maximum(counts.sum(0), 1)
    often = counts.sum(1) >= KNOWN_FROM
    shares = per_language[often] / per_language[often].sum(1, keepdims=True)
    field = Field(names, np.zeros((HASHED + 1, k)), distinct[often], shares, np.zeros((k, k)), np.zeros((k, k)))
    known = field.in_lexicon(distinct)
    # A word that the lexicon knows from this very sample says too much; half of them count as new.
    known[::2] = 0
    chains = np.append(np.arange(0, len(label), CHAIN), len(label))
    later = np.flatnonzero(np.arange(len(label)) % CHAIN)
    pairs = np.bincount(label[later - 1] * k + label[later], minlength=k * k).reshape(k, k)
    wanted = np.eye(k)[label]
    word = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(rows[0]))))
    seen = [np.full_like(x, 1e-6) for x in (field.grams, field.known, field.switch)]
    for _ in range(ROUNDS if k > 1 else 0):
        found, expected = forward_backward(field.evidence(begin, rows, known)[at], field.switch, chains)
        miss = np.column_stack([np.bincount(at, m, len(distinct)) for m in (wanted - found).T]) / len(label)
        grams = sum(np.column_stack([np.bincount(r, m, HASHED + 1) for m in miss[word].T]) for r in rows)
        grams[HASHED] = 0
        for table, total, slope in zip((field.grams, field.known, field.switch), seen,
                                       (grams, known.T @ miss, (pairs - expected) / len(label))):
            total += slope ** 2
            table += RATE * slope / np.sqrt(total)
    return field


def train_languages(docs: DataFrame, sample: int = SAMPLE) -> Field:
    """Fit on ``docs`` (doc_id, text, lang), at most ``sample`` rows of each language.

    The rows are chosen by a hash of their ids; rows without a text or language are left out.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample)
            .orderBy("place", "lang").select("text", "lang").collect())
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def detect_languages(docs: DataFrame, field: Field) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs`` (doc_id, text).

    ``score`` is the expected share of the document's words in that language; ties go to the
    first name.  A null text or one without a letter is ``und`` with score 0.
    """
    def run(batches):
        for part in text_slices(batches, limit=SCAN_BYTES):
            texts = part.column("text")
            found, before = field.word_languages(texts)
            names, scores = [], []
            for a, b, text in zip(before[:-1].tolist(), before[1:].tolist(), texts):
                share = found[a:b].mean(0) if b > a and field.languages else ()
                if not len(share) or not any(map(str.isalpha, text.as_py())):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                else:
                    names.append(field.languages[int(np.argmax(share))])
                    scores.append(min(1.0, float(np.max(share))))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return map_batches(docs.select("doc_id", "text"), run,
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
