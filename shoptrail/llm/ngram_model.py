"""An interpolated n-gram model with modified Kneser-Ney discounts, counted on the cluster.

Counting takes one pass over the training texts for each length of run.  The first
counts words; a word's place among all sorted word hashes becomes its number.  The second
counts pairs of numbers.  Each further pass counts the places of runs in the last
table with the word that follows.  All tables are stored as sorted 64-bit arrays in the shared
work folder, split by the keys' top bits, with mostly one or two bytes of counts for each key.
Workers memory-map them, so scoring needs no shuffle and keeps no model on the heap.

A text is its words (A-Z lower-cased) and one end mark; a begin mark before the
first word serves as context only.  The longest runs count as often as they occur.
Any shorter run g counts a(g) times: the number of different words seen before it, or,
where it starts with the begin mark and nothing can precede it, how often it occurs.
With discounts D of each length, and the weights that the discounts free,

    P(w | h) = (a(h w) - D(a(h w))) / sum of a(h x) over all x + weight(h) * P(w | h without its first word)
    P(w)     = (a(w) - D(a(w))) / sum of a(x) over all x        + rest / (V + 1)

and where h was never seen, the shorter context stands alone.  V + 1 leaves room
for unknown words, so the probabilities of all words add up to 1.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm import tallies
from shoptrail.llm.batches import map_batches, map_groups, text_bytes, text_slices, worker_cache
from shoptrail.llm.files import Counts, map_array, save_array, save_counts
from shoptrail.llm.words import mix, unmix, word_hashes
from shoptrail.session import new_work_dir

#: Marks that no word's hash equals but by chance.
BEGIN, END = np.uint64(1), np.uint64(2)
#: The bits of a key that hold its last word's number.
LOW = np.uint64(0xFFFFFFFF)
#: Tokens a task gathers before it sends their counts, and pairs a part of the model should hold.
GATHERED, PART_TOKENS = 3_000_000, 1 << 21
#: Bytes of text looked up at once: more share lookups of the same runs, fewer take less memory.
LOOKED_UP = 3_000_000
#: What the tables hold beside their keys, with the bits that most values need: how often a word or run
#: occurs; how often it counts; the words that follow a run, by whether they count once, twice or more
#: often there, and their sum; the same for a word, and how many different words come before it.
COLUMNS = {"times": (8,), "counts": (8,), "followers": (5, 3, 3, 5), "stats": (8, 4, 4, 8, 8)}


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with BEGIN before and END after each text, and where each text begins."""
    words, before = word_hashes(*text_bytes(texts))
    n = len(before) - 1
    starts = before + 2 * np.arange(n + 1)
    tokens = np.empty(len(words) + 2 * n, np.uint64)
    inside = np.ones(len(tokens), bool)
    inside[starts[:-1]] = inside[starts[1:] - 1] = False
    tokens[starts[:-1]], tokens[starts[1:] - 1] = BEGIN, END
    tokens[inside] = words
    return tokens, starts


def _part(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int32) if bits else np.zeros(len(keys), np.int32)


class SortedParts:
    """Arrays of sorted keys with counts beside them, one file per part and column, memory-mapped when used."""

    def __init__(self, folder: str, bits: int):
        self.folder, self.bits, self.columns = folder, bits, {}
        self.keys = [map_array(f"{folder}/{p:05d}.keys", np.uint64) for p in range(1 << bits)]
        self.starts = np.cumsum([0, *map(len, self.keys)])

    def column(self, name: str, part: int) -> Counts:
        if (name, part) not in self.columns:
            self.columns[name, part] = Counts(f"{self.folder}/{part:05d}.{name}", COLUMNS[name])
        return self.columns[name, part]

    def find(self, keys: np.ndarray, parts: np.ndarray | None = None) -> np.ndarray:
        """The place of each key among all keys, -1 where it is missing; ``keys`` must be sorted.

        Keys lie in the part that their top bits name, or in the one given in ``parts``.
        """
        found = np.full(len(keys), -1, np.int64)
        for p, a, b in self._runs(_part(keys, self.bits) if parts is None else parts):
            there = self.keys[p]
            if len(there):
                at = np.searchsorted(there, keys[a:b])
                at[at == len(there)] = 0
                found[a:b] = np.where(there[at] == keys[a:b], at + self.starts[p], -1)
        return found

    @staticmethod
    def _runs(parts):
        cuts = np.flatnonzero(np.diff(parts)) + 1
        return [(parts[a], a, b) for a, b in zip([0, *cuts], [*cuts, len(parts)]) if b > a]

    def followed(self, places: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Part and key, in the next longer table, of the entries at ``places`` followed by word numbers."""
        parts = np.searchsorted(self.starts, places, "right") - 1
        return parts, ((places - self.starts[parts]).astype(np.uint64) << np.uint64(32)) | words.astype(np.uint64)

    def take(self, column: str, places: np.ndarray) -> np.ndarray:
        """A column's values at places in ascending order."""
        cuts = np.searchsorted(places, self.starts)
        found = np.zeros((len(places), len(COLUMNS[column])), np.int64)
        for p in np.flatnonzero(np.diff(cuts)):
            a, b = cuts[p], cuts[p + 1]
            found[a:b] = self.column(column, p)[places[a:b] - self.starts[p]]
        return found


def _longer_runs(above: SortedParts, below: SortedParts, places: np.ndarray, contexts: np.ndarray, words: np.ndarray):
    """Find runs of one more word: those at ``places[contexts]`` of ``above``, followed by ``words``.

    ``places`` must ascend.  Returns the place in ``below`` of every different run, -1 where it has none, and
    for each entry of ``words`` which of them is its run.
    """
    runs, at = _distinct((contexts.astype(np.uint64) << np.uint64(32)) | words.astype(np.uint64))
    parts, keys = above.followed(places[(runs >> np.uint64(32)).astype(np.int64)], runs & LOW)
    return below.find(keys, parts), at


def _word_table(folder: str, bits: int) -> SortedParts:
    return worker_cache(("words", folder), lambda: SortedParts(f"{folder}/words", bits))


def _run_tables(folder: str, bits: int, longest: int) -> list[SortedParts]:
    """The tables of pairs and longer runs up to ``longest`` words."""
    return [worker_cache(("runs", folder, n), lambda: SortedParts(f"{folder}/{n}-words", bits)) for n in range(2, longest + 1)]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and for every key its place among them."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[:len(keys)]
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(new) - 1
    return ordered[new], inverse


@dataclass(frozen=True)
class NgramModel:
    """Where a model lies and its few global numbers; small enough to travel with every task."""
    folder: str
    word_bits: int
    pair_bits: int
    tokens: int
    words: int
    pairs: int
    freed: float
    order: int
    discounts: tuple  # of words, pairs and so on

    def score(self, texts: pa.Array):
        """Per text: tokens, known tokens, the add-one unigram score and the model's score (log10)."""
        words, tables = _word_table(self.folder, self.word_bits), _run_tables(self.folder, self.pair_bits, self.order)
        tokens, starts = token_hashes(texts)
        distinct, at = _distinct(tokens)
        place = words.find(distinct)
        known = place >= 0
        count = np.zeros(len(distinct), np.int64)
        stats = np.zeros((len(distinct), len(COLUMNS["stats"])), np.int64)
        count[known] = words.take("times", place[known])[:, 0]
        stats[known] = words.take("stats", place[known])
        word_d, pair_d = (np.array((0.0, *d)) for d in self.discounts[:2])
        context = np.maximum(stats[:, 3], 1)
        weight = np.where(stats[:, 3] > 0, stats[:, :3] @ pair_d[1:] / context, 1.0)
        before = stats[:, 4]
        alone = (before - word_d[np.minimum(before, 3)]) / max(self.pairs, 1) + self.freed / (self.words + 1)

        last = np.zeros(len(tokens), bool)
        last[starts[1:] - 1] = True
        left = np.flatnonzero(~last)  # every token but the end mark is a context of the next
        v, w = at[left], at[left + 1]
        seen = np.zeros(len(left), np.int64)
        both = np.flatnonzero(known[v] & known[w])
        keys, inverse = _distinct(pair_keys(place[v[both]], place[w[both]]))
        found = tables[0].find(keys)
        there = found >= 0
        seen[both] = _spread(tables[0].take(_counts_of(2, self.order), found[there])[:, 0], there)[inverse]
        chance = (seen - pair_d[np.minimum(seen, 3)]) / context[v] + weight[v] * alone[w]
        runs = np.full(len(tokens), -1, np.int64)  # which of the places found has the run that ends at each token
        runs[left[both] + 1] = _spread(np.arange(there.sum()), there, -1)[inverse]
        places = found[there]
        for n, (above, below) in enumerate(zip(tables, tables[1:]), 3):
            discounts = np.array((0.0, *self.discounts[n - 1]))
            places, runs = _interpolate(above, below, _counts_of(n, self.order), discounts, places, runs, left, place[w], chance)
        base = np.log10((count + 1) / (self.tokens + self.words + 1))[w]
        first = starts - np.arange(len(starts))
        total = [np.add.reduceat(x, first[:-1]) if len(first) > 1 else x[:0]
                 for x in ((count > 0)[w], base, np.log10(chance))]
        return np.diff(first), total[0].astype(np.int64), total[1], total[2]


def _counts_of(n: int, order: int) -> str:
    """The column that says how often runs of ``n`` words count."""
    return "times" if n == order else "counts"


def _spread(values: np.ndarray, there: np.ndarray, missing: int = 0) -> np.ndarray:
    """``values`` in turn where ``there`` is true, ``missing`` elsewhere."""
    spread = np.full(len(there), missing, np.int64)
    spread[there] = values
    return spread


def _interpolate(above, below, column, discounts, places, runs, left, words, chance):
    """Refine ``chance`` of the words after tokens ``left`` by the longer contexts that end there.

    ``places[runs]`` says where ``above`` has the run that ends at each token.  Returns the same for ``below``.
    """
    context = runs[left]
    old = np.flatnonzero(context >= 0)
    both = np.flatnonzero((context >= 0) & (words >= 0))
    found, at = _longer_runs(above, below, places, context[both], words[both])
    there = found >= 0
    seen = np.zeros(len(left), np.int64)
    seen[both] = _spread(below.take(column, found[there])[:, 0], there)[at]
    followers = above.take("followers", places)
    total = np.maximum(followers[:, 3], 1)  # 0 only for the end of a text, which is no context
    weight = followers[:, :3] @ discounts[1:] / total
    context = context[old]
    chance[old] = (seen[old] - discounts[np.minimum(seen[old], 3)]) / total[context] + weight[context] * chance[old]
    longer = np.full(len(runs), -1, np.int64)
    longer[left[both] + 1] = _spread(np.arange(there.sum()), there, -1)[at]
    return found[there], longer


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash per pair of word numbers; different pairs never share one, since ``mix`` is a bijection."""
    return mix((left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64))


def _gathered(batches, arrays_of):
    """What ``arrays_of`` gives for the texts, joined up to about ``GATHERED`` entries at a time."""
    kept, size = [], 0
    for part in text_slices(batches, limit=LOOKED_UP):
        kept.append(arrays_of(part.column("text")))
        size += len(kept[-1][0])
        if size >= GATHERED:
            yield [np.concatenate(a) for a in zip(*kept)]
            kept, size = [], 0
    if kept:
        yield [np.concatenate(a) for a in zip(*kept)]


def _discounts(once, twice, thrice, four) -> tuple:
    """Modified Kneser-Ney discounts for counts 1, 2 and more, from how many entries have counts 1 to 4.

    Where a small corpus lacks one of these, the plain absolute discount stands in.
    """
    y = once / (once + 2 * twice) if once else 0.5
    raw = (1 - 2 * y * twice / once if once else y, 2 - 3 * y * thrice / twice if twice else y,
           3 - 4 * y * four / thrice if thrice else y)
    return tuple(float(d) if 0 < d < k else float(min(y, 0.9)) for k, d in enumerate(raw, 1))


def _places(tables: list[SortedParts], numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where the last of ``tables`` has counted runs of words, given as one array of word numbers for each position.

    Returns the ascending places of all different runs, and for each run which of them is its own.
    """
    keys, at = _distinct(pair_keys(*numbers[:2]))
    places = tables[0].find(keys)
    for above, below, words in zip(tables, tables[1:], numbers[2:]):
        places, at = _longer_runs(above, below, places, at, words)
    return places, at


def _numbers(tables: list[SortedParts], part: int) -> list[np.ndarray]:
    """The word numbers of all runs in a part of the last of ``tables``, one array for each position."""
    keys = tables[-1].keys[part]
    if len(tables) == 1:
        keys = unmix(keys)
        return [keys >> np.uint64(32), keys & LOW]
    above = (keys >> np.uint64(32)).astype(np.int64)
    return [*(a[above] for a in _numbers(tables[:-1], part)), keys & LOW]


def _followers(contexts: np.ndarray, counts: np.ndarray, size: int, kinds: int) -> np.ndarray:
    """For each of ``size`` contexts: the words that count 1, 2 and so on up to ``kinds`` or more after it, and their sum."""
    found = np.bincount(contexts * kinds + np.minimum(counts, kinds) - 1, minlength=kinds * size).reshape(size, kinds)
    order = np.argsort(contexts, kind="stable")
    sums = np.append(0, np.cumsum(counts[order]))
    return np.column_stack([found, np.diff(sums[np.append(0, np.cumsum(found.sum(1)))])])


def _runs(texts: pa.Array, folder: str, word_bits: int, bits: int, n: int) -> tuple:
    """All runs of ``n`` words: pairs by their word numbers, longer ones by part and key of their table."""
    hashes, starts = token_hashes(texts)
    distinct, at = _distinct(hashes)
    numbers = _word_table(folder, word_bits).find(distinct)[at].astype(np.uint64)
    into = np.arange(len(hashes)) - np.repeat(starts[:-1], np.diff(starts))
    ends = np.flatnonzero(into >= n - 1)
    if n == 2:
        return ((numbers[ends - 1] << np.uint64(32)) | numbers[ends],)
    tables = _run_tables(folder, bits, n - 1)
    places, at = _places(tables, [numbers[ends - k] for k in range(n - 1, 0, -1)])
    parts, keys = tables[-1].followed(places, np.zeros(len(places), np.uint64))
    return parts.astype(np.int32)[at], keys[at] | numbers[ends]


@contextmanager
def _shuffles_removed(spark):
    """Jobs inside the block remove their shuffle files as they end, not when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


class _Counting:
    """The jobs that build a model's tables below ``folder``.

    The driver sees a few numbers for each part of a table, never a word.
    """

    def __init__(self, texts: DataFrame, folder: str, order: int):
        self.texts, self.folder, self.order = texts, folder, order

    def count_words(self) -> None:
        folder, bits = self.folder, max(0, (self.texts.rdd.getNumPartitions() - 1).bit_length())

        def send(batches):
            for hashes, in _gathered(batches, lambda t: token_hashes(t)[:1]):
                keys, sums = tallies.summed(hashes)
                yield tallies.to_rows(keys, sums, _part(keys, bits))

        def store(table):
            part = table["part"][0].as_py()
            keys, sums = tallies.from_rows(table, 1)
            save_array(f"{folder}/words/{part:05d}.keys", keys)
            save_counts(f"{folder}/words/{part:05d}.times", sums, COLUMNS["times"])
            real = keys != BEGIN
            return pa.table({"part": pa.array([part], pa.int32()), "words": [int(real.sum())],
                             "tokens": [int(sums[real, 0].sum())], "size": [len(keys)]})

        parts = map_groups(map_batches(self.texts, send, tallies.SCHEMA), "part", store,
                           "part int, words long, tokens long, size long").collect()
        sizes = np.zeros(1 << bits, np.int64)
        for r in parts:
            sizes[r["part"]] = r["size"]
        if sizes.sum() >= 1 << 32:
            raise ValueError("word numbers need more than 32 bits; train on fewer distinct words")
        self.word_bits, self.sizes = bits, sizes
        self.words, self.tokens = sum(r["words"] for r in parts), sum(r["tokens"] for r in parts)
        self.bits = max(0, (-(-self.tokens // PART_TOKENS) - 1).bit_length())

    def count_runs(self, n: int) -> None:
        """Store all runs of ``n`` words, two or more, with how often they occur."""
        folder, word_bits, bits = self.folder, self.word_bits, self.bits

        def send(batches):
            for found in _gathered(batches, lambda t: _runs(t, folder, word_bits, bits, n)):
                if n == 2:
                    keys, sums = tallies.summed(found[0])
                    yield tallies.to_rows(keys, sums, _part(mix(keys), bits))
                    continue
                parts, keys = found
                yield tallies.to_rows(*tallies.summed_in_parts(keys, parts))

        def store(table):
            part = table["part"][0].as_py()
            keys, times = tallies.from_rows(table, 1)
            if n == 2:
                keys = mix(keys)
                order = np.argsort(keys)
                keys, times = keys[order], times[order]
            save_array(f"{folder}/{n}-words/{part:05d}.keys", keys)
            save_counts(f"{folder}/{n}-words/{part:05d}.times", times, COLUMNS["times"])
            return pa.table({"part": pa.array([part], pa.int32())})

        map_groups(map_batches(self.texts, send, tallies.SCHEMA), "part", store, "part int").collect()

    def _each_part(self, function, schema) -> DataFrame:
        """The tables that ``function`` gives for the number of each part."""
        def run(batches):
            for batch in batches:
                for part in batch.column(0).to_pylist():
                    yield from function(part).to_batches()

        return map_batches(self.texts.sparkSession.range(0, 1 << self.bits, 1, 1 << self.bits), run, schema)

    def _sent_counts(self, n: int) -> DataFrame:
        """How often runs of ``n`` words count: once for each run of one more word that ends in them."""
        folder, word_bits, bits = self.folder, self.word_bits, self.bits

        def send(part):
            tables = _run_tables(folder, bits, n + 1)
            begin = _word_table(folder, word_bits).find(np.array([BEGIN]))[0]
            first = np.flatnonzero(_numbers(tables[:-1], part)[0] == begin)
            table = tables[-2]
            times = table.column("times", part)[first] if len(first) else np.zeros((0, 1), np.int64)
            places, at = _places(tables[:-1], _numbers(tables, part)[1:])
            keys, sums = tallies.summed(np.append(first + table.starts[part], places).astype(np.uint64),
                                        np.append(times[:, 0], np.bincount(at, minlength=len(places)))[:, None])
            owners = np.searchsorted(table.starts, keys.astype(np.int64), "right") - 1
            return pa.Table.from_batches([tallies.to_rows(keys, sums, owners)])

        return self._each_part(send, tallies.SCHEMA)

    def _weighed(self, n: int, weigh, schema) -> DataFrame:
        """Store how often all runs of ``n`` words count; ``weigh`` takes the number of each part and its counts."""
        folder, bits = self.folder, self.bits

        def own(part):
            table = _run_tables(folder, bits, n)[-1]
            return weigh(part, table.column("times", part)[np.arange(len(table.keys[part]))][:, 0])

        def received(table):
            part, (_, sums) = table["part"][0].as_py(), tallies.from_rows(table, 1)
            save_counts(f"{folder}/{n}-words/{part:05d}.counts", sums, COLUMNS["counts"])
            return weigh(part, sums[:, 0])

        return self._each_part(own, schema) if n == self.order else map_groups(self._sent_counts(n), "part", received, schema)

    def weigh_longer(self, n: int) -> tuple:
        """Store the counts of runs of ``n`` words, three or more, and what follows their contexts; return the discounts."""
        folder, bits = self.folder, self.bits

        def weigh(part, counts):
            *_, above, table = _run_tables(folder, bits, n)
            contexts = (table.keys[part] >> np.uint64(32)).astype(np.int64)
            save_counts(f"{folder}/{n - 1}-words/{part:05d}.followers",
                        _followers(contexts, counts, len(above.keys[part]), 3), COLUMNS["followers"])
            return pa.table({"seen": [np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()]})

        found = self._weighed(n, weigh, "seen array<long>").collect()
        return _discounts(*np.sum([r["seen"] for r in found], 0).tolist())

    def weigh_pairs(self) -> tuple:
        """Store the counts of pairs and the statistics of words.

        Returns how many pairs count 1, 2, 3, 4 and more, and how many words have so many different words before them.
        """
        folder, bits, sizes = self.folder, self.bits, self.sizes
        firsts = np.cumsum([0, *sizes])

        def weigh(part, counts):
            plain = unmix(_run_tables(folder, bits, 2)[0].keys[part])
            left, at = np.unique(plain >> np.uint64(32), return_inverse=True)
            right, before = tallies.summed(plain & LOW)
            sums = np.zeros((len(left) + len(right), 7), np.int64)
            sums[:len(left), :6], sums[len(left):, 6] = _followers(at, counts, len(left), 5), before[:, 0]
            keys, sums = tallies.summed(np.append(left, right), sums)
            return pa.Table.from_batches([tallies.to_rows(keys, sums, np.searchsorted(firsts, keys, "right") - 1)])

        def store(table):
            part, (keys, sums) = table["part"][0].as_py(), tallies.from_rows(table, 7)
            stats = np.zeros((sizes[part], 5), np.int64)
            stats[keys.astype(np.int64) - firsts[part]] = np.column_stack([sums[:, :2], sums[:, 2:5].sum(1), sums[:, 5:]])
            save_counts(f"{folder}/words/{part:05d}.stats", stats, COLUMNS["stats"])
            before = np.bincount(np.minimum(sums[:, 6], 5), minlength=6)
            return pa.table({"pairs": [sums[:, :5].sum(0).tolist()], "words": [before[1:].tolist()]})

        found = map_groups(self._weighed(2, weigh, tallies.SCHEMA), "part", store, "pairs array<long>, words array<long>").collect()
        return tuple(np.sum([r[c] for r in found], 0) if found else np.zeros(5, np.int64) for c in ("pairs", "words"))


def train_model(texts: DataFrame, order: int = 3) -> NgramModel:
    """Count a model of runs of up to ``order`` words, two or more, over column ``text`` of all rows.

    Nulls count as empty texts.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    folder = new_work_dir(texts.sparkSession, "ngram-model")
    job = _Counting(texts.select("text"), folder, order)
    with _shuffles_removed(texts.sparkSession):
        job.count_words()
        for n in range(2, order + 1):
            job.count_runs(n)
        longer = [job.weigh_longer(n) for n in range(order, 2, -1)]
        pairs, words = job.weigh_pairs()
    word_d = _discounts(*words[:4].tolist())
    n = int(pairs.sum())
    freed = (words[0] * word_d[0] + words[1] * word_d[1] + words[2:].sum() * word_d[2]) / n if n else 1.0
    return NgramModel(folder, job.word_bits, job.bits, job.tokens, job.words, n, float(freed), order,
                      (word_d, _discounts(*pairs[:4].tolist()), *longer[::-1]))


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Log10 probabilities of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_tokens (words and the end mark), n_known (tokens seen in training),
    train_tokens, base_score (add-one unigrams), score (the model) and perplexity.  A null
    or empty text is scored by its end mark alone.
    """
    def run(batches):
        for part in text_slices(batches, limit=LOOKED_UP):
            tokens, known, base, score = model.score(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(tokens), pa.array(known), pa.array(np.full(len(tokens), model.tokens)),
                 pa.array(base), pa.array(score), pa.array(10.0 ** (-score / tokens))],
                names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"])

    return map_batches(docs.select("doc_id", "text"), run,
                       f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, "
                       "train_tokens long, base_score double, score double, perplexity double")
