"""Window entropies and selections against plain versions, and how likeness follows edits."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from shoptrail.llm import digests


def plain_level(window):
    exact = sum(int(digests._SHARE[c]) for c in Counter(window).values())
    assert abs(exact / 2**20 + sum(c / 64 * math.log2(c / 64) for c in Counter(window).values())) < 1e-3
    return exact * digests.LEVELS >> 20


def test_entropies_equal_plain_ones():
    rng = random.Random(11)
    for n in (0, 63, 64, 65, 576, 3000):
        data = bytes(rng.choices(b"aabcdefgh  \n" + bytes(range(200, 220)), k=n))
        got = digests.window_entropies(np.frombuffer(data, np.uint8))
        assert got.tolist() == [plain_level(data[i:i + 64]) for i in range(max(0, n - 63))]


def test_selection_equals_the_plain_rule():
    rng = random.Random(12)
    texts = [bytes(rng.choices(b"abcdefghijkl mnop", k=n)) for n in (10, 0, 64, 100, 127, 128, 900, 2500)] + [b"x" * 300]
    ranks = np.random.default_rng(1).permutation(6 * digests.LEVELS + 1).astype(np.uint8)
    want, offset = [], 0
    for t in texts:
        rank = [ranks[plain_level(t[i:i + 64])] for i in range(max(0, len(t) - 63))]
        best = lambda a, b: min(range(a, b), key=lambda i: (rank[i], i))
        wins = Counter(best(i, i + 64) for i in range(max(0, len(rank) - 63)))
        chosen = [i for i, n in wins.items() if n >= digests.WINS] or ([best(0, len(rank))] if rank else [])
        want += [offset + i for i in chosen]
        offset += len(t)
    offsets = np.cumsum([0, *map(len, texts)])
    assert digests.selected_windows(np.frombuffer(b"".join(texts), np.uint8), offsets, ranks).tolist() == sorted(want)


def test_likeness_follows_shared_text(spark):
    rng = random.Random(13)
    text = lambda n: " ".join("".join(rng.choices("aeioubcdfgé", k=rng.randint(1, 9))) for _ in range(n))
    rows = []
    for n in (40, 500, 6000):
        a, b = text(n), text(n)
        rows += [(n, "same", a, a), (n, "edited", a, a[:len(a) * 2 // 3] + b[:len(a) // 3]), (n, "other", a, b)]
    rows += [(0, "same", None, ""), (0, "other", "", "x"), (1, "same", "tiny", "tiny"), (1, "other", "tiny", "text")]
    df = spark.createDataFrame(rows, "n int, kind string, text string, second string").repartition(2)
    ranks = digests.entropy_ranks(df)
    both = digests.add_digest(digests.add_digest(df, ranks), ranks, "second", "second_digest")
    got = {(r["n"], r["kind"]): r["l"] for r in
           both.select("n", "kind", digests.likeness(both["digest"], both["second_digest"]).alias("l")).collect()}
    assert len(got) == len(rows)
    for (n, kind), value in got.items():
        assert value == 1 if kind == "same" else value < 0.1 if kind == "other" else 0.3 < value <= (1 if n == 40 else 0.95), (n, kind, value)


def test_digest_does_not_depend_on_neighbours():
    texts = pa.array(["some text " * 30, "x" * 300, None, "more text, other words " * 12])
    ranks = np.arange(97, dtype=np.uint8)
    assert digests.digest_texts(texts, ranks) == [digests.digest_texts(texts.slice(i, 1), ranks)[0] for i in range(4)]
