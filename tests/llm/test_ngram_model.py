"""The n-gram model against a plain dictionary version."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from made_documents import made_texts
from shoptrail.llm import ngram_model
from shoptrail.llm.files import Counts, save_counts


def plain_model(texts, order=2):
    """Counts and probabilities straight from the formula: below ``order`` words, runs count by what precedes them."""
    def tokens(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return ["<s>", *re.findall(r"[^\x20\x09-\x0D]+", lower), "</s>"]

    words = Counter(w for t in texts for w in tokens(t)[1:])
    runs = Counter(tuple(tokens(t)[i:i + n]) for t in texts for n in range(1, order + 1) for i in range(len(tokens(t)) - n + 1))
    preceded = Counter(run[1:] for run in runs)
    counts = {run: times if len(run) == order or run[0] == "<s>" else preceded[run] for run, times in runs.items() if run != ("<s>",)}
    cuts = {n: (0, *ngram_model._discounts(*[sum(c == k and len(run) == n for run, c in counts.items()) for k in (1, 2, 3, 4)]))
            for n in range(1, order + 1)}
    total, freed = Counter(), Counter()
    for run, c in counts.items():
        total[run[:-1]] += c
        freed[run[:-1]] += cuts[len(run)][min(c, 3)]

    def chance(*run):
        context, c = run[:-1], counts.get(run, 0)
        shorter = chance(*run[1:]) if context else 1 / (len(words) + 1)
        if context and not total[context]:
            return shorter
        return (c - cuts[len(run)][min(c, 3)] + freed[context] * shorter) / total[context]

    return tokens, words, chance


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_the_plain_model(spark, made_texts, monkeypatch, order):
    monkeypatch.setattr(ngram_model, "PART_TOKENS", 1000)
    docs = spark.createDataFrame(list(enumerate(made_texts)), "doc_id long, text string").repartition(3)
    trained = [t for i, t in enumerate(made_texts) if i % 3]
    model = ngram_model.train_model(docs.where("doc_id % 3 != 0"), order)
    tokens, words, chance = plain_model(trained, order)
    n = sum(words.values())
    rows = ngram_model.score_texts(docs, model).collect()
    assert len(rows) == len(made_texts)
    for r in rows:
        t = tokens(made_texts[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t) - 1, sum(w in words for w in t[1:]), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((words[w] + 1) / (n + len(words) + 1)) for w in t[1:]))
        assert r["score"] == pytest.approx(sum(math.log10(chance(*t[max(0, i - order + 1):i + 1])) for i in range(1, len(t))))


def test_probabilities_add_up(made_texts):
    tokens, words, chance = plain_model(made_texts, 3)
    for context in [("<s>",), ("one",), ("never seen", "one"), *zip(tokens(made_texts[0])[:5], tokens(made_texts[0])[1:6])]:
        assert sum(chance(*context, w) for w in words) + chance(*context, "never seen") == pytest.approx(1)


@pytest.mark.parametrize("widths", [(8,), (5, 3, 3, 5), (8, 4, 4, 8, 8)])
def test_counts_of_any_size_are_kept(tmp_path, widths):
    rng = np.random.default_rng(3)
    rows = rng.integers(0, 2 ** rng.integers(1, 50, (500, len(widths))))
    rows[7] = (1 << np.array(widths)) - 1
    save_counts(f"{tmp_path}/a", rows, widths)
    places = rng.integers(0, 500, 900)
    assert (Counts(f"{tmp_path}/a", widths)[places] == rows[places]).all()
    assert Counts(f"{tmp_path}/none", widths)[places[:0]].shape == (0, len(widths))


def test_without_training_texts_every_token_is_certain_to_be_unknown(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    rows = ngram_model.score_texts(docs, ngram_model.train_model(docs.where("false"))).collect()
    assert [(r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in rows] == [(3, 0, 0, 0), (1, 0, 0, 0)]
