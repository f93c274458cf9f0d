"""The combined automaton against each rule's own expression on whole texts."""

import hashlib
import random
import re

from shoptrail.llm import secrets

# All credentials below are made up for the test.
PIECES = ['password = "hunter2hunter"', "Passwd:abc", "api_key='AbC+/9=='", "apikey==x12345", "token:  =abcdefg",
          "AKIA" + "A1B2" * 4, "AKIA" + "Z" * 15, "xAKIAAKIA" + "Q7" * 8, "0123456789abcdef" * 2, "deadbeef" * 3, "abcdef" * 3,
          "secret=secret:abcdefgh", "password=token:abcdefgh", "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1B2" * 9,
          "eyJhbGci.eyJzdWIi.c2lnbmF0", "xoxb-123456789012-abc", "é", "日本", "\n", " ", "ſecret=abcdefgh", "plain words"]


def plain_spans(text, rules):
    found = [(m.start(), k, m.end()) for k, r in enumerate(rules) for m in re.finditer(r.pattern, text or "", re.A)
             if m.end(r.group) - m.start(r.group) >= r.least]
    return [(k, f"{rules[k].kind}:{a}:{b}") for a, k, b in sorted(found)]


def test_spans_equal_plain_expressions(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 12))) for _ in range(300)]
    texts += [None, "", "a" * 70_000, "secret=" + "x" * 50_000, "w " * 40_000 + PIECES[0]]
    rules = secrets.BASE_RULES + secrets.MORE_RULES
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, spans int").repartition(3)
    rows = secrets.find_secrets(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_spans(texts[r["doc_id"]], rules)
        assert r["spans"] == ",".join(s for _, s in want)
        assert r["base_sha256"] == hashlib.sha256(",".join(s for k, s in want if k < 3).encode()).hexdigest()
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(k == i for k, _ in want) for i in range(3)]


def test_minimal_automaton_has_no_spare_states():
    # "ab" or "cb" anywhere: nothing seen, first letter seen, found
    assert len(secrets.compile_automaton(["ab|cb"]).signals) == 3


def test_empty_table(spark):
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
