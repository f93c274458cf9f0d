"""Exact round trips through the code and the files."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from made_documents import made_texts
from shoptrail.llm import token_files
from shoptrail.llm.huffman import Code, code_lengths
from shoptrail.session import new_work_dir


def test_codes_are_short_complete_and_reversible():
    rng = np.random.default_rng(5)
    for n, limit in ((1, 4), (2, 1), (40, 6), (40, 20), (3000, 13)):
        counts = (rng.pareto(0.4, n) * 5 + 1).astype(np.int64)
        counts = np.concatenate([counts, [0, 0]])
        lengths = code_lengths(counts, limit)
        assert lengths.max() <= limit and (lengths[-2:] == 0).all()
        assert n == 1 or sum(0.5 ** int(x) for x in lengths[:-2]) == 1
        code = Code(lengths)
        for size in (0, 1, 255, 256, 257, 5000):
            symbols = rng.choice(n, size, p=counts[:-2] / counts.sum())
            assert np.array_equal(code.decode(*code.encode(symbols), size), symbols)


def test_unlimited_code_is_as_short_as_huffmans():
    # Fibonacci counts give the deepest tree: lengths 1, 2, 3, ...
    assert code_lengths(np.array([1, 1, 2, 3, 5, 8]), 20).tolist() == [5, 5, 4, 3, 2, 1]
    assert code_lengths(np.array([1, 1, 2, 3, 5, 8]), 3).max() == 3


def test_files_return_the_tokenizers_ids(spark, made_texts):
    path = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    texts = made_texts + ["it's <|endoftext|> x<|startoftext|>y Don'T", "Σίσυφοσ ΣΑΣ ́a W̊ ẘ İx",
                          "a b c 12 34%", "long " * 30_000]
    rows = [(i * 7 % len(texts), t) for i, t in enumerate(texts)] + [(None, "no id"), (3, "same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    files = token_files.write_token_files(docs, new_work_dir(spark, "tokens"), path)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r["start"])
    plain = Tokenizer.from_file(path)
    want = sorted((-1 if i is None else i, np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes())
                  for i, t in rows)
    assert [r["doc_id"] for r in got] == [None, *(i for i, _ in want[1:])]
    assert [r["start"] for r in got] == [0, *np.cumsum([r["n_tokens"] for r in got])[:-1].tolist()]
    assert sorted((r["n_tokens"], r["ids_crc32"]) for r in got) == sorted((len(b) // 4, zlib.crc32(b)) for _, b in want)


def test_tokenizers_that_look_across_words_read_whole_texts(spark):
    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    tokenizer = token_files.WordTokenizer(path)
    text = "Two  words\n here"
    assert not tokenizer.by_word
    assert np.frombuffer(tokenizer.encode([text])[0], np.uint32).tolist() == \
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = token_files.write_token_files(docs, new_work_dir(spark, "tokens"), os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    assert token_files.read_token_files(files).count() == 0
