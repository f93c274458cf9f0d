"""Token ids of documents in compact binary files, in the order of their ids.

A file holds frames, each of whole documents and readable on its own:

    frame   := lengths of the five sections (int64 each), then the sections
    section := document ids (int64) | ids per document (int64, -1 - n where the document
               id is missing) | code length per token id (uint8, zlib) | bit offset of
               every block (int64) | packed codes

Codes are one canonical Huffman code for the whole corpus, from global counts.
"""

from __future__ import annotations

import os
import zlib
from itertools import accumulate, chain, pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import map_batches, text_slices, worker_cache
from shoptrail.llm.files import resolve, written
from shoptrail.llm.huffman import Code, code_lengths
from shoptrail.session import new_work_dir

LONGEST_CODE, FRAME_IDS, KNOWN_WORDS = 20, 1_000_000, 900_000
#: Text whose new words are learned in one call.
LEARNED_BYTES = 4_000_000
_PUNCTUATION = punctuation.encode()


class WordTokenizer:
    """Encodes texts word by word and remembers each word's ids.

    Exact for tokenizers that drop white space and never look across it, which
    ``open_tokenizer`` checks.  ASCII texts are looked up in lower case when the
    tokenizer itself lower-cases.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.encoder = Tokenizer.from_file(path)
        probe = ["Ab  cd\n\tEf.", "Ab", "cd", "Ef.", "ab cd ef."]
        whole, *parts, lower = (self._encode(t) for t in probe)
        self.by_word = whole == sum(parts, [])
        self.lower = whole == lower
        suffix = getattr(self.encoder.model, "end_of_word_suffix", None)
        self.ends = self.bare = None
        if suffix and self._encode("ab.,'") == self._encode("ab") + self._encode(".,'"):
            self.ends = np.zeros(self.encoder.get_vocab_size(), bool)
            self.ends[[i for token, i in self.encoder.get_vocab().items() if token.endswith(suffix)]] = True
            self.bare = Tokenizer.from_file(path)
            self.bare.normalizer = None  # lower-case ASCII letters need none
        self.known: dict[bytes, bytes] = {}

    def _encode(self, text: str) -> list[int]:
        return self.encoder.encode(text, add_special_tokens=False).ids

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words.

        Most words are letters with some punctuation behind them, which the tokenizer splits
        off; such words share the ids of their letters.  All others are encoded as they are.
        """
        known, ascii_letters, letters, parts = self.known, set(), set(), []
        rest = set() if self.ends is not None else {*words}
        for w in words if self.ends is not None else ():
            stem = w if w.isalpha() else w.rstrip(_PUNCTUATION)
            if stem.isalpha() and self.lower:  # of bytes: ASCII letters only
                stem = stem.lower()
                if stem not in known:
                    ascii_letters.add(stem)
            elif stem.decode().isalpha():
                if stem not in known:
                    letters.add(stem)
            else:
                rest.add(w)
                continue
            if stem != w:
                parts.append((w, stem, w[len(stem):]))
        rest.update({tail for _, _, tail in parts})
        self._learn_letters(self.bare, list(ascii_letters))
        self._learn_letters(self.encoder, list(letters))
        for w in rest:
            if w not in known:
                known[w] = np.array(self._encode(w.decode()), np.uint32).tobytes()
        for w, stem, tail in parts:
            known[w] = known[stem] + known[tail]

    def _learn_letters(self, encoder, words: list[bytes]) -> None:
        """Encode words of letters in one call; each ends with the only token that may end a word."""
        if not words:
            return
        ids = np.array(encoder.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.ends[ids]) + 1
        if len(ends) != len(words):  # a letter became something else, such as a letter and a mark
            self.known.update((w, np.array(self._encode(w.decode()), np.uint32).tobytes()) for w in words)
            return
        raw, ends = ids.tobytes(), (4 * ends).tolist()
        self.known.update(zip(words, map(raw.__getitem__, map(slice, [0, *ends], ends))))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if not self.by_word:
            return [np.array(e.ids, np.uint32).tobytes()
                    for e in self.encoder.encode_batch_fast(texts, add_special_tokens=False)]
        split = [(t.lower() if self.lower and t.isascii() else t).encode().split() for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        ends = list(accumulate(map(len, split), initial=0))
        words = list(chain.from_iterable(split))
        ids = list(map(self.known.get, words))
        missing = [i for i, found in enumerate(ids) if found is None]
        if missing:
            self._learn(list({words[i] for i in missing}))
            for i in missing:
                ids[i] = self.known[words[i]]
        return [b"".join(ids[a:b]) for a, b in pairwise(ends)]


def open_tokenizer(path: str) -> WordTokenizer:
    return worker_cache(("tokenizer", path), lambda: WordTokenizer(path))


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, ids) of every row of ``docs`` (doc_id, text): zstd-packed 32-bit ids ending with ``end_id``."""
    def run(batches):
        end, pack = np.uint32(end_id).tobytes(), zstandard.ZstdCompressor(1)
        for part in text_slices(batches, limit=LEARNED_BYTES):
            ids = open_tokenizer(tokenizer).encode([t or "" for t in part.column("text").to_pylist()])
            packed = [pack.compress(_planes(x + end)) for x in ids]
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(packed, pa.binary())],
                                             names=["doc_id", "ids"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, ids binary")


def _planes(ids: bytes) -> bytes:
    """The lower halves of all ids, then the upper halves, which are nearly all zero."""
    return np.frombuffer(ids, np.uint16).reshape(-1, 2).T.tobytes()


def _unpack(packed: pa.Array) -> list[np.ndarray]:
    unpack = zstandard.ZstdDecompressor()
    planes = (np.frombuffer(unpack.decompress(x.as_buffer()), np.uint16).reshape(2, -1) for x in packed)
    return [np.ascontiguousarray(p.T).view(np.uint32).ravel() for p in planes]


def _count_ids(batches):
    """One row per task with how often it saw each id, up to the largest one seen."""
    total = np.zeros(0, np.int64)
    for part in text_slices(batches, "ids"):
        counts = np.bincount(np.concatenate(_unpack(part.column("ids"))))
        if len(counts) > len(total):
            counts[:len(total)] += total
            total = counts
        else:
            total[:len(counts)] += counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])


def _write_frame(out, ids: list, tokens: list[np.ndarray], code: Code) -> None:
    sizes = np.array([-1 - len(t) if i is None else len(t) for i, t in zip(ids, tokens)], np.int64)
    offsets, bits = code.encode(np.concatenate(tokens))
    sections = [np.array([i or 0 for i in ids], np.int64).tobytes(), sizes.tobytes(),
                zlib.compress(code.lengths.tobytes()), offsets.tobytes(), bits]
    out.write(np.array([len(s) for s in sections], np.int64).tobytes() + b"".join(sections))


def read_frames(stream):
    """Per frame its document ids, the number of ids of each document, and all ids in a row."""
    codes: dict[bytes, Code] = {}
    while head := stream.read(40):
        ids, sizes, lengths, offsets, bits = (stream.read(n) for n in np.frombuffer(head, np.int64).tolist())
        if lengths not in codes:
            codes[lengths] = Code(np.frombuffer(zlib.decompress(lengths), np.uint8))
        sizes = np.frombuffer(sizes, np.int64)
        missing = sizes < 0
        sizes = np.where(missing, -1 - sizes, sizes)
        tokens = codes[lengths].decode(np.frombuffer(offsets, np.int64), bits, int(sizes.sum()))
        yield pa.array(np.frombuffer(ids, np.int64), mask=missing), sizes, tokens


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Tokenize ``docs`` (integer doc_id, text) into files below ``folder``.

    Returns (path, first, tokens) per file in order, ``first`` being the number of ids in all
    files before it.  Documents are in ascending order of doc_id, missing ids first; a null
    text is empty and holds ``end_id`` alone.
    """
    spark = docs.sparkSession
    encoded = new_work_dir(spark, "token-ids")
    encode_documents(docs, tokenizer, end_id).write.option("compression", "none").parquet(encoded)
    rows = spark.read.parquet(encoded)
    # One number per token id of the vocabulary.
    counted = map_batches(rows.select("ids"), _count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(1 + max((r["id"] for r in counted), default=0), np.int64)
    counts[[r["id"] for r in counted]] = [r["n"] for r in counted]
    lengths = code_lengths(counts, LONGEST_CODE)

    def run(batches):
        task, total = TaskContext.get().partitionId(), 0
        path, code = f"{folder}/tokens-{task:06d}.bin", Code(lengths)
        with written(path) as out:
            ids, tokens, held = [], [], 0
            for part in text_slices(batches, "ids"):
                ids += part.column("doc_id").to_pylist()
                new = _unpack(part.column("ids"))
                tokens += new
                held += sum(map(len, new))
                if held >= FRAME_IDS:
                    _write_frame(out, ids, tokens, code)
                    ids, tokens, total, held = [], [], total + held, 0
            if ids:
                _write_frame(out, ids, tokens, code)
        yield pa.RecordBatch.from_pydict({"path": [path], "tokens": [total + held]})

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    files = sorted((r["path"], r["tokens"]) for r in map_batches(ordered, run, "path string, tokens long").collect())
    firsts = np.cumsum([0, *(n for _, n in files)]).tolist()
    return spark.createDataFrame([(p, s, n) for (p, n), s in zip(files, firsts)], "path string, first long, tokens long")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start (ids before it), n_tokens and ids_crc32.

    The checksum covers the document's ids as little-endian unsigned 32-bit integers.
    """
    def run(batches):
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist()):
                system, inner = resolve(path)
                with system.open_input_stream(inner, compression=None) as stream:
                    for ids, sizes, tokens in read_frames(stream):
                        ends = np.cumsum(sizes)
                        raw = memoryview(tokens).cast("B")
                        sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                        yield pa.RecordBatch.from_arrays([ids, pa.array(first + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                                                         names=["doc_id", "start", "n_tokens", "ids_crc32"])
                        first += len(tokens)

    return map_batches(files.select("path", "first").repartition(max(1, files.count()), "path"), run,
                       "doc_id long, start long, n_tokens long, ids_crc32 long")
