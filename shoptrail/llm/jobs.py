"""Corpus jobs of (spark, data_dir) over the tables ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import decontaminate, language, merkle, mixing, nearest, ngram_model, quality, secrets, simhash, token_files, whitening
from shoptrail.llm.vectors import usable_vectors
from shoptrail.session import new_work_dir
from shoptrail.sources.tables import read_table


def fold(folds: int) -> Column:
    """A document's fold, the same in every run: crc32 of its id modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_model_scores(spark: SparkSession, data_dir: str, order: int = 3) -> DataFrame:
    """Log10 probability of every document under a model of runs of up to ``order`` words in the other folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    model = ngram_model.train_model(docs.where(~held_out), order)
    scores = ngram_model.score_texts(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash and the smallest id among its near duplicates."""
    classes = simhash.near_duplicate_classes(read_table(spark, data_dir, "documents"))
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return classes.select("doc_id", hexed.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four folds in five."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    found = language.detect_languages(docs, language.train_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or edited."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str, accepted_from: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from the labels of four folds in five."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(5) == 0, F.lit(False))
    machine = quality.train_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scores = quality.score_quality(docs, machine)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= accepted_from).cast("int").alias("predicted"))


def token_index(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokenize every document into files, and read back where each document's ids lie and their checksum.

    ``tokenizer`` is a tokenizer file; by default the word tokenizer in the folder TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_token_files(read_table(spark, data_dir, "documents"), new_work_dir(spark, "tokens"), tokenizer)
    return token_files.read_token_files(files)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials, access keys and long hex strings in every document."""
    return secrets.find_secrets(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document in a Merkle manifest, and whether it holds after some documents were altered.

    A seventh of the documents (by crc32 of the id) get a wrong ``n_chars``, where they have one.
    """
    docs = read_table(spark, data_dir, "documents")
    altered = F.when(fold(7) == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaf, changed = (merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
                     for n_chars in (F.col("n_chars"), altered))
    changed = F.when(fold(7) == 0, changed).otherwise(leaf)
    proofs = merkle.prove_rows(docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("id"), leaf.alias("leaf"),
                                           changed.alias("changed")))
    return proofs.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"),
                         F.col("changed_root").alias("folded_root"), (F.col("changed_root") == F.col("root")).alias("verified"))


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str, neighbours: int = 20) -> DataFrame:
    """The embeddings nearest to every twentieth one, by inner product."""
    vectors = _embeddings(spark, data_dir)
    found = nearest.nearest_vectors(vectors, vectors.where(F.col("id") % 20 == 0), neighbours)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 32) -> DataFrame:
    """Every embedding on the largest components of all embeddings, each with variance 1."""
    vectors = usable_vectors(_embeddings(spark, data_dir), whitening.LARGEST)
    fit = whitening.fit_whitening(vectors, components)
    error = whitening.identity_error(vectors, fit)
    explained = F.array(*[F.lit(float(e)) for e in fit.explained])
    rows = whitening.whiten(vectors, fit).select("id", "deviation", F.posexplode("whitened").alias("at", "white"))
    return rows.select(F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(fit.rows).cast("long").alias("n"),
                       "deviation", F.col("white").alias("whitened"), F.get(explained, F.col("at")).cast("double").alias("explained"),
                       F.lit(error).alias("identity_error"))
