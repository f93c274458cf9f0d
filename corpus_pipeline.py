"""The corpus pipeline: from raw documents to token files, stage by stage.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame; ``run``
writes every result as Parquet and reads it again as the next stage's documents.
All stages but the last return the documents they keep, with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm import decontaminate, language, mixing, simhash, token_files
from shoptrail.session import new_work_dir
from shoptrail.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; texts that are null or have no letter go.

    The languages are learned from the documents' own ``lang`` column.  Where it names
    none, every text with a letter stays.
    """
    field = language.train_languages(docs)
    if not field.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.detect_languages(docs, field)
    rejected = found.where((F.col("lang_pred") == language.UNKNOWN) & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return docs.where(F.col("text").isNotNull()).join(rejected, "doc_id", "left_anti").select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates.

    Repeated rows of one document leave one; rows without a doc_id cannot stand for a
    group and stay.
    """
    classes = simhash.near_duplicate_classes(docs)
    copies = classes.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, exact or edited."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, up to three times.

    A document that the mix takes in part counts as a whole when at least half is taken.
    Rows without a doc_id are told apart by their text.
    """
    columns = docs.columns
    docs = docs.withColumn("row", F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text")))
    taken = mixing.mix_sources(docs.select(F.col("row").alias("doc_id"), "text", "source")).where(F.col("taken") > 0)
    copies = taken.groupBy(F.col("doc_id").alias("row")).agg((F.sum("taken") / F.sum("size")).alias("times"))
    times = F.floor(F.col("times") + 0.5).cast("int")
    return docs.join(copies, "row").withColumn("copy", F.explode(F.array_repeat(F.lit(1), times))).select(*columns)


def token_output(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the documents, with the place and checksum of each document's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_token_files(docs, new_work_dir(spark, "tokens"), tokenizer)
    return token_files.read_token_files(files)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("source mix", mixed_sources),
    ("token files", token_output),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` below ``data_dir``; the last stage's result."""
    folder = new_work_dir(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
