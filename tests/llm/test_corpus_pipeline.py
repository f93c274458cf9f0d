"""What each pipeline stage keeps and drops, on texts made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages(spark, tmp_path):
    rng = random.Random(16)
    text = lambda n: " ".join("".join(rng.choices("aeiou bcdfg", k=6)).strip() or "a" for _ in range(n))
    item = text(30)
    rows = [[i, text(rng.randint(20, 200)), "aa", f"s{i % 3}", 1] for i in range(60)]
    rows += [[100 + i, rows[i][1], "aa", "s1", 1] for i in range(5)]
    rows += [[200, None, None, None, None], [201, "12 34", "aa", "s0", 5], [202, text(50) + " " + item, None, None, 1],
             [203, rows[7][1], "aa", "s1", 1], [203, rows[7][1], "aa", "s1", 1]]
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([tuple(r) for r in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept.append(sorted(r["doc_id"] for r in docs.select("doc_id").collect()))
    assert kept[0] == sorted(r[0] for r in rows if r[0] not in (200, 201))
    assert kept[1] == [*range(60), 202]
    assert kept[2] == list(range(60))
    assert set(kept[3]) <= set(kept[2]) and max(map(kept[3].count, kept[3])) <= 3
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in result) == kept[3]


def test_texts_stay_where_no_language_is_named(spark):
    docs = spark.createDataFrame([(1, "some words", None, "s", 1), (2, "12 34", None, "s", 1), (3, None, None, "s", 1)], SCHEMA)
    assert [r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_the_mix_takes_rows_without_an_id(spark):
    rows = [(i if i % 2 else None, f"text{i} " * 64, "aa", "s0", 1) for i in range(10)]
    taken = corpus_pipeline.mixed_sources(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(r["text"] for r in taken) == sorted(r[1] for r in rows)


def test_empty_documents(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
