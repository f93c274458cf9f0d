"""Held-out documents teach the models nothing."""

import random
import zlib

import pytest

from shoptrail.llm import jobs


def tables(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int").createOrReplaceTempView("rows")
    spark.sql("SELECT doc_id, text, lang FROM rows").write.parquet(f"{folder}/documents.parquet")
    spark.sql("SELECT doc_id, quality FROM rows").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.mark.parametrize("job,held_out", [(jobs.document_quality, lambda c: c % 5 == 0), (jobs.document_languages, lambda c: c % 5 == 0),
                                          (jobs.language_model_scores, lambda c: c % 7 == 2)])
def test_held_out_rows_do_not_change_other_scores(spark, tmp_path, job, held_out):
    rng = random.Random(8)
    words = {"aa": ["kalo", "mitu", "reso"], "bb": ["thwer", "schrum", "plint"]}  # invented languages
    rows = [(i, " ".join(rng.choices(words[lang], k=12)) + " $$$" * (i % 3), lang, int(i % 3 == 0)) for i in range(60) for lang in [rng.choice(["aa", "bb"])]]
    aside = {i for i, *_ in rows if held_out(zlib.crc32(str(i).encode()))}
    changed = [(i, text[::-1] + " new", "bb" if lang == "aa" else "aa", 1 - q) if i in aside else (i, text, lang, q) for i, text, lang, q in rows]
    before, after = ({r["doc_id"]: tuple(r) for r in job(spark, tables(spark, tmp_path / name, some)).collect()}
                     for name, some in (("a", rows), ("b", changed)))
    assert {i for i, r in before.items() if r[1]} == aside and 0 < len(aside) < 60
    assert {i: r for i, r in before.items() if i not in aside} == {i: r for i, r in after.items() if i not in aside}
