import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklm", k=5)) for _ in range(n))


def test_each_stage_takes_effect(spark, tmp_path):
    question, passage = words(1, 30), words(2, 60)
    rows = [
        (1, words(10, 50), "en", "a", None),
        (2, "12 34 ...", None, "a", None),  # no language
        (3, words(10, 50) + " end", "en", "b", None),  # nearly the same as 1
        (4, words(11, 40) + " " + passage, "en", "b", None),
        (5, words(12, 40) + " " + passage, "de", "c", None),  # shares a passage with 4
        (6, words(13, 80) + " " + question, "de", "c", None),  # holds a question of the benchmark
        (7, None, "de", None, None),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert [set(k) for k in kept] == [{1, 3, 4, 5, 6}, {1, 4, 5, 6}, {1, 4, 5, 6}, {1, 4, 5}]
    assert kept[2][5] == words(12, 40) and kept[2][4] == rows[3][1]

    result = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(result) == {1, 4, 5} and all(len(np.frombuffer(r.ids, "<u4")) == r.n_tokens for r in result.values())


def test_documents_stay_when_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 34 ...", None), (3, None, None), (4, "слова", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identified_languages(spark, docs, "").collect()} == {1, 4}


def test_labelled_documents_without_letters_go(spark):
    rows = [(1, words(1, 50), "en"), (2, "", "en"), (3, "12 34 ...", "de"), (4, words(2, 50), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identified_languages(spark, docs, "").collect()} == {1, 4}


def test_rows_with_repeated_and_missing_ids_are_judged_one_by_one(spark, tmp_path):
    question, passage = words(1, 30), words(2, 60)
    rows = [
        (1, words(10, 50)),
        (1, words(10, 50)),  # loaded twice
        (2, words(11, 50) + " " + passage),
        (2, words(10, 50) + " end"),  # another text under the same id, nearly the same as 1
        (None, words(11, 50) + " " + passage),  # a copy without an id
        (None, words(12, 50)),
        (None, words(13, 80) + " " + question),
        (3, words(14, 50) + " " + passage),
        (3, words(15, 80) + " " + words(3, 30)),
    ]
    spark.createDataFrame([(1, question), (2, words(3, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    docs = docs.withColumn("row_key", F.concat(F.lit("k"), F.length("text")))
    for stage in (corpus_pipeline.one_of_near_duplicates, corpus_pipeline.without_repeated_passages, corpus_pipeline.without_benchmark_leaks):
        docs = stage(spark, docs, str(tmp_path))
    expected = [(1, words(10, 50)), rows[2], (None, words(12, 50)), (3, words(14, 50))]
    found = docs.collect()
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted(expected, key=str)
    assert all(r.row_key[0] == "k" for r in found)
