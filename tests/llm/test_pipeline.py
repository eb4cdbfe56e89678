"""All stages of the corpus pipeline over a small invented corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch):
    source = random.Random(7)
    vocabulary = ["".join(source.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(3000)]
    words = lambda count: " ".join(source.choices(vocabulary, k=count))
    prose = lambda count: ". ".join(words(12).capitalize() for _ in range(count)) + "."
    junk = lambda: " ".join(f"{word.upper()}!! $$$ ||" for word in words(60).split())
    docs = [(i, prose(10)) for i in range(60)] + [(i, junk()) for i in range(60, 100)]
    labels = [(i, int(i < 60)) for i in range(0, 100, 2)] + [(500, 1)]
    question = words(20)
    docs += [(100, docs[1][1]), (101, docs[1][1].replace(" ", "  ")), (102, docs[3][1] + " One more."), (103, f"{prose(4)} {question} {prose(4)}")]
    docs += [(104, None), (105, ""), (1, docs[1][1]), (None, prose(10))]
    rows = [(doc_id, text, "en", "made up", len(text or "")) for doc_id, text in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    found = corpus_pipeline.run(spark, scratch).collect()
    assert all(row.decodes for row in found)
    kept = [row.doc_id for row in found if row.doc_id not in (None, 104, 105)]
    assert sorted(kept) == list(range(60))
    # Null and empty texts are equal: at most the first of them stays.
    assert 105 not in [row.doc_id for row in found] and len([row for row in found if row.doc_id is None]) == 1


def test_an_empty_corpus_stays_empty(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
