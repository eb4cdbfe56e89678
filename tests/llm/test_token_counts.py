"""Token counts equal the number of ids of the encoded texts, repeated and missing texts included."""

from __future__ import annotations

from basingrid.llm import bpe


def test_counts_equal_encoded_texts(spark):
    texts = ["user", "assistant", "user", "", None, "Grüße, 7 ¿qué?\n\n  done", "user", "don't stop " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    counted = docs.withColumn("n", bpe.token_counter(spark, bpe.default_ranks())("text"))
    expected = bpe.encode_documents(docs, bpe.default_ranks())
    assert {r.doc_id: r.n for r in counted.collect()} == {r.doc_id: r.n_tokens for r in expected.collect()}
