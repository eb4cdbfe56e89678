"""Tokens, leaks, quality, licenses and shards over small invented texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from basingrid.llm import bpe, decontamination, licenses, quality, shards

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_transducer_equals_merging():
    ranks = bpe.read_ranks(bpe.default_ranks())
    expected = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    source, encoder = random.Random(3), bpe.Encoder(ranks)
    tokens = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
    texts = ["", "it's 'tis 'LL", "a" * 3000, " \n\n x", "日本語 naïve 🙂"]
    texts += ["".join(source.choice("abcdest' \n.1é日🙂") for _ in range(60)) for _ in range(1500)]
    for text in texts:
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected.encode_ordinary(text)
        assert bpe.decode(tokens, ids, step=1) == text


def test_one_pass_equals_encoding_then_decoding(spark):
    docs = spark.createDataFrame([(1, "it's  fine"), (2, None), (3, ""), (4, "日本語 🙂"), (4, "日本語 🙂")], "doc_id long, text string")
    ranks, columns = bpe.default_ranks(), ["doc_id", "token_ids", "n_tokens", "decoded"]
    apart = bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks).select(columns).collect()
    assert bpe.round_trip(docs, ranks).select(columns).collect() == apart
    assert [row.decoded for row in apart] == ["it's  fine", "", "", "日本語 🙂", "日本語 🙂"]


def test_utf8_stream_replaces_broken_bytes():
    stream = bpe.Utf8Stream()
    assert "".join(stream.feed(bytes([byte])) for byte in "é🙂".encode() + b"\xff\xe2\x82") + stream.finish() == "é🙂��"


def test_leaks_are_found_and_clean_texts_left(spark):
    source = random.Random(1)
    words = lambda count: " ".join(f"w{source.randrange(3000)}" for _ in range(count))
    items = [(i, words(source.randrange(12, 50))) for i in range(60)] + [(98, "too short"), (99, None)]
    docs = [(i, f"{words(source.randrange(300))} {items[i][1].upper()} {words(80)}") for i in range(60)]
    docs += [(100 + i, words(400)) for i in range(20)] + [(200, None), (201, "")]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, items).collect()) == [(i, i) for i in range(60)]
    assert docs.where(decontamination.holds_items(spark, items)).count() == 60
    assert decontamination.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_short_and_unspaced_items_are_found(spark):
    # Invented questions and answers.
    items = [(1, "What is the capital city of France?", "Paris"), (2, "Six times seven?", "42"), (3, "水はなぜ青く見えるのか説明してください", None),
             (4, "中国的首都", "北京"), (5, "Blue whale", None), (6, "", None)]
    docs = [(1, "Quiz. What is the capital city of France? It is Paris."), (2, "so: six times seven? (42)"),
            (3, "問題です。水はなぜ青く見えるのか説明してください。答えは次の頁にあります"), (4, "請問中国的首都是北京吗"), (5, "a blue whale."),
            (11, "What is the capital city of France? No idea."), (12, "six times seven? and more"), (13, "水は冷たい"), (14, "中国的北京"), (15, "blue"), (16, "whale"), (17, "")]
    docs = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame(items, "item_id long, text string, answer string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, items).collect()) == [(i, i) for i in range(1, 6)]
    assert docs.where(decontamination.holds_items(spark, items)).count() == 5


def test_short_items_are_found_wherever_their_answer_is(spark):
    # Invented questions of one to four words, each with its answer far before or behind it; every other text lacks the answer.
    source, docs, items = random.Random(2), [], []
    words = lambda count: " ".join(f"w{source.randrange(3000)}" for _ in range(count))
    for i in range(60):
        question, answer = " ".join(f"q{i}x{k}" for k in range(source.randrange(1, 4))), f"a{i}"
        items.append((i, question, answer))
        parts = [f"{question}?", answer if i % 2 else "none"]
        docs.append((i, f" {words(source.randrange(2000))} ".join(parts[::source.choice([1, -1])])))
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string, answer string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, items).collect()) == [(i, i) for i in range(1, 60, 2)]


def test_quality_on_held_out_texts(spark, data_dir):
    found = quality.quality_report(spark, f"{data_dir}/sf0.01").where("held_out").join(
        spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id").collect()
    assert sum(row.predicted == row.quality for row in found) >= 0.95 * len(found) > 0


def test_quality_tells_wording_apart():
    # Invented texts of the same shape: only their words differ.
    source = random.Random(4)
    words = [["".join(source.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(80)] for _ in range(2)]
    labels = np.arange(300) % 2
    counts = quality.term_counts(pa.array([" ".join(source.choices(words[label], k=40)) + "." for label in labels]))
    found = quality.votes(quality.fit(*quality.sparse(counts[:200]), labels[:200]), counts[200:])
    assert ((found >= 0.5) == labels[200:]).mean() > 0.95


def test_quality_of_texts_without_terms():
    space = quality.fit(*quality.sparse(quality.term_counts(pa.array(["A b c.", "%%% $$$"]))), np.array([1, 0]))
    assert np.allclose(quality.votes(space, quality.term_counts(pa.array([None, "", "a"], pa.string()))), 0.5)


def test_licenses(spark):
    texts = ["Released under the MIT License.", None, "", "die mit license mit", "GNU Lesser General Public License", "Licensed under CC BY-NC 4.0.",
             "general public license " * 30, "SPDX-License-Identifier: Apache-2.0"]
    found = licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found.collect()}
    assert found == {
        0: (5, 1, 3, 3, "mit", "mit"), 1: (0, 0, None, None, "", ""), 2: (0, 0, None, None, "", ""), 3: (4, 1, 1, 1, "mit", "mit"),
        4: (5, 1, 2, 2, "gpl", "gpl,lgpl"), 5: (7, 0, None, None, "", "cc-by-nc"), 6: (90, 30, 0, 87, "gpl", "gpl"),
        7: (6, 0, None, None, "", "apache")}


def test_licenses_without_the_word(spark):
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining\n * a copy of this software, to use, sublicense": "mit",
        "Permission is hereby granted, free of charge": "mit",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software": "bsl",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software": "ofl",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications": "zlib",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "released under GPLv3": "gpl", "Licensed under LGPLv2.1": "lgpl", "available under the terms of the Apache 2.0": "apache",
        "Distributed under CC BY-SA 4.0": "cc-by-sa", "free of charge for any purpose, released under pressure": "", "available under Python": ""}
    found = licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {list(texts)[r.doc_id]: r.labels for r in found.collect()} == texts


@pytest.mark.parametrize("copies", [0, 600])
def test_shards_are_even_and_numbered(spark, copies):
    source = random.Random(2)
    rows = [(i, "x" * source.randrange(200), 7) for i in range(900)] + [(1000 + i, "same" * 20, 7) for i in range(copies)] + [(5000, None, 7)]
    found = shards.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string, shard int"), 4).collect()
    assert len(found) == len(rows)
    for shard in range(4):
        own = [row for row in found if row.shard == shard]
        assert sorted(row.slot for row in own) == list(range(len(own)))
        assert abs(sum(row["size"] for row in own) - sum(row["size"] for row in found) / 4) <= 450
    assert shards.shard_by_bytes(spark.createDataFrame([], "doc_id long, text string"), 4).count() == 0


def test_tokenizer_folder_is_named():
    assert os.path.dirname(bpe.default_ranks()) == os.environ["TOKENIZER_DIR"]


def test_shards_keep_columns_of_any_name(spark):
    names = ["before", "step", "first", "cuts", "piece", "place", "text_key", "row_key", "own", "slot", "with.dot"]
    docs = spark.createDataFrame([(i, f"text {i % 7}" * (i % 5), *names) for i in range(200)], ["doc_id", "text", *names])
    found = shards.shard_by_bytes(docs, 3).collect()
    assert len(found) == 200 and all(row["before"] == "before" and row["with.dot"] == "with.dot" for row in found)
    for shard in range(3):
        slots = sorted(row["slot"] for row in found if row["shard"] == shard)
        assert slots == list(range(len(slots))) and slots
