"""Similarity joins compared with brute force over small invented rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from basingrid.llm import hard_negatives, shingle_join, spelling

VECTORS = "vec_id long, label int, embedding array<float>, score double, rank string"


def expected_negatives(rows, anchors, positives, negatives, percent):
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for anchor, label, vector in (row for row in rows if row[0] in anchors):
        scored = sorted(((-score(vector, other), vec_id, own == label) for vec_id, own, other in rows if vec_id != anchor))
        for high, positive, _ in [x for x in scored if x[2]][:positives]:
            inside = [x for x in scored if not x[2] and percent * -high <= 100 * -x[0] <= 100 * -high]
            found += [(anchor, positive, rank + 1, x[1], -high, -x[0]) for rank, x in enumerate(inside[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("spread", [1, 40])
def test_hard_negatives_equal_brute_force(spark, spread, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 7)
    source = random.Random(spread)
    rows = [(i, source.randrange(3), [float(source.randint(-spread, 2 * spread)) / 256 for _ in range(source.choice([20, 24]))]) for i in range(300)]
    rows += [(i, 3, [0.0] * 24) for i in range(300, 304)] + [(400, 9, [0.1])]
    odd = [(500, None, [0.1] * 24), (501, 1, None), (502, 1, [0.1, None]), (503, 1, [float("nan")] * 24), (504, 1, [float("inf")] * 24)]
    table = spark.createDataFrame([(*row, 0.5, "x") for row in rows + odd], VECTORS).repartition(3)
    found = hard_negatives.hard_negatives(hard_negatives.scaled(table), F.col("vec_id") % 10 == 0, 4, 3, 70)
    integers = [(i, label, [int(256 * x // 1) for x in vector]) for i, label, vector in rows]
    assert sorted(map(tuple, found.collect())) == expected_negatives(integers, range(0, 1000, 10), 4, 3, 70)


def test_hard_negatives_of_few_rows(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert hard_negatives.hard_negatives(hard_negatives.scaled(empty), F.lit(True)).count() == 0
    twice = spark.createDataFrame([(1, 0, [1.0]), (1, 0, [1.0]), (2, 0, [1.0]), (3, 1, [0.9]), (3, 1, [0.9])], "vec_id long, label int, embedding array<float>")
    found = hard_negatives.hard_negatives(hard_negatives.scaled(twice), F.col("vec_id") == 1)
    assert [tuple(row)[:4] for row in found.orderBy("rank").collect()] == [(1, 2, 1, 3), (1, 2, 2, 3)]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def expected_groups(docs, percent):
    """Per doc_id the set size, smallest id reached and number of links, from all pairs."""
    sets = {doc_id: shingles(text) for doc_id, text in docs}
    near = {a: [b for b in sets if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])] for a in sets}
    low = {}
    for start in sorted(sets):
        reached = [start]
        while reached:
            node = reached.pop()
            if node not in low:
                low[node] = start
                reached += near[node]
    return sorted((a, len(sets[a]), low[a], len(near[a])) for a in sets)


def edited_texts(source):
    """Invented texts: edited copies, a passage that many share, short and odd ones."""
    words = lambda count: [f"w{source.randrange(5000)}" for _ in range(count)]
    passage, docs = words(60), []
    for _ in range(12):
        base = words(source.randrange(5, 120))
        for _ in range(source.randrange(1, 12)):
            copy = list(base)
            for _ in range(source.randrange(4)):
                copy[source.randrange(len(copy))] = source.choice(["Edited", "x", "W7 w8"])
            docs.append(" ".join(copy))
    docs += [" ".join(words(source.randrange(30)) + passage) for _ in range(60)]
    docs += [None, "", " \t ", "one two", "One  TWO", "one two three", "a b c d e", "A b c d e\n", "x " * 300, "x " * 40]
    return list(enumerate(docs))


@pytest.mark.parametrize("block", [7, 1000])
def test_similar_documents_equal_brute_force(spark, block, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(shingle_join, "PART_SHINGLES", 300)
    docs = edited_texts(random.Random(block))
    table = spark.createDataFrame([(*doc, 1, "x") for doc in docs], "doc_id long, text string, set_name long, part string").repartition(3)
    assert sorted(map(tuple, shingle_join.similar_documents(table).collect())) == expected_groups(docs, 80)


def test_similar_documents_of_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_join.similar_documents(empty).count() == 0
    rows = spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b"), (1, "c")], "doc_id long, text string")
    found = shingle_join.similar_documents(rows).collect()
    assert sorted(map(str, map(tuple, found))) == ["(1, 1, 1, 0)", "(3, 1, 3, 1)", "(3, 1, 3, 1)", "(None, 1, None, 0)"]


def expected_variants(words, times):
    alphabet = [chr(code) for code in [*range(97, 123), *range(0xC0, 0x100)]]
    near = {}
    for word in words:
        edits = {word[:i] + new + word[i + cut:] for i in range(len(word) + 1) for new in ["", *alphabet] for cut in (0, 1)}
        near[word] = sorted((edits & set(words)) - {word}, key=lambda other: (-words[other], other))
    forms = {word: found[0] for word, found in near.items() if found and words[found[0]] >= times * words[word]}
    root = lambda word: root(forms[word]) if word in forms else word
    return sorted((word, forms.get(word), root(word), n, len(near[word]), words.get(forms.get(word))) for word, n in words.items())


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PIECE_BLOCKS", 100)
    source = random.Random(5)
    words = {"".join(source.choice("aábÿ") for _ in range(source.randrange(5, 9))): source.choice([3, 4, 6, 12, 50, 200]) for _ in range(700)}
    words |= {"z" * 3000: 5, "z" * 3001: 10, "y" * 2999 + "z": 3, "aaaaa": 7, "aaaaaa": 14}
    rows = [(word, n - 1, "x") for word, n in words.items()] + [(word, 1, None) for word in words]
    odd = [(None, 9, "x"), ("rare words", 9, "x"), ("seldom", 2, "x"), ("four", 99, "x"), ("日本日本日本", 9, "x"), ("unknown", None, "x")]
    found = spelling.spelling_variants(spark.createDataFrame(rows + odd, "word string, n long, near string").repartition(3))
    assert sorted(map(tuple, found.collect()), key=lambda row: row[0]) == expected_variants(words, 2)


def test_word_counts(spark):
    docs = spark.createDataFrame([("Élan élan ÉLAN, don't",), (None,), ("",), ("DON1don日don",)], "text string").coalesce(1)
    assert dict(spelling.word_counts(docs).collect()) == {"Élan": 2, "élan": 1, "don": 4, "t": 1}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0


def test_tables_that_grow_with_the_corpus_are_not_broadcast(spark):
    classes = spark.range(100).selectExpr("id AS set_name", "id AS doc_id", "1L AS copies")
    near = spark.range(100).selectExpr("id AS node", "id DIV 2 AS component")
    plan = shingle_join.blocks(classes, near)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
