"""Exact and near duplicates against plain Python over small invented documents."""

from __future__ import annotations

import random

import pytest

from basingrid.llm.components import connected_components
from basingrid.llm.exact_duplicates import DigestIndex, keep_first, without_copies
from basingrid.llm.near_duplicates import near_duplicates
from basingrid.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, shard int, kept string"


def edited(words: list[str], edits: int, source: random.Random) -> str:
    words = list(words)
    for place in source.sample(range(len(words)), edits):
        words[place] = f"new{source.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    source = random.Random(5)
    family = [f"w{source.randrange(10_000)}" for _ in range(120)]
    rows = {i: edited(family, i % 6, source) for i in range(40)}
    rows |= {100 + i: " ".join(f"x{source.randrange(10_000)}" for _ in range(50)) for i in range(20)}
    return rows | {200: None, 201: "", 202: " \n ", 203: "one two", 204: "ONE  two", 205: "one", 206: rows[100].upper()}


def groups_by_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for key, text in texts.items():
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {key: key for key in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {key: low if value == high else value for key, value in group.items()}
    return {key: (len(sets[key]), group[key]) for key in texts}


def test_near_duplicates_match_all_pairs(spark, texts):
    docs = spark.createDataFrame([(key, text, 1, "x") for key, text in texts.items()], SCHEMA)
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicates(docs).collect()}
    assert found == groups_by_force(texts)


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, "a b c d e f", 1, ""), (3, "a b c d e f", 1, ""), (3, "a b c d e f", 1, "")]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((row.doc_id or 0, row.component_id, row.kept) for row in found) == [(0, None, True), (3, 3, True), (3, 3, True)]


@pytest.mark.parametrize("text", ["one", "one two", "one two three", "one two three four"])
def test_near_duplicates_of_a_single_short_text(spark, text):
    found = near_duplicates(spark.createDataFrame([(1, text, 1, "")], SCHEMA)).collect()
    assert [(row.doc_id, row.n_shingles, row.component_id, row.kept) for row in found] == [(1, 1, 1, True)]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(70, 71), (80, 80), (None, 3)], "a long, b long")
    found = {row.node: row.component for row in connected_components(edges, Scratch(spark, "test")).distinct().collect()}
    assert found == {i: 0 for i in range(61)} | {70: 70, 71: 70}


def test_digest_index_keeps_earlier_documents(spark, scratch):
    index = DigestIndex(spark, f"{scratch}/index", buckets=4)
    first = spark.createDataFrame([(5, "a  b", 1, ""), (7, "a\tb", 1, ""), (8, None, 1, ""), (9, "", 1, "")], SCHEMA)
    expected = {5: (5, 2, True), 7: (5, 2, False), 8: (8, 2, True), 9: (8, 2, False)}
    for _ in range(2):  # a delivery that is added again changes nothing
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in keep_first(first, index).collect()} == expected
    later = spark.createDataFrame([(1, "a b", 1, ""), (2, "c", 1, ""), (2, "c", 1, ""), (None, "d", 1, "")], SCHEMA)
    assert sorted(r.text for r in without_copies(later, index).collect()) == ["c", "d"]
    assert index.keepers().count() == 4
