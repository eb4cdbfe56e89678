"""Basic license phrases against a plain search through each text's words."""

from __future__ import annotations

import random
import re

from basingrid.llm.licenses import BLOCK_WORDS, license_scan

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def plain_search(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda run: run[0].lower(), text or ""))
    places = [(start, label) for phrase, label in PHRASES.items() for start in range(len(words))
              if words[start:start + len(phrase.split())] == phrase.split()]
    starts = [start for start, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))


def test_basic_phrases_are_all_found(spark):
    # Made up for the test: texts of license words in random order, and phrases across the ends of blocks.
    chance = random.Random(5)
    vocabulary = ["MIT", "license", "License,", "apache", "general", "public", "été", "7", "under", "released", "--"]
    texts = [" ".join(chance.choices(vocabulary, k=size)) for size in (1, 2, 40, 700, 1700, 4000)]
    texts += ["x " * (BLOCK_WORDS + shift) + "general public license" for shift in range(-4, 3)] + [None, "", "  ", "license"]
    rows = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows}
    assert found == {number: plain_search(text) for number, text in enumerate(texts)}
