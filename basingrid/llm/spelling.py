"""Spelling variants: words one letter apart, grouped under their most frequent form.

Edits of a word mostly give no word at all. So they are tried against a Bloom filter of the vocabulary first:

1. Each length of word has a filter of its own, made of 64-bit blocks; a word sets four bits of one block. The blocks of
   all lengths lie one after the other and are broadcast piece by piece, so that the memory needed does not depend on the
   size of the vocabulary.
2. For every word all deletions and all replacements by a later letter are probed. An insertion is the other word's
   deletion, and a replacement by an earlier letter the other word's replacement. An edit's hash follows from its word's,
   so only edits that the filter holds are ever written out.
3. These are joined with the vocabulary, which removes the filter's false positives.

Letters are a to z and U+00C0 to U+00FF, one byte each in Latin-1.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basingrid.llm.scratch import Scratch
from basingrid.llm.words import BASE, BASE_INVERSE, mix

WORD = "[A-Za-zÀ-ÿ]+"
LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
BITS_PER_WORD = 24
PIECE_BLOCKS = 1 << 21
HELD_WORDS = 200_000
PROBED = 1 << 19

_LOWER = {capital: capital + 32 for capital in range(ord("A"), ord("Z") + 1)}
_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns word and n: how often each run of letters occurs in all texts, with A-Z lower-cased. Null texts have none."""
    run = re.compile(WORD)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column("text"):
                held.update(run.findall(value.as_py() or ""))
                if len(held) > HELD_WORDS:
                    yield rows(held)
                    held.clear()
        yield rows(held)

    def rows(held: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([word.translate(_LOWER) for word in held], pa.string()), pa.array(held.values(), pa.int64())],
                                          ["word", "n"])

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of each length as rows of Latin-1 bytes, with their places; long lists in several parts."""
    encoded = [word.encode("latin-1") for word in words.to_pylist()]
    lengths = np.array([len(word) for word in encoded], dtype=np.int64)
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        step = max(1, PROBED // int(length))
        for start in range(0, len(places), step):
            part = places[start:start + step]
            yield part, np.frombuffer(b"".join(encoded[place] for place in part), dtype=np.uint8).reshape(-1, length)


def powers(length: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(length - 1, BASE)))


def blocks_and_bits(sums: np.ndarray, first: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word hash its block among the ``blocks`` of its length, which begin at ``first``, and its bits there."""
    hashes = mix(sums)
    bits = np.zeros(hashes.shape, dtype=np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64) + first, bits


def filter_blocks(words: DataFrame, shards: dict[int, tuple[int, int]]) -> DataFrame:
    """Columns block and bits of the Bloom filter; ``shards`` has the first block and the number of blocks of each length."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in by_length(batch.column("word")):
                sums = (_VALUE[letters] * powers(letters.shape[1])).sum(axis=1, dtype=np.uint64)
                block, bits = blocks_and_bits(sums, *shards[letters.shape[1]])
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    return words.select("word").mapInArrow(fill, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))


def edits(letters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, int | None]]:
    """(length, hashes, which of them to probe, letter) of all deletions (letter None), then of each letter's replacements.

    Hashes have a row for each word and a column for each place of the edit.
    """
    length, values = letters.shape[1], _VALUE[letters]
    power = powers(length)
    parts = values * power
    until = np.cumsum(parts, axis=1, dtype=np.uint64)
    whole = until[:, -1:]
    if length > 1:
        new = np.ones(letters.shape, dtype=bool)
        new[:, 1:] = letters[:, 1:] != letters[:, :-1]
        yield length - 1, until - parts + (whole - until) * BASE_INVERSE, new, None
    for letter in LETTERS:
        yield length, whole - parts + _VALUE[letter] * power, letters < letter, letter


def possible_neighbours(words: DataFrame, shards: dict[int, tuple[int, int]], piece: int, bits: np.ndarray) -> DataFrame:
    """Columns word, n and near: edits that one piece of the filter holds."""
    shared = words.sparkSession.sparkContext.broadcast(bits)
    begin, end = piece * PIECE_BLOCKS, piece * PIECE_BLOCKS + len(bits)
    here = {length for length, (first, blocks) in shards.items() if first < end and first + blocks > begin}

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, letters in by_length(batch.column("word")):
                if not here & {letters.shape[1], letters.shape[1] - 1}:
                    continue
                rows, near = [], []
                for length, sums, wanted, letter in edits(letters):
                    if length not in here:
                        continue
                    row, place = np.nonzero(wanted)
                    block, mask = blocks_and_bits(sums[row, place], *shards[length])
                    inside = np.flatnonzero((block >= begin) & (block < end))
                    inside = inside[shared.value[block[inside] - begin] & mask[inside] == mask[inside]]
                    for word, at in zip(row[inside].tolist(), place[inside].tolist()):
                        old = letters[word].tobytes()
                        rows.append(places[word])
                        near.append((old[:at] + (b"" if letter is None else bytes([letter])) + old[at + 1:]).decode("latin-1"))
                yield pa.RecordBatch.from_arrays([*(batch.column(name).take(pa.array(rows, pa.int64())) for name in ("word", "n")),
                                                  pa.array(near, pa.string())], ["word", "n", "near"])

    return words.mapInArrow(probe, "word string, n long, near string")


def near_words(words: DataFrame, scratch: Scratch) -> DataFrame:
    """Columns word, n, near and near_n: every two words that differ by one inserted, deleted or replaced letter, both ways."""
    shards, total = {}, 0
    for length, count in sorted(words.groupBy(F.length("word").alias("length")).count().collect()):
        shards[length] = total, -(-count * BITS_PER_WORD // 64)
        total += shards[length][1]
    blocks = scratch.store("filter", filter_blocks(words, shards))
    path = f"{scratch.path}/near"
    words.sparkSession.createDataFrame([], "word string, n long, near string, near_n long").write.parquet(path)
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    for piece in range(-(-total // PIECE_BLOCKS)):
        first = piece * PIECE_BLOCKS
        part = blocks.where((F.col("block") >= first) & (F.col("block") < first + PIECE_BLOCKS)).toArrow()
        bits = np.zeros(min(PIECE_BLOCKS, total - first), dtype=np.uint64)
        bits[part.column("block").to_numpy() - first] = part.column("bits").to_numpy().view(np.uint64)
        found = possible_neighbours(words, shards, piece, bits).join(known, "near")
        found.select("word", "n", "near", "near_n").write.mode("append").parquet(path)
    found = words.sparkSession.read.schema("word string, n long, near string, near_n long").parquet(path)
    return found.union(found.select("near", "near_n", "word", "n"))


def last_forms(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Columns word and root: where each word's forms end. Each round doubles the steps taken."""
    roots = scratch.store("roots", forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = scratch.store("roots", roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame, times: float = 2, letters: int = 5, occurrences: int = 3) -> DataFrame:
    """Columns word, form, root, n, n_near and form_n for the ``words`` (word, n) that are long and frequent enough.

    Words are near if they differ by one inserted, deleted or replaced letter. A word's form is its most frequent near word
    (ties: the first in code-point order), if that occurs at least ``times`` as often, else null. Its root is the last form of its
    form, or the word itself. Rows that repeat a word are added up; null words and words with other signs than letters are
    left out.
    """
    scratch = Scratch(words.sparkSession, "spelling-variants")
    usable = F.col("word").rlike("^[a-zÀ-ÿ]+$") & (F.length("word") >= letters)
    words = scratch.store("words", words.where(usable).groupBy("word").agg(F.sum("n").cast("long").alias("n")).where(F.col("n") >= occurrences))
    best = near_words(words, scratch).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    often = -F.col("best.rank") >= times * F.col("n")
    best = scratch.store("best", best.select("word", "n_near", F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.rank")).alias("form_n")))
    roots = last_forms(best.where("form is not null"), scratch)
    return words.join(best, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
