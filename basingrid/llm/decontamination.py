"""Benchmark items found in training texts by BM25 retrieval and an overlap check.

The items are indexed, the corpus is the query. An inverted index keeps each term's impact on every item, and
the highest impact within each block of items. Texts are read in passages that overlap by more than the
longest item. A passage's highest impacts bound its score for all items of a block, so most blocks are skipped;
in the others every item is scored, and those above the threshold are retrieved. A retrieved item counts only if
the passage also holds most word pairs of both its question and its answer; a single word counts itself.

Short items have too few words for that. Their question must occur word for word, with the answer, if there is
one, anywhere before or after it. Letter case and punctuation are ignored. In scripts without spaces each character is a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.llm.words import mix, slices, word_hashes

K1, B = 1.2, 0.75
BLOCK = 8
RETRIEVED = 0.6
QUESTION_OVERLAP, ANSWER_OVERLAP = 0.6, 0.5
LEAST_WORDS = 5
INDEX_ITEMS = 10_000
#: Characters of scripts written without spaces: Thai to Tibetan, Burmese, Khmer, kana and Han.
UNSPACED = "".join(f"{chr(first)}-{chr(last)}" for first, last in [
    (0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3041, 0x30FA), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)])


class Index(NamedTuple):
    """Terms, each term's highest impact in each block, and per block: thresholds, item rows, terms and impacts.

    ``short`` has for each question length the sorted hashes of short questions, and ids and answers of each one's items.
    """

    terms: np.ndarray
    highest: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    ids: list[int]
    pairs: list[tuple[np.ndarray, np.ndarray]]
    longest: int
    short: dict[int, tuple[np.ndarray, list[list[tuple[int, np.ndarray]]]]]


def plain_words(text: Column) -> Column:
    """Lower-case text without punctuation, with spaces around each character of scripts that have none."""
    return F.regexp_replace(F.lower(text), rf"([{UNSPACED}])|\p{{P}}+", " $1 ")


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on."""
    size = max(len(words) - length + 1, 0)
    hashes = words[:size]
    for place in range(1, length):
        hashes = mix(hashes * np.uint64(3) + words[place:place + size])
    return hashes


def word_pairs(words: np.ndarray) -> np.ndarray:
    return np.unique(runs(words, 2)) if len(words) > 1 else words


def build_index(ids: list[int], texts: list[str], answers: list[str | None]) -> Index:
    """Index items; an item without an answer of its own has the last third of its words as answer.

    Items of fewer than LEAST_WORDS words are short; two characters of a script without spaces count as one word.
    """
    questions, starts = word_hashes(pa.array(texts, pa.string()))
    replies, reply_starts = word_hashes(pa.array(answers, pa.string()))
    items, short = [], {}
    for row, item in enumerate(ids):
        question, answer = questions[starts[row]:starts[row + 1]], replies[reply_starts[row]:reply_starts[row + 1]]
        characters = len(re.findall(f"[{UNSPACED}]", f"{texts[row]} {answers[row] or ''}"))
        if len(question) + len(answer) - characters // 2 < LEAST_WORDS:
            question, answer = (question, answer) if len(question) else (answer, question)
            if len(question):
                short.setdefault(len(question), {}).setdefault(int(runs(question, len(question))[0]), []).append((item, answer))
            continue
        if not len(answer):
            cut = len(question) - max(2, len(question) // 3)
            question, answer = question[:max(cut, 0)], question[max(cut, 0):]
        items.append((item, question, answer))
    words = [np.concatenate(item[1:]) for item in items]
    terms, found = np.unique(np.concatenate(words), return_inverse=True) if words else (np.empty(0, np.uint64), np.empty(0, np.int64))
    rows = np.repeat(np.arange(len(items)), [len(x) for x in words])
    keys, counts = np.unique(rows * max(len(terms), 1) + found, return_counts=True)
    row, term = keys // max(len(terms), 1), keys % max(len(terms), 1)
    frequency = np.bincount(term, minlength=len(terms))
    rarity = np.log(1 + (len(items) - frequency + 0.5) / (frequency + 0.5))
    lengths = np.array([len(x) for x in words])
    impact = rarity[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[row] / max(lengths.mean(), 1))) if items else np.empty(0)
    whole = np.bincount(row, impact, minlength=len(items))
    order, blocks = np.argsort(whole), []
    highest = np.zeros((len(terms), -(-len(items) // BLOCK)), dtype=np.float32)
    for number, start in enumerate(range(0, len(items), BLOCK)):
        members = order[start:start + BLOCK]
        inside = np.isin(row, members)
        own, places = np.unique(term[inside], return_inverse=True)
        impacts = np.zeros((len(own), len(members)), dtype=np.float32)
        impacts[places, np.argsort(members)[np.searchsorted(np.sort(members), row[inside])]] = impact[inside]
        highest[own, number] = impacts.max(axis=1)
        blocks.append((RETRIEVED * whole[members], members, own, impacts))
    return Index(terms, highest, blocks, [x[0] for x in items], [(word_pairs(x[1]), word_pairs(x[2])) for x in items],
                 int(lengths.max()) if items else 1,
                 {length: (np.array(sorted(found), dtype=np.uint64), [found[key] for key in sorted(found)]) for length, found in short.items()})


def share(part: np.ndarray, pairs: np.ndarray) -> float:
    return float(np.isin(part, pairs).mean()) if len(part) else 1.0


def search_short(index: Index, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, float, float, float]]:
    """As ``search``, for the short items."""
    rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    for length, (questions, items) in index.short.items():
        hashes = runs(words, length)
        places = np.flatnonzero(np.isin(hashes, questions))
        places = places[places + length <= starts[rows[places] + 1]]
        keys = rows[places] * len(questions) + np.searchsorted(questions, hashes[places])
        order = np.argsort(keys, kind="stable")
        found, first = np.unique(keys[order], return_index=True)
        for key, asked in zip(found.tolist(), np.split(places[order], first[1:])):
            row, number = divmod(key, len(questions))
            for item, answer in items[number]:
                if not len(answer) or is_answered(asked - starts[row], length, answer, words[starts[row]:starts[row + 1]]):
                    yield row, item, 1.0, 1.0, 1.0


def is_answered(asked: np.ndarray, length: int, answer: np.ndarray, text: np.ndarray) -> bool:
    """Whether the answer occurs before or after one of the places where the question is asked."""
    answered = np.flatnonzero(runs(text, len(answer)) == runs(answer, len(answer))[0])
    return len(answered) > 0 and bool(answered[0] + len(answer) <= asked[-1] or answered[-1] >= asked[0] + length)


def search(index: Index, texts: pa.Array) -> list[tuple[int, int, float, float, float]]:
    """(row of the text, item id, share of the item's own score, question and answer overlap) of every leak."""
    words, starts = word_hashes(texts)
    short = list(search_short(index, words, starts))
    if not index.blocks or not len(words):
        return short
    step = index.longest + 1
    rows = np.repeat(np.arange(len(texts)), np.diff(starts))
    parts = np.diff(starts) // step + 1
    first_part = np.concatenate([[0], np.cumsum(parts)])
    part = first_part[rows] + (np.arange(len(words)) - starts[rows]) // step
    term = np.searchsorted(index.terms, words).clip(max=len(index.terms) - 1)
    known = index.terms[term] == words
    keys = np.unique(part[known] * len(index.terms) + term[known])
    part, term = keys // len(index.terms), keys % len(index.terms)
    bounds = np.zeros((first_part[-1] + 1, len(index.blocks)), dtype=np.float32)
    if len(part):
        filled, places = np.unique(part, return_index=True)
        bounds[filled] = np.add.reduceat(index.highest[term], places, axis=0)
    least = np.array([block[0].min() for block in index.blocks], dtype=np.float32)
    begins = np.searchsorted(part, np.arange(first_part[-1] + 2))
    best: dict[tuple[int, int], tuple] = {}
    open_blocks = bounds[:-1] + bounds[1:] >= least
    for number in np.flatnonzero(open_blocks.any(axis=0)).tolist():
        thresholds, members, own, impacts = index.blocks[number]
        passages = np.flatnonzero(open_blocks[:, number])
        document = np.searchsorted(first_part, passages, side="right") - 1
        last = np.minimum(passages + 2, first_part[document + 1])
        for at, place, score in retrieve(term, begins[passages], begins[last], own, impacts, thresholds):
            row, item = int(document[at]), int(members[place])
            start = starts[row] + (passages[at] - first_part[row]) * step
            passage = words[start:min(start + 2 * step, starts[row + 1])]
            held = np.concatenate([passage, word_pairs(passage)])
            overlaps = tuple(share(x, held) for x in index.pairs[item])
            if overlaps[0] >= QUESTION_OVERLAP and overlaps[1] >= ANSWER_OVERLAP:
                hit = (float(score / thresholds[place] * RETRIEVED), *overlaps)
                best[row, item] = max(hit, best.get((row, item), hit))
    return short + [(row, index.ids[item], *hit) for (row, item), hit in sorted(best.items())]


def retrieve(term: np.ndarray, begins: np.ndarray, ends: np.ndarray, own: np.ndarray, impacts: np.ndarray,
             thresholds: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """(passage, place in the block, score) above the thresholds; passage i holds the terms begins[i] to ends[i]."""
    sizes = ends - begins
    passage = np.repeat(np.arange(len(sizes)), sizes)
    found = term[np.arange(len(passage)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begins[passage]]
    place = np.searchsorted(own, found).clip(max=len(own) - 1)
    here = own[place] == found
    keys = np.unique(passage[here] * len(own) + place[here])
    if len(keys):
        filled, first = np.unique(keys // len(own), return_index=True)
        scores = np.add.reduceat(impacts[keys % len(own)], first, axis=0)
        for at, place in np.argwhere(scores >= thresholds - 1e-3).tolist():
            yield int(filled[at]), place, scores[at, place]


def indexes(items: DataFrame) -> Iterator[Index]:
    """Indexes of at most INDEX_ITEMS items each (item_id, text and, if there is one, answer)."""
    answer = F.col("answer") if "answer" in items.columns else F.lit(None).cast("string")
    ids, texts, answers = [], [], []
    for item in items.select("item_id", plain_words(F.coalesce("text", F.lit(""))).alias("text"), plain_words(answer).alias("answer")).toLocalIterator():
        ids.append(item.item_id)
        texts.append(item.text)
        answers.append(item.answer)
        if len(ids) == INDEX_ITEMS:
            yield build_index(ids, texts, answers)
            ids, texts, answers = [], [], []
    if ids:
        yield build_index(ids, texts, answers)


def benchmark_leaks(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """One row per document and benchmark item in it: doc_id, item_id, score, question_overlap, answer_overlap.

    ``score`` is the passage's BM25 score as a share of the item's own. Null and empty texts hold no items. More
    than INDEX_ITEMS items are searched index by index, so that what is broadcast stays bounded.
    """
    result = None
    for index in indexes(items):
        shared = docs.sparkSession.sparkContext.broadcast(tuple(index))

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in (batch.slice(*place) for place in slices(batch.column("text"))):
                    hits = search(Index(*shared.value), part.column("text"))
                    rows, *columns = zip(*hits) if hits else [()] * 5
                    ids = part.column("doc_id").take(pa.array(rows, pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(columns[0], pa.int64()), *(pa.array(x, pa.float64()) for x in columns[1:])],
                        ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found = docs.select("doc_id", plain_words(F.col(text)).alias("text")).mapInArrow(
            find, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
        result = found if result is None else result.union(found)
    if result is None:
        return docs.sparkSession.createDataFrame(
            [], "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
    return result


def holds_items(spark: SparkSession, items: DataFrame, text: str = "text") -> Column:
    """Whether a text holds any benchmark item; null and empty texts hold none."""
    result = F.lit(False)
    for index in indexes(items):
        result = result | _searcher(spark, index)(plain_words(F.col(text)))
    return result


def _searcher(spark: SparkSession, index: Index):
    shared = spark.sparkContext.broadcast(tuple(index))

    @F.arrow_udf("boolean")
    def found(texts: pa.Array) -> pa.Array:
        hits = np.zeros(len(texts), dtype=bool)
        for offset, length in slices(texts):
            hits[[offset + hit[0] for hit in search(Index(*shared.value), texts.slice(offset, length))]] = True
        return pa.array(hits)

    return found


def benchmark_leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Search all documents for the benchmark's items."""
    return benchmark_leaks(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))
