"""Quality scores by votes of the nearest labelled documents in a latent-semantic space.

A document's terms are its words of two letters or more, and for its shape the runs of three signs, with letters,
capitals and digits each as one sign, and words that follow themselves. Weighted term counts of a bounded sample of
labelled documents give a latent space of wording and one of shape by singular value decomposition; both count
the same. The sample's vectors are broadcast; every document is projected into the
space, its cosine with all of them is computed in blocks, and its nearest neighbours vote with their labels,
weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.llm.words import slices, text_bytes, word_hashes

TERMS = 2048
DIMENSIONS = 64
NEIGHBOURS = 15
SAMPLE_ROWS = 4000
PRIOR = 0.2

#: A sign for each byte: capitals, small letters, digits, bytes of non-ASCII letters, white space, else its own.
_SIGN = np.arange(256, dtype=np.uint32)
_SIGN[65:91], _SIGN[97:123], _SIGN[48:58], _SIGN[128:], _SIGN[[9, 10, 11, 12, 13]] = 65, 97, 48, 97, 32


#: Columns of the shape and of the wording among a text's terms.
PARTS = slice(0, TERMS), slice(TERMS, 2 * TERMS)
_LETTERS = np.sort(word_hashes(pa.array([chr(sign) for sign in range(33, 127)]))[0])


class Space(NamedTuple):
    """Term weights, axes, and the vectors and labels of the labelled sample."""

    weights: np.ndarray
    axes: tuple[np.ndarray, ...]
    vectors: np.ndarray
    labels: np.ndarray


def term_counts(texts: pa.Array) -> np.ndarray:
    """Damped counts of each text's terms, one row a text; null and empty texts have only zeros."""
    data, offsets = text_bytes(texts)
    signs = _SIGN[data]
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    runs = (signs[:-2] * np.uint32(0x9E3779B1) ^ signs[1:-1] * np.uint32(0x85EBCA77) ^ signs[2:] * np.uint32(0xC2B2AE3D))
    terms = (runs * np.uint32(0x27D4EB2F) >> np.uint32(21)).astype(np.int64)
    inside = rows[:-2] == rows[2:]
    counts = np.bincount(rows[:-2][inside] * TERMS + terms[inside], minlength=len(texts) * TERMS)
    counts = counts[:len(texts) * TERMS].reshape(-1, TERMS).astype(np.float32)
    words, starts = word_hashes(texts)
    same = np.concatenate([[0], np.cumsum(words[1:] == words[:-1])]) if len(words) else np.zeros(1, dtype=np.int64)
    ends = np.clip(starts - 1, 0, None)
    counts[:, 0] += 10 * (same[ends[1:]] - same[np.minimum(starts[:-1], len(same) - 1)]).clip(0)
    long = _LETTERS[np.searchsorted(_LETTERS, words).clip(max=len(_LETTERS) - 1)] != words
    places = np.repeat(np.arange(len(texts)), np.diff(starts))[long] * TERMS + (words[long] % np.uint64(TERMS)).astype(np.int64)
    wording = np.bincount(places, minlength=len(texts) * TERMS).reshape(-1, TERMS).astype(np.float32)
    return np.hstack([np.sqrt(part / np.maximum(part.sum(axis=1, keepdims=True), 1)) for part in (counts, wording)])


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def project(weighted: np.ndarray, axes: tuple[np.ndarray, ...]) -> np.ndarray:
    return unit(np.hstack([unit(unit(weighted[:, part]) @ own) for part, own in zip(PARTS, axes)]))


def sparse(counts: np.ndarray) -> tuple[pa.ListArray, pa.ListArray]:
    """Per row the places and values of the terms that are not zero."""
    rows, terms = np.nonzero(counts)
    ends = pa.array(np.searchsorted(rows, np.arange(len(counts) + 1)), pa.int32())
    return tuple(pa.ListArray.from_arrays(ends, pa.array(x)) for x in (terms.astype(np.int16), counts[rows, terms]))


def dense(terms: pa.ListArray, counts: pa.ListArray) -> np.ndarray:
    """The opposite of ``sparse``."""
    rows = np.zeros((len(terms), 2 * TERMS), dtype=np.float32)
    places = np.repeat(np.arange(len(terms)), pc.list_value_length(terms).to_numpy())
    rows[places, terms.flatten().to_numpy()] = counts.flatten().to_numpy()
    return rows


def fit(terms: pa.ListArray, counts: pa.ListArray, labels: np.ndarray, block: int = 256) -> Space:
    """The latent space of a labelled sample (at least one row); only ``block`` rows at a time are held with all their terms."""
    found = np.bincount(terms.flatten().to_numpy(), minlength=2 * TERMS)
    weights = np.log((1 + len(terms)) / (1 + found)).astype(np.float32) + 1
    blocks = range(0, len(terms), block)
    weighted = lambda start: dense(terms.slice(start, block), counts.slice(start, block)) * weights
    axes = []
    for part in PARTS:
        products = np.zeros((TERMS, TERMS), dtype=np.float32)
        for start in blocks:
            rows = unit(weighted(start)[:, part])
            products += rows.T @ rows
        axes.append(np.ascontiguousarray(np.linalg.eigh(products)[1][:, :-DIMENSIONS - 1:-1], dtype=np.float32))
    vectors = np.vstack([project(weighted(start), tuple(axes)) for start in blocks])
    return Space(weights, tuple(axes), vectors, labels.astype(np.float32))


def votes(space: Space, counts: np.ndarray, block: int = 512) -> np.ndarray:
    """The similarity-weighted share of label 1 among each row's nearest sample vectors.

    The sample's mean has a small vote too. It decides for rows without terms or without similar neighbours.
    """
    mean, nearest = space.labels.mean(), min(NEIGHBOURS, len(space.labels))
    vectors, scores = project(counts * space.weights, space.axes), np.empty(len(counts))
    for start in range(0, len(counts), block):
        cosines = vectors[start:start + block] @ space.vectors.T
        best = np.argpartition(-cosines, nearest - 1, axis=1)[:, :nearest]
        weight = np.take_along_axis(cosines, best, axis=1).clip(0) ** 8
        scores[start:start + block] = ((weight * space.labels[best]).sum(axis=1) + PRIOR * mean) / (weight.sum(axis=1) + PRIOR)
    return scores.clip(0, 1)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, text: str = "text") -> Space | None:
    """Fit the space on at most ``rows`` labelled documents, chosen by a hash of their ids; None without labels."""
    chosen = labels.where("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(*place) for place in slices(batch.column("text"), most_rows=500)):
                found = sparse(term_counts(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), *found],
                                                 ["doc_id", "quality", "terms", "counts"])

    texts = docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = texts.mapInArrow(count, "doc_id long, quality int, terms array<short>, counts array<float>").toArrow().sort_by("doc_id")
    if not sample.num_rows:
        return None
    return fit(*(sample.column(name).combine_chunks() for name in ("terms", "counts")), sample.column("quality").to_numpy())


def quality_score(spark: SparkSession, space: Space | None, text: str = "text") -> Column:
    """The quality of a text from 0 to 1; without a fitted space every text scores 0.5.

    Null, empty and very short texts get the score that the sample gives to what terms they have, or its mean.
    """
    if space is None:
        return F.lit(0.5)
    shared = spark.sparkContext.broadcast(tuple(space))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        fitted = Space(*shared.value)
        parts = [votes(fitted, term_counts(texts.slice(*place))) for place in slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.empty(0), pa.float64())

    return score(F.col(text))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a third of the ids is held out from the labels, to measure the scores on."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    space = labelled_sample(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(spark, space).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
