"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard similarity.

1. One permutation scatters a document's word shingles over a circle, a second one ranks the places of the
   circle. Coordinate k of the signature is the lowest rank among the shingles' places moved on by k. The
   ranks for all k stand side by side, so a shingle costs one lookup for the whole signature.
2. Documents with equal shingle sets are one class from here on. Classes that agree in a band of
   coordinates share a bucket.
3. In each bucket one leader is compared with all other members, by the exact similarity of the full sets, and
   links join whole groups. Buckets of a group of copies have different leaders, so nearly all of it is joined here,
   at one comparison a copy and bucket.
4. Where a bucket still holds several groups, all members outside its largest group are compared with all members,
   in blocks, first by bit maps of their sets: each bit in which these differ stands for at least one shingle that only
   one document has. This bounds the similarity from above, and only pairs within the bound have their full sets
   compared. So every pair in a bucket is either connected or has been compared.

With 5 rows a band and 40 bands, two documents of similarity 0.75 share a bucket with a probability of
0.99998, more similar ones with a higher one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.llm.components import connected_components
from basingrid.llm.scratch import Scratch
from basingrid.llm.words import mix, shingle_sets, slices

ROWS, BANDS = 5, 40
PLACES_LOG2 = 20
SIMILARITY_PERCENT = 75
MARK_WORDS = 32
BLOCK_ROWS = 256


@lru_cache(maxsize=1)
def circle(width: int) -> np.ndarray:
    """Row p holds the ranks of the places p to p + width - 1 of the circle."""
    ranks = np.random.default_rng(20_240).permutation(1 << PLACES_LOG2).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:width - 1]]), width)


def band_keys(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band (columns) of each shingle set (rows; none may be empty)."""
    places = (mix(shingles) >> np.uint64(64 - PLACES_LOG2)).astype(np.int64)
    ranks, width = circle(ROWS * BANDS), ROWS * BANDS
    signatures = np.empty((len(offsets) - 1, width), dtype=np.uint32)
    for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        signatures[row] = np.min([ranks[places[at:min(at + 4096, end)]].min(axis=0) for at in range(start, end, 4096)], axis=0)
    bands = signatures.reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.zeros(bands.shape[:2], dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, row])
    return keys


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def signatures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per document: ``n_shingles``, ``set_key`` (128 bits that name its shingle set) and ``bands``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(*part) for part in slices(whole.column("text"))):
                shingles, offsets = shingle_sets(batch.column("text"))
                sizes = np.diff(offsets)
                full = sizes > 0
                keys = np.zeros((len(sizes), 2), dtype=np.uint64)
                bands = np.empty((0, BANDS), dtype=np.uint64)
                if full.any():
                    starts = offsets[:-1][full]
                    for side, salt in enumerate((0x5851F42D4C957F2D, 0x14057B7EF767814F)):
                        keys[full, side] = np.add.reduceat(mix(shingles ^ np.uint64(salt)), starts)
                    bands = band_keys(shingles, np.append(starts, len(shingles)))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array(sizes),
                    pa.array([key.tobytes() for key in keys], pa.binary()),
                    _lists(bands.ravel(), np.concatenate([[0], np.cumsum(full * BANDS)]))],
                    ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def marks(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A bit map of each set, as MARK_WORDS 64-bit integers: bit ``shingle % (64 * MARK_WORDS)`` is set for each shingle."""
    bits = np.zeros((len(offsets) - 1, 64 * MARK_WORDS), dtype=bool)
    bits[np.repeat(np.arange(len(bits)), np.diff(offsets)), shingles % np.uint64(64 * MARK_WORDS)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def full_sets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per document, its whole set of shingle hashes and the set's bit map."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(*part) for part in slices(whole.column("text"))):
                sets = shingle_sets(batch.column("text"))
                maps = _lists(marks(*sets).ravel(), np.arange(len(batch) + 1) * MARK_WORDS)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(*sets), maps], ["doc_id", "shingles", "marks"])

    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(
        collect, "doc_id long, shingles array<long>, marks array<long>")


def similar(common, sizes):
    """Whether two sets with ``common`` members in common and ``sizes`` in sum are similar enough."""
    return 100 * common >= SIMILARITY_PERCENT * (sizes - common)


def links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    both = pairs.join(right, "b").join(left, "a")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(similar(common, F.size("set_a") + F.size("set_b"))).select("a", "b")


def open_buckets(members: DataFrame) -> DataFrame:
    """The buckets whose documents are not all connected, with their ``rows``, the largest group (``main``) and its rows (``most``)."""
    groups = members.groupBy("bucket", "part").agg(F.count("*").alias("rows"))
    return groups.groupBy("bucket").agg(F.sum("rows").alias("rows"), F.max(F.struct("rows", "part")).alias("main")).select(
        "bucket", "rows", "main.part", F.col("main.rows").alias("most")).where("most < rows").withColumnRenamed("part", "main")


def pairs_in_bound(block: pa.Table) -> pa.Table:
    """Pairs of an outer row and any row of another part whose bit maps allow that they are similar enough."""
    ids, parts, sizes, outer = (block.column(name).to_numpy() for name in ("doc_id", "part", "size", "outer"))
    maps = block.column("marks").combine_chunks().flatten().to_numpy().reshape(len(ids), MARK_WORDS)
    bits = np.unpackbits(maps.view(np.uint8), axis=1).astype(np.float32)
    left, right, filled = np.flatnonzero(outer), np.flatnonzero(~outer), bits.sum(axis=1)
    differing = filled[left, None] + filled[right] - 2 * bits[left] @ bits[right].T
    both = sizes[left, None] + sizes[right]
    a, b = np.nonzero(similar((both - differing) / 2, both) & (parts[left, None] != parts[right]))
    ends = ids[left[a]], ids[right[b]]
    return pa.table({"a": np.minimum(*ends), "b": np.maximum(*ends)})


def remaining_pairs(members: DataFrame, buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) in open buckets that are not connected yet and may be similar enough."""
    rows = members.join(buckets, "bucket").join(sets.select("doc_id", "marks"), "doc_id")
    outer_blocks, blocks = (F.ceil(count / BLOCK_ROWS) for count in (F.col("rows") - F.col("most"), F.col("rows")))
    columns = ["bucket", "doc_id", "part", "size", "marks"]
    outer = rows.where("part <> main").select(
        *columns, F.lit(True).alias("outer"), F.pmod(F.xxhash64("doc_id"), outer_blocks).alias("i"),
        F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("j"))
    every = rows.select(
        *columns, F.lit(False).alias("outer"), F.explode(F.sequence(F.lit(0).cast("long"), outer_blocks - 1)).alias("i"),
        F.pmod(F.xxhash64("doc_id"), blocks).alias("j"))
    return outer.union(every).groupBy("bucket", "i", "j").applyInArrow(pairs_in_bound, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest doc_id that links reach, and the row with that id is the one kept.
    Texts that are null, empty or without words link with nothing and are kept. Rows that repeat a doc_id
    with the same text get the same result; a row without doc_id is kept and has no component.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    signed = scratch.store("signatures", signatures(docs, text))
    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    classes = scratch.store("classes", classes.where("doc_id is not null"))
    filed = signed.join(classes.select("doc_id"), "doc_id", "left_semi").select(
        "doc_id", F.col("n_shingles").alias("size"), F.explode("bands").alias("bucket"))
    shared = filed.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    members = scratch.store("members", filed.join(shared.select("bucket"), "bucket", "left_semi").distinct())
    sets = scratch.store("sets", full_sets(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), text)
                         .dropDuplicates(["doc_id"]))
    leaders = members.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("bucket", "doc_id").alias("turn"), "doc_id", "size")).alias("leader"))
    led = members.join(leaders, "bucket").where(
        (F.col("doc_id") != F.col("leader.doc_id")) & similar(F.least("size", "leader.size"), F.col("size") + F.col("leader.size")))
    pairs = led.select(F.least("doc_id", "leader.doc_id").alias("a"), F.greatest("doc_id", "leader.doc_id").alias("b")).distinct()
    found = links(scratch.store("pairs", pairs), sets)
    parts = connected_components(found, scratch, "groups").withColumnsRenamed({"node": "doc_id", "component": "part"})
    members = scratch.store("grouped", members.join(parts, "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id")))
    pairs = scratch.store("pairs", remaining_pairs(members, open_buckets(members), sets))
    found = links(pairs, sets).union(parts)
    parts = connected_components(found, scratch).withColumnRenamed("node", "doc_id")
    scratch.drop("sets", "members", "grouped", "pairs", "groups")
    classes = classes.join(parts, "doc_id", "left")
    classes = classes.select("set_key", F.coalesce("component", "doc_id").alias("component"))
    result = signed.drop("bands").join(classes.hint("merge"), "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by near-duplicate links and mark the one of each group to keep."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
