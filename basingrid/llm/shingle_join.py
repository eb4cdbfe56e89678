"""Documents linked by the share of word shingles they have in common, by T-occurrence search in inverted lists.

Two sets are similar if their common shingles are at least ``percent`` of all their shingles together. So a document has
at most 100 - ``percent`` of its own shingles that a partner lacks, and if it has more shingles than that in no other
document at all, it has no partner. The join is exact:

1. Of each document the shingles with the smallest hashes are filed by these: twice as many as a partner may lack, so two
   partners have some of them in common. This gives the length of every inverted list, and leaves only documents with
   enough shared shingles. Shingles that very many documents have are found first; they
   count as the longest lists and are not filed, so that no task receives a list that grows with the corpus.
2. Partners have one of their rarest shared shingles in common. Documents connected by those form a neighbourhood. Most
   have a few documents; large ones are divided into blocks, and every two blocks are searched.
3. In a neighbourhood each document is searched for in inverted lists by DivideSkip: its short lists are merged, and
   documents that occur often enough there are looked up in the long lists by binary search. Those that reach the
   required overlap are links.

Equal sets count as one until the end. Tasks return the number of links of each document and its smallest neighbour, not
the links themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.llm.components import connected_components
from basingrid.llm.scratch import Scratch
from basingrid.llm.words import mix, shingle_sets, slices

PERCENT = 80
#: A shingle is frequent if at least one in so many different texts of some slice of the corpus has it.
FREQUENT_SHARE, FREQUENT_SHINGLES = 256, 1 << 17
PART_SHINGLES = 1 << 20
BLOCK_DOCUMENTS = 1000
#: Weight of merging against looking up, for the number of long lists.
MERGE_WEIGHT = 0.0085
LAST = np.int64(1 << 62)


def may_lack(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of its shingles a set of each size may have that a partner lacks."""
    return sizes - -(-percent * sizes // 100)


def common_at_least(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles more than ``may_lack`` are filed of each set: any two partners have the smaller of their two numbers in common."""
    lack = may_lack(sizes, percent)
    return np.minimum(np.maximum(lack, 1), sizes - lack)


def distinct_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of all texts, their offsets, a name for each text's set (0: empty) and the first text of each set."""
    shingles, offsets = shingle_sets(texts)
    names, full = np.zeros(len(texts), dtype=np.uint64), np.diff(offsets) > 0
    if full.any():
        names[full] = np.add.reduceat(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), offsets[:-1][full]) | np.uint64(1)
    first = np.unique(names, return_index=True)[1]
    return shingles, offsets, names.view(np.int64), first[names[first] != 0]


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def members(offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all values of ``rows``, and for each place the number of its row among these."""
    sizes = np.diff(offsets)[rows]
    owner = np.repeat(np.arange(len(rows)), sizes)
    return np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner] + offsets[rows][owner], owner


def described(docs: DataFrame) -> DataFrame:
    """Per document n_shingles and set_name; the first one of each slice also lists the slice's frequent shingles."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(*place) for place in slices(batch.column("text"))):
                shingles, offsets, names, first = distinct_sets(part.column("text"))
                found, counts = np.unique(shingles[members(offsets, first)[0]], return_counts=True)
                frequent = found[counts >= max(3, len(first) // FREQUENT_SHARE)].view(np.int64)
                ends = np.full(len(part) + 1, len(frequent))
                ends[0] = 0
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(names), lists(frequent, ends)],
                                                 ["doc_id", "n_shingles", "set_name", "frequent"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, set_name long, frequent array<long>")


def filed(docs: DataFrame, frequent: np.ndarray, part_bits: int, percent: int) -> DataFrame:
    """Rows (part, shingles, names, spare): the filed shingles of one hash range and the sets that have them.

    ``spare`` is the number of a set's filed shingles, frequent ones aside, that needn't be shared with a partner's rarest ones. If it
    is negative, as many frequent shingles are rare enough for that set; they have parts of their own, from 2 ** part_bits on.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(*place) for place in slices(batch.column("text"))):
                shingles, offsets, names, first = distinct_sets(part.column("text"))
                places, owner = members(offsets, first)
                sizes = np.diff(offsets)[first]
                lack, more = may_lack(sizes, percent), common_at_least(sizes, percent)
                lowest = places - offsets[first][owner] < (lack + more)[owner]
                shingles, owner = shingles[places[lowest]], owner[lowest]
                known = np.isin(shingles, shared.value)
                keys = shingles >> np.uint64(32 - part_bits)
                new = np.ones(len(keys), dtype=bool)
                new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
                plain = np.bincount(owner[new & ~known], minlength=len(first))
                spare = plain - (lack + more - common_at_least(-(-percent * sizes // 100), percent) + 1)
                before = np.cumsum(known) - known
                begins = np.searchsorted(owner, np.arange(len(first)))
                rank = before - before[begins[owner]] if len(owner) else before
                kept = np.where(known, rank < -spare[owner], new)
                keys, owner, known = keys[kept], owner[kept], known[kept]
                parts = (keys >> np.uint64(32)).astype(np.int32) + (known.astype(np.int32) << part_bits)
                order = np.argsort(parts, kind="stable")
                numbers, starts = np.unique(parts[order], return_index=True)
                ends = np.append(starts, len(order))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers), lists(keys[order].astype(np.uint32).view(np.int32), ends), lists(names[first][owner[order]], ends),
                     lists(spare[owner[order]].astype(np.int32), ends)], ["part", "shingles", "names", "spare"])

    return docs.select("text").mapInArrow(file, "part int, shingles array<int>, names array<long>, spare array<int>")


def shared_shingles(filed_rows: DataFrame, part_bits: int) -> DataFrame:
    """Rows (set_name, spare, length, shingle) for each shingle in several sets, with the length of its inverted list."""

    def count(part: pa.Table) -> pa.Table:
        shingles, names, spare = (part.column(name).combine_chunks().flatten().to_numpy() for name in ("shingles", "names", "spare"))
        number = part.column("part")[0].as_py()
        order = np.lexsort((names, shingles))
        shingles, names, spare = shingles[order], names[order], spare[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (names[1:] != names[:-1])
        shingles, names, spare = shingles[new], names[new], spare[new]
        starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
        sizes = np.diff(np.append(starts, len(shingles)))
        length = np.repeat(sizes, sizes)
        if number >> part_bits:
            length = np.full(len(shingles), LAST)
        several = length > 1
        return pa.table({"set_name": names[several], "spare": spare[several], "length": length[several],
                         "shingle": (np.int64(number) << 32) + shingles[several].view(np.uint32)})

    return filed_rows.groupBy("part").applyInArrow(count, "set_name long, spare int, length long, shingle long")


def neighbourhoods(shared: DataFrame, scratch: Scratch) -> DataFrame:
    """Columns node (a set's name) and component, for all sets that share one of their rarest shingles with another."""
    ranked = shared.groupBy("set_name", "spare").agg(F.sort_array(F.collect_list(F.struct("length", "shingle"))).alias("found"))
    rarest = F.slice("found", 1, F.size("found") - F.greatest("spare", F.lit(0)))
    rarest = scratch.store("rarest", ranked.where(F.size("found") > F.col("spare")).select("set_name", F.explode(rarest.shingle).alias("shingle")))
    lowest = rarest.groupBy("shingle").agg(F.min("set_name").alias("low"), F.max("set_name").alias("high")).where("low < high")
    edges = rarest.join(lowest.hint("merge"), "shingle").select(F.col("set_name").alias("a"), F.col("low").alias("b")).distinct()
    return connected_components(edges, scratch, "neighbourhoods")


class InvertedLists:
    """For each shingle the documents that have it, in order."""

    def __init__(self, shingles: np.ndarray, owners: np.ndarray, documents: int, kinds: int):
        self.documents = documents
        self.entries = np.sort(shingles * documents + owners)
        self.sizes = np.bincount(shingles, minlength=kinds)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def merged(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents in the lists of ``shingles``, and in how many of these each one is."""
        sizes = self.sizes[shingles]
        places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - self.starts[shingles], sizes)
        found = np.sort(self.entries[places] % self.documents, kind="stable")
        starts = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else places
        return found[starts], np.diff(np.append(starts, len(found)))

    def holds(self, shingles: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """In how many of the lists each document is."""
        wanted = shingles[:, None] * self.documents + documents
        places = np.searchsorted(self.entries, wanted).clip(max=len(self.entries) - 1)
        return (self.entries[places] == wanted).sum(axis=0)

    def partners(self, shingles: np.ndarray, size: int, sizes: np.ndarray, percent: int) -> np.ndarray:
        """The documents similar to a set of ``size`` that has ``shingles`` of those listed."""
        least = -(-percent * size // 100)
        shingles = shingles[self.sizes[shingles] > 0]
        if len(shingles) < least:
            return shingles[:0]
        shingles = shingles[np.argsort(self.sizes[shingles], kind="stable")]
        long = min(least - 1, int(least / (MERGE_WEIGHT * np.log2(1 + self.sizes[shingles[-1]]) + 1)))
        short = len(shingles) - long
        found, common = self.merged(shingles[:short])
        open_ = (common >= least - long) & (100 * sizes[found] >= percent * size) & (percent * sizes[found] <= 100 * size)
        found, common = found[open_], common[open_]
        for start in range(short, len(shingles), 32):
            if not len(found):
                break
            common = common + self.holds(shingles[start:start + 32], found)
            open_ = 100 * (common + max(len(shingles) - start - 32, 0)) >= percent * (size + sizes[found] - common - max(len(shingles) - start - 32, 0))
            found, common = found[open_], common[open_]
        return found[100 * common >= percent * (size + sizes[found] - common)]


def lowest_reached(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that each of ``count`` nodes reaches by links between ``a`` and ``b``."""
    low = np.arange(count)
    while True:
        before = low.copy()
        np.minimum.at(low, a, before[b])
        np.minimum.at(low, b, before[a])
        low = low[low]
        if (low == before).all():
            return low


def linked(block: pa.Table, percent: int) -> pa.Table:
    """Columns doc_id, n_links and low (the smallest doc_id reached) of the documents that have links inside a block.

    Documents of side 0 are searched for among those of side 1; those of side 2 among each other.
    """
    # A document given twice has the same set twice.
    block = block.take(np.unique(block.column("set_name").to_numpy(), return_index=True)[1]).sort_by("doc_id")
    ids, side, copies = (block.column(name).to_numpy() for name in ("doc_id", "side", "copies"))
    values = block.column("shingles").combine_chunks()
    offsets = np.append(0, np.cumsum([len(x) for x in values]))
    kinds, shingles = np.unique(values.flatten().to_numpy(), return_inverse=True)
    owners, sizes = np.repeat(np.arange(len(ids)), np.diff(offsets)), np.diff(offsets)
    listed = side[owners] > 0
    index = InvertedLists(shingles[listed], owners[listed], len(ids), len(kinds))
    pairs = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for row in np.flatnonzero(side != 1):
        found = index.partners(shingles[offsets[row]:offsets[row + 1]], int(sizes[row]), sizes, percent)
        found = found[found != row]
        pairs.append((np.full(len(found), row), found))
    a, b = (np.concatenate(ends) for ends in zip(*pairs))
    links = np.bincount(a, copies[b], len(ids))
    if (side == 0).any():
        links += np.bincount(b, copies[a], len(ids))
    low, has = lowest_reached(len(ids), a, b), links > 0
    return pa.table({"doc_id": ids[has], "n_links": links[has].astype(np.int64), "low": ids[low[has]]})


def blocks(classes: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Deal sets (set_name, doc_id, copies) to blocks: small neighbourhoods share one, large ones are divided and every two of their parts meet in one."""
    total = neighbours.count()
    sizes = neighbours.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("parts"))
    placed = classes.join(neighbours.join(sizes.hint("merge"), "component").withColumnRenamed("node", "set_name").hint("merge"), "set_name")
    small = placed.where("parts = 1").select(
        F.pmod(F.xxhash64("component"), F.lit(-(-total // BLOCK_DOCUMENTS) or 1)).alias("area"), F.lit(-1).cast("long").alias("i"),
        F.lit(-1).cast("long").alias("j"), F.lit(2).alias("side"), "set_name", "doc_id", "copies")
    large = placed.where("parts > 1").withColumn("own", F.pmod(F.xxhash64("doc_id"), "parts")).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
    side = F.when(F.col("own") < F.col("other"), 0).when(F.col("own") > F.col("other"), 1).otherwise(2)
    large = large.select(F.col("component").alias("area"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                         side.alias("side"), "set_name", "doc_id", "copies")
    return small.union(large)


def similar_documents(docs: DataFrame, text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest doc_id that links reach, ``n_links`` the number of other documents that are similar enough,
    copies included. Texts that are null, empty or without words link with nothing; texts of fewer than five words have one
    shingle, their whole sequence. Rows that repeat a doc_id get the same result if their texts are equal, and count as
    copies of each other; a row without doc_id has no component and is no link of others.
    """
    scratch = Scratch(docs.sparkSession, "similar-documents")
    docs = docs.select(F.col("doc_id").cast("long"), F.col(text).alias("text"))
    signed = scratch.store("signed", described(docs))
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_name").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("size"))
    classes = scratch.store("classes", classes)
    frequent = signed.select(F.explode("frequent").alias("shingle")).groupBy("shingle").count().orderBy(
        F.desc("count"), "shingle").limit(FREQUENT_SHINGLES).toArrow().column("shingle").to_numpy().view(np.uint64)
    total = classes.agg(F.sum("size")).first()[0] or 0
    part_bits = min((total // PART_SHINGLES).bit_length(), 24)
    shared = shared_shingles(filed(docs.where("doc_id is not null"), np.sort(frequent), part_bits, percent), part_bits)
    near = neighbourhoods(shared, scratch)
    placed = scratch.store("placed", blocks(classes.drop("size"), near))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(*place) for place in slices(batch.column("text"))):
                shingles, offsets, names, _ = distinct_sets(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names), lists(shingles.view(np.int64), offsets)],
                                                 ["doc_id", "set_name", "shingles"])

    # Where sets are dealt is decided before they are read, so that each is sent to its block at once. What grows with the corpus
    # is merged, not broadcast: Spark judges a table by its compressed files, and would build it in its driver's memory.
    texts = docs.join(placed.select("doc_id").hint("merge"), "doc_id", "left_semi")
    sets = texts.mapInArrow(collect, "doc_id long, set_name long, shingles array<long>")
    found = sets.join(placed.hint("merge"), ["doc_id", "set_name"]).groupBy("area", "i", "j").applyInArrow(
        lambda block: linked(block, percent), "doc_id long, n_links long, low long")
    found = scratch.store("links", found)
    parts = connected_components(found.select(F.col("doc_id").alias("a"), F.col("low").alias("b")), scratch).withColumnRenamed("node", "doc_id")
    links = found.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    classes = classes.join(parts.hint("merge"), "doc_id", "left").join(links.hint("merge"), "doc_id", "left").select(
        "set_name", F.coalesce("component", "doc_id").alias("component"), (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    scratch.drop("placed", "rarest", "neighbourhoods")
    named = F.col("doc_id").isNotNull()
    return signed.drop("frequent").join(classes.hint("merge"), "set_name", "left").select(
        "doc_id", "n_shingles", F.when(named, F.coalesce("component", "doc_id")).alias("component_id"),
        F.when(named, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"))


def similar_document_report(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that have at least four fifths of their shingles in common."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
