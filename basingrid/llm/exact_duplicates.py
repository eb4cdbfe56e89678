"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest, with one row per distinct text ever added and
the document that keeps it. New documents are grouped by digest first, so copies collapse before the
shuffle; a sort-merge anti-join with the index leaves the unseen digests, which are appended. The append is
one job: if it fails nothing is added, and if a delivery is added again its own rows are found and stay.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.llm.scratch import Scratch

BUCKETS = 64


def digest(text: str | Column) -> Column:
    """SHA-256 of the text with each run of ASCII white space as one space; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


class DigestIndex:
    """The index stored at ``path``; it is created there if the folder holds none."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.buckets = spark, buckets
        self.table = f"text_digests_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'""")

    def keepers(self) -> DataFrame:
        """``digest`` and ``keep_id`` of every distinct text."""
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Add rows (doc_id, digest); of new equal texts the smallest doc_id is kept."""
        firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
        unseen = firsts.join(self.keepers().select("digest").hint("merge"), "digest", "left_anti")
        unseen.repartition(self.buckets, "digest").write.insertInto(self.table)


def keep_first(docs: DataFrame, index: DigestIndex, deliveries: list[Column] | None = None, text: str = "text") -> DataFrame:
    """Add ``docs`` to the index and say for each row which document keeps its text.

    ``deliveries`` are conditions on doc_id that part the rows; they are added one after the other (default:
    all at once). Returns ``doc_id``, ``digest``, ``keep_id``, ``group_size`` (rows of ``docs`` with that
    text) and ``kept``. Rows that repeat a doc_id are the same document. A row without doc_id is kept only if
    no document with an id has its text.
    """
    scratch = Scratch(docs.sparkSession, "exact-duplicates")
    digests = scratch.store("digests", docs.select("doc_id", digest(text).alias("digest")))
    for delivery in deliveries or [F.lit(True)]:
        index.add(digests.where(delivery))
    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = scratch.store("groups", sizes.join(index.keepers().hint("merge"), "digest"))
    return digests.join(groups.hint("merge"), "digest").select(
        "doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))


def without_copies(docs: DataFrame, index: DigestIndex, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts are new to the index, one row per text; rows without doc_id all stay."""
    judged = keep_first(docs, index, text=text).where("doc_id is not null")
    dropped = judged.where("not kept").select("doc_id")
    repeated = judged.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return kept
    single = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).union(single)


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicate all documents through a new index, the lower half of the ids as a first delivery."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = ((low or 0) + (high or 0)) // 2
    halves = [F.col("doc_id") <= middle, F.coalesce(F.col("doc_id") > middle, F.lit(True))]
    index = DigestIndex(spark, f"{Scratch(spark, 'digest-index').path}/index")
    return keep_first(docs, index, halves).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
