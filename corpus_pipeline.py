"""From raw documents to token ids: five stages, each over all documents that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basingrid.llm import bpe, decontamination, exact_duplicates, near_duplicates, quality
from basingrid.llm.scratch import Scratch


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose nearest labelled neighbours are mostly of good quality."""
    space = quality.labelled_sample(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.quality_score(spark, space) >= 0.5)


def first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    path = f"{Scratch(spark, 'digest-index').path}/index"
    return exact_duplicates.without_copies(docs, exact_duplicates.DigestIndex(spark, path))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    dropped = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return docs.where(~decontamination.holds_items(spark, spark.read.parquet(f"{folder}/benchmark.parquet")))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    encoded = bpe.round_trip(docs, bpe.default_ranks())
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", exact.alias("decodes"))


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", first_copies),
    ("near duplicates", one_of_each_group),
    ("benchmark items", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is stored before the next stage reads it."""
    scratch, docs = Scratch(spark, "corpus"), spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.store(f"stage-{number}", stage(spark, docs, folder))
        scratch.drop(f"stage-{number - 1}")
    return docs
