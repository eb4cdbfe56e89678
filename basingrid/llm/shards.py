"""Shards of near-equal size by histogram sort.

Documents are ordered by a hash of their text, then by a hash of their id: shards are well mixed, and equal
texts lie side by side. The borders between shards are found without sorting. Each round counts the exact
bytes between evenly spaced keys, at first over all keys and then only inside the steps where a border must
lie, until every border is close enough to its target. Then the rows are exchanged once, into pieces of each
shard that are small enough for one task, and numbered there; the pieces' counts give each piece its first slot.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basingrid.llm.scratch import Scratch

#: Pieces in which a shard's rows are numbered: one for so many bytes, and so many at least.
PIECE_BYTES, LEAST_PIECES = 64 << 20, 16
TOLERANCE = 0.005
KEY_BITS, ROUND_BITS = 60, 12


def find_borders(rows: DataFrame, key: str, targets: dict[int, float], tolerance: float) -> dict[int, tuple[int, int]]:
    """For each border, a value of ``key`` and the bytes of all rows below that value, near the border's target.

    A border farther from its target than ``tolerance`` lies inside rows of one key. Per round, the driver
    receives at most 2 ** ROUND_BITS sums for each border still open.
    """
    found: dict[int, tuple[int, int]] = {}
    steps = {0: (0, targets)}
    for shift in range(KEY_BITS - ROUND_BITS, -1, -ROUND_BITS):
        inside = rows.where(F.shiftright(key, shift + ROUND_BITS).isin(list(steps))) if shift + ROUND_BITS < KEY_BITS else rows
        sizes = inside.groupBy(F.shiftright(key, shift).alias("step")).agg(F.sum("size"), F.count("*")).collect()
        following = {}
        below = {parent: start for parent, (start, _) in steps.items()}
        for step, size, count in sorted(sizes):
            parent = step >> ROUND_BITS
            start = below[parent]
            below[parent] = end = start + size
            for border, target in steps[parent][1].items():
                if not start <= target < end:
                    continue
                if min(target - start, end - target) <= tolerance or count == 1:
                    found[border] = (step << shift, start) if target - start <= end - target else ((step + 1) << shift, end)
                elif shift == 0:
                    found[border] = (step, start)
                else:
                    following.setdefault(step, (start, {}))[1][border] = target
        steps = following
        if not steps:
            break
    return found


def balanced_borders(rows: DataFrame, parts: int, tolerance: float) -> list[tuple[int, int]]:
    """The keys (text_key, row_key) at which parts 1, 2, ... begin; ``rows`` also has a ``size``.

    Equal texts are parted only where a border would otherwise miss its target by more than ``tolerance`` bytes.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    targets = {border: total * border / parts for border in range(1, parts)} if total else {}
    borders = {}
    groups: dict[int, tuple[int, dict[int, float]]] = {}
    for border, (key, below) in find_borders(rows, "text_key", targets, tolerance).items():
        borders[border] = (key, 0)
        if targets[border] - below > tolerance:
            groups.setdefault(key, (below, {}))[1][border] = targets[border] - below
    for key, (_, inner) in groups.items():
        for border, (row_key, _) in find_borders(rows.where(F.col("text_key") == key), "row_key", inner, tolerance).items():
            borders[border] = (key, row_key)
    return sorted(borders.values())


def shard_by_bytes(docs: DataFrame, shards: int, text: str = "text", tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 1), ``shard`` and ``slot`` (from 0 in each shard) to every row.

    Shard sizes differ from their mean by about ``tolerance`` of it or by one document. Null texts count as
    empty. Columns of ``docs`` with one of the three names are replaced. No rows give no rows.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    value = F.coalesce(F.col(text), F.lit(""))
    # The documents' own columns are kept apart, so that none of them can clash with those used here.
    own = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name not in ("size", "shard", "slot")))
    keyed = docs.select(own.alias("own"), (F.octet_length(value) + F.lit(1).cast("long")).alias("size"),
                        F.shiftrightunsigned(F.xxhash64(value), 64 - KEY_BITS).alias("text_key"),
                        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - KEY_BITS).alias("row_key"))
    counted = scratch.store("keys", keyed.select("text_key", "row_key", "size"))
    mean = (counted.agg(F.sum("size")).first()[0] or 0) / shards
    borders = balanced_borders(counted, shards, tolerance * mean)
    pieces = max(LEAST_PIECES, int(mean // PIECE_BYTES))

    top = KEY_BITS - ROUND_BITS
    steps = [(step, bisect_left(borders, (step << top, 0)), borders[bisect_left(borders, (step << top, 0)):
              bisect_left(borders, ((step + 1) << top, 0))]) for step in range(1 << ROUND_BITS)]
    steps = docs.sparkSession.createDataFrame(steps, "step long, first int, cuts array<struct<text_key: long, row_key: long>>")

    def placed(rows: DataFrame) -> DataFrame:
        """Add the shard, which is the number of borders at or below the row's key, and a piece of it."""
        passed = F.filter("cuts", lambda cut: cut <= F.struct("text_key", "row_key"))
        rows = rows.withColumn("step", F.shiftright("text_key", top)).join(F.broadcast(steps), "step")
        piece = F.pmod(F.xxhash64("text_key", "row_key"), F.lit(pieces))
        return rows.withColumns({"shard": (F.col("first") + F.size(passed)).cast("int"), "piece": piece}).drop("step", "first", "cuts")

    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed(counted).groupBy("shard", "piece").count().select(
        "shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("shard", "piece").orderBy("text_key", "row_key")
    numbered = placed(keyed).withColumn("place", F.row_number().over(order) - 1)
    return numbered.join(starts, ["shard", "piece"]).select("own.*", "size", "shard", (F.col("before") + F.col("place")).alias("slot"))


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write the documents as Parquet, one folder a shard, each file sorted by slot."""
    sharded = shard_by_bytes(docs, shards)
    sharded.repartition(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into eight shards of near-equal bytes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shard_by_bytes(docs, 8).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                          F.lit(None).cast("int").alias("grown_shard"))
