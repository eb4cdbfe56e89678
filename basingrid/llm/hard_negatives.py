"""Hard negatives for contrastive training, by threshold joins of anchors with all rows.

An anchor's positives are its nearest rows of the same label. For each positive, the hard negatives are the nearest
rows of other labels that score a little less than the positive does. All are found by the same search:

1. Anchors are taken in batches of bounded size. An inverted index lists, for each group of dimensions, the anchors
   that have to be looked up there. It leaves out an anchor's last dimensions if they can't lift any row above the
   anchor's threshold: the norm of what is left of the anchor times that of the longest row is an upper bound.
2. Every row adds up its partial scores group by group. A pair is given up as soon as its partial score and the norms of
   the remaining dimensions can't reach the threshold. What remains is scored in full.
3. Thresholds start high. They are lowered, and the rows searched again, only for anchors whose windows did not fill.
   Within a task they rise again as the windows fill.

Every pair above a threshold is found, so the result is that of comparing all anchors with all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basingrid.llm.scratch import Scratch

ANCHOR_ROWS = 10_000
GROUP_DIMENSIONS = 16
SCORED_PAIRS = 1 << 21
HELD_HITS = 1 << 18
#: Thresholds of the searches for positives, as shares of an anchor's highest possible score; the last one lets all pass.
POSITIVE_STEPS = (0.8, 0.5, 0.3, -1.0)
#: How much of a window below a positive's score is searched at first, and then.
NEGATIVE_STEPS = (0.05, 0.3, 1.0)


class Windows(NamedTuple):
    """Wanted rows: for window i those of anchor ``anchor[i]`` that score from ``low[i]`` to ``high[i]``."""

    number: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


def scaled(rows: DataFrame, scale: int = 256) -> DataFrame:
    """Columns vec_id, label and vector, each component x as floor(scale * x).

    Rows with a null label or vector, or with a null or non-finite component, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled with zeros."""
    rows, sizes = np.zeros((len(vectors), width)), pc.list_value_length(vectors).to_numpy()
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return rows


class Index:
    """An inverted index of anchors, from groups of dimensions to the anchors that must be looked up in them."""

    def __init__(self, anchors: np.ndarray, longest: float):
        self.order = np.argsort(-(anchors ** 2).sum(axis=0), kind="stable")
        self.anchors, self.longest = anchors[:, self.order], longest
        self.starts = range(0, anchors.shape[1], GROUP_DIMENSIONS)
        self.left = self.norms(self.anchors)

    def norms(self, vectors: np.ndarray) -> np.ndarray:
        """Norms of what is left of each vector from each group of dimensions on; the last column is 0."""
        squares = np.add.reduceat(vectors ** 2, self.starts, axis=1) if vectors.shape[1] else np.zeros((len(vectors), 0))
        left = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]) * (1 + 1e-9)
        return np.hstack([left, np.zeros((len(vectors), 1))])

    def pairs(self, rows: np.ndarray, wanted: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, anchor, score) of all ``wanted`` pairs that reach the anchor's threshold."""
        rows = rows[:, self.order]
        rests, partial = self.norms(rows), np.zeros(wanted.shape)
        alive = wanted & (self.left[:, 0] * self.longest >= thresholds)
        for group, start in enumerate(self.starts):
            listed = np.flatnonzero((self.left[:, group] * self.longest >= thresholds) & alive.any(axis=0))
            if not len(listed):
                break
            here = slice(start, start + GROUP_DIMENSIONS)
            partial[:, listed] += rows[:, here] @ self.anchors[listed, here].T
            rest = rests[:, group + 1, None] * self.left[listed, group + 1]
            alive[:, listed] &= partial[:, listed] + rest >= thresholds[listed]
            if 50 * np.count_nonzero(alive) < alive.size:
                break
        row, anchor = np.nonzero(alive)
        scores = np.empty(len(row))
        for start in range(0, len(row), 1 << 16):
            part = slice(start, start + (1 << 16))
            scores[part] = np.einsum("ij,ij->i", rows[row[part]], self.anchors[anchor[part]])
        found = scores >= thresholds[anchor]
        return row[found], anchor[found], scores[found]


def best(window: np.ndarray, score: np.ndarray, vec_id: np.ndarray, most: int) -> np.ndarray:
    """Places of the first ``most`` hits of each window, by falling score, then id."""
    order = np.lexsort((vec_id, -score, window))
    starts = np.flatnonzero(np.concatenate([[True], np.diff(window[order]) != 0])) if len(order) else order
    return order[np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order)))) < most]


def search(rows: DataFrame, anchors: pa.Table, windows: Windows, same_label: bool, most: int, width: int, longest: float) -> DataFrame:
    """Columns window, vec_id, score and rank: the first ``most`` rows of each window; an anchor's own id is never found."""
    ids, labels = (anchors.column(name).to_numpy() for name in ("vec_id", "label"))
    used = np.unique(windows.anchor)
    shared = rows.sparkSession.sparkContext.broadcast((
        ids[used], labels[used], matrix(anchors.column("vector").combine_chunks(), width)[used],
        tuple(windows._replace(anchor=np.searchsorted(used, windows.anchor)))))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, anchor_labels, vectors, wanted = shared.value
        wanted, index = Windows(*wanted), Index(vectors, longest)
        order = np.argsort(wanted.anchor, kind="stable")
        starts, sizes = np.searchsorted(wanted.anchor[order], np.arange(len(vectors) + 1)), np.bincount(wanted.anchor, minlength=len(vectors))
        floor, held = wanted.low.copy(), [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]

        def settled() -> None:
            """Keep the best hits of each window; full windows need no lower scores from now on."""
            window, score, vec_id = (np.concatenate(x) for x in zip(*held))
            kept = best(window, score, vec_id, most)
            window, score = window[kept], score[kept]
            held[:] = [(window, score, vec_id[kept])]
            full = np.flatnonzero(np.bincount(window, minlength=len(floor)) == most)
            least = np.full(len(floor), np.inf)
            np.minimum.at(least, window, score)
            floor[full] = np.maximum(floor[full], least[full])

        step = max(1, SCORED_PAIRS // len(vectors))
        for batch in batches:
            for part in (batch.slice(start, step) for start in range(0, len(batch), step)):
                row_ids, row_labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
                allowed = ((row_labels[:, None] == anchor_labels) == same_label) & (row_ids[:, None] != anchor_ids)
                thresholds = np.full(len(vectors), np.inf)
                np.minimum.at(thresholds, wanted.anchor, floor)
                row, anchor, score = index.pairs(matrix(part.column("vector"), width), allowed, thresholds)
                hit = np.repeat(np.arange(len(row)), sizes[anchor])
                place = np.arange(len(hit)) - np.repeat(np.cumsum(sizes[anchor]) - sizes[anchor], sizes[anchor])
                window = order[starts[anchor[hit]] + place]
                inside = (score[hit] >= floor[window]) & (score[hit] <= wanted.high[window])
                held.append((window[inside], score[hit][inside], row_ids[row[hit[inside]]]))
                if sum(len(x[0]) for x in held) > HELD_HITS + len(floor) * most:
                    settled()
        settled()
        window, score, vec_id = held[0]
        yield pa.RecordBatch.from_arrays([pa.array(wanted.number[window]), pa.array(vec_id), pa.array(score.astype(np.int64))],
                                         ["window", "vec_id", "score"])

    found = rows.mapInArrow(find, "window long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most)


def find_positives(rows: DataFrame, anchors: pa.Table, most: int, width: int, longest: float) -> pa.Table:
    """window (place of the anchor), vec_id, score and rank of the first ``most`` rows with each anchor's label."""
    norms = np.sqrt((matrix(anchors.column("vector").combine_chunks(), width) ** 2).sum(axis=1))
    still, found = np.arange(len(anchors)), []
    for share in POSITIVE_STEPS:
        low = share * norms[still] * longest if share > 0 else np.full(len(still), -np.inf)
        windows = Windows(still, still, low, np.full(len(still), np.inf))
        hits = search(rows, anchors, windows, True, most, width, longest).toArrow()
        filled = np.bincount(hits.column("window").to_numpy(), minlength=len(anchors)) == most
        done = filled if share > 0 else np.ones(len(anchors), dtype=bool)
        found.append(hits.filter(pa.array(done[hits.column("window").to_numpy()])))
        still = still[~done[still]]
        if not len(still):
            break
    return pa.concat_tables(found)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Columns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``rows`` has vec_id, label and vector (integers, see ``scaled``); ``anchors`` says which rows are anchors. Scores are inner
    products; those of vectors with squared norms up to 2 ** 53 are exact. For each anchor and each of its first ``positives``
    rows of the same label, the first ``negatives`` rows of other labels follow that score from ``percent`` of the positive's
    score to all of it; ties go to the smaller id. Windows without such a row give no rows, so an empty table gives none.
    Vectors of different lengths count as filled up with zeros. Rows that repeat an id are rows of their own, but no partners
    of an anchor with that id; of anchors that repeat an id the one with the smallest label and vector counts.
    """
    spark = rows.sparkSession
    scratch = Scratch(spark, "hard-negatives")
    output = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    stored = scratch.store("vectors", rows.select("vec_id", "label", "vector"))
    chosen = stored.where(anchors & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    chosen = scratch.store("anchors", chosen.select("vec_id", "row.label", "row.vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, longest = stored.agg(F.max(F.size("vector")), F.sqrt(F.max(squares))).first()
    batches = -(-chosen.count() // ANCHOR_ROWS)
    result = f"{scratch.path}/negatives"
    spark.createDataFrame([], output).write.parquet(result)
    for batch in range(batches if width else 0):
        part = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(batches)) == batch).toArrow()
        if not part.num_rows:
            continue
        found = find_positives(stored, part, positives, width, longest)
        place, positive, score = (found.column(name).to_numpy() for name in ("window", "vec_id", "score"))
        windows = spark.createDataFrame(pa.table({
            "window": np.arange(len(place)), "anchor_id": part.column("vec_id").to_numpy()[place], "positive_id": positive,
            "positive_score": score}))
        still = np.flatnonzero(score >= 0)
        for share in NEGATIVE_STEPS:
            if not len(still):
                break
            low = np.ceil(score[still] * (1 - share * (1 - percent / 100)) - 1e-6) if share < 1 else -(-percent * score[still] // 100)
            wanted = Windows(still, place[still], low.astype(float), score[still].astype(float))
            hits = search(stored, part, wanted, False, negatives, width, longest)
            hits = scratch.store("hits", hits.withColumn("full", F.count("*").over(Window.partitionBy("window")) == negatives))
            hits.where(F.col("full") | F.lit(share == 1)).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(
                windows, "window").select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score",
                                          "negative_score").write.mode("append").parquet(result)
            still = np.setdiff1d(still, hits.where("full and rank = 1").select("window").toArrow().column("window").to_numpy())
    scratch.drop("vectors", "anchors", "hits")
    return spark.read.schema(output).parquet(result)
