"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Every vector is cut into segments, for which the mean and the deviation of their components are
kept. The inner product of two vectors lies between the sum of the products of their means, less
the products of their deviations, and the same sum plus those products. Most pairs are settled by a
few wide segments; the rest are looked at in narrower ones, and only what is left is scored exactly.

Anchors and rows meet in blocks of bounded size, one task for each pair of blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.session import ensure_checkpoint_dir

# Segments of a vector on each level of the search.
SEGMENTS = (4, 16)
# Components count in steps of one 256th, as whole numbers, so that scores are exact.
SCALE = 256
# Anchors and rows that meet in one task, and pairs that a task compares at once.
ANCHOR_BLOCK = 20_000
ROW_BLOCK = 8_000
TILE_PAIRS = 2_000_000
# Of the pairs in a tile, the share below which scoring them one by one beats a matrix product.
FEW_PAIRS = 0.05
# Sums of products of whole numbers up to this bound are exact in double precision.
_EXACT = float(1 << 53)


class Summaries:
    """Means and deviations of the segments of many vectors, scaled by the root of the segments' width."""

    def __init__(self, vectors: np.ndarray, segments: int) -> None:
        bounds = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)
        width = np.diff(bounds)
        mean = np.add.reduceat(vectors, bounds[:-1], axis=1) / width
        spread = np.add.reduceat((vectors - np.repeat(mean, width, axis=1)) ** 2, bounds[:-1], axis=1)
        self.means, self.deviations = mean * np.sqrt(width), np.sqrt(spread)

    def bounds(self, other: Summaries, rows: slice) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest inner product of each vector here with each of ``rows`` there.

        A margin far above any rounding error keeps the bounds safe."""
        middle = self.means @ other.means[rows].T
        reach = self.deviations @ other.deviations[rows].T
        reach += 1e-9 * (np.abs(middle) + reach) + 1e-6
        return middle - reach, middle + reach


def _products(anchors: np.ndarray, rows: np.ndarray, a: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Exact inner products of the pairs (a, r)."""
    largest = np.sqrt((anchors ** 2).sum(1).max(initial=0) * (rows ** 2).sum(1).max(initial=0))
    if largest >= _EXACT / 2:  # too large for doubles: 64-bit whole numbers
        return (anchors[a].astype(np.int64) * rows[r].astype(np.int64)).sum(1)
    if len(a) < FEW_PAIRS * len(anchors) * len(rows):
        return np.einsum("ij,ij->i", anchors[a], rows[r]).astype(np.int64)
    return (anchors @ rows.T)[a, r].astype(np.int64)


def _first(group: np.ndarray, score: np.ndarray, place: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` entries of each group by falling score, ties by place."""
    order = np.lexsort((place, -score, group))
    starts = np.flatnonzero(np.r_[True, group[order][1:] != group[order][:-1]]) if len(order) else np.zeros(0, int)
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < k]


@dataclass
class Side:
    """Vectors of whole numbers with their labels and ids."""

    vectors: np.ndarray
    labels: np.ndarray
    ids: np.ndarray


def search(anchors: Side, rows: Side, same_label: bool, low: np.ndarray, high: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor the ``k`` largest scores from ``low`` to ``high`` among rows of its label, or of others.

    Returns anchor numbers, row numbers and scores; equal scores go to the row that comes first.
    """
    levels = [(Summaries(anchors.vectors, n), Summaries(rows.vectors, n)) for n in SEGMENTS if n < anchors.vectors.shape[1]]
    best = (np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.int64))
    floor, tile = low.copy(), max(1, TILE_PAIRS // max(1, len(anchors.ids)))
    for at in range(0, len(rows.ids), tile):
        part = slice(at, min(at + tile, len(rows.ids)))
        open_ = (anchors.labels[:, None] == rows.labels[part]) == same_label
        open_ &= anchors.ids[:, None] != rows.ids[part]
        for ours, theirs in levels:
            if not open_.any():
                break
            least, most = ours.bounds(theirs, part)
            open_ &= (most >= floor[:, None]) & (least <= high[:, None])
        a, r = np.nonzero(open_)
        score = _products(anchors.vectors, rows.vectors[part], a, r)
        fits = (score >= floor[a]) & (score <= high[a])
        best = tuple(np.concatenate([old, new[fits]]) for old, new in zip(best, (a, r + at, score)))
        keep = _first(best[0], best[2], best[1], k)
        best = tuple(x[keep] for x in best)
        # An anchor with k results only needs rows that score at least as high as the last of them.
        full = np.bincount(best[0], minlength=len(floor)) == k
        last = np.full(len(floor), np.iinfo(np.int64).max)
        np.minimum.at(last, best[0], best[2])
        floor[full] = np.maximum(floor, last)[full]
    return best


def _best_rows(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """(anchor_id, positive_id, id, score, rank): the best ``k`` rows for each row of ``anchors``.

    Both have id, vector and label; anchors also have positive_id and the range low to high.
    """
    n_anchors, n_rows = anchors.count(), rows.count()
    parts, blocks = -(-n_anchors // ANCHOR_BLOCK) or 1, -(-n_rows // ROW_BLOCK) or 1
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    bucket = lambda count, *keys: F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")
    none = F.lit(None).cast("long")
    asked = anchors.select(F.size("vector").alias("width"), bucket(parts, "id", "positive_id").alias("part"),
                           every(blocks).alias("block"), "id", "positive_id", "label", "vector", "low", "high")
    offered = rows.select(F.size("vector").alias("width"), every(parts).alias("part"), bucket(blocks, "id").alias("block"),
                          "id", none.alias("positive_id"), "label", "vector", none.alias("low"), none.alias("high"))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id").combine_chunks()
        column = lambda name: table[name].to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        is_anchor = table["low"].is_valid().to_numpy()
        side = lambda at: Side(vectors[at], column("label")[at], column("id")[at])
        asked = table.filter(pa.array(is_anchor))
        a, r, score = search(side(is_anchor), side(~is_anchor), same_label, asked["low"].to_numpy(),
                             asked["high"].to_numpy(), k)
        return pa.table({"anchor_id": asked["id"].take(a), "positive_id": asked["positive_id"].take(a),
                         "id": column("id")[~is_anchor][r], "score": score})

    found = (asked.unionByName(offered).groupBy("width", "part", "block")
             .applyInArrow(run, "anchor_id long, positive_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Per anchor and positive the closest rows of other labels that score 30 % to 90 % of the positive.

    Scores are inner products of the vectors in whole 256ths (rounded down), larger first, ties by
    smaller id. An anchor's positives are its best ``positives`` other rows of the same label.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows without an id, a label or a vector, and those with an empty vector or a null or non-finite
    component, take no part; nor do vectors of a length of two million and more, whose scores would
    not fit 64 bits. Only vectors of equal size are compared. Repeated rows count once: of rows that
    share an id one is used. Ids and labels are whole numbers. Other columns don't matter.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = (vectors.where(F.forall(vector_col, finite) & (F.size(vector_col) > 0))
            .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                    F.transform(vector_col, lambda x: F.floor(SCALE * x.cast("double")).cast("double")).alias("vector"),
                    F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull()
                   & (F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) < float(1 << 58)))
            .dropDuplicates(["id"]).checkpoint())
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    whole = anchors.withColumns({"positive_id": F.lit(None).cast("long"), "low": F.lit(-(1 << 62)), "high": F.lit(1 << 62)})
    positive = (_best_rows(whole, rows, True, positives).where("score >= 0")
                .select(F.col("anchor_id").alias("id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
                .checkpoint())
    ranges = (anchors.join(positive, "id")
              .withColumns({"low": F.expr("(3 * positive_score + 9) div 10"), "high": F.expr("9 * positive_score div 10")}))
    return (_best_rows(ranges.drop("positive_score"), rows, False, negatives)
            .join(positive.withColumnRenamed("id", "anchor_id"), ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
