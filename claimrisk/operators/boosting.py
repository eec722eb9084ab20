"""Squared-error gradient boosting over a distributed table.

Training rows are cut into blocks of feature bins once. Every level of a tree is then one pass: each
task adds up residuals and counts per node and bin, the sums are merged by feature, and every merging
task returns the best split of each node among its features. What travels between tasks is the size of
the bins, never of the rows, and the driver only sees splits. Several ensembles, such as the folds and
depths of a cross-validation, grow side by side in the same passes.

Features with few bins share a column of codes, one for each combination of their bins. That makes
far fewer columns to add up, and the sums of each feature follow from those of the combinations.

Trees follow the usual second-order rules: splits are rated and leaves are shrunk with an L2
penalty, each tree draws its columns once, and its rows by a hash of their id, so a fit doesn't
depend on how the table is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Predictions kept with the rows are brought up to date after so many trees.
REFRESH_TREES = 4
# Features of whole numbers with at most this range get one bin per number, others this many quantiles.
WHOLE_RANGE = 1024
QUANTILES = 256
# Most codes of a column that several features share.
SHARED_CODES = 512
# Rows that keep one task busy; smaller tables use fewer tasks, because each pass is short.
ROWS_PER_TASK = 50_000
# Most tasks per core. Rows are read block by block, so larger tables need no more tasks, only longer ones.
TASKS_PER_CORE = 2
# Features are merged in so many parts, each in a task of its own.
MERGED_PARTS = 8


@dataclass(frozen=True)
class BoostedSettings:
    """Settings of one ensemble. Rows of the fold ``leave_out`` take no part in its fit."""

    trees: int = 100
    depth: int = 5
    rate: float = 0.1
    row_share: float = 0.8
    column_share: float = 0.8
    l2: float = 1.0
    seed: int = 42
    leave_out: int | None = None


@dataclass
class BoostedModel:
    """Complete binary trees of one depth, stored level by level, with the learning rate in their leaves.

    A row goes right where its feature exceeds the threshold. A node that was not worth splitting has
    an infinite threshold. ``gains`` is what each split took off the penalised squared error."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    gains: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray, trees: int | None = None) -> np.ndarray:
        """Predictions of the whole ensemble, or of its first ``trees``."""
        out, all_ = np.full(len(rows), self.start), np.arange(len(rows))
        for features, thresholds, leaves in zip(self.features[:trees], self.thresholds, self.leaves):
            out += leaves[_descend(features, lambda node, f: rows[all_, f] > thresholds[node], len(rows), len(leaves))]
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with the prediction of its vector ``features`` as pred_log."""

        @F.arrow_udf("double")
        def predicted(features: pa.Array) -> pa.Array:
            return pa.array(self.predict(features.flatten().to_numpy().reshape(len(features), -1)))

        return df.withColumn("pred_log", predicted(vector_to_array("features")))

    def first(self, trees: int) -> BoostedModel:
        return BoostedModel(self.start, *(x[:trees] for x in (self.features, self.thresholds, self.gains, self.leaves)))

    def importances(self, n_features: int) -> np.ndarray:
        """Each feature's share of the total gain."""
        total = np.bincount(self.features.ravel(), self.gains.ravel(), n_features)
        return total / (total.sum() or 1.0)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per tree."""
        rows = [(i, self.start, *(x.tolist() for x in tree)) for i, tree in enumerate(
            zip(self.features, self.thresholds, self.gains, self.leaves), start=1)]
        spark.createDataFrame(rows, "tree int, start double, features array<int>, thresholds array<double>, "
                                    "gains array<double>, leaves array<double>").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        rows = spark.read.parquet(path).orderBy("tree").collect()
        return cls(rows[0]["start"], *(np.array([r[c] for r in rows]) for c in ("features", "thresholds", "gains", "leaves")))


def held_out_predictions(columns: Sequence[tuple[Sequence[BoostedModel], int]]):
    """A function of (features, fold) that gives an array with one prediction per entry of ``columns``.

    An entry holds one model per fold, each fitted without it, and the number of trees to use."""

    @F.arrow_udf("array<double>")
    def predicted(features: pa.Array, fold: pa.Array) -> pa.Array:
        rows, folds = features.flatten().to_numpy().reshape(len(features), -1), fold.to_numpy()
        out = np.zeros((len(rows), len(columns)))
        for i, (models, trees) in enumerate(columns):
            for f, model in enumerate(models):
                out[folds == f, i] = model.predict(rows[folds == f], trees)
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * len(columns), pa.array(out.ravel()))

    return predicted


def _descend(features: np.ndarray, goes_right, n: int, width: int) -> np.ndarray:
    """The place of each of ``n`` rows among the ``width`` nodes of a level, from the nodes above."""
    node, first = np.zeros(n, np.int64), 0
    while first + 1 < width:
        node = 2 * node + 1 + goes_right(node, features[node])
        first = 2 * first + 1
    return node - first


@dataclass
class _Layout:
    """Bins of all features, numbered through, and the columns of codes that hold them."""

    offsets: np.ndarray  # the first bin of each feature, and the end
    column: np.ndarray  # the column of each feature
    stride: np.ndarray  # what its bins are multiplied by there
    codes: list[int]  # the number of codes of each column
    bins: np.ndarray  # (feature, code of its column) -> bin

    @classmethod
    def of(cls, widths: np.ndarray) -> _Layout:
        """From the number of bins of each feature."""
        column, stride, codes = np.zeros(len(widths), np.int64), np.ones(len(widths), np.int64), []
        for f in np.argsort(widths, kind="stable"):
            if codes and codes[-1] * widths[f] <= SHARED_CODES:
                stride[f] = codes[-1]
                codes[-1] *= int(widths[f])
            else:
                codes.append(int(widths[f]))
            column[f] = len(codes) - 1
        offsets = np.concatenate([[0], np.cumsum(widths)]).astype(np.int64)
        every = np.arange(max(codes, default=0))
        bins = every // stride[:, None] % np.maximum(widths, 1)[:, None] + offsets[:-1, None]
        return cls(offsets, column, stride, codes, bins.astype(np.int32))

    def encode(self, rows: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(rows), len(self.codes)), np.uint16 if max(self.codes, default=0) <= 1 << 16 else np.uint32)
        for f, cut in enumerate(cuts):
            out[:, self.column[f]] += (np.searchsorted(cut, rows[:, f]) * self.stride[f]).astype(out.dtype)
        return out

    def by_bin(self, sums: list[np.ndarray]) -> np.ndarray:
        """Sums of (node, code) per column as sums of (node, bin)."""
        width = np.diff(self.offsets)
        return np.concatenate([sums[c].reshape(len(sums[c]), -1, width[f], self.stride[f]).sum((1, 3))
                               for f, c in enumerate(self.column)], 1)


@dataclass
class _Growing:
    """A tree being grown, over feature bins."""

    columns: np.ndarray
    features: list[int] = field(default_factory=list)
    last_left: list[int] = field(default_factory=list)  # the last bin that goes left
    gains: list[float] = field(default_factory=list)
    leaves: np.ndarray | None = None

    def place(self, codes: np.ndarray, layout: _Layout) -> np.ndarray:
        """The node of each row on the lowest level so far."""
        features, last, all_ = np.array(self.features, int), np.array(self.last_left, np.int64), np.arange(len(codes))
        right = lambda node, f: layout.bins[f, codes[all_, layout.column[f]]] > last[node]
        return _descend(features, right, len(codes), len(features) + 1)


@dataclass
class _Block:
    """Some training rows: codes of all columns, target, fold, and one prediction per ensemble."""

    ids: np.ndarray
    target: np.ndarray
    fold: np.ndarray
    codes: np.ndarray
    predicted: np.ndarray

    def drawn(self, settings: BoostedSettings, tree: int) -> np.ndarray:
        """Rows of one tree, by a hash of their id."""
        h = self.ids.astype(np.uint64) + np.uint64((settings.seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            h = (h ^ h >> np.uint64(shift)) * np.uint64(factor)
        inside = (h ^ h >> np.uint64(31)) < np.uint64(min(settings.row_share * 2.0 ** 64, 2.0 ** 64 - 2048))
        return np.flatnonzero(inside & (True if settings.leave_out is None else self.fold != settings.leave_out))


def _cuts(rows: DataFrame) -> list[np.ndarray]:
    """The thresholds that splits may use, per feature: between whole numbers, or quantiles."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
            if len(x):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(x.shape[1])), pa.array(x.min(0)), pa.array(x.max(0)),
                                                  pa.array((x == np.floor(x)).all(0))], names=["i", "least", "most", "whole"])

    found = (rows.select("features").mapInArrow(ranges, "i long, least double, most double, whole boolean").groupBy("i")
             .agg(F.min("least").alias("least"), F.max("most").alias("most"), F.bool_and("whole").alias("whole"))
             .orderBy("i").collect())
    parted = [r["i"] for r in found if not r["whole"] or r["most"] - r["least"] > WHOLE_RANGE]
    probs = F.array(*[F.lit(i / QUANTILES) for i in range(1, QUANTILES)])
    quantiles = rows.agg(*[F.percentile_approx(F.col("features")[i], probs, 10_000).alias(f"q{i}") for i in parted]
                         ).first() if parted else {}
    return [np.unique(quantiles[f"q{r['i']}"]) if r["i"] in parted else np.arange(r["least"], r["most"]) + 0.5
            for r in found]


def _best_splits(sums: np.ndarray, counts: np.ndarray, columns: np.ndarray, offsets: np.ndarray, l2: float):
    """Per node its best split (feature, last bin on the left, gain) and both sides' sums and counts.

    ``sums`` and ``counts`` are (nodes, bins of all features)."""
    inside = slice(offsets[columns[0]], offsets[columns[0] + 1])
    total, n = sums[:, inside].sum(1), counts[:, inside].sum(1)
    width = np.diff(offsets)
    upto = lambda x: np.cumsum(x, 1) - np.repeat(np.concatenate([np.zeros((len(x), 1)), np.cumsum(x, 1)], 1)[:, offsets[:-1]], width, 1)
    left, n_left = upto(sums), upto(counts)
    right, n_right = total[:, None] - left, n[:, None] - n_left
    gain = left ** 2 / (n_left + l2) + right ** 2 / (n_right + l2) - (total ** 2 / np.maximum(n + l2, 1e-12))[:, None]
    usable = np.zeros(len(width), bool)
    usable[columns] = True
    gain[~np.repeat(usable, width) | (n_left < 0.5) | (n_right < 0.5)] = 0
    best, all_ = gain.argmax(1), np.arange(len(gain))
    split = gain[all_, best] > 1e-6
    feature = np.where(split, np.searchsorted(offsets, best, side="right") - 1, columns[0])
    sides = [np.where(split, side[all_, best], rest) for side, rest in ((left, total), (right, 0), (n_left, n), (n_right, 0))]
    return feature, np.where(split, best, np.iinfo(np.int64).max), np.where(split, gain[all_, best], 0.0), sides


def fit_ensembles(rows: DataFrame, settings: Sequence[BoostedSettings], target: str, id_col: str = "id",
                  fold: Column | None = None) -> list[BoostedModel]:
    """Fit one ensemble per entry of ``settings`` to the array column ``features``, all in the same passes.

    Rows with a null target are left out. Without any row an ensemble predicts 0.
    """
    sc = rows.sparkSession.sparkContext
    rows = rows.where(F.col(target).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(target).cast("double").alias("target"),
        (F.lit(-1) if fold is None else fold).cast("int").alias("fold"), "features")
    have, useful = rows.rdd.getNumPartitions(), -(-rows.count() // ROWS_PER_TASK) or 1
    useful = min(useful, TASKS_PER_CORE * sc.defaultParallelism)
    if useful < have:
        rows = rows.coalesce(useful)
    elif have < sc.defaultParallelism:
        rows = rows.repartition(min(useful, sc.defaultParallelism))
    cuts = _cuts(rows)
    layout = _Layout.of(np.array([len(c) + 1 for c in cuts], np.int64))
    offsets, shared = layout.offsets, sc.broadcast(layout)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = batch.column(3).flatten().to_numpy().reshape(len(batch), -1)
                yield pa.RecordBatch.from_arrays([pa.array([b.tobytes()]) for b in (
                    *(batch.column(i).to_numpy() for i in range(3)), shared.value.encode(x, cuts))],
                    names=["id", "target", "fold", "codes"])

    def block(row) -> _Block:
        ids = np.frombuffer(row["id"], np.int64)
        width = len(row["codes"]) // (len(ids) * len(shared.value.codes) or 1)
        return _Block(ids, np.frombuffer(row["target"]), np.frombuffer(row["fold"], np.int32),
                      np.frombuffer(row["codes"], f"u{width or 2}").reshape(len(ids), -1), np.zeros((len(settings), len(ids))))

    blocks = (rows.mapInArrow(encode, "id binary, target binary, fold binary, codes binary").rdd.map(block)
              .persist(StorageLevel.MEMORY_AND_DISK))

    def means(b: _Block) -> list[np.ndarray]:
        used = [b.target if s.leave_out is None else b.target[b.fold != s.leave_out] for s in settings]
        return [np.array([u.sum(), len(u)]) for u in used]

    starts = [float(total / max(n, 1)) for total, n in
              blocks.map(means).fold([np.zeros(2)] * len(settings), lambda a, b: [x + y for x, y in zip(a, b)])]
    done: list[list[_Growing]] = [[] for _ in settings]
    fresh = 0  # trees that the stored predictions hold already
    old = None  # blocks that are needed until the refreshed ones are stored
    parts = np.unique(np.linspace(0, len(cuts), MERGED_PARTS + 1).astype(int))

    def residuals(b: _Block, i: int, recent: list[_Growing]) -> np.ndarray:
        return b.target - starts[i] - b.predicted[i] - sum(t.leaves[t.place(b.codes, shared.value)] for t in recent)

    for tree in range(max(s.trees for s in settings)):
        active = [i for i, s in enumerate(settings) if tree < s.trees]
        growing = {i: _Growing(np.sort(np.random.default_rng([settings[i].seed, tree]).choice(
            len(cuts), max(1, int(settings[i].column_share * len(cuts))), replace=False))) for i in active if len(cuts)}
        recent = {i: done[i][fresh:] for i in growing}
        for level in range(max(s.depth for s in settings)):
            now = {i: t for i, t in growing.items() if level < settings[i].depth}
            if not now:
                continue

            def histograms(blocks: Iterator[_Block], now=now, recent=recent, tree=tree, level=level):
                """((ensemble, part of the features), sums and counts of (node, bin))"""
                layout, nodes = shared.value, 1 << level
                columns = {i: np.unique(layout.column[t.columns]) for i, t in now.items()}
                out = {i: [np.zeros((2, nodes * n)) if c in columns[i] else None for c, n in enumerate(layout.codes)] for i in now}
                for b in blocks:
                    for i, t in now.items():
                        at = b.drawn(settings[i], tree)
                        left, node = residuals(b, i, recent[i])[at], t.place(b.codes, layout)[at]
                        codes = np.ascontiguousarray(b.codes[at].T)
                        for c in columns[i]:
                            cell = node * layout.codes[c] + codes[c]
                            out[i][c][0] += np.bincount(cell, left, nodes * layout.codes[c])
                            out[i][c][1] += np.bincount(cell, minlength=nodes * layout.codes[c])
                for i in now:
                    found = layout.by_bin([np.zeros((2 * nodes, n)) if x is None else x.reshape(2 * nodes, n)
                                           for x, n in zip(out[i], layout.codes)]).reshape(2, nodes, -1)
                    for part, (first, end) in enumerate(zip(parts, parts[1:])):
                        yield i * MERGED_PARTS + part, found[:, :, offsets[first]:offsets[end]]

            def splits(item, now=now):
                """The best splits among one part of the features, with the features and bins numbered through."""
                i, part = divmod(item[0], MERGED_PARTS)
                first, end = parts[part:part + 2]
                columns = now[i].columns[(now[i].columns >= first) & (now[i].columns < end)] - first
                if len(columns):
                    feature, last, gain, sides = _best_splits(*item[1], columns, offsets[first:end + 1] - offsets[first],
                                                              settings[i].l2)
                    yield i, part, feature + first, np.where(gain > 0, last + offsets[first], last), gain, sides

            sums = blocks.mapPartitions(histograms)
            if blocks.getNumPartitions() > 1:
                sums = sums.reduceByKey(np.add, min(sc.defaultParallelism, len(now) * (len(parts) - 1)))
            found = sorted(sums.flatMap(splits).collect(), key=lambda x: x[:2])
            if old is not None:
                old.unpersist()
                old = None
            for i, t in now.items():
                feature, last, gain, sides = zip(*(x[2:] for x in found if x[0] == i))
                best, all_ = np.argmax(gain, 0), np.arange(1 << level)
                t.features += np.array(feature)[best, all_].tolist()
                t.last_left += np.array(last)[best, all_].tolist()
                t.gains += np.array(gain)[best, all_].tolist()
                sides = np.array(sides)[best, :, all_].T
                sums, counts = (np.stack(pair, 1).ravel() for pair in (sides[:2], sides[2:]))
                t.leaves = settings[i].rate * sums / np.maximum(counts + settings[i].l2, 1e-12)
        for i, t in growing.items():
            done[i].append(t)
        if (tree + 1) % REFRESH_TREES == 0 and growing and tree + 1 < max(s.trees for s in settings):
            recent = [trees[fresh:] for trees in done]

            def refreshed(b: _Block, recent=recent) -> _Block:
                more = [sum((t.leaves[t.place(b.codes, shared.value)] for t in trees), np.zeros(len(b.ids))) for trees in recent]
                return replace(b, predicted=b.predicted + np.stack(more))

            old, blocks = blocks, blocks.map(refreshed).persist(StorageLevel.MEMORY_AND_DISK)
            fresh = tree + 1
    blocks.unpersist()

    thresholds = np.concatenate([np.append(c, np.inf) for c in cuts]) if cuts else np.zeros(0)
    value = lambda last: thresholds[last] if last < len(thresholds) else np.inf
    table = lambda rows, kind=float: np.array(rows, kind) if rows else np.zeros((0, 1), kind)
    return [BoostedModel(start, table([t.features for t in trees], int), table([[value(x) for x in t.last_left] for t in trees]),
                         table([t.gains for t in trees]), table([t.leaves for t in trees]))
            for start, trees in zip(starts, done)]
