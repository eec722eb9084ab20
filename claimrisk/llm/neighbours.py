"""Approximate nearest neighbours by largest inner product, with a forest of hash prefixes.

Each tree hashes a vector to a string of 64 bits, one per random hyperplane, and keeps the
strings in a sorted array, where all strings with a common prefix stand together. A query first
finds its longest matching prefix in every tree, then all trees shorten their prefixes in step
until together they offer enough candidates. Those are ranked by their exact inner product.

Inner products also grow with a vector's length. One more coordinate gives all indexed vectors the
same length without changing any inner product with a query, so that near in angle means a large product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES = 12
BITS = 64
# Candidates (over all trees, repeats counted) after which a query stops shortening its prefixes.
CANDIDATES = 14_000
# Vectors in one forest, and queries searched in one task.
FOREST_ROWS = 20_000
QUERY_ROWS = 5_000


class Forest:
    """Sorted arrays of hash strings, one per tree."""

    def __init__(self, vectors: np.ndarray, longest: float, seed: int = 7) -> None:
        planes = np.random.default_rng(seed).standard_normal((TREES, BITS, vectors.shape[1] + 1))
        self._planes = planes
        rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
        codes = self._hash(np.column_stack([vectors, rest]))
        self._order = np.argsort(codes, axis=1, kind="stable")
        self._codes = np.take_along_axis(codes, self._order, axis=1)

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        """Hash strings (trees x vectors), the first hyperplane in the highest bit."""
        weights = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
        return np.stack([((vectors @ p.T > 0) * weights).sum(1, dtype=np.uint64) for p in self._planes])

    def candidates(self, queries: np.ndarray, enough: int) -> list[np.ndarray]:
        """Rows of the index that share a prefix with each query, for prefixes as long as possible."""
        codes = self._hash(np.column_stack([queries, np.zeros(len(queries))]))
        low, high = np.zeros_like(codes, np.int64), np.full(codes.shape, self._codes.shape[1])
        open_ = np.arange(len(queries))
        for length in range(BITS, 0, -1):
            rest = np.uint64((1 << BITS - length) - 1)
            for t in range(TREES):
                low[t, open_] = np.searchsorted(self._codes[t], codes[t, open_] & ~rest, side="left")
                high[t, open_] = np.searchsorted(self._codes[t], codes[t, open_] | rest, side="right")
            open_ = open_[(high - low)[:, open_].sum(0) < enough]
            if not len(open_):
                break
        low[:, open_], high[:, open_] = 0, self._codes.shape[1]
        return [np.unique(np.concatenate([self._order[t, a:b] for t, (a, b) in enumerate(zip(low[:, q], high[:, q]))]))
                for q in range(len(queries))]


def _usable(vector: str) -> Column:
    """True for vectors with a length in which every component is a finite number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of every query: query_id, rank (from 1), ``id_col``, score.

    ``is_query`` picks the queries among the rows; every row is indexed. ``score`` is the inner
    product in double precision, largest first, ties by smaller id. Null and zero vectors and
    those with null or non-finite components take no part; vectors are compared with those of
    the same length. Ids should be unique: rows that share a query's id aren't its neighbours.
    Vectors are spread over forests of bounded size and each query visits all of them.
    """
    usable = vectors.where(_usable(vector_col)).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda x: x.cast("double")).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"), F.size(vector_col).alias("width"))
    n, n_queries, longest = usable.agg(
        F.count(F.lit(1)), F.count(F.when(F.col("is_query"), 1)),
        F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)))).first()
    forests, parts = -(-n // FOREST_ROWS) or 1, -(-n_queries // QUERY_ROWS) or 1
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    bucket = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    indexed = usable.select("width", bucket(forests).alias("forest"), every(parts).alias("part"), "id", "vector",
                            F.lit(False).alias("is_query"))
    queries = usable.where("is_query").select("width", every(forests).alias("forest"), bucket(parts).alias("part"), "id",
                                              "vector", F.lit(True).alias("is_query"))

    def search(rows: pa.Table) -> pa.Table:
        asks = rows["is_query"].to_numpy()
        ids, width = rows["id"].combine_chunks(), rows["width"][0].as_py()
        matrix = np.concatenate([c.flatten().to_numpy() for c in rows["vector"].chunks]).reshape(-1, width)
        index, wanted = np.flatnonzero(~asks), np.flatnonzero(asks)
        # Rows in id order, so that a stable sort by score leaves ties by smaller id.
        index = index[pa.compute.sort_indices(ids.take(pa.array(index))).to_numpy()]
        places, found, scores = [], [], []
        if len(index) and len(wanted):
            for q, rows_ in zip(wanted, Forest(matrix[index], longest).candidates(matrix[wanted], CANDIDATES)):
                rows_ = index[rows_]
                rows_ = rows_[pa.compute.not_equal(ids.take(pa.array(rows_)), ids[int(q)]).to_numpy(zero_copy_only=False)]
                score = (matrix[rows_] * matrix[q]).sum(1)
                best = np.argsort(-score, kind="stable")[:k]
                places += [q] * len(best)
                found.append(rows_[best])
                scores.append(score[best])
        take = lambda at: ids.take(pa.array(np.array(at, np.int64)))
        return pa.table({"query_id": take(places), "id": take(np.concatenate(found) if found else []),
                         "score": np.concatenate(scores) if scores else np.zeros(0)})

    id_type = vectors.schema[id_col].dataType.simpleString()
    found = (indexed.unionByName(queries).groupBy("width", "forest", "part")
             .applyInArrow(search, f"query_id {id_type}, id {id_type}, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
