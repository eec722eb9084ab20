"""Near-duplicate texts: an exact Jaccard join on sets of word shingles.

1. Every text becomes its set of distinct 5-word shingles (64-bit hashes). Equal sets are one
   node from here on, so exact copies cost nothing, however many there are.
2. Each set is summarised by its smallest hashes. Two linked sets have a known number T of
   them in common, so a set with fewer than T hashes that occur elsewhere has no partner, and
   of its shared hashes the T - 1 most frequent can be ignored: one of the rarer ones must
   match too. That drops passages found in very many texts without losing a link. What is
   still connected by a hash forms a cell.
3. Within a cell, each set searches the inverted lists of all others for those that share
   enough shingles: short lists are merged, long ones only probed for the few sets the short
   ones have left (the T-occurrence search of DivideSkip). Cells of many sets are
   searched block against block.

Links are never listed pair by pair. A cell returns, for each set, how many documents it is
linked to and one link towards the root of its group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.llm.components import components
from claimrisk.llm.tables import small_side
from claimrisk.llm.words import (LOWER, WHITE_SPACE, mix, split_words, text_blocks, window_hashes, word_hashes)
from claimrisk.session import fresh_folder

SHINGLE_WORDS = 5
SIMILARITY = 75  # percent
# Smallest hashes kept of each set.
SKETCH = 128
# Sets searched against each other in one task; larger cells are split into blocks.
CELL_SETS = 1_024
# Cost of a step of a binary search against one entry of a merged list.
PROBE_COST = 0.1


def common_in_sketches(size: int, sketch: int = SKETCH, percent: int = SIMILARITY) -> int:
    """How many sketch hashes a set of ``size`` shingles has in common with any linked set.

    Sketches of small sets hold all their hashes, where the bound is exact. For larger ones the
    sketch is a random sample of the union, and the chance that fewer are common is below
    2**-64 (Chernoff bound): the chance that two different 64-bit hashes are equal.
    """
    share = percent / 100
    if size <= share * sketch:
        return -(-percent * size // 100)
    common = int(share * sketch)
    while common > 1:
        x = common / sketch
        if sketch * (x * math.log(x / share) + (1 - x) * math.log((1 - x) / (1 - share))) >= 64 * math.log(2):
            break
        common -= 1
    return common


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    A text with fewer words has its whole word sequence as the only shingle; one without words has none.
    """
    for block in text_blocks(texts):
        data = LOWER[block.data]
        found = split_words(block := type(block)(data, block.offsets, block.first), WHITE_SPACE)
        hashes = word_hashes(data, found)
        windows = window_hashes(hashes, words)
        for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
            yield np.unique(windows[a:b - words + 1]) if b - a >= words else window_hashes(hashes[a:b], max(1, b - a))


def set_key(shingles: np.ndarray) -> int | None:
    """A 64-bit key of a whole set."""
    if not len(shingles):
        return None
    return int(mix(np.bitwise_xor.reduce(mix(shingles), keepdims=True) + shingles.sum(keepdims=True)).view(np.int64)[0])


def _summaries(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, n_shingles, set_key and sketch of every document."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_key(s), s[:SKETCH].view(np.int64)) for s in shingle_sets(batch.column(1))]
            n, keys, sketches = zip(*sets) if sets else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(sketches, pa.list_(pa.int64()))], names=["id", "n_shingles", "set_key", "sketch"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {id_type}, n_shingles long, set_key long, sketch array<long>")


def _cells(sets: DataFrame) -> DataFrame:
    """(set_key, cell) of the sets that may have a partner; partners always share a cell."""
    least = F.when(F.col("n_shingles") <= SIMILARITY * SKETCH // 100, F.ceil(SIMILARITY * F.col("n_shingles") / 100)
                   ).otherwise(common_in_sketches(1 << 40)).cast("int")
    places = sets.select("set_key", least.alias("least"), F.explode("sketch").alias("hash"))
    shared = places.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rare = (places.join(shared, "hash").groupBy("set_key", "least")
            .agg(F.sort_array(F.collect_list(F.struct("n", "hash"))).alias("found"))  # at most SKETCH
            .where("size(found) >= least")
            .select("set_key", F.explode(F.slice("found", F.lit(1), F.size("found") - F.col("least") + 1)).alias("f"))
            .select("set_key", F.col("f.hash").alias("hash"))).checkpoint()
    # All sets with a hash are connected through the smallest of them.
    first = rare.groupBy("hash").agg(F.min("set_key").alias("first"))
    edges = rare.join(first, "hash").select("set_key", "first").distinct()
    return components(edges, "set_key", "first").select(F.col("node").alias("set_key"), F.col("component").alias("cell"))


class _Lists:
    """Inverted lists over the sets of one block: for each shingle, the sets that have it."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(shingles, kind="stable")  # owners stay ascending within a list
        self._owners = owners[order]
        self._keys, starts = np.unique(shingles[order], return_index=True)
        self._bounds = np.append(starts, len(shingles))

    def linked(self, query: np.ndarray) -> np.ndarray:
        """The sets whose similarity with ``query`` reaches the threshold."""
        at = np.minimum(np.searchsorted(self._keys, query), len(self._keys) - 1)
        at = at[self._keys[at] == query]
        needed = -(-SIMILARITY * len(query) // 100)
        if len(at) < needed:
            return np.zeros(0, int)
        starts, lengths = self._bounds[at], self._bounds[at + 1] - self._bounds[at]
        order = np.argsort(lengths, kind="stable")
        # Skipping some long lists leaves needed - n_long occurrences to find in the short ones.
        n_long = int(needed / (PROBE_COST * math.log2(lengths.max() + 1) + 1))
        short, long = order[:len(order) - n_long], order[len(order) - n_long:]
        spans = np.repeat(starts[short] - np.concatenate([[0], np.cumsum(lengths[short])[:-1]]), lengths[short])
        counts = np.bincount(self._owners[spans + np.arange(len(spans))], minlength=len(self.sizes))
        left = np.flatnonzero(counts >= needed - n_long)
        common = counts[left]
        for a, n in zip(starts[long].tolist(), lengths[long].tolist()):
            if not len(left):
                break
            owners = self._owners[a:a + n]
            common = common + (owners[np.minimum(np.searchsorted(owners, left), n - 1)] == left)
        return left[100 * common >= SIMILARITY * (len(query) + self.sizes[left] - common)]


def _search(cell: pa.Table) -> pa.Table:
    """Search one cell or one block against another: each set's links and its group's root."""
    keys, first = np.unique(cell["set_key"].to_numpy(), return_index=True)
    sets = [np.frombuffer(cell["shingles"][i].as_py(), np.uint64) for i in first.tolist()]
    copies, block = cell["copies"].to_numpy()[first], cell["block"].to_numpy()[first]
    within = cell["low"][0].as_py() == cell["high"][0].as_py()
    indexed = np.arange(len(keys)) if within else np.flatnonzero(block == cell["low"][0].as_py())
    queries = indexed if within else np.flatnonzero(block != cell["low"][0].as_py())
    links, group = np.zeros(len(keys), np.int64), np.arange(len(keys))
    if len(indexed) and len(queries):
        lists = _Lists([sets[i] for i in indexed])
        for q in queries.tolist():
            found = indexed[lists.linked(sets[q])]
            found = found[found != q]
            links[q] += copies[found].sum()
            if not within:
                links[found] += copies[q]
            joined = np.unique(group[np.append(found, q)])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    return pa.table({"set_key": keys, "root": keys[group], "links": links})


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose shingle sets have a Jaccard similarity of at least 75 %, directly or in a chain.

    Returns one row per input row: ``id_col``, n_shingles, component_id (the smallest id of the
    group, its own for a text without links) and n_links (documents it is linked to directly,
    copies included). Null texts and texts without words have no shingles and no links.
    Repeated rows count as copies. An empty table gives an empty one; other columns are left out.
    """
    spark = docs.sparkSession
    path = fresh_folder(spark, "similar_texts")
    _summaries(docs, id_col, text_col).write.parquet(path)  # read several times below
    summaries = spark.read.parquet(path)
    filled = summaries.where("set_key is not null")
    classes = filled.groupBy("set_key").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    sets = filled.select("set_key", "n_shingles", "sketch").dropDuplicates(["set_key"])

    cells = _cells(sets)
    sizes = cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CELL_SETS).cast("int").alias("blocks"))
    members = (cells.join(sizes, "cell").join(classes, "set_key")
               .withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks").cast("int"))).checkpoint()

    # Only members' shingles are needed in full: one document stands for each set.
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array(map(set_key, found), pa.int64()),
                                              pa.array([s.tobytes() for s in found], pa.binary())],
                                             names=["set_key", "shingles"])

    chosen = docs.join(small_side(members.select(F.col("first_id").alias("_first"))),
                       F.col(id_col) == F.col("_first"), "left_semi")
    shingles = chosen.select(text_col).mapInArrow(whole, "set_key long, shingles binary")
    pairs = (shingles.join(small_side(members), "set_key")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("set_key", "shingles", "copies", "cell", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))
    found = (pairs.groupBy("cell", "low", "high").applyInArrow(_search, "set_key long, root long, links long")
             .checkpoint())

    groups = components(found, "set_key", "root").withColumnRenamed("node", "set_key")
    links = found.groupBy("set_key").agg(F.sum("links").alias("links"))
    first = groups.join(classes, "set_key").groupBy("component").agg(F.min("first_id").alias("group_id"))
    known = (classes.join(groups, "set_key", "left").join(first, "component", "left").join(links, "set_key", "left")
             .select("set_key", F.coalesce("group_id", "first_id").alias("component_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return summaries.join(known, "set_key", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of every group of similar texts, with all its columns.

    Of rows that repeat an id, one stays. Rows without an id are dropped, as no group can name them.
    """
    found = similar_texts(docs, id_col, text_col)
    first = found.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias("_first")).checkpoint()
    kept = docs.join(small_side(first), F.col(id_col) == F.col("_first"), "left_semi")
    # Texts only need to be shuffled where ids do repeat.
    return kept if first.distinct().count() == first.count() else kept.dropDuplicates([id_col])
