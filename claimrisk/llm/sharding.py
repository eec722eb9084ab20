"""Balanced shards of indivisible groups by best-fit-decreasing bin packing.

Groups are packed in descending size, each into the shard with the least room that still
holds it. Only groups above a set share of a shard are packed one by one, and by arithmetic
there are few of those; the rest are first gathered into a fixed number of hash buckets,
which are packed like groups. The driver thus packs a bounded list whatever the table's size,
and the assignment it sends out is bounded as well.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Groups larger than a shard's fair share divided by this are packed one by one.
LARGE_PER_SHARD = 1_000
# Hash buckets per shard that gather all smaller groups.
BUCKETS_PER_SHARD = 1_000
# Partitions of a shard's rows for numbering them.
SLOT_BUCKETS = 1_024


class RoomTree:
    """Bins ordered by (room, bin) in a treap: a search tree kept balanced by random priorities."""

    def __init__(self) -> None:
        self._root: list | None = None  # nodes are [key, priority, left, right]
        self._random = random.Random(0)

    def _split(self, node: list | None, key: tuple) -> tuple[list | None, list | None]:
        """Nodes below ``key``, and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], rest = self._split(node[3], key)
            return node, rest
        rest, node[2] = self._split(node[2], key)
        return rest, node

    def _merge(self, low: list | None, high: list | None) -> list | None:
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._merge(low[3], high)
            return low
        high[2] = self._merge(low, high[2])
        return high

    def add(self, room: int, bin_: int) -> None:
        low, high = self._split(self._root, (room, bin_))
        self._root = self._merge(self._merge(low, [(room, bin_), self._random.random(), None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``size``."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            self._root = low
            return None
        node = high
        while node[2] is not None:
            node = node[2]
        _, rest = self._split(high, (node[0][0], node[0][1] + 1))
        self._root = self._merge(low, rest)
        return node[0]


def pack(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """Bin of every item (in the order given) and the number of bins of ``capacity`` opened.

    An item larger than the capacity gets a bin of its own.
    """
    tree, bins, opened = RoomTree(), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, bin_ = tree.take_tightest(sizes[i]) or (max(capacity, sizes[i]), opened)
        opened += bin_ == opened
        bins[i] = bin_
        tree.add(room - sizes[i], bin_)
    return bins, opened


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """Shard of every item, with the smallest capacity for which ``shards`` bins suffice."""
    left, low = sum(sizes), 0
    for filled, size in enumerate(sorted(sizes, reverse=True)[:shards]):
        low = -(-left // (shards - filled))
        if size <= low:
            break
        left -= size  # larger than an even share: it fills a shard alone
    low, high = low - 1, max(2 * low, 1)  # nothing fits below an even share
    best = pack(sizes, high)
    while best[1] > shards:
        high *= 2
        best = pack(sizes, high)
    while high - low > max(1, low // 10_000):
        middle = (low + high) // 2
        tried = pack(sizes, middle)
        if tried[1] <= shards:
            high, best = middle, tried
        else:
            low = middle
    return best[0]


def assign_shards(rows: DataFrame, group: Column, size: Column, order_col: str, shards: int) -> DataFrame:
    """Add ``size``, ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within a shard) to ``rows``.

    Rows with equal ``group`` stay together; null is a group too. Shards are near equal in
    total ``size`` (a null size counts as 0), as far as single groups above a fair share
    allow. Slots ascend with ``order_col`` within each of the hash buckets that the rows
    of a shard are numbered in; repeated rows get slots of their own. An empty table stays
    empty. The three names must not occur in ``rows``; any other extra column is kept.
    """
    spark = rows.sparkSession
    # Groups are told apart by a 64-bit hash: a collision would merely keep two groups together.
    keyed = rows.withColumns({"size": F.coalesce(size.cast("long"), F.lit(0)), "_group": F.xxhash64(group)})
    groups = keyed.groupBy("_group").agg(F.sum("size").alias("bytes"))
    buckets = shards * BUCKETS_PER_SHARD
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    large = F.col("bytes") > total // (shards * LARGE_PER_SHARD)
    # A large group is an item of its own (key: its hash); the others add up in their bucket.
    bucket = F.pmod(F.xxhash64("_group"), F.lit(buckets))
    items = (groups.groupBy(F.when(large, F.col("_group")).alias("large"), F.when(~large, bucket).alias("bucket"))
             .agg(F.sum("bytes").alias("bytes")).orderBy("large", "bucket").collect())
    placed = pack_evenly([i["bytes"] for i in items], shards)
    where = [(i["large"], i["bucket"], s) for i, s in zip(items, placed)]
    by_group = spark.createDataFrame([(g, s) for g, _, s in where if g is not None], "_group long, _large int")
    by_bucket = spark.createDataFrame([(b, s) for _, b, s in where if b is not None], "_bucket long, _small int")
    placed_rows = (keyed.join(F.broadcast(by_group), "_group", "left")
                   .withColumn("_bucket", bucket).join(F.broadcast(by_bucket), "_bucket", "left")
                   .withColumn("shard", F.coalesce("_large", "_small")).drop("_group", "_bucket", "_large", "_small"))
    return number_rows(placed_rows, "shard", order_col)


def number_rows(rows: DataFrame, shard_col: str, order_col: str) -> DataFrame:
    """Add ``slot``: 0, 1, ... without gaps within each shard, without bringing a shard into one task.

    Rows are numbered within hash buckets of ``order_col``, shifted by the rows in the shard's
    earlier buckets. The table of bucket counts has at most SLOT_BUCKETS rows for each shard.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(order_col), F.lit(SLOT_BUCKETS)).cast("int"))
    counts = rows.groupBy(shard_col, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(shard_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(shard_col, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(shard_col, "_part").orderBy(order_col)
    return (rows.withColumn("_row", F.row_number().over(within)).join(F.broadcast(offsets), [shard_col, "_part"])
            .withColumn("slot", F.col("_offset") + F.col("_row") - 1).drop("_part", "_offset", "_row"))


def shard_documents(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards of near equal bytes, equal texts together.

    Returns ``id_col``, size (UTF-8 bytes of the text plus 8 for the id; a null text has none),
    text_crc32, law ("bytes"), shard, slot and grown_shard. The last is null: packing by size
    moves rows freely when the number of shards changes.
    """
    measured = docs.select(id_col, F.crc32(F.coalesce(text_col, F.lit(""))).alias("text_crc32"),
                           F.coalesce(F.octet_length(text_col), F.lit(0)).alias("bytes"),
                           F.xxhash64(F.coalesce(text_col, F.lit("")), F.lit(1)).alias("text_hash"))
    placed = assign_shards(measured, F.col("text_hash"), F.col("bytes") + 8, id_col, shards)
    return placed.select(id_col, "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
