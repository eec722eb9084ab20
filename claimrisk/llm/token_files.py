"""Token ids in compact binary blocks: frequency-ranked, byte-aligned, decoded by table lookup.

Texts are encoded in document order and packed into blocks of a few hundred thousand ids.
Within a block the ids are replaced by their frequency rank, so that the most common 256
take one byte and nearly all others two. As in Stream VByte, the byte counts stand apart from
the data: one control byte holds the lengths of four values. Reading a block is one lookup
of its control bytes in a 256-row table and one scatter, without a loop over the ids.

A block carries its own rank table and decodes alone. Blocks are rows of a Parquet table
that Spark writes and commits, so a lost executor leaves no half-written file.
"""

from __future__ import annotations

import functools
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimrisk.llm.pieces import LibraryEncoder, PieceCache

BLOCK_IDS = 500_000

# Byte lengths (1 to 4) of the four values that each control byte describes.
LENGTHS = np.array([[(control >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for control in range(256)], np.uint8)
_COLUMN = np.arange(4, dtype=np.uint8)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = values.astype("<u4")
    lengths = 1 + (values >> 8 > 0).astype(np.uint8) + (values >> 16 > 0) + (values >> 24 > 0)
    quads = np.zeros((-(-len(values) // 4), 4), np.uint8)
    quads.reshape(-1)[:len(values)] = lengths - 1
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    data = values.view(np.uint8).reshape(-1, 4)[_COLUMN < lengths[:, None]]
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values behind control and data bytes."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), np.uint8)
    out[_COLUMN < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def pack_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Rank table (the distinct ids, most frequent first), control bytes and data bytes."""
    counts = np.bincount(ids)
    table = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[table] = np.arange(len(table))
    return table.astype("<u4").tobytes(), *pack(rank[ids])


def unpack_ids(table: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(table, "<u4")[unpack(control, data, count)] if count else np.zeros(0, "<u4")


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> PieceCache:
    """Little-endian 32-bit ids of each piece; one cache per worker process."""
    library = LibraryEncoder(tokenizer_json)

    def encode(pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        pieces, ids, ends = library(pieces)
        data, ends = ids.tobytes(), (4 * ends).tolist()
        return zip(pieces, (data[a:b] for a, b in zip([0, *ends], ends)))

    return PieceCache(encode)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text", partitions: int | None = None) -> None:
    """Encode every text and write the ids to ``path`` in ascending order of ``id_col``.

    ``end_id`` closes each document, so a null or empty text has this one id. Documents with
    equal keys follow each other in any order. ``partitions`` is the number of files
    (default: the session's shuffle partitions). ``tokenizer_file`` is a byte-level BPE
    tokenizer of the tokenizers library, read on the driver.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        source = spark.sparkContext.broadcast(f.read())
    end = struct.pack("<I", end_id)
    key_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(source.value)
        part, written = TaskContext.get().partitionId(), 0
        keys: list = []
        texts: list[bytes] = []

        def block() -> pa.RecordBatch:
            nonlocal written
            ids = np.frombuffer(b"".join(texts), "<u4")
            row = {"part": part, "start_in_part": written, "keys": keys.copy(), "counts": [len(t) // 4 for t in texts]}
            row |= dict(zip(("ranks", "control", "data"), pack_ids(ids)))
            written += len(ids)
            keys.clear()
            texts.clear()
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("start_in_part", pa.int64()), ("keys", pa.list_(key_arrow)),
                ("counts", pa.list_(pa.int64())), ("ranks", pa.binary()), ("control", pa.binary()),
                ("data", pa.binary())]))

        size = 0
        for batch in batches:
            key_arrow = batch.schema.field(0).type
            for key, ids in zip(batch.column(0), encode.joined(batch.column(1))):
                keys.append(key.as_py())
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield block()
                    size = 0
        if keys:
            yield block()

    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(id_col, text_col).repartitionByRange(n, id_col).sortWithinPartitions(id_col)
     .mapInArrow(run, f"part int, start_in_part long, `keys` array<{key_type}>, counts array<long>, "
                      "ranks binary, control binary, data binary")
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """One row per document: ``id_col``, start, n_tokens, ids_crc32, and with ``with_ids`` the ids (binary).

    ``start`` counts the ids of all documents before this one over all files; ``n_tokens``
    includes the closing id; the checksum is over the ids as little-endian 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    key_type = blocks.schema["keys"].dataType.elementType.simpleString()
    # One row per file: how many ids the files before it hold.
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, keys, counts, ranks, control, data = (c[row] for c in batch.columns)
                n = counts.values.to_numpy()
                ends = np.cumsum(n)
                ids = memoryview(unpack_ids(ranks.as_py(), control.as_py(), data.as_py(), int(n.sum())).tobytes())
                texts = [ids[4 * (e - k):4 * e] for e, k in zip(ends.tolist(), n.tolist())]
                columns = [pa.array(np.full(len(n), part.as_py(), np.int32)), keys.values,
                           pa.array(start.as_py() + ends - n), pa.array(n),
                           pa.array([zlib.crc32(t) for t in texts], pa.int64())]
                if with_ids:
                    columns.append(pa.array([bytes(t) for t in texts], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["part", "key", "start_in_part", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    docs = blocks.mapInArrow(run, f"part int, key {key_type}, start_in_part long, n_tokens long, ids_crc32 long"
                             + ", ids binary" * with_ids)
    return docs.join(F.broadcast(offsets), "part").select(
        F.col("key").alias(id_col), (F.col("part_start") + F.col("start_in_part")).alias("start"), *names[3:])
