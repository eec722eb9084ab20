"""Web archives (WARC files) and their capture index.

Pages are written as WARC records by Spark's own text writer: a record ends with two line
breaks, which is the writer's line separator here. Pages with the same content are stored once,
later ones as revisits. Reading the archives gives one index entry per record, sorted within
each part: a run. The runs are then merged into one order by URL key and time: each run is cut at
common borders, and every range merges its slices with a loser tree, which finds the next entry
of k runs with log2(k) comparisons. The ranges together are the history of all captures.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.llm.tables import small_side
from claimrisk.session import ensure_checkpoint_dir

CRLF = "\r\n"
# An archive is read as a whole by one task, so its size is bounded: payloads of up to so many bytes come
# so many to a file, larger ones alone.
RECORDS_PER_FILE = {12_800: 5_000, 256_000: 250, 6_400_000: 10}
# Index entries that one task merges, and keys sampled for each border between ranges. The driver holds
# the sample, so there are at most so many ranges, which grow beyond that.
ENTRIES_PER_RANGE = 20_000
KEYS_PER_BORDER = 50
MOST_RANGES = 10_000

ENTRY = ("url_key string, captured_at string, record_id string, url string, record_type string, refers_to string, "
         "payload_bytes long, payload_digest string, file string, offset long, length long")
_ENTRY_COLUMNS = [c.split()[0] for c in ENTRY.split(", ")]


def base32(hex_digest: Column) -> Column:
    """A hexadecimal SHA-1 in base 32, as WARC digests are written: 5 hex digits make 4 of base 32."""
    digits = [F.lpad(F.conv(F.substring(hex_digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
               date: Column | None = None, min_revisit_bytes: int = 0) -> None:
    """Write one WARC record per row to the files of folder ``path``.

    Of rows with equal payloads of at least ``min_revisit_bytes``, the one with the smallest id is
    stored as a response and the others as revisits that refer to it. A null payload is empty; a
    null URL is replaced by the record's own URI. ``date`` is the time of capture (default, and
    where it is null: now). Other columns are not stored. Ids should be unique: rows that repeat
    the smallest id are all responses. Rows without an id are left out, as nothing could refer to them.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.coalesce(payload_col, F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"),
                        F.coalesce(date if date is not None else F.lit(None).cast("timestamp"),
                                   F.current_timestamp()).alias("date")).where("id is not null")
    repeated = (rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
                .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n").checkpoint())
    uri = lambda c: F.concat(F.lit("<urn:x-record:"), F.col(c).cast("string"), F.lit(">"))
    revisit = F.col("id") > F.col("first")  # null, and so false below, for a payload that occurs once
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(CRLF * 2))
    length = F.octet_length("http") + F.when(revisit, 0).otherwise(F.col("bytes"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", uri("id")),
        line("WARC-Target-URI", F.coalesce(F.regexp_replace("url", r"\s", "%20"), F.translate(uri("id"), "<>", ""))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp("date", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("digest")))),
        F.when(revisit, F.concat(line("WARC-Refers-To", uri("first")), line("WARC-Profile", F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", length.cast("string")),
        F.lit(CRLF), "http", F.when(revisit, "").otherwise(F.col("payload")))
    repeated = small_side(repeated)
    largest = pages.agg(F.max(F.octet_length(payload_col))).first()[0] or 0
    low = -1
    for high, records in [*RECORDS_PER_FILE.items(), (largest, 1)]:
        (rows.where((F.col("bytes") > low) & (F.col("bytes") <= high)).join(repeated, "digest", "left")
         .withColumn("http", http).select(record.alias("value"))
         .write.mode("append").option("lineSep", CRLF * 2).option("maxRecordsPerFile", records).text(path))
        if high >= largest:
            break
        low = high


def url_key(url: str) -> str:
    """A URL in sort-friendly form: host labels reversed, without scheme, www, fragment and letter case."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url.lower()
    if not host:
        return url.lower()
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def parse_warc(data: bytes, file: str) -> Iterator[dict]:
    """The index entry of every record in a WARC file."""
    at = 0
    while at < len(data):
        head, start = data.index(b"\r\n\r\n", at), at
        fields = dict(line.split(": ", 1) for line in data[at:head].decode().split(CRLF)[1:])
        block, end = head + 4, head + 4 + int(fields["Content-Length"])
        body = data.index(b"\r\n\r\n", block) + 4
        http = dict(line.split(": ", 1) for line in data[block:body - 4].decode().split(CRLF)[1:])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(data[body:end]).digest()).decode() != digest:
            raise ValueError(f"{file}: the record at byte {at} doesn't match its digest")
        at = end + 4
        yield {"url_key": url_key(fields["WARC-Target-URI"]), "captured_at": fields["WARC-Date"],
               "record_id": fields["WARC-Record-ID"].strip("<>"), "url": fields["WARC-Target-URI"],
               "record_type": fields["WARC-Type"], "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
               "payload_bytes": int(http["Content-Length"]), "payload_digest": digest, "file": file, "offset": start,
               "length": end - start}


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Leaves are the runs' next entries. An inner node keeps the loser of the match below it, so
    after the winner is taken only the matches on its own path are played again.
    """
    heads = [iter(run) for run in runs]
    n = len(runs)
    # (0, entry, run) while the run lasts, then (1,): used-up runs lose every match.
    take = lambda i: (0, entry, i) if (entry := next(heads[i], None)) is not None else (1,)
    winners = [(1,)] * n + [take(i) for i in range(n)]
    losers: list[tuple] = [(1,)] * n
    for node in range(n - 1, 0, -1):
        winners[node], losers[node] = sorted((winners[2 * node], winners[2 * node + 1]))
    best = winners[1] if n > 1 else winners[-1] if n else (1,)
    while best[0] == 0:
        yield best[1]
        node = best[2] + n
        best = take(best[2])
        while node > 1:
            node //= 2
            if losers[node] < best:
                best, losers[node] = losers[node], best


def capture_index(spark: SparkSession, warc_path: str, runs_path: str) -> DataFrame:
    """The index of all records below ``warc_path``, in global order.

    Columns: those of ENTRY, range and position. Ordered by range and position, entries ascend by
    URL key, time of capture and record id; repeated records stay. ``runs_path`` is a new folder that
    keeps the sorted runs, so that later archives can be merged with them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                entries = list(parse_warc(content.as_buffer().to_pybytes(), file.as_py()))
                if entries:
                    yield pa.RecordBatch.from_pylist(entries, schema=entry_schema)

    kinds = {"string": pa.string(), "long": pa.int64()}
    entry_schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in ENTRY.split(", ")])
    (spark.read.format("binaryFile").load(warc_path).select("path", "content").mapInArrow(read, ENTRY)
     .sortWithinPartitions("url_key", "captured_at", "record_id").write.parquet(runs_path))
    return merge_index(spark.read.schema(ENTRY).parquet(runs_path))


def merge_index(runs: DataFrame) -> DataFrame:
    """Merge an index stored as sorted runs; see ``capture_index``."""
    n = runs.count()
    ranges = min(-(-n // ENTRIES_PER_RANGE), MOST_RANGES)
    key = ("url_key", "captured_at", "record_id")
    # Record ids make all keys different, so the borders also divide a URL with very many captures.
    share = min(1.0, ranges * KEYS_PER_BORDER / max(n, 1))
    sample = sorted(tuple(r) for r in runs.select(*key).sample(share, seed=1).collect()) if ranges > 1 else []
    borders = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut runs at the borders. Where the order breaks off, another run begins."""
        slice_, last = [], None
        for batch in batches:
            for entry in zip(*(c.to_pylist() for c in batch.columns)):
                at = (bisect_right(borders, entry[:3]), entry[:3])
                if slice_ and (at[0] != last[0] or at < last):
                    yield pa.RecordBatch.from_pylist([{"range": last[0], "entries": slice_}], schema=slices)
                    slice_ = []
                slice_.append(dict(zip(_ENTRY_COLUMNS, entry)))
                last = at
        if slice_:
            yield pa.RecordBatch.from_pylist([{"range": last[0], "entries": slice_}], schema=slices)

    def merge(group: pa.Table) -> pa.Table:
        # Positions in the run break ties, so that entries with nulls are never compared.
        runs_ = [[(*(e[k] for k in key), i, j, e) for j, e in enumerate(s)]
                 for i, s in enumerate(group["entries"].to_pylist())]
        merged = [e[-1] for e in merge_runs(runs_)]
        table = pa.Table.from_pylist(merged, schema=entry_schema)
        return (table.append_column("range", pa.array([group["range"][0].as_py()] * len(merged), pa.int32()))
                .append_column("position", pa.array(range(len(merged)), pa.int64())))

    kinds = {"string": pa.string(), "long": pa.int64()}
    entry_schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in ENTRY.split(", ")])
    slices = pa.schema([("range", pa.int32()), ("entries", pa.list_(pa.struct(list(entry_schema))))])
    entry_struct = ", ".join(f"{c.split()[0]}: {c.split()[1]}" for c in ENTRY.split(", "))
    return (runs.mapInArrow(cut, f"range int, entries array<struct<{entry_struct}>>").groupBy("range")
            .applyInArrow(merge, f"{ENTRY}, range int, position long"))
