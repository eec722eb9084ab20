"""The capture index and nearest neighbours against brute force."""

import base64
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from claimrisk.llm import captures, neighbours

PAGES = [  # made-up pages, among them a payload that looks like the end of a record
    (3, "http://www.example.org/b?x=1#top", "<p>same</p>"), (1, "https://a.example.org/", "<p>same</p>"),
    (2, None, None), (4, "not a url", ""), (5, "http://example.org/ü page", "é\r\n\r\nWARC/1.1\r\n\r\n"),
    (6, "https://a.example.org/", "x" * 200_000)]


def test_archives_read_back(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(captures, "ENTRIES_PER_RANGE", 2)
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, digest string")
    captures.write_warc(pages.repartition(3), f"{scratch_dir}/warc", date=F.timestamp_seconds(F.col("page_id") * 86400))
    rows = captures.capture_index(spark, f"{scratch_dir}/warc", f"{scratch_dir}/runs").collect()
    first = {}
    for page, _, html in sorted(PAGES, key=lambda p: p[0]):
        data = (html or "").encode()
        row = next(r for r in rows if r.record_id == f"urn:x-record:{page}")
        wanted = first.setdefault(data, page)
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row.record_type == ("response" if wanted == page else "revisit")
        assert row.refers_to == (None if wanted == page else f"urn:x-record:{wanted}")
    keys = [(r.url_key, r.captured_at, r.record_id) for r in sorted(rows, key=lambda r: (r.range, r.position))]
    assert keys == sorted(keys) and len(keys) == len(PAGES) and len({r.range for r in rows}) > 1


def test_archives_stay_small(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(captures, "RECORDS_PER_FILE", {10: 4, 100: 2})
    sizes = [5, 10, 11, 100, 101, 5000] * 3
    pages = spark.createDataFrame([(i, "u", chr(97 + i) * n) for i, n in enumerate(sizes)] + [(None, "u", "no id")],
                                  "page_id long, url string, html string")
    captures.write_warc(pages.coalesce(1), f"{scratch_dir}/warc")
    rows = captures.capture_index(spark, f"{scratch_dir}/warc", f"{scratch_dir}/runs").collect()
    assert sorted(r.payload_bytes for r in rows) == sorted(sizes)
    files = {}
    for r in rows:
        files.setdefault(r.file, []).append(r.payload_bytes)
    assert sorted(len(f) for f in files.values()) == [1] * 6 + [2] * 4 + [4]
    assert all(len(f) == 1 for f in files.values() if max(f) > 100)


def test_empty_archive(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    captures.write_warc(pages, f"{scratch_dir}/warc")
    assert captures.capture_index(spark, f"{scratch_dir}/warc", f"{scratch_dir}/runs").count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(3)
    for k in (0, 1, 2, 3, 5, 8, 13):
        runs = [sorted((rng.randint(0, 50), i, j) for j in range(rng.randint(0, 30))) for i in range(k)]
        assert list(captures.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_nearest_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "FOREST_ROWS", 700)
    monkeypatch.setattr(neighbours, "CANDIDATES", 1_500)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((20, 16))
    vectors = (centres[rng.integers(0, 20, 2000)] + 0.4 * rng.standard_normal((2000, 16))).astype(np.float32)
    vectors[100:160] = vectors[0]  # ties
    odd = [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [float("nan")] * 16), (5004, [None] + [1.0] * 15),
           (5005, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    rows = neighbours.nearest(table, F.col("vec_id") % 50 == 0).collect()
    exact, hits = vectors.astype(float), 0
    for q in range(0, 2000, 50):
        scores = (exact * exact[q]).sum(1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(2000), -scores))[:20]
        found = sorted((r for r in rows if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in found] == list(range(1, 21))
        assert np.allclose([r.score for r in found], [scores[r.vec_id] for r in found], rtol=1e-12)
        hits += len(set(best.tolist()) & {r.vec_id for r in found})
    assert hits >= 0.9 * 40 * 20 and {r.query_id for r in rows} == set(range(0, 2000, 50))
    assert [r.vec_id for r in sorted((r for r in rows if r.query_id == 0), key=lambda r: r["rank"])] == list(range(100, 120))
