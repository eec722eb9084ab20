"""Mined negatives against all pairs, on small made-up vectors with ties and odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimrisk.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _vectors(scale=1.0):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((6, 24))
    vectors = centres[rng.integers(0, 6, 400)] * 0.7 + rng.standard_normal((400, 24)) * 0.6
    vectors[50:90] = vectors[20]  # ties
    rows = [(i, (v * scale).astype(np.float32).tolist(), int(rng.integers(0, 4)), "clash") for i, v in enumerate(vectors)]
    odd = [None, [], [float("nan")] * 24, [float("inf")] * 24, [None] + [1.0] * 23, [1e30] * 24, [0.5, 0.25]]
    return rows + [(1000 + 10 * i, v, 1, None) for i, v in enumerate(odd)] + [
        (2000, rows[0][1], None, None), (2010, [0.0] * 24, 1, None), (2020, [0.5, 0.5], 1, None), (2030, [0.5, 0.5], 2, None)]


def _expected(rows, positives=5, negatives=10):
    usable = {}
    for i, v, label, _ in rows:
        if v and label is not None and all(x is not None and math.isfinite(x) for x in v) and max(map(abs, v)) < 1e20:
            usable[i] = ([math.floor(256 * x) for x in v], label)
    out = []
    for a in (i for i in usable if i % 10 == 0):
        v, label = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (w, other) in usable.items()
                        if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:negatives]
            out += [(a, positive, rank, s[1], -p, -s[0]) for rank, s in enumerate(fits, start=1)]
    return sorted(out)


@pytest.mark.parametrize("scale,block", [(1.0, 8_000), (1.0, 70), (20_000.0, 150)])
def test_negatives_equal_all_pairs(spark, monkeypatch, scale, block):
    monkeypatch.setattr(H, "ROW_BLOCK", block)
    monkeypatch.setattr(H, "ANCHOR_BLOCK", 60)
    monkeypatch.setattr(H, "TILE_PAIRS", 1_500)
    rows = _vectors(scale)
    table = spark.createDataFrame(rows + rows[:60], SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in H.hard_negatives(table, F.col("vec_id") % 10 == 0).collect())
    want = _expected(rows)
    assert len(want) > 500 and got == want


def test_bounds_hold_and_settle_most_pairs_of_smooth_vectors():
    rng = np.random.default_rng(1)
    vectors = np.floor(256 * np.repeat(rng.standard_normal((500, 8)), 8, axis=1) + rng.integers(-9, 9, (500, 64)))
    exact = vectors @ vectors.T
    for segments in H.SEGMENTS:
        s = H.Summaries(vectors, segments)
        least, most = s.bounds(s, slice(None))
        assert (least <= exact).all() and (exact <= most).all()
    assert (most < np.sort(exact, axis=1)[:, -10:-9]).mean() > 0.9


def test_no_rows(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
