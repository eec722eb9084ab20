"""Streams and merges survive restarts, repeated input and any batch order."""

import os

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimrisk.operators import features
from claimrisk.operators.triage import payout_forecast
from claimrisk.plans import training, triage
from claimrisk.sources.claims_table import compact, merge_submissions, read_current
from claimrisk.schemas import CLAIM_INTAKE_SCHEMA
from claimrisk.streaming import intake as S


def _land(intake, folder, parts):
    """Write the submissions as ``parts`` files in arrival order, one call per part."""
    ordered = intake.withColumn("_b", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at", "intake_id")))
    for i in range(1, parts + 1):
        (ordered.filter(F.col("_b") == i).drop("_b").coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/_stage_{i}"))
    return [f"{folder}/_stage_{i}" for i in range(1, parts + 1)]


def _arrive(spark, staged, landing, i):
    files = [f for f in os.listdir(staged[i]) if f.endswith(".parquet")]
    os.makedirs(landing, exist_ok=True)
    for f in files:
        os.link(os.path.join(staged[i], f), os.path.join(landing, f"part{i:03d}-{f}"))


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_landing_is_exactly_once_across_restarts(spark, small, scratch_dir):
    intake = spark.read.schema(CLAIM_INTAKE_SCHEMA).parquet(f"{small}/claim_intake.parquet")
    staged = _land(intake, f"{scratch_dir}/stage", 3)
    landing, sink, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    _arrive(spark, staged, landing, 0)
    S.land_submissions(spark, landing, sink, ckpt)
    S.land_submissions(spark, landing, sink, ckpt)
    for i in (1, 2):
        _arrive(spark, staged, landing, i)
        out = S.land_submissions(spark, landing, sink, ckpt)
    ids = [r["intake_id"] for r in out.select("intake_id").collect()]
    assert len(ids) == len(set(ids)) == intake.select("intake_id").distinct().count()


def test_scoring_stream_scores_each_submission_once(spark, small, scratch_dir):
    bundle = training.linear_bundle(spark, small)
    intake = spark.read.schema(CLAIM_INTAKE_SCHEMA).parquet(f"{small}/claim_intake.parquet")
    staged = _land(intake, f"{scratch_dir}/stage", 2)
    landing, sink, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    _arrive(spark, staged, landing, 0)
    S.score_submissions_stream(spark, bundle, landing, sink, ckpt)
    _arrive(spark, staged, landing, 1)
    out = S.score_submissions_stream(spark, bundle, landing, sink, ckpt)
    batch = training.score_submissions(bundle, intake.dropDuplicates(["intake_id"]), ["intake_id", "claim_id"])
    want = {r["intake_id"]: r["pred_log"] for r in batch.collect()}
    got = {r["intake_id"]: r["pred_log"] for r in out.collect()}
    assert out.count() == len(got) == len(want)
    assert all(got[k] == pytest.approx(want[k], rel=1e-12) for k in want)


@pytest.mark.parametrize("inline_limit", [features.INLINE_VOCABULARY_LIMIT, 0])
def test_payout_stream_equals_batch_forecast(spark, small, scratch_dir, monkeypatch, inline_limit):
    monkeypatch.setattr(features, "INLINE_VOCABULARY_LIMIT", inline_limit)
    bundle = training.linear_bundle(spark, small)
    intake = spark.read.schema(CLAIM_INTAKE_SCHEMA).parquet(f"{small}/claim_intake.parquet")
    staged = _land(intake, f"{scratch_dir}/stage", 3)
    landing, out, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/forecast", f"{scratch_dir}/ckpt"
    for i in range(3):
        _arrive(spark, staged, landing, i)
        got = S.payout_forecast_stream(spark, bundle, landing, out, ckpt)
    cur = triage.current_submissions(intake)
    want = payout_forecast(training.score_submissions(bundle, cur, ["claim_id", "intake_id", "portfolio", "status",
                                                                     "reported_at"]))
    w = {(r["portfolio"], r["month"]): (r["n_claims"], r["expected_payout"]) for r in want.collect()}
    g = {(r["portfolio"], r["month"]): (r["n_claims"], r["expected_payout"]) for r in got.collect()}
    assert w.keys() == g.keys()
    for k in w:
        assert g[k][0] == w[k][0] and g[k][1] == pytest.approx(w[k][1], rel=1e-9)


def test_merge_is_order_free_and_idempotent(spark, small, scratch_dir):
    intake = spark.read.schema(CLAIM_INTAKE_SCHEMA).parquet(f"{small}/claim_intake.parquet")
    parts = [intake.filter(F.abs(F.hash("intake_id")) % 3 == i) for i in range(3)]
    a, b = f"{scratch_dir}/a", f"{scratch_dir}/b"
    for p in (parts[0], parts[1], parts[2]):
        merge_submissions(spark, a, p)
    for p in (parts[2], parts[0], parts[1], parts[0]):
        merge_submissions(spark, b, p)
        compact(spark, b)
    cols = ["claim_id", "intake_id", "status", "submission_count"]
    ra = sorted(tuple(r) for r in read_current(spark, a).select(*cols).collect())
    rb = sorted(tuple(r) for r in read_current(spark, b).select(*cols).collect())
    assert ra == rb
    assert len(ra) == intake.select("claim_id").distinct().count()


def test_a_batch_writes_only_itself(spark, small, scratch_dir):
    intake = spark.read.schema(CLAIM_INTAKE_SCHEMA).parquet(f"{small}/claim_intake.parquet").dropDuplicates(["intake_id"])
    table, files = f"{scratch_dir}/claims", lambda: {p: p.stat().st_mtime_ns for p in Path(table).rglob("*.parquet")}
    merge_submissions(spark, table, intake.where("intake_id % 5 > 0"), "first")
    compact(spark, table)
    before = files()
    last = intake.where("intake_id % 5 = 0")
    merge_submissions(spark, table, last, "last")
    added = set(files()) - set(before)
    assert before.items() <= files().items()
    assert spark.read.parquet(*map(str, added)).count() == last.count()
    merge_submissions(spark, table, intake, "last")  # known by its name
    assert set(files()) == set(before) | added
    current = read_current(spark, table)
    assert current.agg(F.sum("submission_count")).first()[0] == intake.count()
    newest = {r.claim_id: r.intake_id for r in intake.orderBy("received_at", "intake_id").collect()}
    assert {r.claim_id: r.intake_id for r in current.collect()} == newest


def test_late_submissions_are_not_lost(spark, small, scratch_dir):
    intake = spark.read.schema(CLAIM_INTAKE_SCHEMA).parquet(f"{small}/claim_intake.parquet")
    staged = _land(intake, f"{scratch_dir}/stage", 3)
    landing, sink, ckpt = f"{scratch_dir}/landing", f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    for i in (2, 0, 1):  # the newest arrive first
        _arrive(spark, staged, landing, i)
        out = S.land_submissions(spark, landing, sink, ckpt)
    ids = [r["intake_id"] for r in out.select("intake_id").collect()]
    assert len(ids) == len(set(ids)) == intake.select("intake_id").distinct().count()
