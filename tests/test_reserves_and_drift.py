"""Chain ladder, correlated tails, the library's own risk, drift and running totals against direct computations."""

import hashlib
import math

import numpy as np
import pandas as pd
import pytest
from claimrisk.operators import drift, models, reserving, risk
from claimrisk.plans import simulation, training, triage
from claimrisk.schemas import CAT_COLUMNS, CONT_COLUMNS, FEATURES
from claimrisk.sources.artifacts import load_bundle, save_bundle


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def _normal(tag, *keys):
    digest = hashlib.md5(":".join(["42", tag, *map(str, keys)]).encode()).hexdigest()
    u1, u2 = ((int(part, 16) + 0.5) / 2 ** 52 for part in (digest[:13], digest[13:26]))
    return math.sqrt(-2 * math.log(u1)) * math.cos(2 * math.pi * u2)


def test_chain_ladder_by_hand(spark):
    # Cumulative payments of three months: the step from age 0 to 1 grows 300 to 450, from 1 to 2 150 to 180.
    paid = {"2024-01-01": [100, 150, 180], "2024-02-01": [200, 300], "2024-03-01": [50]}
    rows = [(m, age, 7, float(c)) for m, cs in paid.items() for age, c in enumerate(cs)]
    triangle = spark.createDataFrame(rows, "report_month string, age int, n_claims long, cumulative_paid double")
    got = {r.report_month: r for r in reserving.chain_ladder(triangle).collect()}
    assert [(got[m].age, got[m].paid, got[m].to_ultimate, got[m].ultimate, got[m].reserve) for m in paid] == [
        (2, 180.0, 1.0, 180.0, 0.0), (1, 300.0, pytest.approx(1.2), 360.0, 60.0), (0, 50.0, pytest.approx(1.8), 90.0, 40.0)]


def test_chain_ladder_without_payments(spark):
    triangle = spark.createDataFrame([("a", 0, 1, 0.0), ("a", 1, 1, 0.0), ("b", 0, 1, 10.0)],
                                     "report_month string, age int, n_claims long, cumulative_paid double")
    assert {r.report_month: (r.to_ultimate, r.reserve) for r in reserving.chain_ladder(triangle).collect()} == {
        "a": (1.0, 0.0), "b": (1.0, 0.0)}


def test_drift_equals_numpy(spark, small):
    old = triage.valid_table(spark, small).toPandas()
    new = spark.read.parquet(f"{small}/claim_intake.parquet").toPandas().sort_values(["received_at", "intake_id"])
    new = new.groupby("claim_id").tail(1)
    got = {r["feature"]: r for r in triage.feature_drift(spark, small).collect()}
    assert set(got) == set(FEATURES)
    for i, c in enumerate(CAT_COLUMNS):
        a = old["cat_values"].str[i].fillna("nan").value_counts(normalize=True)
        values = new[c].fillna("nan")
        b = values.value_counts(normalize=True)
        assert got[c]["distance"] == pytest.approx(a.sub(b, fill_value=0).abs().sum() / 2)
        assert got[c]["unseen_pct"] == pytest.approx(100 * (~values.isin(a.index)).mean())
        assert got[c]["missing_new_pct"] == pytest.approx(100 * new[c].isna().mean())
    for i, c in enumerate(CONT_COLUMNS):
        a = np.sort(old["cont_values"].str[i].dropna().to_numpy(float))
        assert got[c]["unseen_pct"] is None
        if c not in new:
            assert got[c]["distance"] is None and got[c]["missing_new_pct"] == 100
            continue
        b = np.sort(new[c].dropna().to_numpy())
        at = np.concatenate([a, b])
        gap = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        assert got[c]["distance"] == pytest.approx(gap)


def test_equal_or_empty_tables_drift_nowhere(spark, small):
    claims = triage.valid_table(spark, small)
    assert {r["distance"] for r in drift.feature_drift(claims, claims).collect()} == {0.0}
    rows = drift.feature_drift(claims, claims.where("id < 0")).collect()
    assert len(rows) == len(FEATURES) and {r["missing_new_pct"] for r in rows} == {100.0}


def test_shared_shocks_equal_a_direct_simulation(spark):
    claims = [(1, "A", 7.0), (2, "A", 8.0), (3, None, 7.5), (4, "A", 6.0), (5, "a", 7.0)]
    table = spark.createDataFrame(claims, "claim_id long, portfolio string, pred_log double")
    loss = lambda p, e: max(math.expm1(p + 0.1 + 0.6 * e), 0)
    for r in risk.correlated_draws(table, 0.1, 0.6, 0.25, trials=20).collect():
        p, own = claims[r.claim_id - 1][2], _normal("mc", r.trial, r.claim_id)
        assert r.loss_independent == pytest.approx(loss(p, own))
        assert r.loss == pytest.approx(loss(p, 0.5 * _normal("shock", r.trial, r.portfolio or "") + math.sqrt(0.75) * own))


def test_stress_without_shock_is_the_plain_tail_risk(spark, small):
    rows = simulation.portfolio_correlation_stress(spark, small).collect()
    plain = {(r.portfolio, r.level): r for r in simulation.portfolio_tail_risk(spark, small).collect()}
    books = {(r.portfolio, r.level): r for r in rows if r.scope == "portfolio"}
    assert set(books) == set(plain) and len(rows) == len(plain) + 2
    for k, r in books.items():
        assert r.var_independent == pytest.approx(plain[k]["var"]) and r.n_claims == plain[k].n_claims
        assert r.tvar >= r["var"] and r.uplift_pct == pytest.approx(100 * (r["var"] / r.var_independent - 1))


def test_own_risk_equals_a_recomputation_from_the_scores(spark, small):
    scores = training.own_model_scores(spark, small).where("model = 'boosted' and split = 'test'").toPandas()
    error = np.log1p(scores["actual"]) - scores["pred_log"]
    mu, sigma = error.mean(), error.std(ddof=0)
    z = np.array([[_normal("mc", t, c) for c in scores["claim_id"]] for t in range(1, 301)])
    totals = np.maximum(np.expm1(scores["pred_log"].to_numpy() + mu + sigma * z), 0).sum(1)
    for r in simulation.own_model_risk(spark, small, trials=300).collect():
        var = np.quantile(totals, r.level)
        assert (r["var"], r.tvar) == (pytest.approx(var), pytest.approx(totals[totals >= var].mean()))
        assert r.n_claims == len(scores) and r.actual_total == pytest.approx(scores["actual"].sum())
        assert r.buffer_pct == pytest.approx(100 * (var / np.expm1(scores["pred_log"]).sum() - 1))


def test_saved_feature_order_is_used_in_scoring(spark, small, scratch_dir):
    prepared = training.prepared_claims(spark, small)
    order, saved = FEATURES[::-1], training.linear_bundle(spark, small)
    model = models.fit_linear(prepared.where("split = 'train'"), order=order)
    save_bundle(spark, f"{scratch_dir}/reversed", "linear", model, saved.vocabulary, order)
    intake = spark.read.parquet(f"{small}/claim_intake.parquet").dropDuplicates(["intake_id"])
    pred = lambda b: {r.intake_id: r.pred_log for r in training.score_submissions(b, intake, ["intake_id"]).collect()}
    assert pred(load_bundle(spark, f"{scratch_dir}/reversed")) == pytest.approx(pred(saved), rel=1e-4)


def test_tuning_ranks_by_error_and_saves_the_best(spark, small):
    rows = training.boosted_tuning(spark, small, trees=(3, 6)).orderBy("rank").collect()
    n = training.prepared_claims(spark, small).where("split = 'train'").count()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4] and {r.n for r in rows} == {n}
    assert [r.mae for r in rows] == sorted(r.mae for r in rows)
    assert {(r.max_depth, r.trees) for r in rows} == {(3, 3), (3, 6), (5, 3), (5, 6)}
