"""Jobs without reference SQL, checked against brute-force computations on small tables."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimrisk.plans import evaluation, preparation, profiling, roundtrips, simulation, training, triage
from claimrisk.schemas import CAT_COLUMNS, CONT_COLUMNS


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_fit_linear_minimises_train_squared_error(spark, small):
    prepared = preparation.prepared_claims(spark, small).filter(F.col("split") == "train").toPandas()
    x = np.column_stack([np.ones(len(prepared)),
                         np.array(prepared["cat_codes"].tolist(), dtype=float),
                         np.nan_to_num(np.array(prepared["cont_values"].tolist(), dtype=float), nan=0.0)])
    y = prepared["log_loss"].to_numpy()
    coef = {r["term"]: r["coefficient"] for r in training.fit_linear(spark, small).collect()}
    b = np.array([coef["intercept"]] + [coef[c] for c in CAT_COLUMNS + CONT_COLUMNS])
    best = np.linalg.lstsq(x, y, rcond=None)[0]
    def sse(v):
        return float(np.sum((y - x @ v) ** 2))
    assert sse(b) <= sse(best) * (1 + 1e-6) + 1e-9


def test_preparation_matches_vocabulary_and_split(spark, small):
    prepared = {r["id"]: r for r in preparation.claims_preparation(spark, small).collect()}
    split = {r["id"]: r["split"] for r in preparation.train_test_split(spark, small).collect()}
    assert {k: v["split"] for k, v in prepared.items()} == split
    vocab = {(r["column_name"], r["value"]): r["code"] for r in preparation.fit_vocabulary(spark, small).collect()}
    raw = {r["id"]: r for r in preparation.feature_selection(spark, small).collect()}
    for cid, row in list(prepared.items())[:50]:
        want = [vocab[(c, v if v is not None else "nan")] for c, v in zip(CAT_COLUMNS, raw[cid]["cat_values"])]
        assert row["cat_codes"] == want
        assert row["log_loss"] == pytest.approx(raw[cid]["log_loss"])


def test_queue_and_payouts_match_pandas(spark, small):
    scored = training.score_raw_claims(spark, small).toPandas()
    intake = spark.read.parquet(f"{small}/claim_intake.parquet").select(
        "intake_id", "claim_id", "portfolio", "status", "reported_at", "received_at").toPandas()
    cur = (intake.drop_duplicates("intake_id").sort_values(["received_at", "intake_id"])
           .groupby("claim_id").tail(1).merge(scored[["intake_id", "pred"]], on="intake_id"))
    pending = cur[cur["status"].isin(["OPEN", "PENDING"])].copy()
    day = pd.to_datetime(pending["reported_at"], utc=True).dt.tz_localize(None).dt.normalize()
    pending["month"] = day.dt.to_period("M").dt.start_time.dt.date
    pending["week"] = (day - pd.to_timedelta(day.dt.weekday, unit="D")).dt.date
    want = pending.groupby(["portfolio", "month"], dropna=False).agg(n=("pred", "size"), s=("pred", "sum"))
    got = triage.payout_forecast(spark, small).toPandas()
    assert len(got) == len(want) and got["n_claims"].sum() == len(pending)
    assert got["expected_payout"].sum() == pytest.approx(pending["pred"].sum(), rel=1e-9)
    queue = triage.priority_queue(spark, small, k=3).toPandas()
    top = (pending.sort_values(["pred", "claim_id"], ascending=[False, True]).groupby("week").head(3))
    assert sorted(queue["claim_id"]) == sorted(top["claim_id"])


def test_approximate_summaries_within_bounds(spark, small):
    raw = spark.read.parquet(f"{small}/claim_records.parquet").toPandas()
    approx = {r["column_name"]: r for r in profiling.approx_numeric_summary(spark, small).collect()}
    for c in CONT_COLUMNS + ["loss"]:
        x = np.sort(raw[c].dropna().to_numpy())
        x = x[~np.isnan(x)]
        for name, p in (("p25", 0.25), ("median", 0.5), ("p75", 0.75)):
            v = approx[c][name]
            lo, hi = np.searchsorted(x, v, "left"), np.searchsorted(x, v, "right")
            assert lo - 0.01 * len(x) - 1 <= len(x) * p <= hi + 0.01 * len(x) + 1
    card = {r["column_name"]: r["n_distinct"] for r in profiling.approx_cardinality(spark, small).collect()}
    for c in CAT_COLUMNS:
        exact = raw[c].dropna().nunique()
        assert abs(card[c] - exact) <= max(1, 0.05 * exact)


def test_metrics_report_reads_back_exact_values(spark, small):
    back = {(r["model"], r["section"], r["metric"]): r["value"]
            for r in roundtrips.metrics_report_roundtrip(spark, small).collect()}
    for r in evaluation.regression_metrics(spark, small).collect():
        for m in ("mae", "rmse", "r2", "mape"):
            assert back[(r["model"], f"{r['split']}_metrics", m)] == r[m]


def test_exploration_profile_matches_pandas(spark, small):
    prof = {r["column_name"]: r for r in profiling.claims_exploration(spark, small).collect()}
    raw = spark.read.parquet(f"{small}/claim_records.parquet").toPandas()
    assert prof["id"]["role"] == "key" and prof["loss"]["role"] == "target" and prof["portfolio"]["role"] == "group"
    for c in ["cat3", "cat116", "cont2", "cont7", "loss", "portfolio"]:
        col = raw[c]
        missing = int(col.isna().sum())
        assert prof[c]["missing"] == missing
        assert prof[c]["n_distinct"] == col.dropna().nunique()
    loss = raw["loss"].dropna()
    assert prof["loss"]["mean"] == pytest.approx(loss.mean()) and prof["loss"]["std"] == pytest.approx(loss.std())
    assert prof["loss"]["skewness"] == pytest.approx(loss.skew())


def test_risk_report_is_consistent(spark, small):
    rows = simulation.portfolio_risk_simulation(spark, small, trials=500).collect()
    m = {(r["metric"], r["level"]): r["value"] for r in rows}
    vars_ = [m[("var", lv)] for lv in (0.75, 0.9, 0.95, 0.99)]
    assert vars_ == sorted(vars_)
    assert all(m[("tvar", lv)] >= m[("var", lv)] for lv in (0.75, 0.9, 0.95, 0.99))
    assert m[("scenario", 0.5)] == pytest.approx(m[("median", None)])
    point = m[("point_estimate", None)]
    assert m[("buffer_pct", 0.95)] == pytest.approx(100 * (m[("var", 0.95)] - point) / point)
    assert 0 <= m[("coverage_pct", None)] <= 100
    assert not math.isnan(m[("sigma", None)])


def test_each_split_is_written_on_its_own(spark, small, scratch_dir):
    one = spark.read.parquet(f"{small}/claim_records.parquet").where("loss > 0").limit(1)
    one.write.parquet(f"{scratch_dir}/claim_records.parquet")
    prepared = preparation.claims_preparation(spark, scratch_dir, f"{scratch_dir}/out")
    assert [r.split for r in prepared.collect()] == ["test"]
    assert spark.read.parquet(f"{scratch_dir}/out/splits/split=train").count() == 0
