"""Severity ranges, reserve movements, the backtest and the mix stress against direct computations."""

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest

from claimrisk.operators.ranges import quantile_lines
from claimrisk.operators.reserving import reserve_rollforward
from claimrisk.plans import reserving, simulation, training, triage


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def _loss(x, y, line, q):
    off = y - (line[0] + line[1] * x)
    return np.where(off > 0, q * off, (q - 1) * off).sum()


@pytest.mark.parametrize("spread", [0.0, 0.5])
def test_quantile_lines_against_all_lines_through_two_points(spark, spread):
    rng = np.random.default_rng(5)
    x = rng.normal(8, 1, 70).round(2)
    y = 1 + 0.9 * x + rng.normal(0, 0.2 + spread * (x - x.min()))
    rows = spark.createDataFrame([*zip(x.tolist(), y.tolist()), (None, 1.0), (2.0, None)], "x double, y double").coalesce(2)
    levels = [0.05, 0.5, 0.95]
    for q, line in zip(levels, quantile_lines(rows.checkpoint(), "x", "y", levels)):
        slopes = [((y[j] - y[i]) / (x[j] - x[i]), i) for i, j in itertools.combinations(range(70), 2) if x[i] != x[j]]
        least = min(_loss(x, y, (y[i] - b * x[i], b), q) for b, i in slopes)
        assert _loss(x, y, line, q) <= least * 1.000101


def test_quantile_lines_of_odd_tables(spark):
    rows = lambda values: spark.createDataFrame(values, "x double, y double")
    assert quantile_lines(rows([]), "x", "y", [0.5]) == [(0.0, 0.0)]
    assert quantile_lines(rows([(3.0, 7.0)]), "x", "y", [0.05, 0.95]) == [(7.0, 0.0)] * 2
    (level, slope), = quantile_lines(rows([(3.0, float(i)) for i in range(5)]), "x", "y", [0.5])
    assert slope == 0 and level == pytest.approx(2, abs=0.01)


def test_ranges_hold_nine_of_ten_test_claims(spark, small):
    rows = triage.severity_ranges(spark, small).toPandas()
    assert (rows["lower"] <= rows["upper"]).all() and rows["claim_id"].is_unique
    scored = triage.batch_severity_scoring(spark, small).toPandas().set_index("claim_id")["pred"]
    assert np.allclose(rows.set_index("claim_id")["pred"].sort_index(), scored.sort_index())
    tested = training.own_model_scores(spark, small).where("model = 'boosted' and split = 'test'").toPandas()
    # The range is a pair of lines in log space, so two new claims give each line back.
    ends = rows.sort_values("pred").iloc[[0, -1]]
    inside = np.ones(len(tested), bool)
    for side, sign in (("lower", 1), ("upper", -1)):
        slope, start = np.polyfit(np.log1p(ends["pred"]), np.log1p(ends[side]), 1)
        inside &= sign * (np.log1p(tested["actual"]) - (start + slope * tested["pred_log"])) >= -1e-6
    assert inside.mean() == pytest.approx(0.9, abs=0.04)


def _reserve_moves(claims, payments, months):
    """Every claim's reserve at every month's end, worked out from scratch."""
    ends = [(m + pd.DateOffset(months=1)).to_pydatetime() for m in months]
    rows, before = [], {}
    for m, end in zip(months, ends):
        row, now = dict(month=m.date(), n_pending=0, opening=sum(r for r, _ in before.values()), added=0, released=0, revised=0), {}
        for claim in {c["claim_id"] for c in claims}:
            known = [c for c in claims if c["claim_id"] == claim and c["received_at"] < end]
            if not known:
                continue
            state = max(known, key=lambda c: (c["received_at"], c["intake_id"]))
            paid = sum(p[3] or 0 for p in set(payments) if p[1] == claim and p[2] < end)
            pending = state["status"] in ("OPEN", "PENDING")
            now[claim] = (max(state["pred"] - paid, 0) if pending else 0, pending)
            old, was = before.get(claim, (0, False))
            kind = "added" if claim not in before else "released" if was and not pending else "revised"
            row[kind] += now[claim][0] - old
            row["n_pending"] += pending
        rows.append({**row, "closing": sum(r for r, _ in now.values())})
        before = now
    return pd.DataFrame(rows)


def test_reserve_moves_against_every_month_end(spark):
    rng = np.random.default_rng(8)
    day = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(days=int(rng.integers(0, 400)))
    claims = [dict(claim_id=int(rng.integers(0, 40)), intake_id=i, received_at=day(), pred=float(rng.integers(100, 900)),
                   status=[None, "OPEN", "PENDING", "CLOSED", "WITHDRAWN"][rng.integers(0, 5)]) for i in range(110)]
    payments = [(i, int(rng.integers(0, 45)), day(), None if i % 9 == 0 else float(rng.integers(-50, 400))) for i in range(90)]
    payments += payments[:7] + [(900, 1, dt.datetime(2025, 6, 3), 5.0)]
    scored = spark.createDataFrame(pd.DataFrame(claims).astype({"status": object}),
                                   "claim_id long, intake_id long, received_at timestamp, pred double, status string")
    paid = spark.createDataFrame(payments, "payment_id long, claim_id long, paid_at timestamp, amount double")
    got = reserve_rollforward(scored, paid).toPandas().sort_values("month").reset_index(drop=True)
    first = min(c["received_at"] for c in claims).replace(day=1)
    wanted = _reserve_moves(claims, payments, pd.date_range(first, "2025-06-01", freq="MS"))
    pd.testing.assert_frame_equal(got, wanted, check_dtype=False)
    assert reserve_rollforward(scored.limit(0), paid).count() == 0


def test_reserve_moves_of_the_tables_add_up(spark, small):
    rows = reserving.reserve_rollforward(spark, small).toPandas().sort_values("month")
    assert np.allclose(rows["opening"] + rows["added"] + rows["released"] + rows["revised"], rows["closing"])
    assert (rows["n_pending"] >= 0).all() and rows["opening"].iloc[0] == 0
    assert (pd.PeriodIndex(rows["month"], freq="M").astype("int64").diff()[1:] == 1).all()
    last = triage.current_submissions(triage._intake(spark, small)).where("status in ('OPEN', 'PENDING')").count()
    assert rows["n_pending"].iloc[-1] == last


def test_backtest_uses_first_submissions(spark, small):
    got = {r.report_month: r for r in reserving.severity_backtest(spark, small).collect()}
    ladder = {r.report_month: r for r in reserving.chain_ladder_reserve(spark, small).collect()}
    intake = spark.read.parquet(f"{small}/claim_intake.parquet").dropDuplicates(["intake_id"])
    scored = training.score_submissions(training.boosted_bundle(spark, small), intake,
                                        ["intake_id", "claim_id", "received_at", "reported_at"]).toPandas()
    scored = scored.sort_values(["received_at", "intake_id"]).groupby("claim_id")
    month = scored["reported_at"].last().dt.to_period("M").dt.start_time.dt.date
    predicted = scored["pred"].first().groupby(month).sum()
    assert set(got) == set(ladder) == set(predicted.index)
    for m, r in got.items():
        assert (r.n_claims, r.age, r.paid) == (ladder[m].n_claims, ladder[m].age, ladder[m].paid)
        assert r.predicted == pytest.approx(predicted[m])
        assert r.expected_paid == pytest.approx(predicted[m] / ladder[m].to_ultimate)
        assert r.paid_ratio_pct == pytest.approx(100 * r.paid / r.expected_paid)


def test_mix_stress_starts_from_the_independent_book(spark, small):
    book = {r.level: r.var_independent for r in simulation.portfolio_correlation_stress(spark, small).where("scope = 'all'").collect()}
    rows = simulation.portfolio_mix_stress(spark, small).collect()
    assert len(rows) > 2 and all(r["var"] - r.added_buffer - r.added_estimate == pytest.approx(book[r.level]) for r in rows)
