"""Properties that must hold for any input: checked on generated tables."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimrisk.operators import evaluate as E
from claimrisk.operators import profile
from claimrisk.operators import risk as R

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
money = st.floats(min_value=0.0, max_value=1e6, allow_nan=False, allow_infinity=False)


@SETTINGS
@given(st.lists(money, min_size=1, max_size=60), st.integers(min_value=1, max_value=5))
def test_tail_measures_are_ordered_and_partition_free(spark, totals, parts):
    rows = [("r", i + 1, t) for i, t in enumerate(totals)]
    df = spark.createDataFrame(rows, "run_id string, trial long, total double")
    a = {r["level"]: r for r in R.tail_value_at_risk(df).collect()}
    b = {r["level"]: r for r in R.tail_value_at_risk(df.repartition(parts)).collect()}
    levels = sorted(a)
    assert [a[lv]["var"] for lv in levels] == sorted(a[lv]["var"] for lv in levels)
    for lv in levels:
        assert a[lv]["tvar"] >= a[lv]["var"] - 1e-9 * max(1.0, abs(a[lv]["var"]))
        assert a[lv]["tail_trials"] >= 1
        assert math.isclose(a[lv]["tvar"], b[lv]["tvar"], rel_tol=1e-12, abs_tol=1e-9)
        assert min(totals) <= a[lv]["var"] <= max(totals)


@SETTINGS
@given(st.lists(st.tuples(money, st.floats(min_value=-2.0, max_value=12.0)), min_size=1, max_size=60))
def test_rmse_at_least_mae(spark, pairs):
    rows = [(i, "m", "test", a, p) for i, (a, p) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "claim_id long, model string, split string, actual double, pred_log double")
    m = E.regression_metrics(E.prediction_errors(df)).first()
    assert m["rmse"] >= m["mae"] * (1 - 1e-12)
    assert m["n"] == len(pairs)


@SETTINGS
@given(st.lists(st.floats(min_value=-1e5, max_value=1e5), min_size=1, max_size=80),
       st.integers(min_value=1, max_value=60))
def test_histogram_counts_sum_to_n(spark, values, bins):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = profile.histogram(df, "x", bins).collect()
    assert len(rows) == bins
    assert sum(r["count"] for r in rows) == len(values)


@SETTINGS
@given(st.lists(money, min_size=1, max_size=40))
def test_log_target_round_trip(spark, losses):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(v,) for v in losses], "loss double")
    back = [r[0] for r in df.select(F.expm1(F.log1p("loss"))).collect()]
    assert back == pytest.approx(losses, rel=1e-9, abs=1e-9)
