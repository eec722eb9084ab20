"""Hand-sized cases for the operators, with expected values worked out by hand or NumPy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimrisk.functions.quantiles import exact_quantiles
from claimrisk.operators import evaluate as E
from claimrisk.operators import features as feat
from claimrisk.operators import profile
from claimrisk.operators import risk as R
from claimrisk.operators.triage import current_claims, week_start


def _one(df):
    return df.collect()[0]


def test_moments_skewness_and_quantiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,), (float("nan"),)], "x double")
    m = _one(profile.moment_summary(df, ["x"]))
    assert m["count"] == 5
    assert m["skewness"] == pytest.approx(2.232396, abs=1e-6)
    assert m["std"] == pytest.approx(43.617657, abs=1e-6)
    s = _one(profile.numeric_summary(df, ["x"]))
    assert (s["p25"], s["median"], s["p75"]) == (2.0, 3.0, 4.0)
    q = {r["prob"]: r["quantile"] for r in exact_quantiles(df, "x", [0.9, 0.95]).collect()}
    assert q[0.9] == pytest.approx(61.6) and q[0.95] == pytest.approx(80.8)


def test_constant_column_skewness_is_zero_and_small_n_null(spark):
    df = spark.createDataFrame([(5.0, 1.0), (5.0, 2.0), (5.0, None)], "a double, b double")
    rows = {r["column_name"]: r for r in profile.skew_profile(df, ["a", "b"]).collect()}
    assert rows["a"]["skewness"] == 0.0 and rows["a"]["shape"] == "symmetric"
    assert rows["b"]["skewness"] is None and rows["b"]["shape"] is None


def test_histogram_edges(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,)], "x double")
    assert [r["count"] for r in profile.histogram(df, "x", 4).orderBy("bin").collect()] == [4, 0, 0, 1]
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = profile.histogram(const, "x", 4).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [0, 0, 2, 0]
    assert rows[0]["bin_lo"] == 4.5 and rows[-1]["bin_hi"] == 5.5
    dens = profile.histogram(df, "x", 4, density=True).orderBy("bin").collect()
    width = dens[0]["bin_hi"] - dens[0]["bin_lo"]
    assert sum(r["density"] * width for r in dens) == pytest.approx(1.0)


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_exact_quantiles_match_numpy_with_ties(spark, parts):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.lognormal(7, 1, 3000).round(2), np.full(500, 121000.0)])
    groups = rng.integers(0, 3, len(vals)).astype(str)
    df = spark.createDataFrame(pd.DataFrame({"g": groups, "v": vals})).repartition(parts)
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r["g"], r["prob"]): r["quantile"] for r in exact_quantiles(df, "v", probs, ["g"], accuracy=500).collect()}
    for g in "012":
        x = vals[groups == g]
        for p in probs:
            assert got[(g, p)] == pytest.approx(np.percentile(x, 100 * p), rel=1e-12)


def test_vocabulary_codes_and_unseen(spark):
    train = spark.createDataFrame([(1, ["B"]), (2, ["A"]), (3, ["AA"]), (4, ["B"]), (5, ["Z"]), (6, [None])],
                                  "id long, cat_values array<string>")
    vocab = feat.fit_vocabulary(train, ["c"])
    codes = {r["value"]: r["code"] for r in vocab.collect()}
    assert codes == {"A": 0, "AA": 1, "B": 2, "Z": 3, "nan": 4}
    new = spark.createDataFrame([(1, ["Q"]), (2, ["B"]), (3, [None]), (4, ["b"])], "id long, cat_values array<string>")
    enc = {r["id"]: r["cat_codes"][0] for r in feat.label_encode(new, vocab, key="id", columns=["c"]).collect()}
    assert enc == {1: 0, 2: 2, 3: 4, 4: 0}
    onehot = feat.one_hot_indicators(train, columns=["c"]).collect()
    assert sorted(r["level"] for r in onehot) == ["AA", "B", "B", "Z"]


def test_label_encode_join_path_matches_inline(spark, monkeypatch):
    train = spark.createDataFrame([(i, [v, w]) for i, (v, w) in enumerate([("A", "x"), ("B", None), ("C", "y")])],
                                  "id long, cat_values array<string>")
    vocab = feat.fit_vocabulary(train, ["c1", "c2"])
    new = spark.createDataFrame([(1, ["B", None]), (2, ["Q", "y"])], "id long, cat_values array<string>")
    inline = {r["id"]: r["cat_codes"] for r in feat.label_encode(new, vocab, "id", ["c1", "c2"]).collect()}
    monkeypatch.setattr(feat, "INLINE_VOCABULARY_LIMIT", 0)
    joined = {r["id"]: r["cat_codes"] for r in feat.label_encode(new, vocab, "id", ["c1", "c2"]).collect()}
    assert inline == joined == {1: [1, 0], 2: [0, 2]}


@pytest.mark.parametrize("n", [0, 1, 5, 17, 1000])
def test_split_is_exact_and_partition_free(spark, n):
    df = spark.range(n).select((F.col("id") * 7 + 3).alias("id"))
    a = {r["id"]: r["split"] for r in feat.train_test_split(df.repartition(3)).collect()}
    b = {r["id"]: r["split"] for r in feat.train_test_split(df.repartition(1), buckets=4).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == math.ceil(n / 5)


def test_exact_test_count():
    assert feat.exact_test_count(188318, 0.2) == 37664
    assert feat.exact_test_count(15, 0.2) == 3


def _scored(spark):
    rows = [(i + 1, "m", "test", float(a), math.log1p(p))
            for i, (a, p) in enumerate(zip([100, 1000, 2000, 5000, 20000], [100, 1200, 1000, 8000, 8000]))]
    return E.prediction_errors(spark.createDataFrame(rows, "claim_id long, model string, split string, actual double, "
                                                           "pred_log double"))


def test_regression_metrics_and_residuals(spark):
    e = _scored(spark)
    m = _one(E.regression_metrics(e))
    assert m["mae"] == pytest.approx(3240) and m["rmse"] == pytest.approx(5550.495473, abs=1e-5)
    assert m["r2"] == pytest.approx(0.433860, abs=1e-6) and m["mape"] == pytest.approx(38)
    r = _one(E.residual_summary(e))
    assert r["mean"] == pytest.approx(1960) and r["std_samp"] == pytest.approx(5805.859110, abs=1e-5)
    assert _one(E.large_errors(e))["large_count"] == 1


def test_error_bands(spark):
    errs = [(a, abs(a - p)) for a, p in zip([100, 1000, 2000, 5000, 20000], [100, 1200, 1000, 8000, 8000])]
    e = spark.createDataFrame([("m", "test", float(a), float(err), 100.0 * err / a) for a, err in errs],
                              "model string, split string, actual double, abs_error double, pct_error double")
    abs_counts = [r["count"] for r in E.abs_error_bands(e).orderBy("band_order").collect()]
    assert abs_counts == [2, 0, 1, 0, 1]
    pct_counts = [r["count"] for r in E.pct_error_bands(e).orderBy("band_order").collect()]
    assert pct_counts == [1, 1, 1, 2]


def test_zero_actual_percent_error(spark):
    rows = [(1, "m", "test", 0.0, math.log1p(50.0)), (2, "m", "test", 0.0, 0.0)]
    e = E.prediction_errors(spark.createDataFrame(rows, "claim_id long, model string, split string, actual double, "
                                                        "pred_log double"))
    grades = {r["claim_id"]: r["grade"] for r in E.prediction_grade(e).collect()}
    assert grades == {1: "high", 2: "high"}
    bands = [r["count"] for r in E.pct_error_bands(e).orderBy("band_order").collect()]
    assert bands == [0, 0, 0, 1]


def test_tail_measures(spark):
    totals = spark.createDataFrame([("r", i, float(10 * i)) for i in range(1, 11)], "run_id string, trial long, total double")
    t = {r["level"]: r for r in R.tail_value_at_risk(totals).collect()}
    assert [t[lv]["var"] for lv in R.VAR_LEVELS] == pytest.approx([77.5, 91, 95.5, 99.1])
    assert [t[lv]["tvar"] for lv in R.VAR_LEVELS] == pytest.approx([90, 100, 100, 100])
    assert _one(R.loss_distribution(totals))["std"] == pytest.approx(28.722813, abs=1e-6)


def test_tied_totals_exceedance(spark):
    totals = spark.createDataFrame([("r", 1, 10.0), ("r", 2, 10.0), ("r", 3, 20.0), ("r", 4, 20.0)],
                                   "run_id string, trial long, total double")
    exc = [r["exceedance"] for r in R.exceedance_curve(totals).orderBy("position").collect()]
    assert exc == [0.75, 0.5, 0.25, 0.0]
    t = {r["level"]: r for r in R.tail_value_at_risk(totals, [0.75]).collect()}
    assert t[0.75]["var"] == 20 and t[0.75]["tvar"] == 20


def test_draws_do_not_depend_on_partitioning_and_match_closed_form(spark):
    n, a, sigma = 200, 7.7, 0.54
    portfolio = spark.range(1, n + 1).select(F.col("id").alias("claim_id"), F.lit(a).alias("pred_log"))
    d1 = R.simulate_loss_draws(portfolio.repartition(1), 0.0, sigma, trials=2000, n_claims=n)
    d2 = R.simulate_loss_draws(portfolio.repartition(5), 0.0, sigma, trials=2000, n_claims=n)
    t1 = {r["trial"]: r["total"] for r in R.trial_totals(d1, by=()).collect()}
    t2 = {r["trial"]: r["total"] for r in R.trial_totals(d2, by=()).collect()}
    assert t1.keys() == t2.keys() and all(t1[k] == pytest.approx(t2[k], rel=1e-12) for k in t1)
    mean = n * (math.exp(a + sigma ** 2 / 2) - 1)
    sd = math.sqrt(n * math.exp(2 * a + sigma ** 2) * (math.exp(sigma ** 2) - 1))
    got = np.array(list(t1.values()))
    assert abs(got.mean() - mean) < 4 * sd / math.sqrt(len(got))
    assert got.std() == pytest.approx(sd, rel=0.1)


def test_current_claim_state_ignores_order_and_repeats(spark):
    from datetime import datetime
    rows = [(1, 10, datetime(2024, 1, 1), "OPEN"), (2, 10, datetime(2024, 1, 2), "CLOSED"),
            (2, 10, datetime(2024, 1, 2), "CLOSED"), (3, 11, datetime(2024, 1, 5), "OPEN"),
            (4, 11, datetime(2024, 1, 5), "PENDING")]
    df = spark.createDataFrame(rows, "intake_id long, claim_id long, received_at timestamp, status string")
    cur = {r["claim_id"]: (r["intake_id"], r["status"], r["submission_count"])
           for r in current_claims(df.repartition(3)).collect()}
    assert cur == {10: (2, "CLOSED", 2), 11: (4, "PENDING", 2)}


def test_week_start_is_monday(spark):
    from datetime import datetime
    df = spark.createDataFrame([(datetime(2024, 1, 7, 23, 0),), (datetime(2024, 1, 8, 0, 30),)], "t timestamp")
    got = [r[0].isoformat() for r in df.select(week_start("t")).collect()]
    assert got == ["2024-01-01", "2024-01-08"]


def test_fit_linear_is_least_squares(spark):
    from claimrisk.operators.models import fit_linear, linear_coefficients
    rng = np.random.default_rng(3)
    n = 400
    cats = rng.integers(0, 4, size=(n, 2))
    conts = rng.random((n, 3))
    y = 7 + 0.1 * cats[:, 0] - 0.2 * cats[:, 1] + conts @ np.array([0.5, -1.0, 2.0]) + rng.normal(0, 0.3, n)
    rows = [(int(i), [int(c) for c in cats[i]], [float(x) for x in conts[i]], float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, cat_codes array<int>, cont_values array<double>, log_loss double")
    model = fit_linear(df)
    coef = dict(linear_coefficients(model, ["c1", "c2", "x1", "x2", "x3"]))
    design = np.column_stack([np.ones(n), cats, conts])
    expect = np.linalg.lstsq(design, y, rcond=None)[0]
    got = [coef[k] for k in ["intercept", "c1", "c2", "x1", "x2", "x3"]]
    assert got == pytest.approx(list(expect), abs=1e-8)


def test_validation_statuses_and_repeats(spark):
    from claimrisk.operators.validation import validate_claims, valid_claims
    from claimrisk.schemas import CLAIM_RECORDS_SCHEMA
    # Made-up claims for the test: one repeated id, and losses at and around the -1 boundary.
    base = [None] * 116
    conts = [0.5] * 14

    def row(i, loss):
        return (i, "PF0001", *base, *conts, loss)
    rows = [row(1, 10.0), row(1, 10.0), row(2, None), row(3, -1.0), row(4, -0.5), row(5, 0.0), row(6, -3.0)]
    df = spark.createDataFrame(rows, CLAIM_RECORDS_SCHEMA)
    got = {r["id"]: (r["status"], r["repeats"]) for r in validate_claims(df).collect()}
    assert got == {1: ("valid", 1), 2: ("invalid_loss", 0), 3: ("invalid_loss", 0), 4: ("valid", 0),
                   5: ("valid", 0), 6: ("invalid_loss", 0)}
    assert sorted(r["id"] for r in valid_claims(df).collect()) == [1, 4, 5]


def test_align_features_fills_absent_features(spark):
    from claimrisk.operators.features import align_features
    df = spark.createDataFrame([(1, "A", 0.5, float("nan"), "extra")], "intake_id long, c1 string, x1 double, "
                                                                         "x3 double, note string")
    r = align_features(df, keep=["intake_id"], cat_names=["c1", "c2"], cont_names=["x1", "x2", "x3"]).first()
    assert r["cat_values"] == ["A", "0"] and r["cont_values"] == [0.5, 0.0, None]


def test_sample_claims_per_group(spark):
    rows = [(i, "m", "test", float(i), 7.0, "A" if i % 3 else "B") for i in range(1, 31)]
    df = spark.createDataFrame(rows, "claim_id long, model string, split string, actual double, pred_log double, "
                                     "portfolio string")
    got = R.sample_claims(df, n=4, model="m", by=["portfolio"]).collect()
    assert sorted((r["portfolio"], r["sample_rank"]) for r in got) == [(g, k) for g in "AB" for k in range(1, 5)]
    whole = [r["claim_id"] for r in R.sample_claims(df.filter(F.col("portfolio") == "A"), n=4, model="m")
             .orderBy("sample_rank").collect()]
    assert whole == [r["claim_id"] for r in sorted((r for r in got if r["portfolio"] == "A"),
                                                   key=lambda r: r["sample_rank"])]


def test_boosted_trees_beat_least_squares_on_planted_nonlinear_data(spark):
    from claimrisk.operators.boosting import BoostedSettings
    from claimrisk.operators.models import fit_boosted, fit_linear, score
    # Made-up data for the test: a step in one code, an interaction and a square.
    rng = np.random.default_rng(11)
    n = 3000
    cats = rng.integers(0, 5, size=(n, 2))
    conts = rng.random((n, 2))
    y = (7.5 + 0.8 * (cats[:, 0] >= 3) + 0.6 * ((cats[:, 1] == 2) & (conts[:, 0] > 0.5))
         + 2.0 * (conts[:, 1] - 0.5) ** 2 + rng.normal(0, 0.2, n))
    rows = [(int(i), [int(c) for c in cats[i]], [float(x) for x in conts[i]], float(y[i]), "test" if i % 5 == 0
             else "train") for i in range(n)]
    df = spark.createDataFrame(rows, "id long, cat_codes array<int>, cont_values array<double>, log_loss double, "
                                     "split string")
    train, test = df.filter(F.col("split") == "train"), df.filter(F.col("split") == "test")

    def mae(model):
        s = score(model, test, ["id", "log_loss"]).select(F.avg(F.abs(F.col("log_loss") - F.col("pred_log")))).first()
        return s[0]
    assert mae(fit_boosted(train, settings=BoostedSettings(trees=20))) < 0.8 * mae(fit_linear(train))


def test_series_of_normals_equals_the_expression(spark):
    """Numbers of one to three digits, a missing key, and a text longer than one block of the digest."""
    from claimrisk.functions.keyed import SeriesOfNormals, keyed_normal
    series = SeriesOfNormals("mc", 120, 7)
    keys = ["5", "-9223372036854775808", None, "k" * 60]
    rows = (spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "i int, k string")
            .crossJoin(spark.range(1, 121).withColumnRenamed("id", "t")).select("i", "t", keyed_normal("mc", "t", "k", seed=7).alias("z")))
    found = [series(k) for k in keys]
    assert all(r.z == pytest.approx(found[r.i][r.t - 1], rel=1e-9, abs=1e-12) for r in rows.collect())


def test_draws_for_totals_are_the_same_draws(spark):
    portfolio = spark.createDataFrame([(1, 7.5, "a"), (22, 8.0, None), (333, None, "b")], "claim_id long, pred_log double, portfolio string")
    draws = [R.simulate_loss_draws(portfolio, 0.1, 0.6, trials=105, keep=["portfolio"], for_totals=bulk) for bulk in (False, True)]
    one, other = (sorted(map(tuple, d.collect()), key=lambda r: r[:2]) for d in draws)
    assert draws[0].dtypes == draws[1].dtypes and len(one) == 315 and [r[:3] for r in one] == [r[:3] for r in other]
    assert [r[3] for r in one] == pytest.approx([r[3] for r in other], rel=1e-9)
