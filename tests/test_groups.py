"""NULL is a group like any other, and encodings don't depend on how they are looked up."""

import pytest
from pyspark.sql import functions as F

from claimrisk.functions.joins import one_per_key
from claimrisk.functions.quantiles import quantile_columns
from claimrisk.operators import evaluate, features, profile, risk


@pytest.fixture(scope="module")
def totals(spark):
    rows = [(book, t, 10.0 * t + shift) for book, shift in ((None, 0.0), ("a", 5.0)) for t in range(1, 101)]
    return spark.createDataFrame(rows, "portfolio string, trial long, total double")


def test_tail_risk_of_the_null_book(spark, totals):
    var = risk.tail_value_at_risk(totals, [0.95], by=["portfolio"])
    row = var.where("portfolio is null").first()
    # Totals 10, 20, ..., 1000: the 95 % quantile lies at 950.5, and 960 to 1000 are above it.
    assert (row["var"], row["tail_trials"], row["tvar"]) == (pytest.approx(950.5), 5, pytest.approx(980.0))
    points = spark.createDataFrame([(None, 900.5), ("a", 1.0)], "portfolio string, point_estimate double")
    buffer = risk.capital_buffer(var, points, by=["portfolio"]).where("portfolio is null").first()
    assert buffer["buffer"] == pytest.approx(50.0)


def test_quantiles_histograms_and_errors_keep_the_null_group(totals):
    median = quantile_columns(totals, "total", {"median": 0.5}, by=["portfolio"])
    assert median.where("portfolio is null").first()["median"] == pytest.approx(505.0)
    bins = profile.histogram(totals, "total", 4, by=["portfolio"]).where("portfolio is null")
    assert sorted(r["count"] for r in bins.collect()) == [25, 25, 25, 25]
    errors = totals.select("portfolio", F.col("total").alias("actual"), F.lit(101.0).alias("abs_error"))
    row = evaluate.relative_mae(errors, by=["portfolio"]).where("portfolio is null").first()
    assert (row["mae"], row["median_actual"]) == (101.0, pytest.approx(505.0))


def test_codes_are_the_same_inlined_and_joined(spark, monkeypatch):
    levels = [f"v{i:04d}" for i in range(500)]
    train = spark.createDataFrame([([v, "A"],) for v in levels], "cat_values array<string>")
    vocabulary = features.fit_vocabulary(train, ["c1", "c2"])
    new = spark.createDataFrame([(1, ["v0007", "A"]), (1, ["v0499", None]), (2, ["new", "A"]), (2, ["new", "A"])],
                                "id int, cat_values array<string>")
    wanted = [(1, [7, 0]), (1, [499, 0]), (2, [0, 0]), (2, [0, 0])]
    for limit in (features.INLINE_VOCABULARY_LIMIT, 0):
        monkeypatch.setattr(features, "INLINE_VOCABULARY_LIMIT", limit)
        coded = features.label_encode(new, vocabulary, "id", ["c1", "c2"])
        assert sorted((r["id"], r["cat_codes"]) for r in coded.collect()) == wanted


def test_overview_reports_the_stored_columns(spark, scratch_dir):
    from claimrisk.plans import preparation, profiling
    spark.createDataFrame([(1, "x", 2.0, 3)], "id long, extra string, loss double, n int").write.parquet(
        f"{scratch_dir}/claim_records.parquet")
    roles = [(r["column_name"], r["position"], r["role"]) for r in preparation.feature_roles(spark, scratch_dir).collect()]
    assert roles == [("id", 1, "key"), ("extra", 2, "categorical"), ("loss", 3, "target"), ("n", 4, "numeric")]
    assert sum(r["n_columns"] for r in profiling.table_overview(spark, scratch_dir).collect()) == 4


def test_one_row_per_key_without_sorting_the_others(spark):
    rows = [(i % 90 or None, [str(i % 90)] * 3) for i in range(100)] + [(500, ["x"])]
    found = one_per_key(spark.createDataFrame(rows, "id long, names array<string>"), "id")
    assert sorted((r.id or 0, r.names[0]) for r in found.collect()) == [(i, str(i)) for i in range(90)] + [(500, "x")]
    unique = one_per_key(spark.range(5).withColumn("names", F.array(F.lit("x"))), "id")
    assert unique.count() == 5 and "Sort" not in unique._jdf.queryExecution().toString()
