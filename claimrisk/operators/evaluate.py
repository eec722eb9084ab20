"""Evaluation of scored claims in dollars.

Input is a score table with claim_id, model, split, actual (dollars) and pred_log. The
score set keeps one row per (claim_id, model) and drops rows without a prediction;
every measure below is computed after mapping predictions back with exp(x) - 1.
Aggregations are grouped by (model, split) by default; pass ``by`` to split further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.joins import join_groups
from claimrisk.functions.quantiles import DEFAULT_ACCURACY, quantile_columns
from claimrisk.functions.stats import regression_metric_columns, skewness_corrected
from claimrisk.operators.profile import histogram

GROUP = ("model", "split")
LARGE_ERROR = 10_000.0

# Absolute-error bands in dollars, closed on the right: (order, label, lower, upper).
ABS_ERROR_BANDS = [
    (1, "<$1K", 0.0, 1000.0),
    (2, "$1-2K", 1000.0, 2000.0),
    (3, "$2-5K", 2000.0, 5000.0),
    (4, "$5-10K", 5000.0, 10000.0),
    (5, ">$10K", 10000.0, None),
]
# Percent-error bands, closed on the left: (order, label, lower, upper).
PCT_ERROR_BANDS = [
    (1, "<20%", 0.0, 20.0),
    (2, "20-40%", 20.0, 40.0),
    (3, "40-60%", 40.0, 60.0),
    (4, ">60%", 60.0, None),
]


def score_set(scores: DataFrame) -> DataFrame:
    """One row per (claim_id, model) with a prediction; exact repeats count once."""
    return scores.filter(F.col("pred_log").isNotNull()).dropDuplicates(["claim_id", "model"])


def prediction_errors(scores: DataFrame) -> DataFrame:
    """Per scored claim and model: pred, residual, log_residual, abs_error, pct_error."""
    s = score_set(scores)
    pred = F.expm1("pred_log")
    residual = F.col("actual") - F.col("pred")
    return (s.select("claim_id", "model", "split", "actual", "pred_log", pred.alias("pred"))
            .withColumn("residual", residual)
            .withColumn("log_residual", F.log1p("actual") - F.col("pred_log"))
            .withColumn("abs_error", F.abs("residual"))
            .withColumn("pct_error", F.when(F.col("actual") != 0,
                                            F.lit(100.0) * F.col("abs_error") / F.col("actual"))))


def regression_metrics(errors: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    """n, mae, rmse, r2 and mape per group."""
    return errors.groupBy(*by).agg(*regression_metric_columns())


def _pivot_splits(metrics: DataFrame) -> DataFrame:
    cols = []
    for m in ("mae", "rmse", "r2"):
        for s in ("train", "test"):
            cols.append(F.max(F.when(F.col("split") == s, F.col(m))).alias(f"{s}_{m}"))
    return metrics.groupBy("model").agg(*cols)


def generalization_gap(metrics: DataFrame) -> DataFrame:
    """Per model: test-minus-train MAE and RMSE, train-minus-test R², and a verdict."""
    p = _pivot_splits(metrics)
    mae_gap = F.col("test_mae") - F.col("train_mae")
    r2_gap = F.col("train_r2") - F.col("test_r2")
    out = p.select("model", mae_gap.alias("mae_gap"), (F.col("test_rmse") - F.col("train_rmse")).alias("rmse_gap"),
                   r2_gap.alias("r2_gap"))
    verdict = (F.when(F.col("mae_gap").isNull() | F.col("r2_gap").isNull(), F.lit(None).cast("string"))
               .when((F.abs("mae_gap") < 100) & (F.abs("r2_gap") < 0.05), "ok")
               .when(F.col("mae_gap") > 0, "test_mae_higher")
               .otherwise("test_mae_not_higher"))
    return out.withColumn("verdict", verdict)


def overfit_grade(metrics: DataFrame) -> DataFrame:
    """Per model: signed train-minus-test R² gap graded minimal (< 0.05), slight (< 0.10), significant."""
    p = _pivot_splits(metrics)
    gap = F.col("train_r2") - F.col("test_r2")
    grade = (F.when(gap.isNull(), F.lit(None).cast("string")).when(gap < 0.05, "minimal")
             .when(gap < 0.10, "slight").otherwise("significant"))
    return p.select("model", gap.alias("r2_gap"), grade.alias("grade"))


def relative_mae(errors: DataFrame, by: Sequence[str] = GROUP, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """MAE as a percent of the median actual claim per group."""
    by = list(by)
    mae = errors.groupBy(*by).agg(F.avg("abs_error").alias("mae"))
    med = quantile_columns(errors, "actual", {"median_actual": 0.5}, by=by, accuracy=accuracy)
    return (join_groups(mae, med, by, "left")
            .select(*by, "mae", "median_actual",
                    F.when(F.col("median_actual") != 0,
                           F.lit(100.0) * F.col("mae") / F.col("median_actual")).alias("relative_mae_pct")))


def residual_summary(errors: DataFrame, by: Sequence[str] = GROUP, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """n, mean, sample and population std, min, max and median of dollar residuals."""
    by = list(by)
    r = F.col("residual")
    mom = errors.groupBy(*by).agg(F.count(r).alias("n"), F.avg(r).alias("mean"),
                                  F.when(F.count(r) >= 2, F.stddev_samp(r)).alias("std_samp"),
                                  F.stddev_pop(r).alias("std_pop"), F.min(r).alias("min"), F.max(r).alias("max"))
    med = quantile_columns(errors, "residual", {"median": 0.5}, by=by, accuracy=accuracy)
    return join_groups(mom, med, by, "left").select(*by, "n", "mean", "std_samp", "std_pop", "min", "max", "median")


def large_errors(errors: DataFrame, threshold: float = LARGE_ERROR, by: Sequence[str] = GROUP) -> DataFrame:
    """Count and share of claims with abs_error strictly above ``threshold``."""
    return (errors.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                    F.count_if(F.col("abs_error") > threshold).alias("large_count"))
            .withColumn("large_share", F.col("large_count") / F.col("n")))


def _band_table(bands) -> Column:
    return F.array(*[F.struct(F.lit(o).alias("band_order"), F.lit(lbl).alias("band")) for o, lbl, _, _ in bands])


def _banded(errors: DataFrame, band: Column, bands, by: Sequence[str]) -> DataFrame:
    by = list(by)
    groups = errors.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    counts = (errors.select(*by, band.alias("band_order")).filter(F.col("band_order").isNotNull())
              .groupBy(*by, "band_order").agg(F.count(F.lit(1)).alias("count")))
    grid = groups.select(*by, "_n", F.explode(_band_table(bands)).alias("_b")).select(
        *by, "_n", "_b.band_order", "_b.band")
    return (join_groups(grid, counts, by + ["band_order"], "left")
            .withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint"))
            .select(*by, F.col("band_order").cast("int"), "band", "count",
                    (F.col("count") / F.col("_n")).alias("share")))


def abs_error_band(abs_error: Column) -> Column:
    """Band order of an absolute error; bands close on the right, 0 falls in no band."""
    expr = F.lit(None).cast("int")
    for order, _, lo, hi in reversed(ABS_ERROR_BANDS):
        cond = abs_error > lo if hi is None else (abs_error > lo) & (abs_error <= hi)
        expr = F.when(cond, F.lit(order)).otherwise(expr)
    return expr


def pct_error_band(pct_error: Column, abs_error: Column) -> Column:
    """Band order of a percent error; bands close on the left. A NULL percent (zero actual)
    with a non-zero error is in the top band; with zero error it is in none."""
    expr = F.when(pct_error.isNull() & (abs_error > 0), F.lit(PCT_ERROR_BANDS[-1][0]))
    for order, _, lo, hi in reversed(PCT_ERROR_BANDS):
        cond = pct_error >= lo if hi is None else (pct_error >= lo) & (pct_error < hi)
        expr = F.when(cond, F.lit(order)).otherwise(expr)
    return expr


def abs_error_bands(errors: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    return _banded(errors, abs_error_band(F.col("abs_error")), ABS_ERROR_BANDS, by)


def pct_error_bands(errors: DataFrame, by: Sequence[str] = GROUP) -> DataFrame:
    return _banded(errors, pct_error_band(F.col("pct_error"), F.col("abs_error")), PCT_ERROR_BANDS, by)


def prediction_grade(errors: DataFrame) -> DataFrame:
    """Per claim and model: grade by percent error; a zero actual grades 'high'."""
    p = F.col("pct_error")
    grade = (F.when(p.isNull(), "high").when(p < 20, "excellent").when(p < 40, "good")
             .when(p < 60, "moderate").otherwise("high"))
    return errors.select("claim_id", "model", "pct_error", grade.alias("grade"))


def error_quantiles(errors: DataFrame, by: Sequence[str] = GROUP, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Mean, P25, median and P75 of abs_error, and the median of non-NULL pct_error."""
    by = list(by)
    mean = errors.groupBy(*by).agg(F.avg("abs_error").alias("mean_abs_error"))
    q = quantile_columns(errors, "abs_error", {"p25": 0.25, "median_abs_error": 0.5, "p75": 0.75},
                         by=by, accuracy=accuracy)
    pct = quantile_columns(errors, "pct_error", {"median_pct_error": 0.5}, by=by, accuracy=accuracy)
    return (join_groups(join_groups(mean, q, by, "left"), pct, by, "left")
            .select(*by, "mean_abs_error", "p25", "median_abs_error", "p75", "median_pct_error"))


def paired_test_errors(errors: DataFrame, baseline: str, candidate: str) -> DataFrame:
    """Test claims scored by both models: one row per claim with both models' errors.

    One shuffle by claim_id; no self-join of the score table.
    """
    t = errors.filter((F.col("split") == "test") & F.col("model").isin(baseline, candidate))
    agg = []
    for tag, name in (("b", baseline), ("c", candidate)):
        is_m = F.col("model") == name
        agg += [F.max(F.when(is_m, F.col("residual"))).alias(f"{tag}_residual"),
                F.max(F.when(is_m, F.col("abs_error"))).alias(f"{tag}_abs_error"),
                F.count_if(is_m).alias(f"{tag}_n")]
    agg.append(F.first("actual").alias("actual"))
    return t.groupBy("claim_id").agg(*agg).filter((F.col("b_n") > 0) & (F.col("c_n") > 0))


def _pair_metrics(paired: DataFrame) -> DataFrame:
    cols = []
    for tag in ("b", "c"):
        m = regression_metric_columns(f"{tag}_residual", f"{tag}_abs_error", "actual")
        cols += [c.alias(f"{tag}_{name}") for c, name in zip(m, ["n", "mae", "rmse", "r2", "mape"])]
    return paired.agg(*cols)


def compare_models(errors: DataFrame, baseline: str = "baseline", candidate: str = "candidate") -> DataFrame:
    """Test metrics of both models on the same claims, differences, improvements, better model."""
    m = _pair_metrics(paired_test_errors(errors, baseline, candidate))
    rows = []
    for metric in ("mae", "rmse", "r2", "mape"):
        b, c = F.col(f"b_{metric}"), F.col(f"c_{metric}")
        diff = c - b if metric == "r2" else b - c
        if metric in ("mae", "rmse"):
            imp = F.lit(100.0) * diff / b
        elif metric == "r2":
            imp = F.when(b > 0, F.lit(100.0) * diff / b)
        else:
            imp = F.lit(None).cast("double")
        if metric == "r2":
            better = F.when(c > b, candidate).when(c < b, baseline).otherwise("tie")
        else:
            better = F.when(c < b, candidate).when(c > b, baseline).otherwise("tie")
        rows.append(F.struct(F.lit(metric).alias("metric"), b.alias("baseline_value"), c.alias("candidate_value"),
                             diff.alias("difference"), imp.cast("double").alias("improvement_pct"),
                             better.alias("better")))
    return m.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def annual_error_reduction(errors: DataFrame, baseline: str = "baseline", candidate: str = "candidate",
                           claims_per_year: int = 100_000) -> DataFrame:
    m = paired_test_errors(errors, baseline, candidate).agg(
        F.avg("b_abs_error").alias("mae_baseline"), F.avg("c_abs_error").alias("mae_candidate"))
    red = F.col("mae_baseline") - F.col("mae_candidate")
    return m.select("mae_baseline", "mae_candidate", red.alias("mae_reduction"),
                    F.lit(claims_per_year).cast("bigint").alias("claims_per_year"),
                    (red * F.lit(float(claims_per_year))).alias("annual_reduction"))


def compare_large_errors(errors: DataFrame, baseline: str = "baseline", candidate: str = "candidate",
                         threshold: float = LARGE_ERROR) -> DataFrame:
    m = paired_test_errors(errors, baseline, candidate).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("b_abs_error") > threshold).alias("baseline_large"),
        F.count_if(F.col("c_abs_error") > threshold).alias("candidate_large"))
    return m.withColumn("reduction", F.col("baseline_large") - F.col("candidate_large"))


def error_histograms(errors: DataFrame, bins: int = 50, split: str = "test",
                     measures: Sequence[str] = ("residual", "pct_error", "abs_error")) -> DataFrame:
    """Per model and measure, an equal-width histogram over the group's own range."""
    t = errors.filter(F.col("split") == split)
    long = t.select("model", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
    ])).alias("_m")).select("model", "_m.measure", "_m.value")
    return histogram(long, "value", bins=bins, by=["model", "measure"])


def model_ranking(errors: DataFrame, split: str = "test") -> DataFrame:
    """Per model over its own test rows: n, mae, r2, rank by mae (ties by name), best."""
    from pyspark.sql import Window
    m = regression_metrics(errors.filter(F.col("split") == split), by=["model"])
    w = Window.orderBy(F.col("mae").asc_nulls_last(), F.col("model"))
    return (m.select("model", "n", "mae", "r2", F.row_number().over(w).cast("int").alias("rank"))
            .withColumn("best", F.col("rank") == 1))


def residual_model(errors: DataFrame, by: Sequence[str] = ("model",), split: str | None = "test") -> DataFrame:
    """Normal error model in log space: n, mu, sigma (population) and skewness of log residuals."""
    e = errors if split is None else errors.filter(F.col("split") == split)
    r = F.col("log_residual")
    return e.groupBy(*by).agg(F.count(r).alias("n"), F.avg(r).alias("mu"), F.stddev_pop(r).alias("sigma"),
                              skewness_corrected(r).alias("skewness"))
